"""Small synthetic source tables with many ties, boundary values, nulls and dirty data.

Values are drawn from short lists, so rows often share a timestamp, a purchase or a payment, and
the intervals between them are often exactly at, or one microsecond from, the jobs' thresholds.
"""

import math
from datetime import date, timedelta
from decimal import Decimal
from random import Random

from tests.support import rows
from tests.support.rows import FAILED_STATUS, epoch_nanos, parse_utc

_MICRO = 1000
_MINUTE = 60 * 10**9
_HOUR = 3600 * 10**9
_PADDING = [
    "",
    "",
    "",
    " ",
    "\t",
    "\r\n",
    "\N{NO-BREAK SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
]
_DAYS = [
    "2026-08-02",
    "2026-09-01",
    "2026-09-01",
    "2026-09-08",
    "2026-09-30",
    "2026-10-01",
]
_MINUTE_OFFSETS = [0, 0, 5, 10, 15, 45, 75]
_NANO_OFFSETS = [0, 0, 0, -1, 999, _MICRO]
_STATUSES = [
    *["succeeded"] * 6,
    *[FAILED_STATUS] * 4,
    "canceled",
    "requires_action",
    "processing",
    "odd",
]
_STAGES = [
    "created",
    "processing",
    "requires_action",
    "payment_failed",
    "canceled",
    "succeeded",
]
_CUSTOMERS = [
    "c1",
    "c1",
    "c1",
    "c2",
    "c3",
    "C1",
    "",
    "m1",
    "é",
    "\N{GRINNING FACE}",
    "nobody",
]
_MERCHANTS = ["m1", "m1", "m1", "m2", "m3", "m4", "", "\N{FULLWIDTH TILDE}", "nobody"]

# Deliberately malformed and edge-case JSON payloads.
_PAYLOADS = [
    None,
    "",
    "{}",
    "null",
    "[1]",
    '"text"',
    '{"status": "cut of',
    '{"status": "a"} trailing',
    "{'status': 'single'}",
    ' {"status" : "spaced", "amount_minor" : "-12"} ',
    '{"failure_code": " Timeout\\n", "amount_minor": 12, "Currency": "EUR"}',
    '{"failure_code": "blocked", "amount_minor": 12.0, "currency": 978}',
    '{"failure_code": "unheard", "amount_minor": 9223372036854775808, "reason": null}',
    '{"failure_code": 7, "amount_minor": 1e2, "tags": [1, {"a": "b"}], "test": true}',
    '{"reason": "say \\"no\\" \\\\ \\ud83d\\ude00", "context": {"channel": "web", "sdk": 4}}',
    '{"context": "{\\"channel\\": \\"web\\"}", "st\\u0061tus": "escaped key", "": 0}',
    '{"context": {"channel": 5}, "twice": 1, "twice": "last"}',
]


class _RandomDataGenerator(Random):
    def maybe(self, *options):
        return None if self.random() < 0.1 else self.choice(options)

    def dirty(self, code: str | None) -> str | None:
        if code is None or self.random() < 0.7:
            return code
        return self.choice(_PADDING) + code.swapcase() + self.choice(_PADDING)

    def code(self, *options: str) -> str | None:
        return self.dirty(self.maybe(*options))

    def time(self) -> int:
        day = "2024-12-31" if self.random() < 0.02 else self.choice(_DAYS)
        return epoch_nanos(
            day, self.choice(_NANO_OFFSETS), minutes=self.choice(_MINUTE_OFFSETS)
        )

    def after(self, timestamp: int, *hours: int) -> int:
        return (
            timestamp
            + self.choice(hours) * _HOUR
            + self.choice([0, 0, -_MICRO, _MICRO])
        )

    def recorded(self, timestamp: int) -> int | None:
        return self.maybe(
            timestamp,
            self.after(timestamp, 48, -24),
            self.after(epoch_nanos("2026-09-30"), 0),
        )

    def currency(self) -> str:
        return self.dirty(self.choice(["EUR", "EUR", "EUR", "JPY", "USD", "EURO"]))

    def amount(self) -> int:
        return self.choice([1000, 1000, 1000, 1000, 25, 0, -1000, 10**13 + 1])

    def with_copies(self, originals: list[dict]) -> list[dict]:
        records = [
            *originals,
            *self.sample(originals, len(originals) // 8),
            *originals[:1] * 20,
        ]
        self.shuffle(records)
        return records


def _generate_payment(
    rng: _RandomDataGenerator, transaction_id: str, version: int | None
) -> dict:
    timestamp = rng.time()
    return rows.payment(
        transaction_id,
        timestamp,
        customer_id=rng.choice(_CUSTOMERS),
        merchant_id=rng.choice(_MERCHANTS),
        payment_method_id=rng.choice(["k1", "k1", "k1", "k2", "nothing"]),
        amount_minor=rng.amount(),
        currency=rng.currency(),
        payment_method_type=rng.code("card", "card", "wallet"),
        card_brand=rng.code("acme", "bolt", ""),
        card_funding=rng.code("debit", "credit"),
        mcc=rng.maybe("0742", "5411"),
        merchant_country=rng.code("DE", "DE", "US"),
        issuer_country=rng.code("DE", "UNKNOWN"),
        is_cross_border=rng.maybe(True, False),
        status=rng.code(*_STATUSES),
        failure_code=rng.code("timeout", "no_funds", "blocked", "a", "b", "c"),
        risk_score=rng.maybe(0.0, -0.0, 0.2, 0.5, 0.8, 1.0, 1.5, -1.0, math.nan),
        processing_time_ms=rng.maybe(0, 1, 333, -1, 86_400_000),
        record_created_at=rng.recorded(timestamp),
        data_version=version,
    )


def _generate_merchant(
    rng: _RandomDataGenerator, merchant_id: str, version: int
) -> dict:
    return rows.make_merchant(
        merchant_id,
        merchant_name_token=rng.code("Shop  One", "Läden"),
        mcc=rng.maybe("0742", "5411"),
        merchant_category=rng.code("pets", "food"),
        merchant_country=rng.code("DE", "US"),
        merchant_tier=rng.code("starter", "starter", "growth"),
        processing_fee_pct=rng.maybe(
            0.02, 0.02, 0.02, 0.03, 0.0199999995, math.nan, 1e40
        ),
        onboarding_date=rng.maybe(-1, -1000, epoch_nanos("2020-02-29")),
        record_last_updated=rng.maybe(rng.time()),
        data_version=version,
    )


def _generate_refund(rng: _RandomDataGenerator, refund_id: str, payment: dict) -> dict:
    timestamp = rng.after(payment["transaction_created_at"], 0, 168)
    return rows.make_refund(
        refund_id,
        payment["transaction_id"],
        timestamp,
        amount_minor=rng.choice([500, 500, 1000, -25]),
        currency=rng.currency(),
        refund_reason=rng.maybe(
            "late", 'a "quote", a \\ and\na tab\t/ é \N{GRINNING FACE}'
        ),
        refund_status=rng.dirty(rng.choice(["succeeded", "pending", "failed"])),
        record_created_at=rng.recorded(timestamp),
    )


def _generate_dispute(
    rng: _RandomDataGenerator, dispute_id: str, payment: dict
) -> dict:
    timestamp = rng.after(payment["transaction_created_at"], 0, 720)
    return rows.make_dispute(
        dispute_id,
        payment["transaction_id"],
        timestamp,
        currency=rng.currency(),
        dispute_reason=rng.code("fraud", "fraud", "quality"),
        dispute_status=rng.dirty(
            rng.choice(["won", "lost", "lost", "needs_response", "odd"])
        ),
        evidence_due_at=rng.maybe(rng.after(epoch_nanos("2026-10-01"), 0)),
        closed_at=rng.maybe(rng.after(timestamp, 1, 24, 100)),
        record_created_at=rng.recorded(timestamp),
    )


def _generate_event(rng: _RandomDataGenerator, event_id: str, payment: dict) -> dict:
    timestamp = (
        rng.after(payment["transaction_created_at"], 0)
        + rng.choice([0, 0, 15, 30]) * _MINUTE
    )
    stage = rng.choice([*_STAGES, "created", "payment_failed", "Created", "unheard"])
    return rows.make_event(
        event_id,
        time=timestamp,
        event_type=(
            "refund.created" if rng.random() < 0.05 else f"payment_intent.{stage}"
        ),
        object_id=payment["transaction_id"],
        transaction_id=rng.maybe(payment["transaction_id"]),
        customer_id=rng.maybe(payment["customer_id"]),
        merchant_id=rng.maybe(payment["merchant_id"]),
        api_version=rng.maybe("v1", "v2"),
        payload_json=rng.choice(_PAYLOADS),
        record_created_at=rng.recorded(timestamp),
    )


def _generate_exchange_rates(rng: _RandomDataGenerator) -> list[dict]:
    days = [date(2026, 7, 24), date(2026, 8, 25), date(2026, 9, 7), date(2026, 9, 8)]
    return [
        {
            "rate_date": day,
            "currency": currency,
            "eur_per_unit": rng.choice([None, Decimal("0.1"), Decimal("0.00612345")]),
            "published_at": parse_utc(day.isoformat()) + timedelta(days=publish_delay),
        }
        for day in days
        for currency in ("USD", "JPY", "usd", "EUR")
        for publish_delay in (0, 5)
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    payments = [_generate_payment(rng, f"t{n}", rng.maybe(1, 2)) for n in range(500)]
    parent_payments = [
        *payments[:80],
        *payments[:1] * 25,
        _generate_payment(rng, "unknown", 1),
    ]
    # Give one payment related events and records on dates other than its transaction date.
    parent_payments += [_generate_payment(rng, "t1", 1) for _ in range(6)]
    customers = sorted(set(_CUSTOMERS) - {"nobody"})
    merchants = set(_MERCHANTS) - {"nobody"}
    return {
        "raw_transactions": rng.with_copies(payments),
        "raw_refunds": rng.with_copies(
            [
                _generate_refund(rng, f"r{n}", rng.choice(parent_payments))
                for n in range(90)
            ]
        ),
        "raw_disputes": rng.with_copies(
            [
                _generate_dispute(rng, f"d{n}", rng.choice(parent_payments))
                for n in range(90)
            ]
        ),
        "raw_events": rng.with_copies(
            [
                _generate_event(rng, f"e{n}", rng.choice(parent_payments))
                for n in range(600)
            ]
        ),
        "raw_customers": [
            rows.make_customer(
                customer_id,
                customer_unique_id=rng.choice(["", "twins", f"only {customer_id}"]),
                customer_segment=rng.code("student", "company"),
                customer_value_segment=rng.code("gold", "silver"),
                account_status=rng.code("active", "active", "closed"),
            )
            for customer_id in customers
        ],
        "raw_merchants": [
            _generate_merchant(rng, merchant_id, 5) for merchant_id in sorted(merchants)
        ],
        "raw_payment_methods": [
            rows.make_payment_method(
                f"k{n}",
                rng.choice(_CUSTOMERS),
                payment_method_type=rng.code("card"),
                card_brand=rng.code("acme"),
                issuer_country=rng.choice([None, " de"]),
                card_fingerprint_token=rng.maybe("", "twins", "f1", "F1", f"own {n}"),
            )
            for n in range(14)
        ],
        "transaction_updates": rng.with_copies(
            [
                _generate_payment(rng, f"t{n}", version)
                for n in range(450, 520)
                for version in rng.sample([1, 2, 3], rng.randint(1, 2))
            ]
        ),
        "merchant_updates": rng.with_copies(
            [
                _generate_merchant(rng, rng.choice(_MERCHANTS), version)
                for version in range(70)
            ]
        ),
        "fx_rates": _generate_exchange_rates(rng),
    }
