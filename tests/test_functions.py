import json
import math
import sys
import uuid
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction
from random import Random

import pytest
import regex
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.functions import json_objects, numbers, text, times
from tallyhouse.functions.ids import deterministic_id
from tests.support.rows import epoch_nanos, parse_utc, values
from tests.support.sessions import settings


def evaluate_expressions(spark, schema, rows, *expressions):
    """Evaluate the expressions on each row and return the results in input order."""
    results = spark.createDataFrame(rows, schema).select(*expressions).collect()
    return [tuple(row) if len(row) > 1 else row[0] for row in results]


def exact_percent(numerator, denominator):
    if not denominator:
        return None
    ratio = Fraction(numerator) / Fraction(denominator)
    return math.copysign(math.floor(abs(ratio) * 10_000 + Fraction(1, 2)) / 100, ratio)


class TestText:
    def test_whitespace_matches_unicode_property(self):
        all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
        assert text.WHITE_SPACE == "".join(regex.findall(r"\p{White_Space}", all_chars))

    def test_trim_removes_only_leading_and_trailing_whitespace(self, spark):
        inputs = [f"{c}a{c}b{c}" for c in text.WHITE_SPACE] + [
            "",
            " \t",
            "x ",
            " x",
            "~x",
            "\x1fé",
        ]
        trimmed = evaluate_expressions(
            spark, "code string", list(zip(inputs)), text.trim_whitespace("code")
        )
        assert trimmed == [value.strip(text.WHITE_SPACE) for value in inputs]

    def test_normalize_converts_case_and_preserves_nulls(self, spark):
        expressions = text.normalize_upper("code"), text.normalize_lower("code")
        assert evaluate_expressions(
            spark, "code string", [(" Öi\n",), (None,)], *expressions
        ) == [
            ("ÖI", "öi"),
            (None, None),
        ]


class TestNumbers:
    def test_only_exact_jpy_code_is_zero_decimal(self, spark):
        rows = [(1999, "JPY"), (1999, " jpy"), (-5, "EUR"), (None, "EUR")]
        amounts = evaluate_expressions(
            spark, "a long, c string", rows, numbers.to_major_units("a", "c")
        )
        assert amounts == [1999, Decimal("19.99"), Decimal("-0.05"), None]

    @pytest.mark.parametrize("ansi", ["true", "false"])
    @pytest.mark.parametrize("row", [(10**16, "JPY"), (10**18, "EUR")])
    def test_to_major_units_raises_on_overflow(self, spark, ansi, row):
        with settings(spark, {"spark.sql.ansi.enabled": ansi}):
            with pytest.raises(PySparkException, match="too large"):
                evaluate_expressions(
                    spark, "a long, c string", [row], numbers.to_major_units("a", "c")
                )

    def test_count_percent_rounds_half_up(self, spark):
        rows = [
            (count, total)
            for total in (0, 3, 32, 160, 4000)
            for count in range(total + 1)
        ]
        percents = evaluate_expressions(
            spark, "p long, w long", rows, numbers.count_percent("p", "w")
        )
        assert percents == [exact_percent(*row) for row in rows]

    def test_money_percent_is_exact_near_rounding_boundary(self, spark):
        cent = Decimal("0.01")
        denominator = Decimal(2 * 10**20)
        amounts = [
            sign * (10**16 + step * cent) for sign in (1, -1) for step in (-1, 0, 1)
        ]
        rows = [
            (amount, total)
            for amount in amounts
            for total in (denominator, -denominator, Decimal(0))
        ]
        schema = f"p {numbers.MONEY_TYPE}, w {numbers.MONEY_TYPE}"
        percents = evaluate_expressions(
            spark, schema, rows, numbers.money_percent("p", "w")
        )
        assert percents == [exact_percent(*row) for row in rows]

    def test_multiply_by_rate_avoids_double_rounding(self, spark):
        randint = Random(0).randint
        rows = [
            (Decimal("0.01"), Decimal("0.499999999")),
            (Decimal("-0.01"), Decimal("0.5")),
        ]
        for _ in range(200):
            rows.append(
                (
                    Decimal(randint(-(10**20), 10**20)) / 100,
                    Decimal(randint(0, 10**10)) / 10**9,
                )
            )
        product = numbers.multiply_by_rate(F.col("m"), F.col("r"))
        products = evaluate_expressions(
            spark, f"m {numbers.MONEY_TYPE}, r decimal(38,9)", rows, product
        )
        with localcontext(prec=60):
            assert products == [
                (m * r).quantize(Decimal("0.01"), ROUND_HALF_UP) for m, r in rows
            ]


class TestTimes:
    @pytest.mark.parametrize(
        "zone", ["UTC", "America/Los_Angeles", "Pacific/Kiritimati"]
    )
    def test_as_utc_date_ignores_session_time_zone_for_all_types(self, spark, zone):
        end_of_day = "2026-03-08 23:59:59.999999"
        with settings(spark, {"spark.sql.session.timeZone": zone}):
            df = spark.sql(
                f"SELECT {epoch_nanos(end_of_day, 999)} AS nanos, TIMESTAMP '{end_of_day}Z' AS instant, "
                f"TIMESTAMP_NTZ '{end_of_day}' AS wall_clock, DATE '2026-03-08' AS day"
            )
            dates = df.select(
                *(times.as_utc_date(df, column) for column in df.columns)
            ).first()
        assert set(dates) == {date(2026, 3, 8)}

    def test_nanoseconds_are_truncated_toward_zero(self, spark):
        df = spark.createDataFrame([(-1999,), (-999,), (1999,)], "time long")
        assert values(df.select(times.as_timestamp(df, "time").alias("time"))) == [
            (parse_utc("1969-12-31 23:59:59.999999"),),
            (parse_utc("1970-01-01"),),
            (parse_utc("1970-01-01 00:00:00.000001"),),
        ]

    def test_missing_column_error_lists_available_columns(self, spark):
        with pytest.raises(ValueError, match=r"available columns: \['id'\]"):
            times.as_utc_date(spark.range(1), "created_at")

    def test_rejects_unsupported_time_types(self, spark):
        with pytest.raises(TypeError, match="has type string"):
            times.as_utc_date(spark.sql("SELECT '2026-01-01' AS time"), "time")

    def test_naive_datetimes_are_treated_as_utc(self):
        assert times.to_epoch_nanos(datetime(2026, 9, 1, 0, 0, 0, 1)) == epoch_nanos(
            "2026-09-01", 1000
        )

    def test_date_range_rejects_end_before_start(self):
        with pytest.raises(ValueError):
            times.date_range(date(2026, 1, 2), date(2026, 1, 1))


def test_deterministic_id_matches_uuid5(spark):
    names = ["", "é\N{GRINNING FACE}", *(f"object {n}" for n in range(100))]
    ids = evaluate_expressions(
        spark, "name string", list(zip(names)), deterministic_id("evt_", F.col("name"))
    )
    assert ids == [
        "evt_" + uuid.uuid5(uuid.NAMESPACE_DNS, name).hex[:24] for name in names
    ]


class TestJson:
    TYPES = {
        str: "string",
        bool: "boolean",
        type(None): "null",
        dict: "object",
        list: "array",
    }

    @staticmethod
    def strictly_parsed(payload):
        def reject_constant(constant):
            raise ValueError(constant)

        try:
            parsed = json.loads(payload, parse_constant=reject_constant)
        except ValueError:
            return None
        return parsed if isinstance(parsed, dict) else None

    @pytest.fixture(scope="class")
    @classmethod
    def payloads(cls):
        """Return synthetic JSON payloads and randomly corrupted variants."""
        originals = [
            '{"a": "x\\"y\\\\", "n": -12, "o": {"a": "in", "a": "last"}, "l": [1, "s"], "z": null}',
            '{"a": 1, "a": "again", "n": "007", "o": "{\\"a\\": \\"text\\"}", "t": true}',
            '{"\\u0061": "s", "n": 9223372036854775807, "o": [{"a": "deep"}], "f": 1.5e3}',
            '{"n": NaN}',
            '{"n": 1,}',
            '{"n": "12\\n"}',
            '{}, "complete": true}',
            '{}, "content": {"a": "smuggled"}',
            '{"a": "' + 'long \\" ' * 5000 + '"}',
        ]
        rng, corrupted = Random(0), []
        for _ in range(3000):
            payload = rng.choice(originals[:3])
            offset = rng.randrange(len(payload) + 1)
            inserted = rng.choice(["", *'"\\{}[],: 0.s\n'])
            corrupted.append(
                payload[:offset] + inserted + payload[offset + rng.randint(0, 2) :]
            )
        return originals + corrupted

    def test_member_values_match_strict_parser(self, spark, payloads):
        def string_or_none(value):
            return value if isinstance(value, str) else None

        def get_expected(payload):
            parsed = self.strictly_parsed(payload)
            number = (parsed or {}).get("n")
            nested = (parsed or {}).get("o")
            is_int64 = (
                regex.fullmatch("-?[0-9]+", str(number))
                and -(2**63) <= int(number) < 2**63
            )
            return (
                parsed is not None,
                string_or_none((parsed or {}).get("a")),
                int(number) if is_int64 else None,
                string_or_none(nested.get("a")) if isinstance(nested, dict) else None,
            )

        parsed = json_objects.parse_object(F.col("text"), ["a", "n", "o"])
        members = (
            parsed.isNotNull(),
            json_objects.get_string_member(parsed, "a"),
            json_objects.get_integer_member(parsed, "n"),
            json_objects.get_string_member(
                json_objects.get_object_member(parsed, "o", ["a"]), "a"
            ),
        )
        results = evaluate_expressions(
            spark, "text string", list(zip(payloads)), *members
        )
        assert [
            (p, actual)
            for p, actual in zip(payloads, results)
            if actual != get_expected(p)
        ] == []

    def test_member_types_match_strict_parser(self, spark, payloads):
        def get_expected(payload):
            if (parsed := self.strictly_parsed(payload)) is None:
                return None
            return sorted(
                (key, self.TYPES.get(type(parsed[key]), "number")) for key in parsed
            )

        member_types = json_objects.get_member_types(F.col("text"))
        results = evaluate_expressions(
            spark, "text string", list(zip(payloads)), member_types
        )
        assert [
            (p, actual)
            for p, actual in zip(payloads, results)
            if actual != get_expected(p)
        ] == []

    def test_compact_json_preserves_key_order_and_nulls_with_minimal_escaping(
        self, spark
    ):
        reason = 'a "b" \\ / \t\n é \N{GRINNING FACE}'
        json_col = json_objects.to_compact_json(
            z=F.lit(1), a=F.col("a"), m=F.lit(None).cast("string")
        )
        assert evaluate_expressions(spark, "a string", [(reason,)], json_col) == [
            json.dumps(
                {"z": 1, "a": reason, "m": None},
                separators=(",", ":"),
                ensure_ascii=False,
            )
        ]
