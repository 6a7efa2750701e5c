"""Checkout sessions: a customer's payment events, sessionized with a 30-minute inactivity gap."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.events.stages import (
    CREATED,
    FAILED,
    PAYMENT_EVENT_PREFIX,
    SUCCEEDED,
    is_stage_event,
)
from tallyhouse.functions.times import to_utc_date, expand_dates
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.sessions import Sessions
from tallyhouse.sources.scratch import cached
from tallyhouse.sources.warehouse import Table, collect_distinct_dates
from tallyhouse.streaming.consumer import Consumer, append_new_events

GAP_MINUTES = 30

_FIRST_DAYS_TABLE = "session_first_days"


class CheckoutSessions(Consumer):
    """Extends and merges stored sessions using each batch's previously unseen events.

    Earlier events are never reprocessed, even for sessions that span months. Counts are
    additive, so the table records the last applied batch ID to keep replays idempotent.
    """

    table = Table(
        "checkout_sessions", "Each customer's checkout sessions.", day_column="end_date"
    )
    seen = Table(
        "session_events",
        "The events behind checkout_sessions, with the batch that brought each.",
        day_column="event_date",
    )

    def narrow(self, df: DataFrame) -> DataFrame:
        is_payment_event = F.col("event_type").startswith(PAYMENT_EVENT_PREFIX)
        return df.where(is_payment_event & F.col("customer_id").isNotNull()).select(
            "event_id", "event_date", "customer_id", "event_created_at", "event_type"
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        warehouse = self.warehouse
        if warehouse.finish_rewrite(self.table) == batch_id:
            return
        batch_dates = append_new_events(
            warehouse, self.seen, batch_df.withColumn("batch_id", F.lit(batch_id))
        )
        new_events_df = warehouse.read(self.seen, batch_dates).where(
            F.col("batch_id") == batch_id
        )
        partial_sessions_df = _build_checkout_sessionizer().pieces(new_events_df)
        if not warehouse.exists(self.table):
            warehouse.replace(
                self.table,
                _add_derived_columns(
                    _build_checkout_sessionizer().merge(partial_sessions_df)
                ),
                batch_id,
            )
        elif batch_dates:
            expanded_dates = expand_dates(batch_dates, before=1, after=1)
            date_ranges = self._first_days().items()
            candidate_dates = [
                end
                for end, start in date_ranges
                if any(start <= d <= end for d in expanded_dates)
            ]
            with cached(partial_sessions_df):
                self._extend(
                    warehouse.read(self.table, candidate_dates),
                    partial_sessions_df,
                    batch_id,
                )

    def _first_days(self) -> dict[date, date]:
        """Map each ``end_date`` partition to a lower bound on its sessions' start dates."""
        if (saved_bounds := self.warehouse.note(_FIRST_DAYS_TABLE)) is None:
            return self._note_first_days(self.warehouse.read(self.table), {})
        return {
            date.fromisoformat(end): date.fromisoformat(start)
            for end, start in saved_bounds.items()
        }

    def _note_first_days(
        self, sessions_df: DataFrame, start_bounds: dict[date, date]
    ) -> dict[date, date]:
        min_starts = (
            sessions_df.groupBy("end_date")
            .agg(F.min(to_utc_date("session_start")))
            .collect()
        )
        start_bounds = start_bounds | {
            end: min(start, start_bounds.get(end, start)) for end, start in min_starts
        }
        self.warehouse.save_note(
            _FIRST_DAYS_TABLE,
            {str(end): str(start) for end, start in start_bounds.items()},
        )
        return start_bounds

    def _extend(
        self, sessions_df: DataFrame, partial_sessions_df: DataFrame, batch_id: str
    ) -> None:
        customers_df = partial_sessions_df.select("customer_id").distinct()
        affected_df = sessions_df.join(customers_df, "customer_id", "left_semi")
        unaffected_df = sessions_df.join(customers_df, "customer_id", "left_anti")
        # Stored sessions have an end_date; new partial sessions do not.
        is_changed = F.bool_or(F.isnull("end_date")).alias("is_changed")
        stored_dates = F.collect_set("end_date").alias("stored_dates")
        merged_df = _add_derived_columns(
            _build_checkout_sessionizer().merge(
                union_by_name([partial_sessions_df, affected_df]),
                is_changed,
                stored_dates,
            )
        )
        with cached(merged_df):
            changed_df = merged_df.where("is_changed").select(
                "end_date", F.explode_outer("stored_dates")
            )
            changed_dates = collect_distinct_dates(changed_df, *changed_df.columns)
            result_df = unaffected_df.union(
                merged_df.select(*unaffected_df.columns)
            ).where(F.col("end_date").isin(changed_dates))
            self._note_first_days(merged_df, self._first_days())
            self.warehouse.rewrite_days(self.table, result_df, changed_dates, batch_id)


def _build_checkout_sessionizer() -> Sessions:
    aggregations = {
        "event_count": F.count("*"),
        "attempts": F.count_if(is_stage_event(CREATED)),
        "failures": F.count_if(is_stage_event(FAILED)),
        "successes": F.count_if(is_stage_event(SUCCEEDED)),
    }
    return Sessions(["customer_id"], "event_created_at", GAP_MINUTES, aggregations)


def _add_derived_columns(sessions_df: DataFrame) -> DataFrame:
    is_abandoned = (F.col("failures") > 0) & (F.col("successes") == 0)
    return sessions_df.withColumns(
        {"is_abandoned": is_abandoned, "end_date": to_utc_date("session_end")}
    )
