"""Daily totals maintained incrementally from a stream of payment versions."""

from pyspark.sql import DataFrame

from tallyhouse.plans.payment_versions import (
    CURRENT_PAYMENTS,
    DAILY_TOTALS,
    apply_changes,
    find_changes,
    get_latest_versions,
    update_totals,
)
from tallyhouse.sources.scratch import Workspace
from tallyhouse.streaming.consumer import Consumer


class DailyTotals(Consumer):
    """Upserts payment versions into ``current_transactions`` and recomputes affected daily totals.

    A superseded version is fully retracted, even if the payment's date, status or amount changed.
    """

    table = DAILY_TOTALS

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        warehouse = self.warehouse
        if warehouse.exists(CURRENT_PAYMENTS):
            with Workspace(warehouse.spark) as workspace:
                latest_df = workspace.keep(get_latest_versions(batch_df))
                apply_changes(
                    warehouse, workspace.keep(find_changes(warehouse, latest_df))
                )
        else:
            warehouse.replace(CURRENT_PAYMENTS, get_latest_versions(batch_df))
        update_totals(warehouse)

    def settle(self) -> None:
        """Refresh the totals in case another job's merge was interrupted before updating them."""
        update_totals(self.warehouse)
