"""As-of joins, which match each row to the row of another table that is nearest in time."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.ordered import forward_fill, scan_groups

Direction = Literal["at_or_before", "before", "after"]


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time: str,
    direction: Direction,
    into: str,
    drop_copies: bool = False,
) -> DataFrame:
    """Join each left row to the right row with the same keys that is nearest in time.

    Both inputs must have the join ``keys`` and the timestamp column ``time``. The struct column
    ``into`` holds the matched row's non-key columns, or null if there is no match in ``direction``.
    Timestamp ties resolve to the greatest struct. In backward joins, a right row with a null
    timestamp is treated as the earliest. ``drop_copies`` deduplicates identical rows.

    The inputs are unioned into one timeline per key and the right values are forward-filled. This
    avoids a many-to-many join, so cost scales with the sum of the input sizes, not their product.
    """
    micros = F.unix_micros(time)
    sort_time = (-micros if direction == "after" else micros).alias("_instant")
    right_tiebreaker = 0 if direction == "at_or_before" else 2
    value_columns = [name for name in right.columns if name not in keys]
    timeline = union_by_name(
        [
            left.select("*", sort_time, F.lit(1).alias("_turn")),
            right.select(
                *keys,
                sort_time,
                F.lit(right_tiebreaker).alias("_turn"),
                F.struct(*value_columns).alias("_candidate"),
            ),
        ]
    )
    order_by = ["_instant", "_turn", "_candidate"]
    filled = scan_groups(
        timeline, keys, order_by, {into: forward_fill("_candidate")}, drop_copies
    )
    return filled.where(F.col("_turn") == 1).select(*left.columns, into)
