"""Payment lifecycle stages, as named in the event log."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.models import vocabulary

PAYMENT_EVENT_PREFIX = "payment_intent."

CREATED = "created"
PROCESSING = "processing"
REQUIRES_ACTION = "requires_action"
FAILED = "payment_failed"
CANCELED = "canceled"
SUCCEEDED = "succeeded"

# Maps each stage to the resulting payment status. Order is the tie-breaker for events with the
# same timestamp: the stage listed later is treated as more recent.
STATUS_BY_STAGE = {
    CREATED: "requires_confirmation",
    PROCESSING: vocabulary.PROCESSING,
    REQUIRES_ACTION: vocabulary.REQUIRES_ACTION,
    FAILED: vocabulary.FAILED,
    CANCELED: vocabulary.CANCELED,
    SUCCEEDED: vocabulary.SUCCEEDED,
}
STAGES = tuple(STATUS_BY_STAGE)


def is_stage_event(*stages: str) -> Column:
    """Check whether the event type matches one of the given payment stages."""
    return F.col("event_type").isin([PAYMENT_EVENT_PREFIX + stage for stage in stages])


def event_stage() -> Column:
    """Extract the stage name from a payment event's type."""
    return F.substr("event_type", F.lit(len(PAYMENT_EVENT_PREFIX) + 1))


def stage_to_rank(stage: Column) -> Column:
    """Return the stage's zero-based index in ``STAGES``."""
    return (F.array_position(F.lit(list(STAGES)), stage) - 1).cast("int")


def rank_to_stage(rank: Column) -> Column:
    return F.get(F.lit(list(STAGES)), rank)


def rank_to_status(rank: Column) -> Column:
    return F.get(F.lit(list(STATUS_BY_STAGE.values())), rank)
