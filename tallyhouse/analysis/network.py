"""Graph analyses of customers, cards and merchants. Duplicate rows are counted once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import normalize_lower
from tallyhouse.models.vocabulary import LOST, failed, is_succeeded
from tallyhouse.operators.graphs import connected_components, personalized_page_rank
from tallyhouse.operators.joins import lookup_join, union_by_name
from tallyhouse.sources.scratch import materialize

EXPOSURE_STEPS = 10
EXPOSURE_DAMPING = 0.85


def find_linked_groups(
    customers: DataFrame, methods: DataFrame, payments: DataFrame
) -> DataFrame:
    """Assign each customer to a connected component of accounts sharing an identity or card.

    Each group is identified by its smallest customer id and includes its size and failed payment
    count. A card's holders are linked in a star rather than pairwise, so the edge count grows
    linearly with the number of holders.
    """

    def extract_identifiers(df: DataFrame, column: str) -> DataFrame:
        projected = df.select(
            "customer_id", F.lit(column).alias("kind"), F.col(column).alias("value")
        )
        return projected.where(F.col("value") != "")

    customer_ids = customers.select("customer_id")
    cards = lookup_join(
        extract_identifiers(methods, "card_fingerprint_token"),
        customer_ids,
        "customer_id",
        "left_semi",
    )
    identifiers = materialize(
        union_by_name([extract_identifiers(customers, "customer_unique_id"), cards])
    )
    shared_identifiers = (
        identifiers.groupBy("kind", "value")
        .agg(F.min("customer_id").alias("b"), F.count("*").alias("holders"))
        .where(F.col("holders") > 1)
    )
    edges = lookup_join(identifiers, shared_identifiers, ["kind", "value"], "inner")
    components = connected_components(
        edges.select(F.col("customer_id").alias("a"), "b")
    )

    failure_counts = (
        payments.where(failed())
        .groupBy("customer_id")
        .agg(F.count_distinct("transaction_id").alias("failures"))
    )
    labeled = customer_ids.join(
        components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
    )
    members = materialize(
        labeled.join(failure_counts, "customer_id", "left").select(
            "customer_id",
            F.coalesce("label", "customer_id").alias("label"),
            F.coalesce("failures", F.lit(0)).alias("failures"),
        )
    )
    groups = members.groupBy("label").agg(
        F.min("customer_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.sum("failures").alias("group_failures"),
    )
    return lookup_join(members, groups, "label").drop("label", "failures")


def compute_dispute_exposure(payments: DataFrame, disputes: DataFrame) -> DataFrame:
    """Score each customer and merchant by graph proximity to customers with a lost dispute.

    Runs personalized PageRank from those customers over the customer-merchant graph of successful
    payments. Scores sum to 1, or are all 0 if there are no lost disputes.
    """

    def make_node_id(node_type: str) -> Column:
        """Prefix the id with the type's initial, since customer and merchant ids may collide."""
        return F.concat(F.lit(node_type[0]), f"{node_type}_id")

    successful_payments = payments.where(is_succeeded())
    edges = (
        successful_payments.groupBy("customer_id", "merchant_id")
        .agg(F.count_distinct("transaction_id").alias("weight"))
        .select(
            make_node_id("customer").alias("a"),
            make_node_id("merchant").alias("b"),
            "weight",
        )
    )
    lost_disputes = (
        disputes.where(normalize_lower("dispute_status") == LOST)
        .select("transaction_id")
        .distinct()
    )
    sources = lookup_join(
        successful_payments, lost_disputes, "transaction_id", "left_semi"
    ).withColumn("node", make_node_id("customer"))
    return personalized_page_rank(
        edges, sources, EXPOSURE_STEPS, EXPOSURE_DAMPING
    ).select(
        F.when(F.col("node").startswith("c"), "customer")
        .otherwise("merchant")
        .alias("node_type"),
        F.substr("node", F.lit(2)).alias("node_id"),
        "is_source",
        F.col("score").alias("exposure"),
    )
