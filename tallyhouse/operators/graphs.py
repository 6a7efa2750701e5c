"""Graph algorithms built on joins and aggregations. No task holds a node's full adjacency list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join, salted_join
from tallyhouse.operators.skew import detect_hot_keys, estimate_size_in_bytes
from tallyhouse.sources.scratch import Workspace, materialize

_CHECKPOINT_INTERVAL = 5
_STORED_BYTES_PER_TASK = 4 << 20


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = F.struct("a", "b")
    reverse = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    return edges.select(
        F.inline(F.array(forward, reverse)), *edges.drop("a", "b").columns
    )


def _relabel(df: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """Replace the nodes in ``columns`` with their labels, leaving unlabeled nodes unchanged."""
    labeled = df
    for column in columns:
        label_lookup = labels.select(
            F.col("node").alias(column), F.col("label").alias("_label")
        )
        labeled = lookup_join(labeled, label_lookup, column, sizes_from=df)
        labeled = labeled.withColumn(column, F.coalesce("_label", column)).drop(
            "_label"
        )
    return labeled


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of the undirected graph with edges ``(a, b)``.

    Returns ``(node, label)`` for every node that has an edge to another node. The label is one of
    the component's nodes.

    Uses randomized contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020): every node merges into the node with the lowest hash among itself and its
    neighbors. Each iteration removes a constant fraction of the nodes, so the iteration count is
    logarithmic even on a long chain, and each iteration is cheaper than the last.
    """
    with Workspace(edges.sparkSession) as scratch:
        label_history, edges = [], scratch.keep(_deduplicate_edges(edges))
        while not label_history or not edges.isEmpty():
            labels = scratch.keep(
                _coalesce_to_input_size(
                    edges, _min_neighbor_labels(edges, seed=len(label_history))
                )
            )
            label_history.append(labels)
            contracted = _deduplicate_edges(_relabel(edges, labels, "a", "b"))
            previous_df, edges = edges, scratch.keep(
                _coalesce_to_input_size(edges, contracted)
            )
            scratch.free(previous_df)

        components = label_history.pop()
        for labels in reversed(label_history):
            relabeled = _coalesce_to_input_size(
                labels, _relabel(labels, components, "label")
            )
            previous_df, components = components, scratch.keep(relabeled)
            scratch.free(previous_df, labels)
        return materialize(components.select("node", "label"))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.where(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _min_neighbor_labels(edges: DataFrame, seed: int) -> DataFrame:
    ranked_node, ranked_neighbor = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in "ab"
    )
    min_hash_node = F.least(ranked_node, F.min(ranked_neighbor))["node"]
    return (
        _symmetrize_edges(edges).groupBy("a").agg(min_hash_node).toDF("node", "label")
    )


def _coalesce_to_input_size(stored_input: DataFrame, df: DataFrame) -> DataFrame:
    """Coalesce ``df`` based on the size of ``stored_input``, to keep later iterations cheap."""
    return df.coalesce(
        1 + estimate_size_in_bytes(stored_input) // _STORED_BYTES_PER_TASK
    )


def personalized_page_rank(
    edges: DataFrame, sources: DataFrame, steps: int, damping: float
) -> DataFrame:
    """Compute personalized PageRank over undirected edges ``(a, b, weight)``.

    ``sources`` has a ``node`` column; these nodes split an initial total score of 1. In each
    iteration, every node distributes its score to its neighbors in proportion to edge weight. Its
    new score is ``damping`` times its incoming contributions plus ``1 - damping`` times its initial
    score. Returns ``(node, is_source, score)`` for every node; all scores are 0 without sources.

    Nodes are assigned numeric IDs first, so iterations shuffle only numeric columns.
    """
    with Workspace(edges.sparkSession) as scratch:
        edges = scratch.keep(edges)
        nodes, transitions = _build_indexed_graph(edges, sources, scratch)
        scratch.free(edges)
        is_hot_key = detect_hot_keys(transitions, ["number"])
        source_ids = nodes.where("is_source").select("number")
        initial_score = 1 / max(source_ids.count(), 1)
        restart_scores = source_ids.withColumn(
            "score", F.lit(initial_score * (1 - damping))
        )

        scores = checkpoint = source_ids.withColumn("score", F.lit(initial_score))
        for step in range(steps):
            if step and step % _CHECKPOINT_INTERVAL == 0:
                scores = scratch.keep(scores)
                scratch.free(checkpoint)
                checkpoint = scores
            contributions = salted_join(
                transitions, scores, ["number"], "inner", is_hot_key
            ).select(
                F.col("neighbor").alias("number"),
                (damping * F.col("score") * F.col("share")).alias("score"),
            )
            scores = (
                contributions.union(restart_scores)
                .groupBy("number")
                .agg(F.sum("score").alias("score"))
            )
        score = F.coalesce("score", F.lit(0.0)).alias("score")
        return materialize(
            nodes.join(scores, "number", "left").select("node", "is_source", score)
        )


def _build_indexed_graph(
    edges: DataFrame, sources: DataFrame, scratch: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return nodes with IDs (``number``) and edges with transition probabilities (``share``)."""
    nodes = scratch.keep(
        _symmetrize_edges(edges)
        .groupBy(F.col("a").alias("node"))
        .agg(F.sum("weight").alias("strength"))
        .join(
            sources.groupBy("node").agg(F.lit(True).alias("is_source")), "node", "left"
        )
        .fillna(False, ["is_source"])
        .withColumn("number", F.monotonically_increasing_id())
    )
    indexed_edges = edges
    node_lookup = nodes.select("node", F.struct("number", "strength").alias("end"))
    for endpoint in "ab":
        indexed_edges = lookup_join(
            indexed_edges,
            node_lookup.withColumnRenamed("node", endpoint),
            endpoint,
            sizes_from=edges,
        )
        indexed_edges = indexed_edges.drop(endpoint).withColumnRenamed("end", endpoint)
    transitions = _symmetrize_edges(indexed_edges).select(
        F.col("a.number").alias("number"),
        F.col("b.number").alias("neighbor"),
        (F.col("weight") / F.col("a.strength")).alias("share"),
    )
    return nodes, scratch.keep(transitions)
