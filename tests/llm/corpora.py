"""Synthetic documents and helpers for creating and collecting test DataFrames."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "É é İstanbul K ΟΔΟΣ straße",
    "no break　here \x00 \x1c\x85 é ́x",
    "漢字かな交じり文 🙂🙂 한국어",
    "12 345 ... !!! it's we'll",
    "<s> </s> <unk> <|endoftext|> <0x41>",
    "  two  spaces   and\n\nblank lines \n",
    "x" * 3000,
]

# Column names the operators use internally, plus one that looks like a nested field path.
CONFLICTING_COLUMNS = "row id node count digest rank score copies length shard removed words host a.b".split()


def generate_text(rng: Random, num_words: int, vocab_size: int = 100_000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def make_near_duplicate(rng: Random, text: str, num_edits: int) -> str:
    """Return a near-duplicate of ``text`` with random words replaced, deleted or repeated."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words) or 1)
        words[index : index + 1] = rng.choice(
            [[generate_text(rng, 1)], [], words[index : index + 1] * 2]
        )
    return " ".join(words)


def documents(
    spark: SparkSession, texts: list, ids: list | None = None, **columns
) -> DataFrame:
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    table = pa.table({"doc_id": ids, "text": pa.array(texts, pa.string()), **columns})
    return spark.createDataFrame(table).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(F.lit("other").alias(n) for n in CONFLICTING_COLUMNS if n not in df.columns),
    )


def collect_by_key(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows as dicts indexed by ``key``, asserting that the key is unique."""
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def brute_force_components(ids: list[int], has_edge) -> dict[int, tuple[int, int]]:
    """Map each node to (minimum ID in its connected component, degree) by comparing all pairs."""
    neighbors = {a: {b for b in ids if a != b and has_edge(a, b)} for a in ids}
    component_ids = {}
    for start in sorted(ids):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbors[node]
    return {node: (component_ids[node], len(neighbors[node])) for node in ids}
