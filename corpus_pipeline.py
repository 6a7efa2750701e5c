"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output. All
stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.jaccard import drop_near_duplicates
from tallyhouse.llm.jobs import read_table
from tallyhouse.llm.language import fit_languages, filter_by_language_score
from tallyhouse.llm.packing import build_packing_manifest
from tallyhouse.llm.repeats import remove_repeats
from tallyhouse.llm.vocabularies import (
    SENTENCEPIECE_FILE,
    WORD_BPE_FILE,
    read_vocabulary,
)
from tallyhouse.sources.scratch import Workspace, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language models on the labeled documents and keep documents that match one of them.

    Texts that are null or contain no letters are dropped. Labels are used only for fitting.
    """
    return filter_by_language_score(
        docs, fit_languages(docs, read_vocabulary(spark, SENTENCEPIECE_FILE))
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the smallest id in each cluster.

    Clusters use a Jaccard similarity threshold of 0.8 over five-word shingles. Null ids are
    dropped, repeated ids are deduplicated, and all texts without words are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen lines and long passages, and update ``n_chars`` to match.

    A document is dropped only if all its text was removed. Documents without repeats are unchanged.
    """
    deduplicated = remove_repeats(
        docs.select("doc_id", "text", F.struct("*").alias("original"))
    )
    row = F.col("original").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(F.col("removed_chars") > 0, length).otherwise(
            F.col("original.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    return (
        deduplicated.where("removed_chars = 0 OR text != ''")
        .select(row.alias("row"))
        .select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences. Null text is treated as empty."""
    return build_packing_manifest(docs, read_vocabulary(spark, WORD_BPE_FILE))


STAGES = [
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", keep_one_per_group),
    ("substring_dedup", cut_repeated_text),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``sf_dir``, staging results as Parquet in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with Workspace(spark) as scratch:
        for _, stage in filter_stages:
            previous_docs, docs = docs, scratch.keep(stage(spark, docs, sf_dir))
            scratch.free(previous_docs)
        return materialize(final_stage(spark, docs, sf_dir))
