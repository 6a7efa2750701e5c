"""Corpus jobs: each applies one operator to a full table in a directory of Parquet tables."""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import search
from tallyhouse.llm.chat import select_best_branches, turns_to_messages, format_branches
from tallyhouse.llm.embeddings import SimilarityThresholds, group_near_duplicate_vectors
from tallyhouse.llm.extraction import extract_articles
from tallyhouse.llm.jaccard import jaccard_join
from tallyhouse.llm.language import fit_languages, identify_languages
from tallyhouse.llm.license_catalog import BASE_PHRASES, CATALOG
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.packing import build_packing_manifest
from tallyhouse.llm.pieces import PieceCodec
from tallyhouse.llm.repeats import remove_repeats
from tallyhouse.llm.vocabularies import (
    SENTENCEPIECE_FILE,
    WORD_BPE_FILE,
    read_vocabulary,
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a single text with turn markers, plus the spans to train on."""
    return format_branches(
        select_best_branches(
            turns_to_messages(read_table(spark, data_dir, "conversations"))
        )
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document and the best match score (0 if none).

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover only matches of the base
    phrases. ``labels`` also includes matches from the rest of the catalog.
    """

    def format_labels(labels_col: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels_col)), ",")

    base_template_ids = [CATALOG.index(phrase) for phrase in BASE_PHRASES]
    return (
        scan_licenses(read_table(spark, data_dir, "documents"))
        .withColumn(
            "base",
            F.filter(
                "matches", lambda match: match["template"].isin(base_template_ids)
            ),
        )
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("long").alias("n_base"),
            F.array_min("base.start").alias("first_word"),
            F.array_max("base.start").alias("last_word"),
            format_labels("base.label").alias("base_labels"),
            format_labels("matches.label").alias("labels"),
            F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
        )
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, with its length in code points."""
    articles = extract_articles(read_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def similar_documents(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 4, percent: int = 85
) -> DataFrame:
    """Return each document's near-duplicate group and link count, based on word shingle overlap."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"), shingle_words, percent
    )


def related_documents(
    spark: SparkSession, data_dir: str, *, k: int = 10, every: int = 20
) -> DataFrame:
    """Return the top ``k`` BM25 matches for each document whose ID is divisible by ``every``.

    Each query is a document's full text, run against all documents, so it can match itself.
    """
    docs = read_table(spark, data_dir, "documents")
    queries = docs.where(F.col("doc_id") % every == 0).selectExpr(
        "doc_id AS query_id", "text"
    )
    return search.search(search.build_index(docs), queries, k)


def document_languages(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language. A quarter are ``held_out`` from training for evaluation."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    vocabulary = read_vocabulary(spark, SENTENCEPIECE_FILE, tokenizer_dir)
    model = fit_languages(docs.where(~held_out), vocabulary)
    predictions = identify_languages(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def encoded_documents(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece token IDs and flag whether the text round-trips."""
    codec = PieceCodec(spark, read_vocabulary(spark, SENTENCEPIECE_FILE, tokenizer_dir))
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", codec.encode_and_verify("text").alias("coded")).select(
        "doc_id",
        "coded.ids",
        F.coalesce(F.array_size("coded.ids"), F.lit(0)).cast("long").alias("n_tokens"),
        "coded.round_trip",
    )


def similar_embeddings(
    spark: SparkSession, data_dir: str, *, cosine: float = 0.95
) -> DataFrame:
    """Return each embedding's near-duplicate group, its link count and whether it is kept."""
    return group_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), SimilarityThresholds(cosine)
    )


def packed_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    capacity: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Map each chunk of each tokenized document to its position in the training sequences."""
    tokenizer = read_vocabulary(spark, WORD_BPE_FILE, tokenizer_dir)
    return build_packing_manifest(
        read_table(spark, data_dir, "documents"), tokenizer, capacity
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and long passages, keeping first occurrences, and report the removals."""
    return remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
