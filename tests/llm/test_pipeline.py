from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.sources.scratch import materialize
from tests.llm.corpora import (
    documents,
    make_near_duplicate,
    collect_by_key,
    generate_text,
    with_conflicting_columns,
)
from tests.support.rows import values


@pytest.fixture(scope="module")
def texts() -> dict:
    rng = Random(0)
    unique_texts = [generate_text(rng, 200) for _ in range(4)]
    shared_passage = generate_text(rng, 51)
    return {
        0: unique_texts[0],
        1: f"{unique_texts[1]} {shared_passage}",
        2: f"{shared_passage} {unique_texts[2]}",
        3: unique_texts[3],
        4: unique_texts[0].upper(),
        5: make_near_duplicate(rng, unique_texts[3], 2),
        6: shared_passage,
        7: "12 345",
        8: None,
        9: "",
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    labels = pa.array(["xx", None] * 6)
    df = documents(
        spark, [*texts.values(), texts[0], texts[0]], [*texts, 0, None], lang=labels
    )
    return with_conflicting_columns(
        df.withColumn("n_chars", F.length("text").cast("long"))
    )


def test_each_stage_processes_previous_stage_output(spark, docs, texts):
    ids_per_stage, df = [], docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        df = materialize(stage(spark, df, "unused"))
        assert df.dtypes == docs.dtypes
        ids_per_stage.append([doc_id for (doc_id,) in values(df, "doc_id")])
    assert ids_per_stage == [
        [None, 0, 0, 1, 2, 3, 4, 5, 6],
        [0, 1, 2, 3, 6],
        [0, 1, 2, 3],
    ]
    expected = {**texts, 2: texts[2].removeprefix(f"{texts[6]} ")}
    for doc_id, row in collect_by_key(df).items():
        assert (row["text"], row["n_chars"]) == (
            expected[doc_id],
            len(expected[doc_id]),
        )


def test_short_footer_is_kept_only_in_first_document(spark):
    docs = documents(spark, [f"text {n}\nRead more" for n in range(3)])
    cleaned_df = corpus_pipeline.cut_repeated_text(spark, docs, "unused")
    assert values(cleaned_df, "doc_id", "text") == [
        (0, "text 0\nRead more"),
        (1, "text 1"),
        (2, "text 2"),
    ]


@pytest.mark.parametrize("rows, packed", [(12, [0, 1, 2, 3]), (0, [])])
def test_pipeline_packs_remaining_documents(spark, docs, tmp_path, rows, packed):
    docs.limit(rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert values(corpus_pipeline.run(spark, str(tmp_path)), "doc_id") == [
        (n,) for n in packed
    ]
