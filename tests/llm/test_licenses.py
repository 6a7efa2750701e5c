import re

import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.license_catalog import CATALOG, NOTICES, Template
from tallyhouse.llm.licenses import WORD_PATTERN, scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_key,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.rows import values
from tests.support.sessions import get_physical_plan

LICENSE_PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}


def test_report_counts_every_base_phrase_occurrence(spark, sample_dir, tmp_path):
    texts = [
        row["text"] for row in read_sample_rows(sample_dir, "documents")
    ] + EDGE_CASE_TEXTS
    texts += ["CC-BY_NC cc by nc", "by nc", "under the MIT", "cc by ncé", "cc by nc"]
    texts += [
        "cc " * 9000
        + "by nc. Apache License,\nVersion 2.0; UNDER THE MIT LICENSE" * 300
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = jobs.license_report(spark, str(tmp_path))
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(report_df))
    assert get_physical_plan(report_df).count("regexp_extract_all") == 1
    rows = collect_by_key(report_df)
    for doc_id, text in enumerate(texts):
        words, row = (
            re.findall(WORD_PATTERN, (text or "").encode().lower().decode()),
            rows[doc_id],
        )
        labels_by_start = {
            start: label
            for label, phrase in LICENSE_PHRASES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        }
        assert (row["n_words"], row["n_base"]) == (len(words), len(labels_by_start))
        assert row["first_word"] == min(labels_by_start, default=None)
        assert row["last_word"] == max(labels_by_start, default=None)
        assert row["base_labels"] == ",".join(sorted(set(labels_by_start.values())))
        assert set(labels_by_start.values()) <= set(row["labels"].split(","))
        assert row["score"] == bool(row["labels"])


def test_edited_notices_match_unless_key_phrase_is_missing(spark):
    notice = next(template.text for template in NOTICES if template.label == "mit")
    edited = notice.replace("any person", "any natural or legal person").replace(
        "files", ""
    )
    without_key_phrase = notice.replace("free of charge", "for a fee")
    texts = [
        edited,
        without_key_phrase,
        *(f"Note: {template.text}." for template in CATALOG),
    ]
    rows = collect_by_key(
        scan_licenses(with_conflicting_columns(documents(spark, texts)))
    )
    (match,) = rows[0]["matches"]
    assert match["label"] == "mit" and 0.6 < match["score"] < 1
    assert rows[1]["matches"] == []
    for index, template in enumerate(CATALOG):
        expected = {
            "template": index,
            "label": template.label,
            "start": 1,
            "score": 1.0,
        }
        assert rows[index + 2]["matches"] == [expected]


def test_notice_matches_without_its_rarest_words(spark):
    # These synthetic edits remove words that appear in no other document.
    notice = next(template.text for template in NOTICES if template.label == "mit")
    text = notice.replace("any person", "anyone").replace(
        "and associated documentation files", ""
    )
    docs = documents(spark, [text, "this and that"])
    for templates in (CATALOG, NOTICES):
        (match,) = collect_by_key(scan_licenses(docs, templates))[0]["matches"]
        assert match["label"] == "mit" and 0.6 < match["score"] < 1


def test_scan_includes_overlapping_matches_null_ids_and_duplicate_rows(spark):
    docs = documents(spark, ["la la la"] * 3, [None, 1, 1])
    result_df = scan_licenses(docs, [Template("two", "la la"), Template("one", "LA")])
    assert [row.start for row in result_df.select("matches.start").collect()] == [
        [0, 1, 0, 1, 2]
    ] * 3


def test_empty_input_returns_no_rows_and_empty_templates_raise(spark):
    assert values(scan_licenses(documents(spark, []))) == []
    with pytest.raises(ValueError, match="needs templates"):
        scan_licenses(documents(spark, []), [])
