import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import jobs
from tallyhouse.llm.repeats import remove_repeats
from tallyhouse.llm.units import UnitRule
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    collect_by_key,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.rows import values
from tests.support.sessions import LARGE_DATA_SETTINGS, settings

WORD_PATTERN = re.compile(r"\S+", re.ASCII)


def split_normalized_lines(text: str | None, rule: UnitRule) -> list[str]:
    lines = re.split(
        r"\n\s*\n" if rule.paragraphs else "\n", text or "", flags=re.ASCII
    )
    return [" ".join(words) for words in map(WORD_PATTERN.findall, lines) if words]


def assert_matches_brute_force(actual: dict, texts: dict, rule: UnitRule) -> None:
    """Check the result against a sequential scan that tracks every line and passage seen."""
    assert actual.keys() == texts.keys()
    seen, doc_freq = set(), Counter()
    for text in texts.values():
        doc_freq.update({line.lower() for line in split_normalized_lines(text, rule)})
    for doc_id in sorted(texts):
        text, row = texts[doc_id] or "", actual[doc_id]
        words, units, removed_indices = [], [], set()
        for line in split_normalized_lines(text, rule):
            start = len(words)
            words += WORD_PATTERN.findall(line)
            if (
                len(words) - start >= rule.least_words
                or len(line.lower().replace(" ", "").encode()) >= rule.least_bytes
                or doc_freq[line.lower()] >= rule.least_docs
            ):
                units.append(("line", start, len(words)))
        if width := rule.passage_words:
            units += [("passage", i, i + width) for i in range(len(words) - width + 1)]
        for kind, start, end in units:
            unit = kind, " ".join(words[start:end]).lower()
            removed_indices.update(range(start, end) if unit in seen else ())
            seen.add(unit)
        expected_words = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        assert WORD_PATTERN.findall(row["text"] or "") == expected_words
        for span in reversed(row["removed"]):
            text = text[: span["start"]] + text[span["end"] :]
        assert row["text"] == (text if removed_indices else texts[doc_id])
        assert row["removed_chars"] == len(texts[doc_id] or "") - len(text)


@pytest.mark.parametrize(
    "rule, tuning",
    [
        (UnitRule(), LARGE_DATA_SETTINGS),
        (UnitRule(1, False, None), {}),
        (UnitRule(2, True, 7), {}),
    ],
)
def test_removes_exactly_the_duplicate_units(spark, rule, tuning):
    rng, texts = Random(0), EDGE_CASE_TEXTS * 2
    shared = [generate_text(rng, n) for n in (1, 4, 5, 12, 49, 50, 51, 200)] + [
        "spam é " * 80
    ]
    for _ in range(120):
        parts = [
            *rng.choices(shared, k=2),
            generate_text(rng, rng.randrange(60), 50),
            shared[3],
        ]
        separators = [" ", "\n", "\r\n \n", "  "]
        text = "".join(part + rng.choice(separators) for part in rng.sample(parts, 4))
        texts.append(
            rng.choice([text, text.upper(), make_near_duplicate(rng, text, 2)])
        )
    texts += [generate_text(rng, 60_000)] * 2
    with settings(spark, tuning):
        actual = collect_by_key(remove_repeats(documents(spark, texts), rule))
    assert_matches_brute_force(actual, dict(enumerate(texts)), rule)


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir, "documents")
    }
    actual = collect_by_key(jobs.documents_without_repeats(spark, sample_dir))
    assert_matches_brute_force(actual, texts, UnitRule())


@pytest.mark.parametrize(
    "line, copies",
    [("All rights reserved.", 3), ("Share", 3), ("本站内容未经许可不得转载。", 2)],
)
def test_removes_short_boilerplate(spark, line, copies):
    # The footers are synthetic test data.
    texts = [f"text {n}\n{line}" for n in range(copies)]
    actual = values(remove_repeats(documents(spark, texts)), "doc_id", "text")
    assert actual == [(0, texts[0]), *((n, f"text {n}") for n in range(1, copies))]


def test_keeps_short_line_shared_by_only_two_documents(spark):
    texts = ["Yes.\none\nYes.\nYes.", "two\nYes."]
    cleaned_df = remove_repeats(documents(spark, texts))
    assert values(cleaned_df, "doc_id", "text") == list(enumerate(texts))


def test_keeps_line_in_top_ranked_document_and_preserves_other_columns(spark):
    line = "this line is in all of them"
    texts = [f"é\n{line}\nend", f"{line}\nrest", line, line, line, line]
    docs = documents(spark, texts, [1, 2, 3, 3, 4, None], quality=[None, 5, 1, 1, 1, 0])
    cleaned_df = remove_repeats(with_conflicting_columns(docs), rank=F.col("quality"))
    assert values(cleaned_df, "doc_id", "text", "removed", "rank") == [
        (1, "é\nend", [{"start": 2, "end": 30}], "other"),
        (2, "rest", [{"start": 0, "end": 28}], "other"),
        (3, line, [], "other"),
        (4, "", [{"start": 0, "end": 27}], "other"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert values(remove_repeats(documents(spark, []))) == []
