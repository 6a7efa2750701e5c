"""License detection with a positional inverted index, using only built-in DataFrame functions.

The index maps words to their positions in each template. Exact phrases index only their two rarest
words in the corpus. Notices index every word, since an edit could remove any of them. When an
indexed word occurs in a document, each of its postings votes for the position where that template
would start. Positions with enough votes become candidates, and only these are verified against the
template's key phrases and scored. A notice is looked up only in documents that contain its key
phrases, since no other document could match.

The index is as small as the catalog and is embedded in the query plan, so texts are never shuffled.
"""

import math
import operator
import re
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.license_catalog import CATALOG, Template

# A word is a run of digits, letters and non-ASCII characters. Assumes A-Z is already lowercased.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_INDEXED_WORDS_PER_PHRASE = 2
_MIN_MATCHING_POSTINGS = 2
# Maximum shift, in words, between parts of a notice (e.g. due to an inserted name).
_POSITION_TOLERANCE = 8


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = CATALOG, min_score: float = 0.6
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``matches`` per row, even for null or duplicate ids.

    Each match has the ``template`` index, its ``label``, the estimated zero-based ``start`` word
    position, and a ``score``: the IDF-weighted fraction of the template's bigrams found there.
    Matches may overlap. Null text is treated as empty. Other columns are ignored.
    """
    if not templates or not all(_split_words(template.text) for template in templates):
        raise ValueError("a scan needs templates, each with at least one word")
    words_df = docs.select("doc_id", _words(F.col("text")).alias("words"))
    idf = _compute_idf(
        words_df,
        {word for template in templates for word in _split_words(template.text)},
    )
    rules = F.array(*(_rule(template, idf) for template in templates))
    words = F.col("words")
    return (
        words_df.withColumn("spaced", _join_padded_words(words))
        .withColumn("votes", _collect_votes(words, F.col("spaced"), templates, idf))
        .withColumn("candidates", _select_candidates(F.col("votes"), rules))
        .withColumn(
            "scored",
            F.transform("candidates", lambda c: _verify_candidate(words, c, rules)),
        )
        .withColumn(
            "found", F.filter("scored", lambda match: match["score"] >= min_score)
        )
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            _deduplicate_matches(F.col("found"), rules).alias("matches"),
        )
    )


def _split_words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _words(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    lowercased = F.when(
        F.length(text) == F.octet_length(text), F.lower(text)
    ).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def _join_padded_words(words: Column) -> Column:
    return F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))


def _required_phrases(template: Template) -> list[str]:
    """Return the normalized, space-padded phrases that a match must contain."""
    return [
        f" {' '.join(_split_words(phrase))} "
        for phrase in template.key_phrases or [template.text]
    ]


def _compute_idf(words_df: DataFrame, vocabulary: set[str]) -> dict[str, float]:
    """Compute the inverse document frequency of each catalog word over all documents."""
    catalog_words = F.array_distinct(
        F.filter("words", lambda word: word.isin(*sorted(vocabulary)))
    )
    # Words are never empty, so an empty-string sentinel counts documents in the same pass.
    exploded_df = words_df.select(
        F.explode(F.array_append(catalog_words, "")).alias("word")
    )
    doc_freq = defaultdict(int, exploded_df.groupBy("word").count().collect())
    return {
        word: math.log(1 + (doc_freq[""] + 1) / (doc_freq[word] + 1))
        for word in vocabulary
    }


def _build_inverted_index(
    templates: Mapping[int, Template], idf: Mapping[str, float]
) -> dict[str, list[tuple[int, int]]]:
    """Map each indexed word to its ``(template_id, position)`` postings."""
    postings = defaultdict(list)
    for template_id, template in templates.items():
        by_idf = sorted(
            enumerate(_split_words(template.text)), key=lambda item: -idf[item[1]]
        )
        n_indexed = len(by_idf) if template.key_phrases else _INDEXED_WORDS_PER_PHRASE
        for pos, word in by_idf[:n_indexed]:
            postings[word].append((template_id, pos))
    return postings


def _rule(template: Template, idf: Mapping[str, float]) -> Column:
    """Build a struct literal with the template fields needed to verify a candidate."""
    words = _split_words(template.text)
    bigrams = [words[start : start + 2] for start in range(max(len(words) - 1, 1))]
    fields = {
        "label": template.label,
        "length": len(words),
        "slack": _POSITION_TOLERANCE if template.key_phrases else 0,
        "votes": min(_MIN_MATCHING_POSTINGS, len(words)),
        "phrases": _required_phrases(template),
        "words": words,
        "pairs": [f" {' '.join(bigram)} " for bigram in bigrams],
        "weights": [
            math.ceil(100 * sum(idf[word] for word in bigram)) for bigram in bigrams
        ],
    }
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def _collect_votes(
    words: Column,
    padded_text: Column,
    templates: Sequence[Template],
    idf: Mapping[str, float],
) -> Column:
    """Return sorted votes for all exact phrases and for notices whose key phrases are present."""
    exact = {
        i: template for i, template in enumerate(templates) if not template.key_phrases
    }
    vote_arrays = (
        [_posting_votes(words, _build_inverted_index(exact, idf))] if exact else []
    )
    for template_id, template in enumerate(templates):
        if template.key_phrases:
            has_phrases = reduce(
                operator.and_, map(padded_text.contains, _required_phrases(template))
            )
            vote_arrays.append(
                F.when(
                    has_phrases,
                    _posting_votes(
                        words, _build_inverted_index({template_id: template}, idf)
                    ),
                )
            )
    return F.sort_array(F.flatten(F.array_compact(F.array(*vote_arrays))))


def _posting_votes(
    words: Column, postings: Mapping[str, list[tuple[int, int]]]
) -> Column:
    """Return a ``(template, start)`` vote for each posting of each word in the document."""
    index = F.map_from_arrays(
        F.lit(list(postings)),
        F.lit([[list(entry) for entry in p] for p in postings.values()]),
    )
    positions = F.transform(words, lambda word, pos: F.when(word.isin(*postings), pos))

    def get_votes_at(pos: Column) -> Column:
        return F.transform(
            index[words[pos]],
            lambda entry: F.struct(
                entry[0].alias("template"), (pos - entry[1]).alias("start")
            ),
        )

    return F.flatten(F.transform(F.array_compact(positions), get_votes_at))


def _select_candidates(votes: Column, rules: Column) -> Column:
    """Intersect postings by relative position, returning distinct candidates with enough votes."""

    def is_new_candidate(vote: Column, i: Column) -> Column:
        last_required = F.get(votes, i + rules[vote["template"]]["votes"] - 1)
        return vote.eqNullSafe(last_required) & ~vote.eqNullSafe(F.get(votes, i - 1))

    return F.filter(votes, is_new_candidate)


def _verify_candidate(words: Column, candidate: Column, rules: Column) -> Column:
    """Score a candidate and return a match struct. The score is null if a key phrase is missing."""
    rule = rules[candidate["template"]]
    start = candidate["start"]
    offset = F.greatest(start - rule["slack"], F.lit(0))
    window_words = F.slice(
        words, offset + 1, start + rule["length"] + rule["slack"] - offset
    )
    window = _join_padded_words(window_words)
    aligned_words = F.filter(
        rule["words"], lambda word, i: F.get(words, start + i) == word
    )
    matched_weights = F.zip_with(
        rule["pairs"],
        rule["weights"],
        lambda bigram, weight: F.when(window.contains(bigram), weight).otherwise(0),
    )
    raw_score, max_score = (
        F.aggregate(w, F.lit(0), lambda acc, x: acc + x)
        for w in (matched_weights, rule["weights"])
    )
    is_verified = F.forall(rule["phrases"], lambda phrase: window.contains(phrase))
    return F.struct(
        candidate["template"].alias("template"),
        rule["label"].alias("label"),
        start.cast("long").alias("start"),
        F.when(is_verified, raw_score / max_score).alias("score"),
        F.size(aligned_words).alias("in_place"),
    )


def _deduplicate_matches(matches: Column, rules: Column) -> Column:
    """Deduplicate nearby matches of the same template.

    Inserted or repeated words make parts of a notice vote for slightly different start positions.
    Keep the highest score, breaking ties by most aligned words and then by earliest start.
    """

    def mark_group_start(match: Column, i: Column) -> Column:
        previous = F.get(matches, i - 1)
        is_near = (
            match["start"] - previous["start"] <= rules[match["template"]]["slack"]
        )
        return F.when(
            ~(previous["template"].eqNullSafe(match["template"]) & is_near), i
        )

    def with_sort_key(match: Column) -> Column:
        payload = match.dropFields("in_place").alias("match")
        return F.struct(match["score"], match["in_place"], -match["start"], payload)

    def select_best_match(start: Column, end: Column) -> Column:
        indices = F.sequence(start, F.coalesce(end, F.size(matches)) - 1)
        return F.array_max(F.transform(indices, lambda i: with_sort_key(matches[i])))[
            "match"
        ]

    group_starts = F.array_compact(F.transform(matches, mark_group_start))
    return F.zip_with(
        group_starts, F.slice(group_starts, 2, F.size(matches)), select_best_match
    )
