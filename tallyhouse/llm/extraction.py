"""Extract the main text of web pages by inferring each host's template from equivalence classes.

Based on Arasu and Garcia-Molina, "Extracting structured data from web pages", 2003. A token's
occurrence vector holds its count on each page of its host. Tokens generated by the same part of a
template share a vector, while content tokens almost never do. Each vector is stored as a 64-bit
fingerprint built from sums of per-page hashes, so it is a regular aggregation and no task needs
to collect all of a host's pages.

A page's outline is its set of element tokens, which determines the page's equivalence classes.
Each outline gets only its part of the template, so no row holds more tokens than a single page.
"""

import json
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.frames import map_batches
from tallyhouse.llm.markup import Page
from tallyhouse.llm.slots import NO_TEMPLATE, Layout, Template, extract_article_texts
from tallyhouse.llm.words import text_slices
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import Workspace, materialize

_HOST_PATTERN = r"^(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)"
_OCCURRENCE_SCHEMA = pa.schema(
    {
        "host": pa.int64(),
        "page": pa.int64(),
        "token": pa.int64(),
        "parent": pa.int64(),
        "depth": pa.int32(),
        "is_text": pa.bool_(),
        "place": pa.int32(),
        "count": pa.int32(),
        "chars": pa.int64(),
        "elements": pa.list_(pa.int64()),
    }
)


def extract_articles(pages: DataFrame, min_pages: int = 3) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` extracted from each row's ``html``.

    The text is the content of the host template's main slot, as blocks separated by a blank line.
    Menus, ads, forms and comments identified by the markup are removed. A token is a template
    candidate if it occurs on at least ``min_pages`` pages of its host, regardless of host size.
    Pages from smaller hosts, or with a null ``url``, fall back to their own structure. Pages with
    no article or null ``html`` get empty text. IDs are passed through; other columns are ignored.
    """
    hostname = F.regexp_extract(F.lower(F.trim("url")), _HOST_PATTERN, 1)
    host = F.when(hostname != "", F.xxhash64(hostname)).alias("host")
    pages = pages.select("page_id", "url", "html", host)
    with Workspace(pages.sparkSession) as scratch:
        templates = materialize(
            _infer_templates(
                scratch.keep(_build_occurrence_vectors(pages, min_pages)), scratch
            )
        )

    @F.arrow_udf("long")
    def hash_outline(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_outline(Page(html.as_py() or ""))[0] for html in htmls],
            pa.int64(),
        )

    output_schema = pages.select(
        "page_id", "url", F.lit(None).cast("string").alias("text")
    ).schema
    pages_with_outline = pages.withColumn("outline", hash_outline("html"))
    return map_batches(
        lookup_join(pages_with_outline, templates, ["host", "outline"]),
        _extract_article_batches,
        output_schema,
    )


def _build_occurrence_vectors(pages: DataFrame, min_pages: int) -> DataFrame:
    """Aggregate each host's frequent tokens and its outlines (rows with non-null ``elements``)."""

    def fingerprint(*columns: str) -> Column:
        return F.xxhash64(*(F.sum(F.hash(F.lit(seed), *columns)) for seed in range(2)))

    # A token that occurs k times on all its pages is treated as k roles that each occur once.
    has_constant_count = F.min("count") == F.max("count")
    vector = F.when(has_constant_count, fingerprint("page")).otherwise(
        fingerprint("page", "count")
    )
    schema = (
        "host long, page long, token long, parent long, depth int, is_text boolean, place int, "
        "count int, chars long, elements array<long>"
    )
    return (
        map_batches(pages.select("host", "html").dropna(), _extract_occurrences, schema)
        .groupBy("host", "token", "parent", "depth", "is_text", "elements")
        .agg(
            F.count("*").alias("pages"),
            vector.alias("vector"),
            F.avg("place").alias("place"),
            F.sum("chars").alias("chars"),
        )
        .where((F.col("pages") >= min_pages) | F.col("elements").isNotNull())
    )


def _infer_templates(vectors: DataFrame, scratch: Workspace) -> DataFrame:
    """Return the JSON tokens needed to build a ``Template`` for each host and outline.

    An element shared by several outlines may contain different fixed text in each, so a first
    pass builds the templates to sum the length of that text across the host.
    """
    join_keys = ["host", "token"]
    elements = vectors.selectExpr(
        "host", "token AS outline", "explode(elements) AS token"
    )

    def group_by_outline(tokens: DataFrame) -> DataFrame:
        # A page contains all of an equivalence class or none, so any element can represent it.
        classes = tokens.groupBy("host", "vector").agg(
            F.min(F.when(~F.col("is_text"), F.col("token"))).alias("token"),
            F.collect_list(
                F.struct("place", *tokens.drop("host", "place").columns)
            ).alias("rows"),
        )
        return (
            lookup_join(
                elements,
                scratch.keep(classes.dropna(subset="token")),
                join_keys,
                "inner",
            )
            .groupBy("host", "outline")
            .agg(
                F.to_json(F.sort_array(F.flatten(F.collect_list("rows")))).alias(
                    "tokens"
                )
            )
        )

    tokens = vectors.where("elements IS NULL").drop("elements")
    schema = "host long, vector long, token long, chars long"
    fixed_char_counts = scratch.keep(
        map_batches(group_by_outline(tokens), _count_fixed_chars, schema)
        .distinct()
        .groupBy(*join_keys)
        .agg(F.sum("chars").alias("fixed_chars"))
    )
    return group_by_outline(tokens.join(fixed_char_counts, join_keys, "left"))


def _extract_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in text_slices(batch["html"]):
            rows = [
                (page["host"], page_hash, *occurrence)
                for page in batch[row_slice].to_pylist()
                for page_hash in [xxh3_64_intdigest(page["html"].encode()) >> 1]
                for occurrence in _iter_page_tokens(Page(page["html"]))
            ]
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], schema=_OCCURRENCE_SCHEMA
            )


def _iter_page_tokens(page: Page) -> Iterator[tuple]:
    """Yield each distinct token with its parent, depth, type, first position, count and weight.

    The page's outline is yielded last as an extra token, the only one with a list of elements.
    """
    prefix_sums = list(accumulate(Layout(page).weights, initial=0))
    token_metadata = {0: (0, 0, False, 0)}
    counts = Counter([0])
    chars = Counter({0: prefix_sums[-1]})
    spans = [
        (e.token, e.parent.token, False, e.first, e.end) for e in page.elements[1:]
    ]
    spans += [
        (t.token, t.element.token, True, i, i + 1) for i, t in enumerate(page.texts)
    ]
    for token, parent, is_text, start, end in spans:
        if token not in token_metadata:
            token_metadata[token] = (
                parent,
                token_metadata[parent][1] + 1,
                is_text,
                start,
            )
        counts[token] += 1
        chars[token] += prefix_sums[end] - prefix_sums[start]
    for token, metadata in token_metadata.items():
        yield token, *metadata, counts[token], chars[token], None
    outline, elements = _compute_outline(page)
    yield outline, *token_metadata[0], 1, 0, elements


def _compute_outline(page: Page) -> tuple[int, list[int]]:
    """Return a hash of the page's sorted distinct element tokens, along with the tokens."""
    elements = sorted({element.token for element in page.elements})
    return xxh3_64_intdigest(array("q", elements)) >> 1, elements


def _count_fixed_chars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in text_slices(batch["tokens"]):
            rows = [
                {
                    "host": outline["host"],
                    "vector": vector,
                    "token": token,
                    "chars": chars,
                }
                for outline in batch[row_slice].to_pylist()
                for (vector, token), chars in _parse_template(outline["tokens"])
                .fixed_chars()
                .items()
            ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)


@lru_cache(maxsize=256)
def _parse_template(tokens: str | None) -> Template:
    return Template(json.loads(tokens)) if tokens else NO_TEMPLATE


def _extract_article_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in text_slices(batch["html"]):
            texts = []
            for html, tokens in zip(
                batch["html"][row_slice], batch["tokens"][row_slice]
            ):
                blocks = extract_article_texts(
                    Layout(Page(html.as_py() or "")), _parse_template(tokens.as_py())
                )
                texts.append("\n\n".join(block.content for block in blocks))
            yield batch[row_slice].select(["page_id", "url"]).append_column(
                "text", pa.array(texts)
            )
