"""Language identification with unigram models over a fixed subword vocabulary.

Each language has its own probabilities for the pieces of a public SentencePiece vocabulary. The
likelihood of a word is the sum over all its segmentations, and the probabilities are learned by
expectation maximization over the same sum (Kudo, "Subword regularization", 2018). The vocabulary
itself is never changed.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.caches import get_cached_model
from tallyhouse.llm.frames import map_batches, prepare_python_tasks
from tallyhouse.llm.lattice import PieceLattice
from tallyhouse.llm.segmenter import SPACE, get_text_piece_ids
from tallyhouse.llm.words import iter_chunks, normalize_terms, text_slices
from tallyhouse.sources.scratch import materialized

UNDETERMINED = "und"

# Longer words are split, because the lattice takes one step per byte.
_MAX_WORD_LENGTH = 1000
_BOUNDED_WORD = re.compile(f"[^ ]{{1,{_MAX_WORD_LENGTH}}}")

_SMOOTHING = 0.01
# Expected fraction of words not in the text's language, such as names, code and quotations.
_FOREIGN_WORD_RATE = 0.02
# Scoring batch limits for texts and for distinct words, in bytes times the number of models.
_TEXT_AT_ONCE, _WORDS_AT_ONCE = 16 << 20, 1 << 19


@dataclass(frozen=True)
class LanguageModel:
    """Unigram models, with a ``probabilities`` row per piece and a column per language."""

    vocabulary: bytes
    languages: tuple[str, ...]
    probabilities: np.ndarray


def _build_lattice(vocabulary: bytes) -> PieceLattice:
    pieces = get_text_piece_ids(SentencePieceProcessor(model_proto=vocabulary))
    return PieceLattice(
        [p.replace(SPACE, " ").encode() for p in pieces if p == p.lower()]
    )


def _extract_distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return distinct lowercase words with a letter, and each occurrence's word and row index."""
    terms = pc.ascii_split_whitespace(normalize_terms(texts))
    if (pc.max(pc.binary_length(terms.flatten())).as_py() or 0) > _MAX_WORD_LENGTH:
        terms = pa.array(
            map(_BOUNDED_WORD.findall, normalize_terms(texts).to_pylist()), terms.type
        )
    encoded = terms.flatten().dictionary_encode()
    has_letter = pc.match_substring_regex(encoded.dictionary, r"\pL").to_numpy(False)
    codes = encoded.indices.to_numpy()
    is_word = has_letter[codes]
    row_indices = pc.list_parent_indices(terms).to_numpy()[is_word]
    new_codes = np.cumsum(has_letter) - 1
    return encoded.dictionary.filter(has_letter), new_codes[codes[is_word]], row_indices


def fit_languages(
    labeled_df: DataFrame,
    vocabulary: bytes,
    docs_per_language: int = 2000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, ignoring rows where either is null.

    ``vocabulary`` is a serialized SentencePiece model. Languages with more than
    ``docs_per_language`` rows are downsampled to about that many, using a hash of the text.
    Texts are deduplicated within each language.
    """
    labeled_df = labeled_df.select("lang", "text").dropna()
    doc_counts = dict(labeled_df.groupBy("lang").count().collect())
    languages = tuple(sorted(doc_counts))
    n_pieces = get_cached_model(_build_lattice, vocabulary).size
    model = LanguageModel(
        vocabulary, languages, np.full((n_pieces, len(languages)), 1 / n_pieces)
    )
    if not languages:
        return model

    lang_index = F.array_position(F.lit(list(languages)), F.col("lang")).cast("int") - 1
    rate = F.lit([docs_per_language / doc_counts[language] for language in languages])[
        lang_index
    ]
    unit_hash = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / (1 << 40)
    sample_df = (
        labeled_df.where(unit_hash < rate)
        .select(lang_index.alias("language"), "text")
        .distinct()
    )
    word_counts_df = map_batches(
        sample_df, _count_words, "language int, word string, count long"
    )
    word_counts_df = word_counts_df.groupBy("language", "word").agg(
        F.sum("count").alias("count")
    )
    with materialized(word_counts_df) as words_df:
        for _ in range(iterations):
            schema = "piece long, language long, count double"
            expected_df = map_batches(
                words_df, _compute_expected_counts, schema, model, uses_model=True
            )
            totals = expected_df.groupBy("piece", "language").sum("count").toArrow()
            piece, language, count = (column.to_numpy() for column in totals.columns)
            counts = np.full(model.probabilities.shape, _SMOOTHING)
            counts[piece, language] += count
            model = LanguageModel(vocabulary, languages, counts / counts.sum(axis=0))
    return model


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words, codes, row_indices = _extract_distinct_words(chunk["text"])
        occurrences = pa.table(
            {"language": chunk["language"].take(row_indices), "code": codes}
        )
        counts = occurrences.group_by(
            ["language", "code"], use_threads=False
        ).aggregate([([], "count_all")])
        word = words.take(counts["code"]).cast(pa.string())
        columns = {
            "language": counts["language"],
            "word": word,
            "count": counts["count_all"],
        }
        yield from pa.table(columns).to_batches()


def _compute_expected_counts(
    batches: Iterator[pa.RecordBatch], model: LanguageModel
) -> Iterator[pa.RecordBatch]:
    expected = np.zeros(model.probabilities.shape)
    for batch in batches:
        for language in pc.unique(batch["language"]).to_pylist():
            rows = batch.filter(pc.equal(batch["language"], language))
            expected[:, language] += get_cached_model(
                _build_lattice, model.vocabulary
            ).expected_counts(
                rows["word"],
                rows["count"].to_numpy(),
                model.probabilities[:, language].copy(),
            )
    piece, language = np.nonzero(expected)
    count = expected[piece, language]
    yield pa.record_batch({"piece": piece, "language": language, "count": count})


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score``, using only each row's full ``text``.

    The score is the predicted language's posterior probability. It is normalized over all languages
    and a uniform background model, so text in an unknown script scores near 0. Ties go to the
    language that sorts first. Text that is null or has no letters gets ``und`` with score 0, as
    does all text if the model has no languages.
    """
    row = F.col("row")
    for name in ("lang_pred", "score"):
        row = row.withField(name, F.col("verdict")[name])
    return _with_prediction(docs, model).select(row.alias("row")).select("row.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return, unchanged, the rows whose predicted language scores at least ``min_score``.

    If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # Undetermined texts score 0 and must be dropped even when min_score is 0.
    meets_threshold = F.col("verdict.score") >= max(min_score, np.finfo(float).tiny)
    return _with_prediction(docs, model).where(meets_threshold).select("row.*")


def _with_prediction(docs: DataFrame, model: LanguageModel) -> DataFrame:
    prepare_python_tasks(docs.sparkSession)
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        max_bytes = _TEXT_AT_ONCE // max(len(model_bc.value.languages) + 1, 5)
        return pa.concat_arrays(
            [
                _predict_languages(texts[s], model_bc.value)
                for s in text_slices(texts, max_bytes)
            ]
        )

    return docs.select(F.struct("*").alias("row"), predict("text").alias("verdict"))


def _predict_languages(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    words, codes, row_indices = _extract_distinct_words(texts)
    best = np.full(len(texts), len(model.languages))
    score = np.zeros(len(texts))
    if model.languages and len(words):
        nonempty = np.flatnonzero(np.bincount(row_indices))
        log_probs = _word_log_likelihoods(words, model)
        totals = np.stack(
            [np.bincount(row_indices, row[codes])[nonempty] for row in log_probs],
            axis=1,
        )
        posterior = np.exp(totals - totals.max(axis=1, keepdims=True))
        best[nonempty] = totals[:, :-1].argmax(axis=1)
        score[nonempty] = posterior[
            np.arange(len(nonempty)), best[nonempty]
        ] / posterior.sum(axis=1)
    labels = pa.array([*model.languages, UNDETERMINED])
    return pa.StructArray.from_arrays(
        [labels.take(best), pa.array(score)], ["lang_pred", "score"]
    )


def _word_log_likelihoods(words: pa.Array, model: LanguageModel) -> np.ndarray:
    """Return word log-likelihoods, up to a constant, for each language and the uniform model."""
    lattice = get_cached_model(_build_lattice, model.vocabulary)
    piece_probs = np.column_stack(
        [model.probabilities, np.full(lattice.size, 1 / lattice.size)]
    )
    slices = text_slices(words, _WORDS_AT_ONCE // piece_probs.shape[1])
    log_probs = np.concatenate(
        [lattice.log_likelihoods(words[s], piece_probs) for s in slices]
    ).T.copy()
    relative = np.exp(log_probs - log_probs.max(axis=0))
    return np.log(
        (1 - _FOREIGN_WORD_RATE) * relative + _FOREIGN_WORD_RATE * relative.mean(axis=0)
    )
