"""Quality filtering with length and repetition heuristics and a calibrated n-gram classifier."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from touchline.llm.frames import sanitize_text, with_computed_columns
from touchline.llm.texts import (
    Ragged,
    as_bytes,
    code_points,
    mixed,
    concat_ranges,
    iter_slices,
    window_hashes,
    word_hashes,
)
from touchline.llm.training import (
    Calibration,
    SampleLimits,
    SparseMatrix,
    fit_logistic,
    labelled_sample,
)

_FEATURE_BITS = 17
_MAX_CHAR_NGRAM = 3
# Added to the length when normalizing counts, to shrink the scores of short texts towards neutral.
_LENGTH_PRIOR = 20
_L2_PENALTY = 0.1

_SYMBOLS = b"#*$%&|<>"
# Deleting whitespace and UTF-8 continuation bytes leaves one byte per non-whitespace code point.
_WHITESPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "p_good double"
)


@dataclass(frozen=True)
class QualityThresholds:
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    min_p_good: float = 0.5
    max_symbols_per_word: float = 1.0


@dataclass(frozen=True)
class NgramModel:
    """Logistic regression on the relative frequencies of hashed word and character n-grams."""

    weights: np.ndarray
    calibration: Calibration

    @classmethod
    def train(
        cls, docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
    ) -> "NgramModel":
        """Fit on three quarters of a bounded sample and calibrate on the rest.

        With no labels, every text scores 0.5. With a single class, all texts get the same score.
        """
        sample = labelled_sample(docs, labels, limits)
        holdout_mask, *_ = sample.folds()
        train_set = sample.where(~holdout_mask)
        holdout_set = sample.where(holdout_mask)
        frequencies = _ngram_frequencies(train_set.texts)
        # Scale by the inverse square root of mean frequency so common n-grams do not dominate.
        totals = np.bincount(frequencies.columns, frequencies.values, frequencies.width)
        scales = 1 / np.sqrt(totals / max(len(train_set.good), 1) + 1e-3)
        values = frequencies.values * scales[frequencies.columns]
        features = SparseMatrix(
            frequencies.rows, frequencies.columns, values, frequencies.width
        )
        weights = fit_logistic(features, train_set.good, _L2_PENALTY)[0] * scales

        holdout_batches = [
            holdout_set.texts[chunk] for chunk in iter_slices(holdout_set.texts)
        ]
        scores = np.concatenate(
            [
                _score_texts(weights, texts, word_hashes(texts))
                for texts in holdout_batches
            ]
        )
        return cls(weights, Calibration.fit(scores, holdout_set.good))


def evaluate_quality(
    docs: DataFrame,
    model: NgramModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics and pass/fail flags to each row, without a shuffle.

    - `n_words`, `word_chars`: the word count and the number of code points in those words;
    - `n_symbols`: the number of `#*$%&|<>` characters;
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: the number of words in windows that occur more than once in the text;
    - `p_good`: the calibrated probability that the text is good;
    - `base_failed`: the text is too short or too repetitive;
    - `kept`: the text passes the base checks, the `p_good` threshold and the symbol-to-word ratio
      limit. The limit catches symbol noise that a model trained on few labels can miss.

    Null text is treated as empty and fails. Rows are evaluated independently, including duplicates.
    Output columns overwrite existing columns of the same name. Empty input yields empty output.
    """

    def compute_metrics(texts: pa.Array) -> tuple:
        words = word_hashes(texts)
        raw_texts = as_bytes(texts)
        return (
            words.sizes,
            [
                len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES))
                for text in raw_texts
            ],
            [len(text) - len(text.translate(None, _SYMBOLS)) for text in raw_texts],
            [_count_duplicate_lines(text) for text in raw_texts],
            _count_repeated_words(words, thresholds.repeat_window),
            model.calibration(_score_texts(model.weights, texts, words)),
        )

    is_repetitive = 100 * col("n_repeat_words") > thresholds.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < thresholds.min_words) | is_repetitive
    too_many_symbols = col("n_symbols") > thresholds.max_symbols_per_word * col(
        "n_words"
    )
    is_accepted = (col("p_good") >= thresholds.min_p_good) & ~too_many_symbols
    return with_computed_columns(
        docs, sanitize_text(), _METRICS_SCHEMA, lambda: compute_metrics
    ).withColumns({"base_failed": base_failed, "kept": ~base_failed & is_accepted})


def drop_low_quality(
    docs: DataFrame,
    model: NgramModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with their original columns unchanged."""
    packed_df = docs.select("text", struct("*").alias("row"))
    return evaluate_quality(packed_df, model, thresholds).where("kept").select("row.*")


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Ragged, window_size: int) -> np.ndarray:
    windows = window_hashes(words, window_size)
    keys = mixed(windows.values, windows.rows())
    order = np.argsort(keys)
    dup_idx = np.flatnonzero(np.diff(keys[order]) == 0)
    starts = concat_ranges(words.bounds[:-1], windows.sizes)[
        order[np.append(dup_idx, dup_idx + 1)]
    ]
    is_repeated = np.zeros(len(words.values), bool)
    for offset in range(window_size):
        is_repeated[starts + offset] = True
    return words.totals(is_repeated)


def _ngram_features(texts: pa.Array, words: Ragged) -> Iterator[Ragged]:
    """Yield the hashed feature indices of each text's n-grams, one n-gram type at a time."""
    bigrams = window_hashes(words, 2)
    bigram_starts = concat_ranges(words.bounds[:-1], bigrams.sizes)
    # All repeated-word bigrams share one feature, so repetition is detected even for unseen words.
    bigrams.values[words.values[bigram_starts] == words.values[bigram_starts + 1]] = 0
    for ngrams in words, bigrams:
        yield Ragged(
            (ngrams.values >> np.uint64(64 - _FEATURE_BITS)).view(np.int64),
            ngrams.bounds,
        )

    # One n-gram ends at each character. N-grams are truncated at the start of a text.
    characters = code_points(texts)
    multiplier = np.uint32(0x9E3779B1)
    text_starts = characters.bounds[:-1][characters.sizes > 0]
    hashes = characters.values * multiplier
    for _ in range(1, _MAX_CHAR_NGRAM):
        prefix_hashes = np.roll(hashes, 1)
        prefix_hashes[text_starts] = 0
        hashes = (prefix_hashes + characters.values) * multiplier
        yield Ragged(
            (hashes >> np.uint32(32 - _FEATURE_BITS)).astype(np.int64),
            characters.bounds,
        )


def _score_texts(weights: np.ndarray, texts: pa.Array, words: Ragged) -> np.ndarray:
    return sum(
        ngrams.totals(weights.take(ngrams.values)) / (ngrams.sizes + _LENGTH_PRIOR)
        for ngrams in _ngram_features(texts, words)
    )


def _ngram_frequencies(texts: pa.Array) -> SparseMatrix:
    entries = []
    for chunk in iter_slices(texts):
        for ngrams in _ngram_features(texts[chunk], word_hashes(texts[chunk])):
            flat_indices = (ngrams.rows() << _FEATURE_BITS) | ngrams.values
            flat_indices, counts = np.unique(flat_indices, return_counts=True)
            rows, columns = np.divmod(flat_indices, 1 << _FEATURE_BITS)
            frequencies = counts / (ngrams.sizes[rows] + _LENGTH_PRIOR)
            entries.append((rows + chunk.start, columns, frequencies))
    return SparseMatrix(*map(np.concatenate, zip(*entries)), 1 << _FEATURE_BITS)
