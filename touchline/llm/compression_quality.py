"""Classify text quality by comparing compressed sizes under two Zstandard dictionaries."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from touchline.llm.frames import BatchFunction, sanitize_text, with_computed_columns
from touchline.llm.texts import as_bytes, utf8_bytes
from touchline.llm.training import Calibration, Sample, SampleLimits, labelled_sample

# On long inputs the compressor relies on earlier text rather than the dictionary, so the full text
# is compressed in chunks of about this size.
_CHUNK_BYTES = 1024
_DICTIONARY_BYTES = 1 << 16
_COMPRESSION_LEVEL = 3
# Smooth each score with a prior of this many bytes of typical text, so that a difference of one or
# two bytes does not determine the prediction.
_PRIOR_BYTES = 300


@dataclass(frozen=True)
class CompressionModel:
    good_dictionary: bytes
    bad_dictionary: bytes
    typical_saving: float
    calibration: Calibration

    @classmethod
    def train(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        limits: SampleLimits = SampleLimits(),
    ) -> "CompressionModel":
        """Train dictionaries on a bounded sample and calibrate scores by cross-validation.

        With no labels, every text scores 0.5. With only one class, all texts get the same score.
        """
        sample = labelled_sample(docs_df, labels_df, limits)
        bytes_saved, lengths = np.zeros((2, len(sample.good)))
        for fold in sample.folds():
            compute_savings = _make_savings_scorer(
                *_train_dictionaries(sample.where(~fold))
            )
            bytes_saved[fold], lengths[fold] = compute_savings(sample.where(fold).texts)
        typical_saving = (
            float(np.median(bytes_saved / np.maximum(lengths, 1)))
            if len(bytes_saved)
            else 0.0
        )
        calibration = Calibration.fit(
            _smoothed_savings_per_byte(bytes_saved, lengths, typical_saving),
            sample.good,
        )
        return cls(*_train_dictionaries(sample), typical_saving, calibration)


def score_quality(
    docs_df: DataFrame, model: CompressionModel, threshold: float = 0.3
) -> DataFrame:
    """Add `score` (probability of good quality) and `predicted` (1 if `score >= threshold`).

    Scoring uses only the text and requires no shuffle. Null or empty text falls back to the prior
    and scores like a typical text. Rows, including duplicates, are scored independently. Existing
    columns with the same names are overwritten, and empty input produces an empty result.
    """

    def make_batch_scorer() -> BatchFunction:
        compute_savings = _make_savings_scorer(
            model.good_dictionary, model.bad_dictionary
        )
        return lambda texts: [
            model.calibration(
                _smoothed_savings_per_byte(
                    *compute_savings(texts), model.typical_saving
                )
            )
        ]

    scored_df = with_computed_columns(
        docs_df, sanitize_text(), "score double", make_batch_scorer
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _split_chunks(text: bytes) -> list[bytes]:
    num_chunks = -(-len(text) // _CHUNK_BYTES)
    return [
        text[len(text) * i // num_chunks : len(text) * (i + 1) // num_chunks]
        for i in range(num_chunks)
    ]


def _train_dictionaries(sample: Sample) -> list[bytes]:
    return [
        _train_dictionary(sample.where(mask).texts)
        for mask in (sample.good, ~sample.good)
    ]


def _train_dictionary(texts: pa.Array) -> bytes:
    """Train a dictionary, falling back to the raw text if there is too little training data."""
    chunks = [chunk for text in as_bytes(texts) for chunk in _split_chunks(text)]
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, chunks, k=200, d=6, level=_COMPRESSION_LEVEL
        )
    except zstandard.ZstdError:
        return b"".join(chunks)[:_DICTIONARY_BYTES]
    return dictionary.as_bytes()


def _smoothed_savings_per_byte(
    bytes_saved: np.ndarray, lengths: np.ndarray, typical_saving: float
) -> np.ndarray:
    return (bytes_saved + _PRIOR_BYTES * typical_saving) / (lengths + _PRIOR_BYTES)


def _make_savings_scorer(
    good_dictionary: bytes, bad_dictionary: bytes
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Build a function returning each text's bytes saved (good vs. bad dictionary) and length."""
    compressors = [
        zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_dict_id=False,
        ).compress
        for dictionary in (good_dictionary, bad_dictionary)
    ]

    def compute_savings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        chunked_texts = [_split_chunks(text) for text in as_bytes(texts)]
        good_sizes, bad_sizes = (
            np.array(
                [
                    sum(len(compress(chunk)) for chunk in chunks)
                    for chunks in chunked_texts
                ],
                float,
            )
            for compress in compressors
        )
        return bad_sizes - good_sizes, utf8_bytes(texts).sizes

    return compute_savings
