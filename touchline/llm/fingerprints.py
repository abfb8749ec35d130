"""Find texts that share fingerprints, shuffling about a dozen bytes per fingerprint.

A corpus has about as many fingerprints as words, and most occur once. One row per fingerprint would
shuffle several times the corpus size, so each batch of texts emits one packed row per bucket
instead. Each batch first matches its duplicates locally and emits every fingerprint once, which
prevents bucket skew when a passage appears in a large share of the corpus.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from touchline.llm.frames import limit_arrow_batch_size, sanitize_text
from touchline.llm.texts import (
    Ragged,
    binary_array,
    run_starts,
    iter_slices,
    utf8_bytes,
)

_FINGERPRINTS_PER_BUCKET = 1_000_000
# The bucket id encodes at least eight high bits of a fingerprint, and only the low bytes are
# shuffled. At any scale, a fingerprint has a 1 in 280 million chance of colliding in its bucket.
_LEAST_BUCKETS, _SENT_BYTES = 256, 6
_MAX_TASKS = 100_000

PostingsFunction = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_MATCH_SCHEMA = "holder long, partner long, shared long"
_BUCKET_SCHEMA = (
    "bucket int, fingerprints binary, holders array<long>, "
    "matches array<struct<holder: long, partner: long, shared: long>>"
)


def find_shared_fingerprints(
    docs: DataFrame, postings_fn: PostingsFunction, expected_count: int
) -> DataFrame:
    """Return `holder`, `partner` and `shared` count rows for fingerprints that occur more than once.

    `postings_fn` maps a slice of texts to 64-bit fingerprints and the ids of the texts that contain
    them (their holders). `expected_count` estimates the total number of fingerprints and is used
    only to size the buckets. Each occurrence of a repeated fingerprint is counted at least once,
    against a partner that also contains it. If the fingerprint has multiple holders, at least one
    such partner differs from the holder. The same pair may appear in multiple rows.
    """
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    required_buckets = -(-expected_count // _FINGERPRINTS_PER_BUCKET)
    num_partitions = min(max(parallelism, required_buckets), _MAX_TASKS)
    num_buckets = max(_LEAST_BUCKETS, required_buckets, num_partitions)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0)
            postings = [
                postings_fn(texts[text_slice]) for text_slice in iter_slices(texts)
            ]
            fingerprints, holder_ids = (
                np.concatenate(arrays).view(np.int64) for arrays in zip(*postings)
            )
            if len(fingerprints):
                yield _pack_buckets(fingerprints, holder_ids, num_buckets)

    def match_bucket(bucket_rows: pa.Table) -> pa.Table:
        low_bytes = utf8_bytes(bucket_rows["fingerprints"].combine_chunks()).values
        padded = np.pad(
            low_bytes.reshape(-1, _SENT_BYTES), [(0, 0), (0, 8 - _SENT_BYTES)]
        )
        holder_ids, local_matches = (
            bucket_rows[name].combine_chunks().flatten()
            for name in ("holders", "matches")
        )
        *_, matches = _match_fingerprints(
            padded.view("<i8").ravel(), holder_ids.to_numpy()
        )
        return pa.Table.from_struct_array(pa.concat_arrays([local_matches, matches]))

    # Sort for determinism: a retried task then forms the same slices and emits the same rows.
    sorted_texts = docs.select(sanitize_text().alias("text")).sortWithinPartitions(
        xxhash64("text")
    )
    packed = limit_arrow_batch_size(sorted_texts).mapInArrow(
        pack_batches, _BUCKET_SCHEMA
    )
    return (
        packed.repartitionById(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(match_bucket, _MATCH_SCHEMA)
    )


def _match_fingerprints(
    fingerprints: np.ndarray, holder_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.StructArray]:
    """Return the distinct fingerprints, the minimum holder id of each, and match counts per pair."""
    order = np.argsort(fingerprints)
    fingerprints = fingerprints[order]
    holder_ids = holder_ids[order]
    group_starts = np.flatnonzero(run_starts(fingerprints))
    counts = np.diff(group_starts, append=len(fingerprints))
    min_ids = np.minimum.reduceat(holder_ids, group_starts)
    max_ids = np.maximum.reduceat(holder_ids, group_starts)

    is_repeated = counts > 1
    matched_ids = holder_ids[np.repeat(is_repeated, counts)]
    low, high = (
        np.repeat(ids[is_repeated], counts[is_repeated]) for ids in (min_ids, max_ids)
    )
    partner_ids = np.where(matched_ids == low, high, low)
    order = np.lexsort((partner_ids, matched_ids))
    pair_starts = np.flatnonzero(run_starts(matched_ids[order], partner_ids[order]))
    matches = pa.StructArray.from_arrays(
        [
            matched_ids[order[pair_starts]],
            partner_ids[order[pair_starts]],
            np.diff(pair_starts, append=len(matched_ids)),
        ],
        ["holder", "partner", "shared"],
    )
    return fingerprints[group_starts], min_ids, matches


def _pack_buckets(
    fingerprints: np.ndarray, holder_ids: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Pack fingerprints into one row per bucket, spreading local matches evenly across the rows."""
    fingerprints, holder_ids, matches = _match_fingerprints(fingerprints, holder_ids)
    bucket_ids = ((fingerprints >> 32) * num_buckets) >> 32
    # Keep equal holder ids adjacent so that their column compresses well.
    order = np.argsort((bucket_ids << 32) | (holder_ids & 0xFFFFFFFF))
    bucket_starts = np.flatnonzero(run_starts(bucket_ids))
    offsets = np.append(bucket_starts, len(bucket_ids)).astype(np.int32)
    match_offsets = np.linspace(0, len(matches), len(offsets)).astype(np.int32)
    low_bytes = (
        fingerprints[order]
        .astype("<i8")
        .view(np.uint8)
        .reshape(-1, 8)[:, :_SENT_BYTES]
        .ravel()
    )
    return pa.record_batch(
        {
            "bucket": bucket_ids[bucket_starts].astype(np.int32),
            "fingerprints": binary_array(
                Ragged(low_bytes, _SENT_BYTES * offsets.astype(np.int64))
            ),
            "holders": pa.ListArray.from_arrays(offsets, holder_ids[order]),
            "matches": pa.ListArray.from_arrays(match_offsets, matches),
        }
    )
