"""Vectorized text utilities: words, code points and window hashes as flat NumPy arrays.

Words are delimited by ASCII whitespace: space and the controls from tab to carriage return.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows: row `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-row sum of `weights`, which has one entry per value."""
        non_empty = self.sizes > 0
        sums = np.zeros(
            len(non_empty), np.int64 if weights.dtype == bool else weights.dtype
        )
        sums[non_empty] = np.add.reduceat(
            weights, self.bounds[:-1][non_empty], dtype=sums.dtype
        )
        return sums


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch at text boundaries into slices of about `target_bytes` to bound memory use."""
    ends = np.cumsum(
        pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64
    )
    bounds = [
        0,
        *(np.flatnonzero(np.diff(ends // target_bytes)) + 1).tolist(),
        len(texts),
    ]
    return map(slice, bounds, bounds[1:])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each (start, size) pair."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def mixed(values: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """Return a salted 64-bit hash of each value."""
    hashes = values.astype(np.uint64, copy=False) * _GOLDEN_RATIO_64
    hashes += np.asarray(salt).astype(np.uint64, copy=False)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= multiplier
    hashes ^= hashes >> np.uint64(31)
    return hashes


def utf8_bytes(texts: pa.Array) -> Ragged:
    """Return a zero-copy view of the bytes in a string or binary array."""
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(offsets, np.int64)[binary.offset :][: len(binary) + 1]
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def binary_array(data: Ragged) -> pa.Array:
    """Convert ragged bytes to an Arrow binary array; the inverse of `utf8_bytes`."""
    buffers = [
        None,
        pa.py_buffer(data.bounds.astype(np.int64)),
        pa.py_buffer(data.values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(data.bounds) - 1, buffers)


def code_points(texts: pa.Array) -> Ragged:
    utf32 = utf8_bytes(texts).values.tobytes().decode().encode("utf-32-le")
    return Ragged.of_sizes(
        np.frombuffer(utf32, "<u4"), pc.utf8_length(texts).to_numpy()
    )


def to_python_objects(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, many times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def as_bytes(texts: pa.Array) -> list[bytes]:
    return to_python_objects(texts.cast(pa.large_binary()))


def split_at_offsets(texts: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Return the bytes between consecutive code point `offsets` into the concatenated texts."""
    data = utf8_bytes(texts).values
    byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    return binary_array(Ragged(data, byte_offsets[offsets]))


def word_hashes(texts: pa.Array) -> Ragged:
    """Return a 64-bit hash of each word, computed in 8-byte chunks."""
    text = utf8_bytes(texts)
    is_whitespace = (text.values == 0x20) | (
        text.values - np.uint8(0x09) <= 0x0D - 0x09
    )
    boundary_before = np.append(True, is_whitespace)
    boundary_at = np.append(is_whitespace, True)
    boundary_before[text.bounds] = boundary_at[text.bounds] = True
    starts = np.flatnonzero(boundary_before[:-1] & ~is_whitespace)
    lengths = np.flatnonzero(boundary_at[1:] & ~is_whitespace) + 1 - starts

    padded = np.append(text.values, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(is_whitespace), "<u8", padded, strides=(1,))
    counts = (lengths + 7) >> 3
    offsets = Ragged.of_sizes(8 * concat_ranges(np.zeros_like(counts), counts), counts)
    chunks = uint64_view[np.repeat(starts, counts) + offsets.values]
    chunks &= _LOW_BYTE_MASKS[
        np.minimum(np.repeat(lengths, counts) - offsets.values, 8)
    ]
    hashes = mixed(offsets.totals(mixed(chunks, offsets.values)), lengths)
    return Ragged(hashes, np.searchsorted(starts, text.bounds))


def window_hashes(items: Ragged, window_size: int) -> Ragged:
    """Hash each sliding window of `window_size` hashes within a row, using prefix doubling."""
    hashes, current_size = items.values, 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = mixed(hashes[:-step], hashes[step:])
        current_size = current_size + step
    counts = np.maximum(items.sizes - (window_size - 1), 0)
    return Ragged.of_sizes(hashes[concat_ranges(items.bounds[:-1], counts)], counts)


def sequence_hashes(items: Ragged) -> np.ndarray:
    """Combine the hashes in each row into a single order-sensitive hash."""
    positions = concat_ranges(np.zeros_like(items.sizes), items.sizes)
    return mixed(items.totals(mixed(items.values, positions)), items.sizes)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values in sorted key columns."""
    starts = np.ones(len(keys[0]), bool)
    starts[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return starts
