"""Speculative byte-level BPE encoding, and the corresponding decoding.

Merging a word pair by pair is slow, but verifying a candidate encoding is fast: a token sequence
matches the BPE output if and only if each token and each adjacent pair would be produced on its own
(Berglund and van der Merwe, 2023). Greedy longest-match generates candidate tokens for each
distinct word, all pairs are verified at once in NumPy, and only words with an invalid pair fall
back to standard merging.
"""

import heapq
import json
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length

from touchline.llm.frames import BatchFunction, sanitize_text, with_computed_columns
from touchline.llm.pretokens import character_classes, pre_tokenize
from touchline.llm.texts import (
    Ragged,
    to_python_objects,
    binary_array,
    concat_ranges,
    run_starts,
    utf8_bytes,
)

_TOKEN_ID_DTYPE = np.dtype("<u4")
_NO_MERGE_RANK = 1 << 30
# Words up to this many bytes are processed as a batch, with one NumPy step per byte or merge.
_SHORT_WORD_BYTES = 64
# Each task clears its cache of encoded words once it reaches roughly this size.
_CACHE_BYTES = 48 << 20
_BYTES_PER_ENTRY = 150


@dataclass(frozen=True)
class BytePairVocabulary:
    """Token bytes by id, merges as (left, right, merged) rows in rank order, and special tokens."""

    tokens: list[bytes]
    merges: np.ndarray
    special_ids: dict[str, int]

    @classmethod
    def from_file(cls, path: str | Path) -> "BytePairVocabulary":
        """Load a plain byte-level `tokenizer.json`, ignoring truncation and padding settings."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_config(config)
        ids = config["model"]["vocab"]
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        # The format stores visible bytes as themselves and maps the rest to U+0100 onwards.
        escaped_bytes = [
            byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
        ]
        byte_decoder = dict(enumerate(escaped_bytes, 0x100))
        bytes_by_id = {id_: text.encode() for text, id_ in special_ids.items()}
        for text, id_ in ids.items():
            bytes_by_id[id_] = bytes_by_id.get(id_) or text.translate(
                byte_decoder
            ).encode("latin-1")

        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        merges = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in pairs], int
        ).reshape(-1, 3)
        tokens = [bytes_by_id.get(id_, b"") for id_ in range(max(bytes_by_id) + 1)]
        vocabulary = cls(tokens, merges, special_ids)
        ranks = vocabulary.births()[merges]
        if np.any(ranks[:, 2] != np.arange(len(merges))) or np.any(
            ranks[:, :2] >= ranks[:, 2:]
        ):
            raise ValueError(
                "Each token must come from one merge, later than those of its parts."
            )
        return vocabulary

    def births(self) -> np.ndarray:
        """Return the rank of the merge that produces each token, or -1 if there is none."""
        token_ranks = np.full(len(self.tokens), -1)
        token_ranks[self.merges[:, 2]] = np.arange(len(self.merges))
        return token_ranks


def encode_texts(
    docs_df: DataFrame, vocabulary: BytePairVocabulary, round_trip: bool = False
) -> DataFrame:
    """Add `token_ids`, packed as little-endian unsigned 32-bit integers, and `n_tokens`.

    With `round_trip`, also decode the ids as `decode_tokens` does. Decoding in the same pass avoids
    a second Python worker per task.

    Special tokens found in the text map to their ids, but none are inserted. Null text is treated
    as empty. Rows, including duplicates, are encoded independently without a shuffle. Existing
    columns with the same names are overwritten, and empty input produces an empty result.
    """
    classes = character_classes()

    def make_batch_encoder() -> BatchFunction:
        encoder = SpeculativeEncoder(vocabulary)
        decode = _make_decoder(vocabulary)

        def encode(texts: pa.Array) -> list:
            words, offsets = pre_tokenize(texts, classes, vocabulary.special_ids)
            dict_array = words.dictionary_encode()
            packed_ids = pa.array(
                encoder.packed(to_python_objects(dict_array.dictionary)),
                pa.large_binary(),
            )
            ids = _concat_pieces(packed_ids.take(dict_array.indices), offsets)
            return [ids, *decode(ids)] if round_trip else [ids]

        return encode

    output_schema = "token_ids binary" + (", decoded string" if round_trip else "")
    encoded_df = with_computed_columns(
        docs_df, sanitize_text(), output_schema, make_batch_encoder
    )
    return encoded_df.withColumn(
        "n_tokens", (octet_length("token_ids") / _TOKEN_ID_DTYPE.itemsize).cast("long")
    )


def decode_tokens(df: DataFrame, vocabulary: BytePairVocabulary) -> DataFrame:
    """Decode `token_ids` into a `decoded` text column, preserving special tokens.

    Null `token_ids` decode to an empty string, unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    packed_ids = coalesce("token_ids", lit(b""))
    return with_computed_columns(
        df, packed_ids, "decoded string", lambda: _make_decoder(vocabulary)
    )


def _make_decoder(vocabulary: BytePairVocabulary) -> BatchFunction:
    token_bytes = pa.array([*vocabulary.tokens, b""], pa.large_binary())

    def decode(packed_ids: pa.Array) -> list[list[str]]:
        data = utf8_bytes(packed_ids)
        if np.any(data.bounds % _TOKEN_ID_DTYPE.itemsize):
            raise ValueError("token_ids must hold whole 32-bit integers.")
        ids = np.minimum(data.values.view(_TOKEN_ID_DTYPE), len(token_bytes) - 1)
        texts = _concat_pieces(
            token_bytes.take(ids), data.bounds // _TOKEN_ID_DTYPE.itemsize
        )
        return [[text.decode(errors="replace") for text in to_python_objects(texts)]]

    return decode


class SpeculativeEncoder:
    """Per-task BPE encoder with a bounded cache of encoded words.

    During encoding, `token_at` holds the id of the token starting at each byte offset, or -1.
    """

    def __init__(self, vocabulary: BytePairVocabulary):
        self._vocabulary = vocabulary
        self._size = len(vocabulary.tokens)
        self._births = vocabulary.births()
        left_ids, right_ids, self._merged = vocabulary.merges.T
        self._merge_keys = left_ids * self._size + right_ids
        self._ranks = _Index(self._merge_keys, missing=_NO_MERGE_RANK)
        single_byte_ids = {
            token: id_ for id_, token in enumerate(vocabulary.tokens) if len(token) == 1
        }
        self._byte_ids = np.array(
            [single_byte_ids[bytes([byte])] for byte in range(256)]
        )
        self._children, self._node_tokens = self._trie()
        self.merged_words = 0
        self._forget()

    def packed(self, words: list[bytes]) -> list[bytes]:
        """Return the packed token ids for each word in a list of distinct words."""
        if self._known_bytes > _CACHE_BYTES:
            self._forget()
        cache = self._known
        if uncached := [word for word in words if word not in cache]:
            ids = self._encode(utf8_bytes(pa.array(uncached, pa.large_binary())))
            data = Ragged(
                ids.values.astype(_TOKEN_ID_DTYPE),
                ids.bounds * _TOKEN_ID_DTYPE.itemsize,
            )
            cache.update(zip(uncached, to_python_objects(binary_array(data))))
            self._known_bytes += (
                _BYTES_PER_ENTRY * len(uncached) + 2 * data.values.nbytes
            )
        return [cache[word] for word in words]

    def _forget(self) -> None:
        special_tokens = self._vocabulary.special_ids.items()
        self._known = {
            text.encode(): np.array(id_, _TOKEN_ID_DTYPE).tobytes()
            for text, id_ in special_tokens
        }
        self._known_bytes = 0

    def _encode(self, words: Ragged) -> Ragged:
        token_at = self._longest_matches(words)
        candidates = token_at[token_at >= 0]
        word_ids = words.rows()[token_at >= 0]
        pairs = np.flatnonzero(word_ids[:-1] == word_ids[1:])
        is_valid = self._compatible(
            candidates[pairs], candidates[pairs + 1], _NO_MERGE_RANK
        )

        failed_words = np.unique(word_ids[pairs[~is_valid]])
        starts = words.bounds[failed_words]
        sizes = words.sizes[failed_words]
        offsets = concat_ranges(starts, sizes)
        is_short = sizes <= _SHORT_WORD_BYTES
        token_at[offsets] = self._byte_ids[words.values[offsets]]
        self._merge_together(token_at, starts[is_short], sizes[is_short])
        for start, size in zip(starts[~is_short], sizes[~is_short]):
            self._merge_alone(token_at[start : start + size])
        self.merged_words += len(failed_words)
        return Ragged.of_sizes(token_at[token_at >= 0], words.totals(token_at >= 0))

    def _trie(self) -> tuple["_Index", np.ndarray]:
        """Build the trie: a child index keyed by `node * 256 + byte`, and the token at each node.

        The root is -1. Tokens that BPE would not produce from their own bytes are excluded, so they
        never become candidates.
        """
        merges = self._vocabulary.merges
        tokens = self._vocabulary.tokens
        is_valid_merge = self._compatible(
            merges[:, 0], merges[:, 1], np.arange(len(merges))
        )
        reachable_ids = set(self._byte_ids.tolist())
        for left, right, merged in merges[is_valid_merge].tolist():
            if left in reachable_ids and right in reachable_ids:
                reachable_ids.add(merged)
        edges, token_by_node = {}, {}
        for id_ in reachable_ids:
            node = -1
            for byte in tokens[id_]:
                node = edges.setdefault(node * 256 + byte, len(edges))
            token_by_node[node] = id_
        node_tokens = np.full(len(edges) + 1, -1)
        node_tokens[list(token_by_node)] = list(token_by_node.values())
        return _Index(np.array(list(edges)), missing=-1), node_tokens

    def _longest_matches(self, words: Ragged) -> np.ndarray:
        """Find greedy candidate tokens. They are verified later, so long words can be chunked."""
        token_at = np.full(len(words.values), -1)
        chunk_counts = -(-words.sizes // _SHORT_WORD_BYTES)
        starts = np.repeat(
            words.bounds[:-1], chunk_counts
        ) + _SHORT_WORD_BYTES * concat_ranges(0 * chunk_counts, chunk_counts)
        ends = np.append(starts, len(token_at))[1:]
        while len(starts):
            active = np.arange(len(starts))
            nodes = np.full(len(starts), -1)
            offsets, match_ends = starts, starts.copy()
            while len(active):
                nodes = self._children[nodes * 256 + words.values[offsets]]
                offsets = offsets + 1
                found = (tokens := self._node_tokens[nodes]) >= 0
                token_at[starts[active[found]]], match_ends[active[found]] = (
                    tokens[found],
                    offsets[found],
                )
                can_advance = (nodes >= 0) & (offsets < ends[active])
                active = active[can_advance]
                nodes = nodes[can_advance]
                offsets = offsets[can_advance]
            starts = match_ends[match_ends < ends]
            ends = ends[match_ends < ends]
        return token_at

    def _compatible(
        self, left_ids: np.ndarray, right_ids: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Check that no merge across each pair's token boundary has a rank below `rank_limit`.

        The merges that built the two tokens are undone in reverse order. At each step, the subtokens
        adjacent to the boundary must have no merge that would precede the one just undone.
        """
        merges = self._vocabulary.merges
        token_ranks = self._births
        is_valid = np.ones(len(left_ids), bool)
        pending = np.arange(len(left_ids))
        while len(pending):
            has_conflict = self._ranks[left_ids * self._size + right_ids] < rank_limit
            is_valid[pending[has_conflict]] = False
            unresolved = ~has_conflict & (
                np.maximum(token_ranks[left_ids], token_ranks[right_ids]) >= 0
            )
            pending = pending[unresolved]
            left_ids = left_ids[unresolved]
            right_ids = right_ids[unresolved]
            # Equal ranks merge left to right, so a boundary merge wins ties with the right token.
            undo_left = token_ranks[left_ids] > token_ranks[right_ids]
            rank_limit = np.where(
                undo_left, token_ranks[left_ids], token_ranks[right_ids] + 1
            )
            left_ids = np.where(undo_left, merges[token_ranks[left_ids], 1], left_ids)
            right_ids = np.where(
                undo_left, right_ids, merges[token_ranks[right_ids], 0]
            )
        return is_valid

    def _merge_together(
        self, token_at: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Run exact BPE on a batch, merging each word's leftmost lowest-rank pair at every step."""
        offsets = concat_ranges(starts, sizes)
        word_ids = np.repeat(starts, sizes)
        ranks = np.full(len(offsets), _NO_MERGE_RANK)
        stale = np.ones(len(offsets), bool)
        while len(offsets):
            pairs = np.flatnonzero(stale[:-1] & (word_ids[:-1] == word_ids[1:]))
            keys = token_at[offsets[pairs]] * self._size + token_at[offsets[pairs + 1]]
            ranks[stale], ranks[pairs] = _NO_MERGE_RANK, self._ranks[keys]

            word_starts = np.flatnonzero(run_starts(word_ids))
            best = np.minimum.reduceat(
                ranks * len(ranks) + np.arange(len(ranks)), word_starts
            )
            rank, pos = np.divmod(best, len(ranks))
            keep = np.repeat(
                rank < _NO_MERGE_RANK, np.diff(word_starts, append=len(offsets))
            )
            rank, pos = rank[rank < _NO_MERGE_RANK], pos[rank < _NO_MERGE_RANK]
            token_at[offsets[pos]], token_at[offsets[pos + 1]], keep[pos + 1] = (
                self._merged[rank],
                -1,
                False,
            )
            stale[:], stale[pos - 1], stale[pos] = False, True, True
            offsets = offsets[keep]
            word_ids = word_ids[keep]
            ranks = ranks[keep]
            stale = stale[keep]

    @cached_property
    def _rank_by_key(self) -> dict[int, int]:
        return {key: rank for rank, key in enumerate(self._merge_keys.tolist())}

    def _merge_alone(self, token_at: np.ndarray) -> None:
        """Run exact BPE on a single word of any length in O(n log n) time."""
        vocab_size = self._size
        ranks = self._rank_by_key
        ids = token_at.tolist()
        end = len(token_at)
        next_pos = list(range(1, end + 1))
        prev_pos = list(range(-1, end))
        keys = (left * vocab_size + right for left, right in zip(ids, ids[1:]))
        heap = sorted(
            (ranks[key], pos, key) for pos, key in enumerate(keys) if key in ranks
        )
        while heap:
            rank, pos, key = heapq.heappop(heap)
            if (
                ids[pos] < 0
                or (right_pos := next_pos[pos]) == end
                or ids[pos] * vocab_size + ids[right_pos] != key
            ):
                continue
            ids[pos], ids[right_pos], next_pos[pos] = (
                self._merged.item(rank),
                -1,
                next_pos[right_pos],
            )
            prev_pos[next_pos[pos]] = pos
            for left in prev_pos[pos], pos:
                if left >= 0 and next_pos[left] < end:
                    if (key := ids[left] * vocab_size + ids[next_pos[left]]) in ranks:
                        heapq.heappush(heap, (ranks[key], left, key))
        token_at[:] = ids


class _Index:
    """Vectorised lookup from unique keys to their positions in the original array."""

    def __init__(self, keys: np.ndarray, missing: int):
        self._keys = np.append(np.sort(keys), np.iinfo(np.int64).max)
        self._places = np.append(np.argsort(keys), missing)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self._keys, keys)
        return self._places[np.where(self._keys[indices] == keys, indices, -1)]


def _concat_pieces(pieces: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary `pieces` between each pair of consecutive offsets."""
    data = utf8_bytes(pieces)
    return binary_array(Ragged(data.values, data.bounds[offsets]))


def _validate_byte_level_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        model.get("ignore_merges"),
        *(
            t[flag]
            for t in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "Only byte-level BPE without normaliser, affixes or dropout is supported."
        )
