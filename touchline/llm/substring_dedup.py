"""Removing passages that occur more than once in a corpus, by relative Lempel-Ziv parsing.

Documents are cut into overlapping blocks, so that each window of words lies whole in one block.
Every block is indexed by the fingerprints of its windows. Parsing a block against all others would
take quadratic time, so the index names, for each window, one other block that may hold it. The
block is factored greedily against each block so named, word by word, and its long factors are the
duplicate spans. A window's fingerprint therefore only routes work, and never removes a word.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    count,
    inline,
    md5,
    octet_length,
    struct,
)

from touchline.llm.fingerprints import shared_fingerprints
from touchline.llm.frames import look_up, settled, whole_text, with_fields
from touchline.llm.texts import (
    Ragged,
    as_bytes,
    ranges,
    sequence_hashes,
    window_hashes,
    word_hashes,
)
from touchline.operators.joins import attach, broadcast_if_small

Span = tuple[int, int]

# A factor has at least this many words; anything shorter is left as literals.
_SEED_WORDS = 4
_BYTES_PER_WORD = 6
_SPANS = "array<struct<start: long, end: long>>"
_SPANS_IN_ARROW = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_RESULT = pa.struct(
    {
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": _SPANS_IN_ARROW,
        "kept_text": pa.string(),
    }
)


@dataclass(frozen=True)
class Passages:
    """A repeat counts from `window` words on. No result depends on `block_windows`."""

    window: int = 35
    block_windows: int = 256


def remove_repeated_passages(
    docs: DataFrame, passages: Passages = Passages()
) -> DataFrame:
    """Add `n_words`, `n_removed`, `removed_spans` and `kept_text` to every row of `docs`.

    A word goes if it lies in a window whose words also start anywhere else, in the same text or
    another, so the first occurrence goes too. Spans count words from 0 and exclude their end.
    `kept_text` is the other words, joined by single spaces.

    A null text has no words. Only texts are compared, so null or repeated ids do no harm and a
    repeated row is a repeat like any other. New columns replace old ones of the same name, and an
    empty table gives an empty result.
    """
    texts = docs.select(whole_text().alias("text"))
    routes = settled(_routes(texts, passages), "routes")
    blocks = settled(_routed_blocks(texts, routes, passages), "blocks")
    placed = attach(blocks, _block_spans(blocks, routes, passages), ["block"], "inner")
    shifted = [(col("first_word") + col(edge)).alias(edge) for edge in ("start", "end")]
    spans = placed.groupBy("digest").agg(collect_set(struct(*shifted)).alias("spans"))
    spans = settled(spans, "spans")
    span_count = spans.agg(F.sum(F.size("spans"))).first()[0] or 0

    @arrow_udf(
        f"n_words long, n_removed long, removed_spans {_SPANS}, kept_text string"
    )
    def cut(batch: pa.Array, found: pa.Array) -> pa.Array:
        rows = map(_cut, as_bytes(batch), found.to_pylist())
        return pa.array(list(rows), _RESULT)

    rows = docs.select(md5(whole_text()).alias("digest"), struct("*").alias("row"))
    rows = attach(rows, broadcast_if_small(spans, span_count), ["digest"])
    others = [
        col("row")[n].alias(n) for n in docs.columns if n.lower() not in _RESULT.names
    ]
    return rows.select(*others, inline(array(cut(whole_text("row.text"), "spans"))))


class ReferenceBlock:
    """A block of words, indexed by its short runs of words so that others can be parsed by it."""

    def __init__(self, words: Sequence[bytes], window: int):
        self._words = tuple(words)
        self._window = window
        self._seed = min(window, _SEED_WORDS)
        self._places = defaultdict(list)
        for place, seed in enumerate(self._seeds(words)):
            self._places[seed].append(place)

    def duplicate_spans(
        self, words: Sequence[bytes], is_itself: bool = False
    ) -> list[Span]:
        """Spans that cover exactly the windows of `words` found in this block.

        A block that is parsed against itself must find them at another place. A greedy parse can
        cut through a window that matches elsewhere, so those across each factor's end are checked.
        """
        words, window, spans, end = tuple(words), self._window, [], 0
        known = [seed in self._places for seed in self._seeds(words)]
        for start in compress(range(len(words) - window + 1), known):
            if start < end:
                continue
            end = self._match_end(words, start, self._seed, len(words), is_itself)
            if end - start >= window:
                spans.append((start, end))
            for first in range(
                min(end - 1, len(words) - window), max(start, end - window), -1
            ):
                # A window is found only if its part up to just past the boundary is.
                if not known[first]:
                    if first + self._seed <= end + 1:
                        break
                elif (
                    self._match_end(words, first, window, first + window, is_itself)
                    > first
                ):
                    spans.append((first, first + window))
        return _merged(spans)

    def _seeds(self, words: Sequence[bytes]) -> Iterator[tuple]:
        return zip(*(words[skip:] for skip in range(self._seed)))

    def _match_end(
        self, words: tuple, start: int, least: int, stop: int, is_itself: bool
    ) -> int:
        """The end, at most `stop`, of the longest match from `start`; `start` if under `least`."""
        end, wanted = start, start + least
        for place in self._places.get(words[start : start + self._seed], ()):
            shift = place - start
            elsewhere = shift != 0 or not is_itself
            if elsewhere and words[start:wanted] == self._words[place : wanted + shift]:
                end = wanted
                limit = min(stop, len(self._words) - shift)
                while end < limit and words[end] == self._words[end + shift]:
                    end += 1
                if end == stop:
                    break
                wanted = end + 1
        return end


def _blocks(texts: pa.Array, passages: Passages) -> tuple[Ragged, Ragged]:
    """The first word of each block by text, and the window fingerprints by block."""
    windows = window_hashes(word_hashes(texts), passages.window)
    step = passages.block_windows
    counts = -(-windows.sizes // step)
    first_words = Ragged.of_sizes(step * ranges(np.zeros_like(counts), counts), counts)
    starts = np.repeat(windows.bounds[:-1], counts) + first_words.values
    return first_words, Ragged(windows.values, np.append(starts, len(windows.values)))


def _routes(texts: DataFrame, passages: Passages) -> DataFrame:
    """Each `block` with each `reference` to parse it against. A block's id hashes its words."""

    def postings(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        _, windows = _blocks(batch, passages)
        return windows.values, np.repeat(sequence_hashes(windows), windows.sizes)

    size = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    matches = shared_fingerprints(texts, postings, size // _BYTES_PER_WORD)
    return matches.selectExpr("holder AS block", "partner AS reference").distinct()


def _routed_blocks(
    texts: DataFrame, routes: DataFrame, passages: Passages
) -> DataFrame:
    """Every occurrence of a block that has a route. Each reference is such a block too."""
    length = passages.block_windows + passages.window - 1

    def cut_up(batch: pa.Array) -> list[pa.Array]:
        first_words, windows = _blocks(batch, passages)
        contents = [
            b" ".join(words[first : first + length])
            for words in map(bytes.split, as_bytes(batch))
            for first in range(
                0, len(words) - passages.window + 1, passages.block_windows
            )
        ]
        ids = sequence_hashes(windows).view(np.int64)
        blocks = pa.StructArray.from_arrays(
            [ids, first_words.values, pa.array(contents, pa.binary())],
            ["block", "first_word", "words"],
        )
        return [pa.ListArray.from_arrays(first_words.bounds.astype(np.int32), blocks)]

    fields = "blocks array<struct<block: long, first_word: long, words: binary>>"
    texts = texts.withColumn("digest", md5("text"))
    blocks = with_fields(texts, col("text"), fields, lambda: cut_up)
    routed = settled(routes.select("block").distinct(), "routed")
    return look_up(
        blocks.select("digest", inline("blocks")), routed, ["block"], "left_semi"
    )


def _block_spans(blocks: DataFrame, routes: DataFrame, passages: Passages) -> DataFrame:
    """The distinct duplicate spans, as `start` and `end`, of each distinct `block`."""

    @arrow_udf(_SPANS)
    def parse(targets: pa.Array, references: pa.Array, alone: pa.Array) -> pa.Array:
        pairs = zip(as_bytes(targets), as_bytes(references), alone.to_pylist())
        spans = [
            ReferenceBlock(reference.split(), passages.window).duplicate_spans(
                target.split(), same
            )
            for target, reference, same in pairs
        ]
        return pa.array(spans, _SPANS_IN_ARROW)

    targets = blocks.groupBy("block", "words").agg(count("*").alias("copies"))
    targets = settled(targets, "distinct-blocks")
    references = targets.selectExpr("block AS reference", "words AS reference_words")
    pairs = routes.join(references, "reference").join(targets, "block")
    is_itself = (col("block") == col("reference")) & (col("copies") == 1)
    return pairs.select(
        "block", inline(parse("words", "reference_words", is_itself))
    ).distinct()


def _merged(spans: Iterable[Span]) -> list[Span]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _cut(text: bytes, found: list[dict] | None) -> tuple[int, int, list[Span], bytes]:
    words = text.split()
    spans = _merged((span["start"], span["end"]) for span in found or ())
    edges = [0, *(edge for span in spans for edge in span), len(words)]
    kept = [b" ".join(words[a:b]) for a, b in zip(edges[::2], edges[1::2]) if a < b]
    return len(words), sum(end - start for start, end in spans), spans, b" ".join(kept)
