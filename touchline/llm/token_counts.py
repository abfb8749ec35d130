"""Token counting under a unigram language model, without materializing the tokens.

Texts are split into pre-tokens between any two characters that are never adjacent in a vocabulary
piece. For ordinary text, this yields words and punctuation. The best segmentation of a pre-token's
prefix depends only on that prefix, so each task inserts its distinct pre-tokens into a trie and
runs the Viterbi recurrence once per node, reusing the work for common prefixes. Each pre-token's
terminal node stores its token count.
"""

import math
from array import array
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, replace, when
from sentencepiece import SentencePieceProcessor

from touchline.llm.frames import BatchFunction, sanitize_text, with_computed_columns
from touchline.llm.texts import Ragged, to_python_objects, code_points, split_at_offsets

WORD_START = "▁"
# SentencePiece scores an unknown character this much below its least likely piece.
_UNKNOWN_PENALTY = 10.0
_CODE_POINT_BITS = 21
_SEAM_BITS = 22


@dataclass(frozen=True)
class UnigramModel:
    """Log probabilities by piece. Out-of-vocabulary characters fall back to one token per byte."""

    scores: dict[str, float]

    @classmethod
    def from_file(cls, path: str | Path) -> "UnigramModel":
        """Load a SentencePiece model.

        Unigram models provide their own probabilities. BPE models only provide integer ranks, so
        their pieces are assigned Zipf probabilities and token counts approximate the BPE counts.
        """
        model = SentencePieceProcessor(model_file=str(path))
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        scores = {
            model.id_to_piece(id_): model.get_score(id_)
            for id_ in range(len(model))
            if not any(check(id_) for check in reserved_checks)
        }
        if all(score.is_integer() for score in scores.values()):
            total = sum(1 / rank for rank in range(1, len(scores) + 1))
            scores = {
                piece: -math.log(rank * total) for rank, piece in enumerate(scores, 1)
            }
        return cls(scores)


def count_tokens(
    docs: DataFrame, model: UnigramModel, max_trie_nodes: int = 750_000
) -> DataFrame:
    """Add `n_tokens` and `log_probability` for the most likely segmentation of each full text.

    As in SentencePiece, a space is prepended and spaces are replaced with `WORD_START`. Each task
    resets its trie once it exceeds `max_trie_nodes`, which bounds memory without affecting results.

    Null or empty text has no tokens. Rows are counted independently, including duplicates, without
    a shuffle. Output columns overwrite existing columns of the same name. Empty input yields empty
    output.
    """
    bigrams = {
        piece[i : i + 2] for piece in model.scores for i in range(len(piece) - 1)
    }
    no_split_hashes = _bigram_hashes(
        code_points(pa.array(list(bigrams), pa.string())).values
    )[::2]

    def init_task() -> BatchFunction:
        trie = ViterbiTrie(model)
        can_split = np.ones(1 << _SEAM_BITS, bool)
        can_split[no_split_hashes] = False

        def count_batch(texts: pa.Array) -> list[np.ndarray]:
            if len(trie) > max_trie_nodes:
                trie.clear()
            pre_tokens, bounds = _pre_tokenize(texts, can_split)
            encoded = pre_tokens.dictionary_encode()
            terminals = [
                trie.insert(word.decode())
                for word in to_python_objects(encoded.dictionary)
            ]
            nodes = Ragged(np.array(terminals, int)[encoded.indices.to_numpy()], bounds)
            return [
                nodes.totals(np.asarray(v)[nodes.values])
                for v in (trie.counts, trie.scores)
            ]

        return count_batch

    escaped = concat(
        lit(WORD_START), replace(sanitize_text(), lit(" "), lit(WORD_START))
    )
    text_col = when(col("text") != "", escaped).otherwise("")
    return with_computed_columns(
        docs, text_col, "n_tokens long, log_probability double", init_task
    )


def _bigram_hashes(codes: np.ndarray) -> np.ndarray:
    """Hash each character bigram. A hash collision only results in a longer pre-token."""
    multiplier = np.uint32(0x9E3779B1)
    return (codes[:-1] * multiplier + codes[1:]) * multiplier >> np.uint32(
        32 - _SEAM_BITS
    )


def _pre_tokenize(
    texts: pa.Array, can_split: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    characters = code_points(texts)
    is_boundary = np.ones(len(characters.values) + 1, bool)
    is_boundary[1:-1] = can_split.take(_bigram_hashes(characters.values))
    is_boundary[characters.bounds] = True
    offsets = np.flatnonzero(is_boundary)
    return split_at_offsets(texts, offsets), np.searchsorted(offsets, characters.bounds)


class ViterbiTrie:
    """A trie of words in which each node stores the best score and token count for its prefix."""

    def __init__(self, model: UnigramModel):
        self._unknown = min(model.scores.values(), default=0.0) - _UNKNOWN_PENALTY
        # Suffixes that are not pieces score -inf, so the backward search continues past them.
        self._endings = {
            p[start:]: -math.inf for p in model.scores for start in range(1, len(p))
        }
        self._endings |= model.scores
        self.clear()

    def __len__(self) -> int:
        return len(self.scores)

    def clear(self) -> None:
        self._children, self._terminals = {}, {}
        self.scores, self.counts = array("d", [0.0]), array("q", [0])

    def insert(self, word: str) -> int:
        """Insert `word` and return its terminal node."""
        if node := self._terminals.get(word, 0):
            return node
        children, path = self._children, [0]
        for character in word:
            edge = node << _CODE_POINT_BITS | ord(character)
            if not (node := children.get(edge)):
                node = children[edge] = self._extend(word, path)
            path.append(node)
        self._terminals[word] = node
        return node

    def _extend(self, word: str, path: list[int]) -> int:
        """Add a node below `path` using the best final piece, preferring the longer one on ties."""
        scores = self.scores
        counts = self.counts
        suffix_scores = self._endings
        end = len(path)
        prev_node = path[-1]
        n_tokens = 1
        best_score = suffix_scores.get(word[end - 1], -math.inf)
        if best_score == -math.inf:
            n_tokens = len(word[end - 1].encode())
            best_score = self._unknown
        best_score += scores[prev_node]
        for start in range(end - 2, -1, -1):
            if (score := suffix_scores.get(word[start:end])) is None:
                break
            if (score := score + scores[path[start]]) >= best_score:
                prev_node = path[start]
                n_tokens = 1
                best_score = score
        scores.append(best_score)
        counts.append(counts[prev_node] + n_tokens)
        return len(scores) - 1
