"""Task-local Jaccard similarity join using a tree of OR-combined bitmap signatures."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from touchline.llm.texts import Ragged

_BITS_PER_TOKEN = 16

# The row indices of two similar sets, followed by their intersection size.
Link = tuple[int, int, int]


@dataclass(slots=True)
class _Node:
    """The combined signature and size bounds of all sets in a subtree."""

    first: int
    count: int
    bitmap: int
    min_size: int
    # Per-set maximums: tokens shared with any other set, and tokens lost to bit collisions.
    max_size: int
    max_hidden: int
    left: "_Node | None" = None
    right: "_Node | None" = None
    united: bool = False


class SignatureTree:
    """Finds pairs of similar `sets`, or the connected components that those pairs form.

    Two sets are similar if their Jaccard similarity is at least `threshold_percent`. A node pair is
    expanded only if the overlap bound from its bitmaps and size ranges reaches the threshold and
    its sets are not already known to be connected. Candidate leaf pairs are verified exactly.
    """

    def __init__(self, sets: Ragged, threshold_percent: int):
        self._sets = sets
        self._percent = threshold_percent
        self._leaders = list(range(len(sets.sizes)))
        self.comparisons = 0

    def groups(self) -> np.ndarray:
        """Return the row index of each set's component representative (its union-find root)."""
        for row, other_row, _ in self.links():
            self._leaders[self._leader(other_row)] = self._leader(row)
        roots = np.array([self._leader(row) for row in range(len(self._leaders))])
        self._leaders = list(range(len(roots)))
        return roots

    def links(self) -> Iterator[Link]:
        """Yield each similar pair once."""
        leaves = self._leaves()
        root = _build_tree(leaves)
        if candidates := [leaf for leaf in leaves if self._may_link(leaf, root)]:
            yield from self._links_within(_build_tree(candidates))

    def links_from(self, mask: np.ndarray) -> Iterator[Link]:
        """Yield each similar pair in which exactly one set is selected by `mask`."""
        leaves = self._leaves()
        sides = [
            [leaf for leaf in leaves if mask[leaf.first] == side]
            for side in (True, False)
        ]
        if all(sides):
            yield from self._links_across(*map(_build_tree, sides))

    def _leaves(self) -> list[_Node]:
        _, tokens, doc_freqs = np.unique(
            self._sets.values, return_inverse=True, return_counts=True
        )
        # A token unique to one set counts towards that set's size but needs no bit.
        n_shared = np.count_nonzero(doc_freqs > 1)
        width = max(
            1, min(n_shared, _BITS_PER_TOKEN * len(tokens) // len(self._leaders))
        )
        token_bits = np.full(len(doc_freqs), -1)
        token_bits[np.argsort(-doc_freqs)[:n_shared]] = (
            width - 1 - np.arange(n_shared) % width
        )

        leaves = []
        for row, bits in enumerate(
            np.split(token_bits[tokens], self._sets.bounds[1:-1])
        ):
            shared = bits[bits >= 0]
            bit_mask = np.zeros(width, bool)
            bit_mask[shared] = True
            bitmap = int.from_bytes(
                np.packbits(bit_mask, bitorder="little").tobytes(), "little"
            )
            n_collisions = len(shared) - bitmap.bit_count()
            leaves.append(
                _Node(row, 1, bitmap, len(bits), len(shared), n_collisions, united=True)
            )
        # Frequent tokens get the high bits, so sorting groups similar sets, with central ones
        # first. Most sets then merge into their component early and are never compared again.
        return sorted(leaves, key=lambda leaf: leaf.bitmap, reverse=True)

    def _links_within(self, node: _Node) -> Iterator[Link]:
        if not self._is_united(node):
            yield from self._links_within(node.left)
            yield from self._links_across(node.left, node.right)
            yield from self._links_within(node.right)

    def _links_across(self, node: _Node, other: _Node) -> Iterator[Link]:
        stack = [(node, other)]
        while stack:
            node, other = stack.pop()
            if not self._may_link(node, other) or self._are_united(node, other):
                continue
            if node.count < other.count:
                node, other = other, node
            if node.count > 1:
                stack += (node.right, other), (node.left, other)
                continue
            overlap = self._overlap(node.first, other.first)
            if self._suffices(overlap, node.min_size + other.min_size):
                yield node.first, other.first, overlap

    def _may_link(self, node: _Node, other: _Node) -> bool:
        bound = (node.bitmap & other.bitmap).bit_count() + min(
            node.max_hidden, other.max_hidden
        )
        overlap = min(bound, node.max_size, other.max_size)
        return self._suffices(
            overlap, max(overlap, node.min_size) + max(overlap, other.min_size)
        )

    def _overlap(self, row: int, other_row: int) -> int:
        self.comparisons += 1
        values = self._sets.values
        bounds = self._sets.bounds
        tokens, other_tokens = (
            values[bounds[i] : bounds[i + 1]] for i in (row, other_row)
        )
        return len(np.intersect1d(tokens, other_tokens, assume_unique=True))

    def _suffices(self, overlap: int, size_sum: int) -> bool:
        return 100 * overlap >= self._percent * (size_sum - overlap)

    def _is_united(self, node: _Node) -> bool:
        node.united = node.united or self._are_united(node.right, node.left)
        return node.united

    def _are_united(self, node: _Node, other: _Node) -> bool:
        same_component = self._leader(node.first) == self._leader(other.first)
        return same_component and self._is_united(node) and self._is_united(other)

    def _leader(self, row: int) -> int:
        parents = self._leaders
        while parents[row] != row:
            parents[row] = parents[parents[row]]
            row = parents[row]
        return row


def _build_tree(leaves: Sequence[_Node]) -> _Node:
    if len(leaves) == 1:
        return leaves[0]
    left = _build_tree(leaves[: len(leaves) // 2])
    right = _build_tree(leaves[len(leaves) // 2 :])
    return _Node(
        first=left.first,
        count=len(leaves),
        bitmap=left.bitmap | right.bitmap,
        min_size=min(left.min_size, right.min_size),
        max_size=max(left.max_size, right.max_size),
        max_hidden=max(left.max_hidden, right.max_hidden),
        left=left,
        right=right,
    )
