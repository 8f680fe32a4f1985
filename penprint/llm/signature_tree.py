"""Similarity self-join over a bounded group of shingle sets, using dual-tree traversal of a signature tree."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from penprint.llm.ragged import lengths_to_offsets

BITS_PER_SHINGLE = 8


@dataclass(slots=True)
class Node:
    """A tree node that summarises its sets by the bitwise OR of their bitmaps and the range of their sizes.

    Bitmaps include only shingles that occur in at least two sets of the group. ``max_shared`` is the maximum number
    of such shingles in one set, and ``max_hidden`` the maximum number that one set lost to bit collisions. ``united``
    is true when all the sets are known to be in the same connected component as ``member``.
    """

    bitmap: int
    min_size: int
    max_size: int
    max_shared: int
    max_hidden: int
    member: int
    n_sets: int = 1
    children: tuple["Node", ...] = ()
    united: bool = True

    @classmethod
    def over(cls, nodes: Sequence["Node"]) -> "Node":
        if len(nodes) == 1:
            return nodes[0]
        left = cls.over(nodes[: len(nodes) // 2])
        right = cls.over(nodes[len(nodes) // 2 :])
        return cls(
            left.bitmap | right.bitmap,
            min(left.min_size, right.min_size),
            max(left.max_size, right.max_size),
            max(left.max_shared, right.max_shared),
            max(left.max_hidden, right.max_hidden),
            left.member,
            len(nodes),
            (left, right),
            united=False,
        )

    def max_overlap(self, other: "Node") -> int:
        """Return an upper bound on the intersection size of any set in this node with any set in ``other``."""
        bitmap_bound = (self.bitmap & other.bitmap).bit_count() + min(
            self.max_hidden, other.max_hidden
        )
        return min(bitmap_bound, self.max_shared, other.max_shared)


class SignatureTree:
    """A tree over non-empty sorted sets in one flat array. Sets with equal ``classes`` are already connected."""

    def __init__(
        self,
        shingles: np.ndarray,
        sizes: np.ndarray,
        classes: np.ndarray,
        threshold: Fraction,
    ):
        _, inverse, counts = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        is_shared = counts > 1
        shared_ids = np.where(is_shared, np.cumsum(is_shared) - 1, -1)[inverse]
        self._shared = [
            ids[ids >= 0]
            for ids in np.split(shared_ids, lengths_to_offsets(sizes)[1:-1])
        ]
        self._needed = threshold.numerator
        self._out_of = threshold.denominator
        _, roots, component_ids = np.unique(
            classes, return_index=True, return_inverse=True
        )
        self._parents = roots[component_ids].tolist()

        width = max(1, min(is_shared.sum(), BITS_PER_SHINGLE * sizes.max()))
        # Keep known components contiguous. Their smallest shared shingles act as a MinHash to sort similar ones nearby.
        sort_keys = [
            (self._shared[parent][:3].tolist(), sizes[parent], parent)
            for parent in self._parents
        ]
        members = sorted(range(len(sizes)), key=sort_keys.__getitem__)
        self._root = Node.over(
            [self._leaf(member, int(sizes[member]), width) for member in members]
        )

    def _leaf(self, member: int, size: int, width: int) -> Node:
        bits = np.zeros(width, bool)
        shared = self._shared[member]
        bits[shared % width] = True
        bitmap = int.from_bytes(np.packbits(bits).tobytes())
        return Node(
            bitmap, size, size, len(shared), len(shared) - bitmap.bit_count(), member
        )

    def _class_of(self, member: int) -> int:
        while self._parents[member] != member:
            self._parents[member] = self._parents[self._parents[member]]
            member = self._parents[member]
        return member

    def _connected(self, left: Node, right: Node) -> bool:
        return (
            left.united
            and right.united
            and self._class_of(left.member) == self._class_of(right.member)
        )

    def _suffices(self, overlap: int, left: Node, right: Node) -> bool:
        min_union_size = max(
            left.min_size + right.min_size - overlap, left.min_size, right.min_size
        )
        return overlap * self._out_of >= self._needed * min_union_size

    def _within(self, node: Node, spanning: bool) -> Iterator[tuple[int, int, int]]:
        if node.children:
            for child in node.children:
                yield from self._within(child, spanning)
            yield from self._across(*node.children, spanning)
            node.united = self._connected(*node.children)

    def _across(
        self, left: Node, right: Node, spanning: bool
    ) -> Iterator[tuple[int, int, int]]:
        if (spanning and self._connected(left, right)) or not self._suffices(
            left.max_overlap(right), left, right
        ):
            return
        if left.n_sets < right.n_sets:
            left, right = right, left
        if left.children:
            for child in left.children:
                yield from self._across(child, right, spanning)
            left.united = self._connected(*left.children)
            return
        overlap = len(
            np.intersect1d(
                self._shared[left.member],
                self._shared[right.member],
                assume_unique=True,
            )
        )
        if self._suffices(overlap, left, right):
            self._parents[self._class_of(left.member)] = self._class_of(right.member)
            yield left.member, right.member, overlap

    def links(self, spanning: bool) -> Iterator[tuple[int, int, int]]:
        """Yield (left, right, overlap) for all similar pairs, or with ``spanning`` only those that merge components."""
        return self._within(self._root, spanning)
