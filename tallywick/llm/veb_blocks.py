"""Small Merkle trees stored as flat arrays in van Emde Boas layout.

A tree is split at half its height. The top subtree is stored first, followed by the bottom subtrees from left to
right, each laid out recursively. The layout is cache-oblivious: a leaf-to-root path and its siblings touch few
contiguous ranges of the array for any cache line or page size. Node addresses are computed, so no pointers are stored.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallywick.llm.arrays import lengths_to_offsets, pack_binary, concat_ranges

DIGEST = np.dtype("V32")
_HEX_DIGEST = np.dtype("V64")


def _as_hex(digests: np.ndarray) -> np.ndarray:
    return np.frombuffer(digests.tobytes().hex().encode(), _HEX_DIGEST)


def compute_tree_height(n_leaves: int, fanout: int) -> int:
    """Return the minimum height of a tree with the given ``fanout`` that holds ``n_leaves`` leaves."""
    height = 0
    while fanout**height < n_leaves:
        height += 1
    return height


@dataclass(frozen=True)
class BlockShape:
    """The shape of a left-filled tree with all leaves at depth ``height``. Empty subtrees are not stored."""

    fanout: int
    height: int
    n_leaves: int

    def width(self, depth: int) -> int:
        """Return the number of nodes at ``depth``."""
        return -(-self.n_leaves // self.fanout ** (self.height - depth))

    def address(self, depth: int, index: np.ndarray) -> np.ndarray:
        """Return the array positions of the nodes at ``depth`` with the given left-to-right indices."""
        address, root_depth, levels = np.zeros_like(index), 0, self.height + 1
        while levels > 1:
            top_levels = levels // 2
            if depth < root_depth + top_levels:
                levels = top_levels
                continue
            # Skip the top subtree, which may be incomplete, and the bottom subtrees to the left, which are complete.
            root, subtree_index = np.divmod(
                index // self.fanout ** (depth - root_depth - top_levels),
                self.fanout**top_levels,
            )
            for level in range(top_levels):
                address += np.minimum(
                    self.width(root_depth + level) - root * self.fanout**level,
                    self.fanout**level,
                )
            root_depth, levels = root_depth + top_levels, levels - top_levels
            address += subtree_index * sum(
                self.fanout**level for level in range(levels)
            )
        return address

    def build(self, leaves: np.ndarray) -> np.ndarray:
        """Return all nodes, root first. A parent is the SHA-256 of its children's hex digests, even for one child."""
        addresses = [
            self.address(depth, np.arange(self.width(depth)))
            for depth in range(self.height + 1)
        ]
        nodes = np.empty(sum(map(len, addresses)), DIGEST)
        nodes[addresses[-1]] = leaves
        for depth in reversed(range(self.height)):
            children = _as_hex(nodes[addresses[depth + 1]])
            sibling_groups = (
                children[start : start + self.fanout]
                for start in range(0, len(children), self.fanout)
            )
            parents = b"".join(
                hashlib.sha256(group.tobytes()).digest() for group in sibling_groups
            )
            nodes[addresses[depth]] = np.frombuffer(parents, DIGEST)
        return nodes

    def siblings(
        self, nodes: np.ndarray, leaf_indices: np.ndarray
    ) -> Iterator[tuple[pa.Array, pa.Array]]:
        """Yield the hex digests of the left and right siblings on each leaf's path, level by level from the bottom."""
        for depth in range(self.height, 0, -1):
            index, inverse = np.unique(
                leaf_indices // self.fanout ** (self.height - depth),
                return_inverse=True,
            )
            start = index - index % self.fanout
            end = np.minimum(start + self.fanout, self.width(depth))
            left = self._between(nodes, depth, start, index)
            right = self._between(nodes, depth, index + 1, end)
            yield left.take(inverse), right.take(inverse)

    def _between(
        self, nodes: np.ndarray, depth: int, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Array:
        digests = nodes[self.address(depth, concat_ranges(starts, ends - starts))]
        return pack_binary(
            _as_hex(digests), lengths_to_offsets(ends - starts), pa.string()
        )
