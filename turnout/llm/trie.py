"""A Patricia trie over byte strings that supports evicting individual subtrees."""

from collections import Counter
from collections.abc import Iterator
from typing import Any

import numpy as np

_BYTES_PER_KEY = 600


class Node:
    """A trie node. ``edge`` is the label of its incoming edge; terminal nodes have a ``value``."""

    __slots__ = ("edge", "children", "value")

    def __init__(self, edge: bytes):
        self.edge = edge
        self.children: dict[int, Node] = {}
        self.value: Any = None


class PatriciaTrie:
    """A trie of non-empty keys. Each subtree is identified by the first byte of its keys."""

    def __init__(self):
        self._root = Node(b"")
        self.subtree_bytes: Counter[int] = Counter()
        self.n_bytes = 0

    def terminal(self, key: bytes) -> Node:
        """Return the terminal node for ``key``, creating it if necessary."""
        node, depth = self._root, 0
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = node.children[key[depth]] = Node(key[depth:])
                self._grow(key[0], len(child.edge))
            elif not key.startswith(child.edge, depth):
                prefix_length = _common_prefix_length(child.edge, key[depth:])
                split_node = node.children[key[depth]] = Node(
                    child.edge[:prefix_length]
                )
                child.edge = child.edge[prefix_length:]
                split_node.children[child.edge[0]] = child
                child = split_node
            node, depth = child, depth + len(child.edge)
        if node.value is None:
            self._grow(key[0], _BYTES_PER_KEY)
        return node

    def pop_subtree(self, first_byte: int) -> Iterator[tuple[bytes, Any]]:
        """Remove a subtree and yield its key-value pairs."""
        self.n_bytes -= self.subtree_bytes.pop(first_byte)
        stack = [(b"", self._root.children.pop(first_byte))]
        while stack:
            prefix, node = stack.pop()
            key = prefix + node.edge
            if node.value is not None:
                yield key, node.value
            stack.extend((key, child) for child in node.children.values())

    def _grow(self, first_byte: int, n_bytes: int) -> None:
        self.subtree_bytes[first_byte] += n_bytes
        self.n_bytes += n_bytes


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    mismatches = np.frombuffer(left, np.uint8, length) != np.frombuffer(
        right, np.uint8, length
    )
    return int(mismatches.argmax()) if mismatches.any() else length
