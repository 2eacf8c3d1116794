"""An adaptive radix tree: a sorted map from byte strings, one byte of the key per branch.

Bytes that all keys below a node share are kept in the node as its path. A node's
branches lie in the smallest layout that holds them and move to the next one when it is full.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from os.path import commonprefix
from typing import Any


class Listed:
    """Up to ``room`` branches as a sorted list of bytes beside their nodes."""

    __slots__ = ("room", "bytes", "nodes")

    def __init__(self, room: int = 4):
        self.room, self.bytes, self.nodes = room, bytearray(), []

    def get(self, byte: int) -> Node | None:
        at = bisect_left(self.bytes, byte)
        return self.nodes[at] if at < len(self.bytes) and self.bytes[at] == byte else None

    def add(self, byte: int, node: Node) -> Listed | Indexed:
        """The layout that holds the new branch too: this one or, if it is full, the next."""
        if len(self.nodes) == self.room:
            larger = Listed(16) if self.room == 4 else Indexed()
            for old in self.items():
                larger.add(*old)
            return larger.add(byte, node)
        at = bisect_left(self.bytes, byte)
        self.bytes.insert(at, byte)
        self.nodes.insert(at, node)
        return self

    def items(self) -> Iterator[tuple[int, Node]]:
        return zip(self.bytes, self.nodes)


class Indexed:
    """Up to 48 branches in the order they came, with each byte's place in a table."""

    __slots__ = ("places", "nodes")

    def __init__(self):
        self.places, self.nodes = bytearray(256), []

    def get(self, byte: int) -> Node | None:
        place = self.places[byte]
        return self.nodes[place - 1] if place else None

    def add(self, byte: int, node: Node) -> Indexed | Direct:
        if len(self.nodes) == 48:
            larger = Direct()
            for old in self.items():
                larger.add(*old)
            return larger.add(byte, node)
        self.nodes.append(node)
        self.places[byte] = len(self.nodes)
        return self

    def items(self) -> Iterator[tuple[int, Node]]:
        return ((byte, self.nodes[place - 1]) for byte, place in enumerate(self.places) if place)


class Direct:
    """A place for each of the 256 bytes."""

    __slots__ = ("nodes",)

    def __init__(self):
        self.nodes: list[Node | None] = [None] * 256

    def get(self, byte: int) -> Node | None:
        return self.nodes[byte]

    def add(self, byte: int, node: Node) -> Direct:
        self.nodes[byte] = node
        return self

    def items(self) -> Iterator[tuple[int, Node]]:
        return ((byte, node) for byte, node in enumerate(self.nodes) if node)


class Node:
    """Shared bytes, the value of the key that ends after them (None: no key does), and the branches."""

    __slots__ = ("path", "value", "branches")

    def __init__(self, path: bytes = b"", value: Any = None):
        self.path, self.value, self.branches = path, value, Listed()

    def split(self, at: int) -> None:
        """Keep the first ``at`` bytes of the path; a new node below takes the rest and all that hung here."""
        below = Node(self.path[at + 1:], self.value)
        below.branches = self.branches
        byte, self.path, self.value, self.branches = self.path[at], self.path[:at], None, Listed()
        self.branches.add(byte, below)


class RadixTree:
    """Maps byte strings to values other than None."""

    def __init__(self):
        self.root: Node | None = None

    def __setitem__(self, key: bytes, value: Any) -> None:
        if self.root is None:
            self.root = Node(key, value)
            return
        node, rest = self.root, key
        while True:
            if not rest.startswith(node.path):
                node.split(len(commonprefix([node.path, rest])))
            rest = rest[len(node.path):]
            if not rest:
                node.value = value
                return
            below = node.branches.get(rest[0])
            if below is None:
                node.branches = node.branches.add(rest[0], Node(rest[1:], value))
                return
            node, rest = below, rest[1:]

    def prefixes(self, width: int) -> Iterator[tuple[int, bytes, Any]]:
        """Every distinct prefix of the keys that is a multiple of ``width`` long, the empty one first.

        Gives the number of the prefix one ``width`` shorter (-1 for none), the last ``width``
        bytes, and the value of the key that ends there. Prefixes come in the order of the keys.
        """
        if self.root is None:
            return
        yield -1, b"", self.root.value if not self.root.path else None
        count, waiting = 1, [(0, self.root.path, self.root)]
        while waiting:
            parent, fresh, node = waiting.pop()
            for end in range(width, len(fresh) + 1, width):
                yield parent, fresh[end - width:end], node.value if end == len(fresh) else None
                parent, count = count, count + 1
            fresh = fresh[len(fresh) - len(fresh) % width:]
            waiting += reversed([(parent, fresh + bytes([byte]) + below.path, below) for byte, below in node.branches.items()])
