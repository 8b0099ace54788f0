"""A compressed radix trie of byte strings that spills subtrees to stay within a memory budget."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import compress, count
from operator import ne

# Approximate memory overhead, excluding the label bytes.
_KEY_BYTES = 600
_ID_BYTES = 40


@dataclass(slots=True)
class TrieEntry:
    """The ids inserted under one key and the number of rows they represent."""

    smallest_id: int
    rows: int = 0
    ids: list[int] = field(default_factory=list)


@dataclass(slots=True)
class _Node:
    label: bytes
    weight: int = 0
    children: dict[int, "_Node"] = field(default_factory=dict)
    terminal: TrieEntry | None = None
    is_spilled: bool = False


class PatriciaTrie:
    """A trie that stores common prefixes once and compares keys byte for byte."""

    def __init__(self) -> None:
        self._root = _Node(b"")

    @property
    def weight(self) -> int:
        """Estimated memory usage of the trie, in bytes."""
        return self._root.weight

    def insert(self, key: bytes, ids: list[int], row_count: int) -> bool:
        """Add `ids` and `row_count` under `key`, or return False if its subtree was spilled."""
        path = [self._root]
        depth = 0
        added_bytes = _ID_BYTES * len(ids)
        while depth < len(key):
            siblings = path[-1].children
            node = siblings.get(key[depth])
            if node is None:
                node = siblings[key[depth]] = _Node(key[depth:])
                added_bytes += len(node.label)
            elif node.is_spilled:
                return False
            elif not key.startswith(node.label, depth):
                node = siblings[key[depth]] = _split_node(node, memoryview(key)[depth:])
            path.append(node)
            depth += len(node.label)

        if path[-1].terminal is None:
            path[-1].terminal = TrieEntry(ids[0])
            added_bytes += _KEY_BYTES
        terminal = path[-1].terminal
        terminal.smallest_id = min(terminal.smallest_id, *ids)
        terminal.rows += row_count
        terminal.ids += ids
        for node in path:
            node.weight += added_bytes
        return True

    def items(self) -> Iterator[tuple[bytes, TrieEntry]]:
        """Iterate over all (key, entry) pairs in the trie."""
        return _iter_items(self._root, b"")

    def spill(self) -> Iterator[tuple[bytes, TrieEntry]]:
        """Evict a large subtree, return its items, and reject future inserts under it.

        The last remaining key is never evicted, so every trie resolves at least one key.
        """
        path = [self._root]
        while 2 * path[-1].weight > self.weight and (
            candidates := [
                child for child in path[-1].children.values() if child.weight
            ]
        ):
            path.append(max(candidates, key=lambda child: child.weight))
        *ancestors, subtree = path
        if not any(
            _has_other_keys(node, child) for node, child in zip(ancestors, path[1:])
        ):
            return iter(())
        ancestors[-1].children[subtree.label[0]] = _Node(
            subtree.label[:1], is_spilled=True
        )
        freed_bytes = subtree.weight
        for node in reversed(ancestors):
            if not _has_other_keys(node, subtree):
                freed_bytes = node.weight
            node.weight -= freed_bytes
        return _iter_items(subtree, b"".join(node.label for node in ancestors))


def _split_node(node: _Node, key_suffix: memoryview) -> _Node:
    """Split `node` after its label's common prefix with `key_suffix` and return the new parent."""
    prefix_len = next(
        compress(count(), map(ne, node.label, key_suffix)), len(key_suffix)
    )
    parent = _Node(node.label[:prefix_len], node.weight, {node.label[prefix_len]: node})
    node.label, node.weight = node.label[prefix_len:], node.weight - prefix_len
    return parent


def _has_other_keys(node: _Node, child: _Node) -> bool:
    siblings = (sibling for sibling in node.children.values() if sibling is not child)
    return node.terminal is not None or any(sibling.weight for sibling in siblings)


def _iter_items(root: _Node, prefix: bytes) -> Iterator[tuple[bytes, TrieEntry]]:
    stack = [(prefix, root)]
    while stack:
        prefix, node = stack.pop()
        key = prefix + node.label
        if node.terminal:
            yield key, node.terminal
        stack += ((key, child) for child in node.children.values())
