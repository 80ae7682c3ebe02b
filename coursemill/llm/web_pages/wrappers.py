"""Wrappers: union-free regular expressions over tokens (Crescenzi, Mecca and Merialdo, 2001).

An expression is a sequence of elements, text slots and groups, any of which may be optional or
repeated; alternation is not supported. Aligning two expressions produces one that matches the pages
of both. On a tag mismatch, adjacent repeats become a repeated group and the remaining nodes become
optional. A text mismatch marks the slot as variable; otherwise the text is part of the template.
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import batched
from typing import NamedTuple

from coursemill.llm.web_pages.markup import CLOSE, CONTAINER_TAGS, TEXT

GROUP, PAGE = "()", "page"
MAX_GROUP_LENGTH = 4


class Slot(NamedTuple):
    """Statistics for one text position. ``blocks`` holds its block indices in the current page."""

    sightings: int
    chars: int
    link_chars: int
    lowest_hash: int
    highest_hash: int
    blocks: tuple[int, ...] = ()

    def merged(self, other: "Slot") -> "Slot":
        """Return the combined statistics of both slots."""
        return Slot(
            self.sightings + other.sightings,
            self.chars + other.chars,
            self.link_chars + other.link_chars,
            min(self.lowest_hash, other.lowest_hash),
            max(self.highest_hash, other.highest_hash),
            (*self.blocks, *other.blocks),
        )


class Node(NamedTuple):
    """An element with its label, a ``GROUP`` of siblings, or a ``TEXT`` with its slot."""

    label: str
    children: tuple["Node", ...] = ()
    optional: bool = False
    repeated: bool = False
    slot: Slot | None = None

    def __str__(self) -> str:
        content = " ".join(map(str, self.children))
        body = {TEXT: TEXT, GROUP: f"({content})"}.get(
            self.label
        ) or f"<{self.label} {content}>"
        return body + ["", "?", "+", "*"][self.optional + 2 * self.repeated]

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        yield self
        for child in self.children:
            yield from child.walk()

    def with_slots(self, slots: Iterator[Slot]) -> "Node":
        """Return a copy with its slots replaced by ``slots``, given in document order."""
        children = tuple(child.with_slots(slots) for child in self.children)
        return Node(
            self.label,
            children,
            self.optional,
            self.repeated,
            self.slot and next(slots),
        )


def from_json(text: str) -> Node:
    """Deserialize an expression written with ``json.dumps``."""

    def build_node(
        label: str, children: list, optional: bool, repeated: bool, slot: list
    ) -> Node:
        nodes = tuple(build_node(*child) for child in children)
        return Node(label, nodes, optional, repeated, slot and Slot(*slot))

    return build_node(*json.loads(text))


def build_expression(tokens: Iterable[str]) -> Node:
    """Build the expression for a single page. Its slots have only ``blocks`` populated."""
    stack, block_index = [(PAGE, [])], 0
    for token in tokens:
        if token == TEXT:
            stack[-1][1].append(Node(TEXT, slot=Slot(0, 0, 0, 0, 0, (block_index,))))
            block_index += 1
        elif token == CLOSE:
            label, children = stack.pop()
            stack[-1][1].append(Node(label, _collapse_repeats(children)))
        else:
            stack.append((token, []))
    return Node(PAGE, _collapse_repeats(stack[0][1]))


def align(left: Node, right: Node) -> Node:
    """Merge two nodes with the same label into one that generalizes both."""
    return Node(
        left.label,
        _align_children(left.children, right.children),
        left.optional or right.optional,
        left.repeated or right.repeated,
        left.slot and left.slot.merged(right.slot),
    )


def _labels(nodes: Iterable[Node]) -> list[str]:
    return [node.label for node in nodes]


def _align_children(left: Sequence[Node], right: Sequence[Node]) -> tuple[Node, ...]:
    """Align two node sequences to maximize total affinity. Unmatched nodes become optional."""
    if _labels(left) == _labels(right):
        return tuple(map(align, left, right))
    left, right = _match_repeated_groups(left, right), _match_repeated_groups(
        right, left
    )
    scores = [[0.0] * (len(right) + 1)]
    for node in left:
        prev_row, row = scores[-1], [0.0]
        for index, other in enumerate(right):
            row.append(
                max(
                    row[-1],
                    prev_row[index + 1],
                    prev_row[index] + _affinity(node, other),
                )
            )
        scores.append(row)

    aligned, i, j = [], len(left), len(right)
    while i or j:
        if j and scores[i][j] == scores[i][j - 1]:
            aligned.append(right[j := j - 1]._replace(optional=True))
        elif scores[i][j] == scores[i - 1][j]:
            aligned.append(left[i := i - 1]._replace(optional=True))
        else:
            aligned.append(align(left[i := i - 1], right[j := j - 1]))
    return _collapse_repeats(aligned[::-1])


def _affinity(left: Node, right: Node) -> float:
    if left.label != right.label:
        return 0.0
    left_set = set(_labels(left.children))
    right_set = set(_labels(right.children))
    return (left.label != GROUP) + len(left_set & right_set) / max(
        len(left_set | right_set), 1
    )


def _match_repeated_groups(
    nodes: Sequence[Node], other_nodes: Sequence[Node]
) -> list[Node]:
    """Wrap each sequence of nodes that matches a group in ``other_nodes`` in its own group."""
    patterns = [
        _labels(other.children) for other in other_nodes if other.label == GROUP
    ]
    labels, grouped, index = _labels(nodes), [], 0
    while index < len(nodes):
        size = next(
            (len(p) for p in patterns if labels[index : index + len(p)] == p), 0
        )
        grouped.append(
            Node(GROUP, tuple(nodes[index : index + size])) if size else nodes[index]
        )
        index += size or 1
    return grouped


def _repeat_key(node: Node) -> tuple | str:
    """Return a key for detecting repeated siblings. Containers must also match in structure."""
    if node.label == GROUP or node.label.partition(".")[0] in CONTAINER_TAGS:
        return node.label, *map(_repeat_key, node.children)
    return node.label


def _collapse_repeats(nodes: Sequence[Node]) -> tuple[Node, ...]:
    """Collapse each run of matching siblings or sibling sequences into one repeated node."""
    for period in range(1, MAX_GROUP_LENGTH + 1):
        if len(nodes) < 2 * period:
            break
        keys = [_repeat_key(node) for node in nodes]
        collapsed = []
        start = 0
        while start < len(nodes):
            pattern = keys[start : start + period]
            end = start + period
            while keys[end : end + period] == pattern:
                end += period
            if end == start + period:
                collapsed.append(nodes[start])
                start += 1
                continue
            run = nodes[start:end]
            repeats = (
                run
                if period == 1
                else [Node(GROUP, part) for part in batched(run, period)]
            )
            collapsed.append(_align_all(repeats)._replace(repeated=True))
            start = end
        nodes = collapsed
    return tuple(nodes)


def _align_all(nodes: Sequence[Node]) -> Node:
    """Align nodes by tree reduction to avoid copying a long run's block lists for every node."""
    while len(nodes) > 1:
        nodes = [reduce(align, pair) for pair in batched(nodes, 2)]
    return nodes[0]
