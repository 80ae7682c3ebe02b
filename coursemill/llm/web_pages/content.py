"""Identify the wrapper slots that contain article content."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

from coursemill.llm.web_pages.markup import (
    CONTAINER_TAGS,
    CONTENT_KEYWORDS,
    BOILERPLATE_KEYWORDS,
    HEADING_TAGS,
)
from coursemill.llm.web_pages.wrappers import GROUP, Node, Slot

MIN_TEMPLATE_OCCURRENCES = 3
MAX_LINK_DENSITY = 0.8
MIN_PROSE_RATIO = 0.2

_PROSE_TAGS = HEADING_TAGS | {"p"}


class _Element(NamedTuple):
    identity: int
    label: str
    tag: str
    words: frozenset[str]


class _SlotLocation(NamedTuple):
    """A slot populated by the page, with its ancestor elements from outermost to innermost."""

    path: tuple[_Element, ...]
    slot: Slot
    template: bool

    def within(self, *keywords: str) -> bool:
        return any(not element.words.isdisjoint(keywords) for element in self.path)


def find_article_blocks(wrapper: Node, n_pages: int) -> list[int]:
    """Return the indices of a page's article blocks, given the host wrapper aligned with the page.

    Slots are weighted by their mean text length across the host, so longer articles help locate
    short ones. Template text and link lists inside the article are excluded.
    """
    places = _remove_boilerplate(list(_iter_slot_locations(wrapper, (), n_pages)))
    places = [place for place in places if _has_tag(place.path, "main")] or places
    selected = _find_article_element(places) or _find_main_region(places)
    if not any(place.within("h1") for place in selected):
        selected += list(filter(_is_headline, places))[-1:]
    if any(not place.template for place in selected):
        selected = [
            place for place in selected if not place.template or place.within("h1")
        ]
    return sorted(
        block
        for place in selected
        if not _is_menu(place)
        for block in place.slot.blocks
    )


def _iter_slot_locations(
    node: Node, path: tuple[_Element, ...], n_pages: int
) -> Iterator[_SlotLocation]:
    for child in node.children:
        if slot := child.slot:
            is_frequent = slot.sightings > max(MIN_TEMPLATE_OCCURRENCES, n_pages / 2)
            if slot.blocks:
                yield _SlotLocation(
                    path, slot, is_frequent and slot.lowest_hash == slot.highest_hash
                )
        elif child.label == GROUP:
            yield from _iter_slot_locations(child, path, n_pages)
        else:
            label_parts = child.label.split(".")
            element = _Element(
                id(child), child.label, label_parts[0], frozenset(label_parts)
            )
            yield from _iter_slot_locations(child, (*path, element), n_pages)


def _content_weight(places: Iterable[_SlotLocation]) -> float:
    """Return the mean number of non-link characters per page. Template text only breaks ties."""
    return sum(
        (slot.chars - slot.link_chars) / slot.sightings * (1e-6 if is_template else 1)
        for _, slot, is_template in places
    )


def _group_locations(
    places: list[_SlotLocation], get_keys: Callable[[_SlotLocation], Iterable]
) -> dict:
    groups = defaultdict(list)
    for place in places:
        for key in get_keys(place):
            groups[key].append(place)
    return groups


def _remove_boilerplate(places: list[_SlotLocation]) -> list[_SlotLocation]:
    """Drop slots inside elements that match a boilerplate keyword.

    A matching element is kept as a layout container if it contains the headline or ``main``, and
    most of the remaining text.
    """
    flagged = _group_locations(
        places,
        lambda p: (e for e in p.path if not e.words.isdisjoint(BOILERPLATE_KEYWORDS)),
    )
    containers = {
        element
        for element, descendants in flagged.items()
        if any(
            _is_headline(p) or _has_tag(p.path[p.path.index(element) :], "main")
            for p in descendants
        )
    }
    places = [
        place
        for place in places
        if (flagged.keys() - containers).isdisjoint(place.path)
    ]
    low_content = {
        e
        for e in containers
        if 2 * _content_weight(p for p in places if e in p.path)
        <= _content_weight(places)
    }
    return [place for place in places if low_content.isdisjoint(place.path)]


def _has_tag(path: Iterable[_Element], tag: str) -> bool:
    return any(element.tag == tag for element in path)


def _is_headline(place: _SlotLocation) -> bool:
    """Check whether a slot is an article headline.

    An ``h1`` in the page header is treated as the site name unless its text is known to vary.
    """
    if place.template or not _has_tag(place.path, "h1"):
        return False
    text_varies = place.slot.lowest_hash != place.slot.highest_hash
    return (
        text_varies
        or place.within(*CONTENT_KEYWORDS)
        or not place.within("header", "banner")
    )


def _find_article_element(places: list[_SlotLocation]) -> list[_SlotLocation]:
    """Return the slots of the best outermost ``article`` with an ``h1``, or else enough text."""
    articles = _group_locations(
        places, lambda p: [e for e in p.path if e.tag == "article"][:1]
    ).values()
    with_headline = [
        article for article in articles if any(place.within("h1") for place in article)
    ]
    best = max(with_headline or articles, key=_content_weight, default=[])
    return (
        best
        if with_headline
        or _content_weight(best) >= MIN_PROSE_RATIO * _content_weight(places)
        else []
    )


def _find_main_region(places: list[_SlotLocation]) -> list[_SlotLocation]:
    """Descend into the container with the highest content weight until it directly contains prose.

    Sibling sections, and sibling containers with the same class, are treated as one region.
    """

    def get_container_keys(place: _SlotLocation) -> list:
        for element in place.path[depth : depth + 1]:
            if element.tag in CONTAINER_TAGS:
                group_by_label = (
                    element.label != element.tag or element.tag == "section"
                )
                return [element.label if group_by_label else element]
        return [None]

    places, depth = [place for place in places if not place.within("header")], 0
    while True:
        branches = _group_locations(places, get_container_keys)
        prose = branches.pop(None, [])
        has_headline_and_body = (
            any(place.within("h1") for place in prose) and len(prose) > 1
        )
        if (
            not branches
            or has_headline_and_body
            or _content_weight(prose) >= MIN_PROSE_RATIO * _content_weight(places)
        ):
            return places
        places, depth = max(branches.values(), key=_content_weight), depth + 1


def _is_menu(place: _SlotLocation) -> bool:
    is_prose = place.path and place.path[-1].tag in _PROSE_TAGS
    return not is_prose and place.slot.link_chars > MAX_LINK_DENSITY * place.slot.chars
