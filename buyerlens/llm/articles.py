"""Article extraction from the pages of a single site, using wrapper induction.

Text that is constant across pages is treated as template. The main content is the slot with the
most varying prose across all pages. Variation alone cannot distinguish an article from rotating
ads or user comments, and is unavailable for a single page, so markup that identifies boilerplate
or the article is also taken into account.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence, Set
from itertools import product
from statistics import fmean
from typing import NamedTuple

from buyerlens.llm.dom import HEADING_TAGS, PROSE_TAGS, Block, Element, parse
from buyerlens.llm.wrappers import Slot, stable_hash, induce_wrapper

# Score multipliers for text inside these elements and for text next to a headline.
_SEMANTIC_TAG_WEIGHTS = {"article": 16, "main": 4}
_HEADLINE_WEIGHT = 4
_MENU_LINK_DENSITY = 0.6


class TextOccurrence(NamedTuple):
    """A text block under one path of its slot. The digest covers both the path and the text."""

    path: int
    digest: int
    chars: int
    may_rotate: bool


def placed_texts(page: str) -> tuple[int, set[TextOccurrence]]:
    """Return the page's article fingerprint and all its candidate template texts."""
    title, root = parse(page)
    _remove_boilerplate(root)
    return _article_fingerprint(title, root), {
        occurrence for *_, occurrence in _iter_block_occurrences(root)
    }


def extract_articles(
    pages: Sequence[str], template_digests: Set[int] = frozenset()
) -> list[str]:
    """Extract the main text of each HTML page, one block per line.

    ``template_digests`` are digests from :func:`placed_texts` that are known to be template text,
    whether or not they repeat across these pages.
    """
    titles, roots = zip(*map(parse, pages), strict=True)
    slots = induce_wrapper(roots).descendants()
    fingerprint_by_element = {}
    for title, root in zip(titles, roots, strict=True):
        elements = root.descendants()
        _remove_boilerplate(root)
        fingerprint_by_element |= dict.fromkeys(
            elements, _article_fingerprint(title, root)
        )
    for slot in slots:
        if constant_texts := slot.constant_texts(fingerprint_by_element):
            for element in slot.elements:
                if not _is_article_prose(element):
                    element.blocks = [
                        b for b in element.blocks if b.text not in constant_texts
                    ]
    for root in roots if template_digests else ():
        template_blocks = defaultdict(set)
        for element, block, occurrence in _iter_block_occurrences(root):
            if occurrence.digest in template_digests:
                template_blocks[element].add(block)
        for element, blocks in template_blocks.items():
            element.blocks = [block for block in element.blocks if block not in blocks]
    slot_by_element = {element: slot for slot in slots for element in slot.elements}
    return [
        "\n".join(_lines(parts)) for parts in _find_articles(roots, slot_by_element)
    ]


def _iter_block_occurrences(
    root: Element,
) -> Iterator[tuple[Element, Block, TextOccurrence]]:
    for slot, loose_path, exact_path in Slot.of([root]).paths():
        # A loose path can merge a boilerplate slot with the article's, so never mark it as rotating.
        paths = (loose_path, False), (exact_path, slot.label not in PROSE_TAGS)
        for element in slot.elements:
            if element.blocks and not _is_article_prose(element):
                for block, (path, may_rotate) in product(element.blocks, paths):
                    digest = stable_hash(path, block.text)
                    yield element, block, TextOccurrence(
                        path, digest, len(block.text), may_rotate
                    )


def _find_articles(
    roots: Sequence[Element], slot_by_element: dict[Element, Slot]
) -> list[list[Element]]:
    """Return the article elements of each page, expanded from its highest-scoring slot.

    A page gets an empty list if that slot mostly falls outside the article on other pages.
    """
    page_scores = [_score_text_containers(root) for root in roots]
    scores_by_slot = defaultdict(list)
    for scores in page_scores:
        for container, score in scores.items():
            scores_by_slot[slot_by_element[container]].append(score)
    means = {slot: fmean(slot_scores) for slot, slot_scores in scores_by_slot.items()}
    candidates = [
        max(scores, key=lambda e: (means[slot_by_element[e]], scores[e]), default=None)
        for scores in page_scores
    ]
    articles = [
        _expand_to_article(candidate) if candidate else [] for candidate in candidates
    ]
    votes = Counter()
    for scores, parts in zip(page_scores, map(set, articles), strict=True):
        article_slots = {
            slot_by_element[e] for e in scores if not parts.isdisjoint(e.ancestors())
        }
        votes.update(article_slots)
        votes.subtract({slot_by_element[e] for e in scores} - article_slots)
    # A rare layout may put its article, including the headline, where other pages have a sidebar.
    accepted = [
        c and (votes[slot_by_element[c]] >= 0 or _has_headline_child(c))
        for c in candidates
    ]
    return [
        parts if is_accepted else []
        for parts, is_accepted in zip(articles, accepted, strict=True)
    ]


def _remove_boilerplate(parent: Element) -> None:
    """Remove boilerplate in place, keeping any form or mislabelled container around the article."""
    parent.children = [
        c for c in parent.children if not c.is_furniture or _wraps_article(c)
    ]
    for child in parent.children:
        if child.children:
            _remove_boilerplate(child)


def _wraps_article(element: Element) -> bool:
    descendants = element.descendants()
    tags = {descendant.tag for descendant in descendants}
    if tags.isdisjoint(("h1", "main")) or element.tag in ("nav", "aside", "footer"):
        return False
    *ancestors, root = element.ancestors()
    if "main" in tags or any(
        ancestor.tag in _SEMANTIC_TAG_WEIGHTS for ancestor in ancestors
    ):
        return True
    if element.parent is not root and _has_multiple_paragraphs(element.parent):
        return True
    has_most_text = _count_non_link_chars(descendants) > _count_content_chars(root)
    return element.tag != "header" and (
        "article" in tags or "p" in tags and has_most_text
    )


def _count_content_chars(element: Element) -> int:
    child_counts = (
        _count_content_chars(child)
        for child in element.children
        if not child.is_furniture
    )
    return _count_non_link_chars([element]) + sum(child_counts)


def _article_fingerprint(title: str, root: Element) -> int:
    """Return a hash shared by versions of an article, so their overlap is not seen as template."""
    elements = root.descendants()
    for element in elements:
        if element.tag == "h1" and element.blocks:
            in_article_tag = any(
                ancestor.tag == "article" for ancestor in element.ancestors()
            )
            if (
                in_article_tag
                or element.parent is not root
                and _has_multiple_paragraphs(element.parent)
            ):
                return stable_hash("headline", title, element.blocks[0].text)
    return stable_hash(
        "texts", *(block.text for element in elements for block in element.blocks)
    )


def _is_article_prose(element: Element) -> bool:
    """Check for plain prose in an ``article``, which is content even if other pages repeat it."""
    while element.label in PROSE_TAGS:
        element = element.parent
    return element.tag == "article"


def _score_text_containers(root: Element) -> dict[Element, int]:
    """Compute a content score for each container that directly holds prose."""
    char_counts = Counter()
    elements = root.descendants()
    text_elements = [element for element in elements if element.blocks]
    sibling_counts = Counter((element.parent, element.tag) for element in elements)
    leaf_counts = Counter(
        (element.parent, element.label)
        for element in text_elements
        if not element.children
    )
    for element in text_elements:
        # Treat text-only siblings with the same label as paragraphs.
        is_paragraph = (
            not element.children and leaf_counts[element.parent, element.label] > 1
        )
        container = element.parent if is_paragraph else element
        while container.tag in PROSE_TAGS and not (
            container.tag == "td" and len(container.children) > 1
        ):
            container = container.parent
        char_counts[container] += _count_non_link_chars([element])
    scores = {}
    for container, count in char_counts.items():
        # Sibling ``article`` elements are teasers or comments, so they get no boost.
        unique_ancestors = (
            e for e in container.ancestors() if sibling_counts[e.parent, e.tag] == 1
        )
        tag_weight = max(
            _SEMANTIC_TAG_WEIGHTS.get(ancestor.tag, 1) for ancestor in unique_ancestors
        )
        nearby = container.children + (
            container.parent.children[:3] if container.parent else []
        )
        has_headline = any(
            e.tag in ("h1", "header") and _has_headline_descendant(e) for e in nearby
        )
        scores[container] = (
            (count + 1) * tag_weight * (_HEADLINE_WEIGHT if has_headline else 1)
        )
    return scores


def _expand_to_article(candidate: Element) -> list[Element]:
    """Expand a candidate to its ``article`` or related siblings, then back to the headline."""
    article_ancestors = [
        ancestor for ancestor in candidate.ancestors() if ancestor.tag == "article"
    ]
    parts = article_ancestors[-1:] or _expand_to_siblings(candidate)
    if any(map(_has_headline_descendant, parts)):
        return parts
    preceding = []
    for ancestor in list(parts[0].ancestors())[: -2 if article_ancestors else -1]:
        siblings = ancestor.parent.children
        for sibling in reversed(siblings[: siblings.index(ancestor)]):
            preceding.append(sibling)
            if _has_headline_descendant(sibling):
                return [*reversed(preceding), *parts]
    return parts


def _expand_to_siblings(candidate: Element) -> list[Element]:
    """Return the candidate and its siblings with the same label or, under a headline, prose."""
    if (parent := candidate.parent) is None:
        return [candidate]
    is_named = candidate.label != candidate.tag or candidate.tag == "section"
    has_headline = parent.parent and _has_headline_child(parent)

    def is_related(sibling: Element) -> bool:
        if sibling.label != candidate.label:
            return has_headline and sibling.tag in PROSE_TAGS
        return (
            is_named
            or has_headline
            and all(child.tag in PROSE_TAGS for child in sibling.children)
        )

    return [
        sibling
        for sibling in parent.children
        if sibling is candidate or is_related(sibling)
    ]


def _lines(elements: Sequence[Element]) -> Iterator[str]:
    for element in elements:
        if _is_menu(element):
            continue
        remaining_nodes = {*element.children, *element.blocks}
        for node in filter(remaining_nodes.__contains__, element.content):
            yield from [node.text] if isinstance(node, Block) else _lines([node])


def _is_menu(element: Element) -> bool:
    """Check for multiple links and a high link density in every non-heading block."""
    if element.tag in HEADING_TAGS or _is_article_prose(element):
        return False
    link_count = 0
    for descendant in element.descendants():
        for block in descendant.blocks:
            if descendant.tag == "h1" or (
                block.link_chars < _MENU_LINK_DENSITY * len(block.text)
                and descendant.tag not in HEADING_TAGS
            ):
                return False
            link_count += block.links
    return link_count > 1


def _has_multiple_paragraphs(element: Element) -> bool:
    return sum(child.tag == "p" for child in element.children) > 1


def _has_headline_child(element: Element) -> bool:
    return any(child.tag == "h1" and child.blocks for child in element.children)


def _has_headline_descendant(element: Element) -> bool:
    return any(
        descendant.tag == "h1" and descendant.blocks
        for descendant in element.descendants()
    )


def _count_non_link_chars(elements: Sequence[Element]) -> int:
    return sum(
        len(b.text) - b.link_chars for element in elements for b in element.blocks
    )
