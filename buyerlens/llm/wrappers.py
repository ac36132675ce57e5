"""Wrapper induction: align the DOM trees of a site's pages into a single tree of slots.

Trees are aligned by simple tree matching (Yang, "Identifying Syntactic Differences Between Two
Programs", 1991): the maximum top-down matching of equal labels that preserves sibling order.
Unmatched subtrees are added to the wrapper so that later pages can match them.
"""

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import accumulate

from xxhash import xxh3_64_intdigest

from buyerlens.llm.dom import PROSE_TAGS, Element

# Above this count, siblings with the same label are treated as a list and share one slot.
_LIST_LENGTH = 8
# Above this many distinct sibling labels, assume they are auto-generated and group by tag instead.
_MAX_LABELS = 64
# A text is constant if it appears on at least this fraction of the pages with text in its slot.
CONSTANT_SHARE = 0.8
# A slot holds rotating boilerplate, such as ads, if at least this fraction of its characters recur.
RECURRING_SHARE = 0.7


@dataclass(eq=False)
class Slot:
    """A wrapper node holding the elements aligned to it across all pages."""

    label: str
    elements: list[Element]
    children: list["Slot"] = field(default_factory=list)

    @classmethod
    def of(cls, elements: list[Element]) -> "Slot":
        """Build a page's slot tree, collapsing paragraphs and lists into one slot per label."""
        children = [child for element in elements for child in element.children]
        counts = Counter(child.label for child in children)
        groups = defaultdict(list)
        for child in children:
            is_text = child.tag in PROSE_TAGS and child.tag not in ("table", "tr", "td")
            should_collapse = (
                is_text or len(elements) > 1 or counts[child.label] > _LIST_LENGTH
            )
            group_key = child.label if should_collapse else child
            groups[group_key if len(counts) <= _MAX_LABELS else child.tag].append(child)
        return cls(
            elements[0].label, elements, [cls.of(group) for group in groups.values()]
        )

    def descendants(self) -> list["Slot"]:
        """Return this slot and all its descendants in preorder."""
        return [
            self,
            *(slot for child in self.children for slot in child.descendants()),
        ]

    def paths(
        self, loose_hash: int = 0, exact_hash: int = 1
    ) -> Iterator[tuple["Slot", int, int]]:
        """Yield this slot and its descendants, each with two path hashes comparable across trees.

        The loose hash covers the labels from the root down, so optional siblings do not affect it.
        The exact hash also includes each node's rank among siblings with the same label.
        """
        yield self, loose_hash, exact_hash
        ranks = Counter()
        for child in self.children:
            ranks[child.label] += 1
            child_exact_hash = stable_hash(exact_hash, child.label, ranks[child.label])
            yield from child.paths(
                stable_hash(loose_hash, child.label), child_exact_hash
            )

    def constant_texts(self, page_by_element: dict[Element, Hashable]) -> set[str]:
        """Return this slot's template texts. Detection requires at least two distinct pages."""
        pages_by_text = defaultdict(set)
        for element in self.elements:
            for block in element.blocks:
                pages_by_text[block.text].add(page_by_element[element])
        char_counts = Counter()
        for text, pages in pages_by_text.items():
            char_counts[len(pages) > 1] += len(text) * len(pages)
        if (
            self.label not in PROSE_TAGS
            and char_counts[True] >= RECURRING_SHARE * char_counts.total()
        ):
            return set(pages_by_text)
        min_pages = max(2, CONSTANT_SHARE * len(set().union(*pages_by_text.values())))
        return {
            text for text, pages in pages_by_text.items() if len(pages) >= min_pages
        }


@dataclass(frozen=True)
class Matching:
    """The matched node count of two trees, and each child pair's indices and subtree matching."""

    size: int
    pairs: Sequence[tuple[int, int, "Matching"]] = ()


def stable_hash(*parts: str | int) -> int:
    """Return a signed 64-bit hash that is deterministic across processes."""
    return xxh3_64_intdigest("\n".join(map(str, parts)).encode(errors="replace")) - (
        1 << 63
    )


def match_trees(left: Slot, right: Slot) -> Matching:
    """Run simple tree matching on two trees whose roots have the same label."""
    positions = defaultdict(list)
    for j, child in enumerate(right.children):
        positions[child.label].append(j)
    # scores[i][j] is the maximum matching size for the first i left and first j right children.
    scores = [[0] * (len(right.children) + 1)]
    child_matchings = {}
    for i, child in enumerate(left.children):
        row = scores[i].copy() if child.label in positions else scores[i]
        for j in positions.get(child.label, ()):
            child_matchings[i, j] = match_trees(child, right.children[j])
            row[j + 1] = max(row[j + 1], scores[i][j] + child_matchings[i, j].size)
        scores.append(row if row is scores[i] else list(accumulate(row, max)))
    pairs = []
    i = len(left.children)
    j = len(right.children)
    while scores[i][j]:
        if scores[i][j] == scores[i - 1][j]:
            i -= 1
        elif scores[i][j] == scores[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j, child_matchings[i, j]))
    return Matching(1 + scores[-1][-1], pairs[::-1])


def induce_wrapper(roots: Sequence[Element]) -> Slot:
    """Build a wrapper by aligning pages in order, assigning each element to exactly one slot."""
    wrapper = Slot(roots[0].label, [])
    for root in roots:
        page = Slot.of([root])
        _merge_into_wrapper(wrapper, page, match_trees(wrapper, page))
    return wrapper


def _merge_into_wrapper(wrapper: Slot, page: Slot, matching: Matching) -> None:
    wrapper.elements += page.elements
    merged, wrapper_pos, page_pos = [], 0, 0
    for i, j, child_matching in matching.pairs:
        _merge_into_wrapper(wrapper.children[i], page.children[j], child_matching)
        merged += [
            *wrapper.children[wrapper_pos:i],
            *page.children[page_pos:j],
            wrapper.children[i],
        ]
        wrapper_pos, page_pos = i + 1, j + 1
    wrapper.children = [
        *merged,
        *wrapper.children[wrapper_pos:],
        *page.children[page_pos:],
    ]
