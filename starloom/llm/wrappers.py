"""Wrapper induction: merge the DOM trees of a host's pages into one tree with per-node content statistics.

Trees are aligned by simple tree matching (Yang, 1991). Merging a page into a wrapper and merging two wrappers are
the same operation, so wrappers support partial aggregation. A node with the same text on most pages is template,
and one whose text varies is a slot. The article is the region where slots hold the most text.

A partial wrapper cannot tell what is rare across the whole host, so features are first counted over all pages:
label paths from the root, and the texts at each path. Features on more than half of the pages are marked as common
and never pruned.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Container, Iterator
from itertools import pairwise

import xxhash

from starloom.llm.markup import Node

# Number of same-label siblings kept as separate nodes at each end. The rest collapse into one repeated slot.
_EDGE_SIBLINGS = 2
# Rare nodes cannot be template. This many are kept alongside the common ones to track their mean text size.
_MAX_RARE_SLOTS = 500
# Minimum page count for text inside an article element to be template. Fewer may be duplicates of one article.
_MIN_PAGES_IN_ARTICLE = 3
_MAX_TEMPLATE_SHARE = 0.5
_MAX_LINKED_SHARE = 0.7
_CONSTANT_BLOCK_WEIGHT = -1.0
_PROSE_TAGS = frozenset("h1 h2 h3 h4 h5 h6 p li td".split())
_EMBEDDED_CONTENT_TAGS = frozenset("blockquote dd dl figure li ol ul".split())
_CONTENT_LABEL = re.compile("article|content|entry|main|post|story")


class Slot:
    """A wrapper node that aggregates `count` page nodes with a total of `chars` non-link characters.

    `texts` maps each text hash to its page count. `is_common` is true if most of the host's pages contain its path.
    """

    __slots__ = ("label", "count", "chars", "texts", "children", "nodes", "is_common")

    def __init__(
        self,
        label: str,
        count: int,
        chars: int,
        texts: dict[int, int],
        children: list[Slot],
        nodes=(),
        is_common=False,
    ):
        self.label = label
        self.count = count
        self.chars = chars
        self.texts = texts
        self.children = children
        self.nodes, self.is_common = nodes, is_common

    @classmethod
    def of(cls, *nodes: Node) -> Slot:
        """Build the wrapper for a single page, or the slot for a group of sibling `nodes`."""
        children = [child for node in nodes for child in node.children]
        groups: list[list[Node]] = [[child] for child in children]
        if len(children) > 2 * _EDGE_SIBLINGS + 1:
            totals, seen, repeated_groups, groups = (
                Counter(child.label for child in children),
                Counter(),
                {},
                [],
            )
            for child in children:
                seen[child.label] += 1
                if (
                    not _EDGE_SIBLINGS
                    < seen[child.label]
                    <= totals[child.label] - _EDGE_SIBLINGS
                ):
                    groups.append([child])
                elif child.label in repeated_groups:
                    repeated_groups[child.label].append(child)
                else:
                    groups.append(repeated_groups.setdefault(child.label, [child]))
        texts = {_text_hash(node): 1 for node in nodes if node.text}
        chars = sum(node.size - node.linked for node in nodes if node.text)
        return cls(
            nodes[0].label,
            len(nodes),
            chars,
            texts,
            [cls.of(*group) for group in groups],
            nodes,
        )

    @classmethod
    def loads(cls, text: str) -> Slot:
        def decode(label, count, chars, texts, children, is_common=False) -> Slot:
            return cls(
                label,
                count,
                chars,
                dict(texts),
                [decode(*child) for child in children],
                is_common=is_common,
            )

        return decode(*json.loads(text))

    def dumps(self) -> str:
        def encode(slot: Slot) -> list:
            return [
                slot.label,
                slot.count,
                slot.chars,
                list(slot.texts.items()),
                slot.children,
                slot.is_common,
            ]

        return json.dumps(self, default=encode)

    def walk(self) -> Iterator[Slot]:
        yield self
        for child in self.children:
            yield from child.walk()


# Matched children of two nodes, as (index in the first, index in the second, matching of their own children).
Matching = list[tuple[int, int, "Matching"]]


def match_trees(left: Slot, right: Slot) -> tuple[int, Matching]:
    """Return (weight, matching) for the maximum-weight tree matching that preserves labels, parents and order.

    A matched pair of nodes has weight 1, or 2 if they share a text hash.
    """
    weight = 1 if left.texts.keys().isdisjoint(right.texts) else 2
    if not left.children or not right.children:
        return weight, []
    columns_by_label: dict[str, list[int]] = {}
    for column, child in enumerate(right.children):
        columns_by_label.setdefault(child.label, []).append(column)

    # best[c] is the best matching of the rows so far with the first c columns: (weight, last pair, backpointer).
    best: list[tuple] = [(0, None, None)] * (len(right.children) + 1)
    for row, child in enumerate(left.children):
        for column in reversed(columns_by_label.get(child.label, ())):
            child_weight, submatching = match_trees(child, right.children[column])
            candidate = (
                best[column][0] + child_weight,
                (row, column, submatching),
                best[column],
            )
            for next_column in range(column + 1, len(best)):
                if best[next_column][0] >= candidate[0]:
                    break
                best[next_column] = candidate
    matching, entry = [], best[-1]
    while entry[1]:
        matching.append(entry[1])
        entry = entry[2]
    return weight + best[-1][0], matching[::-1]


def features(page_tree: Slot) -> set[int]:
    """Return hashes of a page's label paths and of the texts at each path."""
    return {
        feature
        for path, slot in _iter_paths(page_tree)
        for feature in (path, *(path ^ text for text in slot.texts))
    }


def mark_common(page_tree: Slot, common_features: Container[int]) -> Slot:
    """Flag the page nodes whose paths are in the host's `common_features`, and drop texts that are not common."""
    for path, slot in _iter_paths(page_tree):
        slot.is_common = path in common_features
        slot.texts = {
            text: page_count
            for text, page_count in slot.texts.items()
            if path ^ text in common_features
        }
    return page_tree


def merge_wrappers(wrapper: Slot, other: Slot) -> Slot:
    """Merge `other` into `wrapper` in place, always keeping common nodes and those on half of the pages so far.

    If there are too many other nodes, the least frequent are pruned and later treated as variable content.
    """
    _merge_slots(wrapper, other, match_trees(wrapper, other)[1])
    slots = list(wrapper.walk())
    rare_counts = [slot.count for slot in slots if not slot.is_common]
    if len(rare_counts) > _MAX_RARE_SLOTS:
        prune_threshold = min(
            sorted(rare_counts)[-_MAX_RARE_SLOTS], (wrapper.count - 1) // 2
        )
        for slot in slots:
            slot.children = [
                child
                for child in slot.children
                if child.is_common or child.count > prune_threshold
            ]
    return wrapper


def build_template(wrapper: Slot) -> Slot:
    """Keep only the constant texts of a fully merged wrapper: those on more than half of the pages (minimum two)."""
    for slot in wrapper.walk():
        slot.texts = {
            text: count
            for text, count in slot.texts.items()
            if count > max(1, wrapper.count / 2)
        }
    return wrapper


def extract_main_blocks(page: Node, template: Slot | None) -> list[str]:
    """Extract the text blocks of a page's article.

    If the template removes every block, the host's pages are duplicates, so extraction is retried without it.
    """
    weights = {
        block: float(block.size - block.linked) for block in _iter_non_link_blocks(page)
    }
    if template:
        page_tree = Slot.of(page)
        _apply_template(
            template, page_tree, match_trees(template, page_tree)[1], weights, False
        )
        weights = {
            block: weight
            for block, weight in weights.items()
            if weight != _CONSTANT_BLOCK_WEIGHT
        }
    selected = {
        block
        for node in _find_content_region(page, weights)
        for block in node.blocks()
        if block in weights
    }
    if not selected:
        return extract_main_blocks(page, None) if template else []

    blocks, headline = [], None
    for block in weights:
        if block in selected:
            blocks.append(block)
        elif block.tag == "h1" and not blocks:
            headline = block
    if headline and not any(block.tag == "h1" for block in blocks):
        blocks.insert(0, headline)
    return [block.text for block in blocks]


def _text_hash(node: Node) -> int:
    return xxhash.xxh3_64_intdigest(node.text.encode())


def _iter_paths(slot: Slot, parent_hash: int = 0) -> Iterator[tuple[int, Slot]]:
    path_hash = xxhash.xxh3_64_intdigest(slot.label.encode(), parent_hash)
    yield path_hash, slot
    for child in slot.children:
        yield from _iter_paths(child, path_hash)


def _merge_slots(slot: Slot, other: Slot, matching: Matching) -> None:
    slot.count += other.count
    slot.chars += other.chars
    for text_hash, page_count in other.texts.items():
        slot.texts[text_hash] = slot.texts.get(text_hash, 0) + page_count

    children, next_left, next_right = [], 0, 0
    for left, right, submatching in matching:
        _merge_slots(slot.children[left], other.children[right], submatching)
        children += [
            *slot.children[next_left:left],
            *other.children[next_right:right],
            slot.children[left],
        ]
        next_left, next_right = left + 1, right + 1
    slot.children = children + slot.children[next_left:] + other.children[next_right:]


def _iter_non_link_blocks(node: Node) -> Iterator[Node]:
    """Yield text blocks in document order, skipping link lists."""
    for child in node.children:
        if (
            child.linked <= _MAX_LINKED_SHARE * child.size
            or child.tag in _PROSE_TAGS
            or child.is_landmark
        ):
            yield from [child] if child.text else _iter_non_link_blocks(child)


def _apply_template(
    slot: Slot,
    page_tree: Slot,
    matching: Matching,
    weights: dict[Node, float],
    in_article: bool,
) -> None:
    """Flag the page's constant blocks in `weights`, and weight the others by their slot's mean text size.

    A mostly constant article is a near-duplicate of other pages rather than template, so it is kept intact.
    """
    for node in page_tree.nodes:
        if node in weights:
            page_count = slot.texts.get(_text_hash(node), 0) if slot.texts else 0
            is_constant = (
                page_count >= _MIN_PAGES_IN_ARTICLE and node.tag != "h1"
                if in_article
                else page_count > 0
            )
            weights[node] = (
                _CONSTANT_BLOCK_WEIGHT if is_constant else slot.chars / slot.count
            )
    is_article = page_tree.nodes[0].tag == "article"
    for left, right, submatching in matching:
        _apply_template(
            slot.children[left],
            page_tree.children[right],
            submatching,
            weights,
            in_article or is_article,
        )
    if is_article:
        constant_blocks = [
            block
            for node in page_tree.nodes
            for block in node.blocks()
            if weights.get(block) == _CONSTANT_BLOCK_WEIGHT
        ]
        if sum(
            block.size for block in constant_blocks
        ) > _MAX_TEMPLATE_SHARE * _mean_slot_size(slot):
            weights.update({block: float(block.size) for block in constant_blocks})


def _mean_slot_size(slot: Slot) -> float:
    return sum(node.chars for node in slot.walk()) / slot.count


def _find_content_region(page: Node, weights: dict[Node, float]) -> list[Node]:
    """Find the element with the highest direct content weight, expanded to its article or same-label siblings.

    Children that share a label propagate half their weight to the parent. An element gets a bonus if it holds the
    block after the headline or if its label suggests main content.
    """
    lead_block = next(
        (block for previous, block in pairwise(weights) if previous.tag == "h1"), None
    )
    best_score, best_path = 0.0, [page]

    def visit(path: list[Node]) -> float:
        nonlocal best_score, best_path
        node, direct_weight, nested_weights = path[-1], 0.0, Counter()
        for child in node.children:
            if child.text or child.tag in _EMBEDDED_CONTENT_TAGS:
                direct_weight += (
                    weights.get(child, 0) if child.text else visit([*path, child])
                )
            else:
                nested_weights[child.label] += visit([*path, child]) / 2
        if node.tag == "article":
            score = 4 * sum(weights.get(block, 0) for block in node.blocks())
        else:
            bonus = (lead_block in node.children) + bool(
                _CONTENT_LABEL.search(node.label)
            ) / 2
            score = (direct_weight + max(nested_weights.values(), default=0)) * (
                1 + bonus
            )
        if score > best_score:
            best_score, best_path = score, path
        return direct_weight

    visit([page])
    articles = [node for node in best_path if node.tag == "article"]
    if articles:
        return articles[-1:]
    best = best_path[-1]
    if len(best_path) > 1 and (best.label != best.tag or best.tag == "section"):
        return [
            node
            for node in best_path[-2].children
            if node.label == best.label or node.tag in _PROSE_TAGS
        ]
    return [best]
