"""Lenient HTML parser that builds a tree of block elements with text at the leaves, even from malformed markup.

Inline markup is flattened. Scripts, styles and elements whose tags or attributes mark them as boilerplate are dropped:
their content often varies between pages, so cross-page comparison would not detect them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from itertools import dropwhile

# Elements nested deeper than this are merged into their parent, as in browsers.
_MAX_DEPTH = 60

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[!?][^>]*>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Truncate numeric character references: eight digits already exceed Unicode, and Python rejects thousands of digits.
_LONG_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")

# Elements that start a new block of text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre section summary table td th tr ul""".split()
)
# Void elements and document-level wrappers.
_NON_NESTING_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)
# The open elements that each start tag implicitly closes. Every block element also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Elements that never contain the main content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer iframe menu nav noscript select svg template".split()
)
# Keywords in a tag, class, id or role that indicate boilerplate, unless the element contains an <h1> or <main>.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
    cookie cookies footer form header masthead menu modal nav navbar navigation newsletter notice pagination popup
    promo related replies share sidebar social sponsor sponsored subscribe""".split()
)
# ARIA roles of notices and controls.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog dialog menubar search toolbar".split()
)
# Classes such as "has-sidebar" or "comments-open" describe the surrounding layout, not the element's own content.
_LAYOUT_CLASS = re.compile(
    r"(?<![a-z])(?:has|no|with|without|tag|category)[-_]|[-_](?:open|closed|enabled|disabled)$"
)
_ARTICLE_LABEL = re.compile(r"^main\b|(?<![a-z])(?:article|entry|post|story)(?![a-z])")
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z]{2})(?=[A-Z][a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Node:
    """An element with children, or a leaf block with `text`. `size` counts all characters, `linked` those in links."""

    __slots__ = ("tag", "label", "children", "text", "size", "linked", "is_landmark")

    def __init__(
        self,
        tag: str,
        label: str,
        children: list[Node],
        text: str = "",
        link_chars: int = 0,
    ):
        self.tag = tag
        self.label = label
        self.children = children
        self.text = text
        self.size = len(text)
        self.linked = min(link_chars, len(text))
        self.is_landmark = tag in ("h1", "main")
        for child in children:
            self.size += child.size
            self.linked += child.linked
            self.is_landmark |= child.is_landmark

    def blocks(self) -> Iterator[Node]:
        """Yield the text blocks in document order."""
        if self.text:
            yield self
        for child in self.children:
            yield from child.blocks()

    def holds(self, tag: str) -> bool:
        return any(child.tag == tag or child.holds(tag) for child in self.children)


def parse_html(html: str) -> Node:
    """Parse a page into a tree. A node's label is its tag plus its first class or id with digits removed."""
    builder = _TreeBuilder()
    parts = _TOKEN.split(html)
    builder.add_text(parts[0].lstrip("\ufeff"))
    for slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    return builder.finish()


class _OpenElement:
    """An element that has not been closed yet, with the buffered text of its current block."""

    def __init__(
        self,
        tag: str,
        label: str,
        is_hidden: bool = False,
        is_boilerplate_candidate: bool = False,
    ):
        self.tag = tag
        self.label = label
        self.is_hidden = is_hidden
        self.is_suspect = is_boilerplate_candidate
        self.children: list[Node] = []
        self.pending: list[str] = []
        self.size = self.linked = 0

    def add(self, child: Node) -> None:
        self.children.append(child)
        self.size += child.size

    def end_block(self) -> None:
        if self.pending:
            if text := " ".join("".join(self.pending).split()):
                self.add(Node("", "", [], text, self.linked))
            self.pending, self.linked = [], 0

    def as_node(self) -> Node:
        self.end_block()
        if len(self.children) == 1 and not self.children[0].tag and self.tag != "body":
            return Node(
                self.tag, self.label, [], self.children[0].text, self.children[0].linked
            )
        return Node(self.tag, self.label, self.children)


class _TreeBuilder:
    def __init__(self):
        self._open = [_OpenElement("body", "body")]
        self._in_link = False
        self._after_break = False

    def add_text(self, text: str) -> None:
        self._open[-1].pending.append(
            unescape(_LONG_REFERENCE.sub(r"&#\1", text) if "&#" in text else text)
        )
        self._open[-1].linked += len(text) * self._in_link
        self._after_break &= text.isspace()

    def start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag == "hr" or (tag == "br" and self._after_break):
            self._open[-1].end_block()
        elif tag == "br":
            self._open[-1].pending.append(" ")
            self._after_break = True
        elif tag in _BLOCK_TAGS:
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            self._open[-1].end_block()
            self._push(_make_open_element(tag, attributes))
        elif tag not in _NON_NESTING_TAGS and not attributes.endswith("/"):
            element = _make_open_element(tag, attributes)
            if element.is_hidden or element.is_suspect or tag == self._open[-1].tag:
                self._push(element)

    def end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
            return
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                while len(self._open) > depth:
                    self._close()
                break
        if tag in _BLOCK_TAGS:
            self._open[-1].end_block()
            self._in_link = False

    def finish(self) -> Node:
        while len(self._open) > 1:
            self._close()
        return self._open[0].as_node()

    def _push(self, element: _OpenElement) -> None:
        if len(self._open) < _MAX_DEPTH:
            self._open.append(element)

    def _close(self) -> None:
        element = self._open.pop()
        if element.is_hidden:
            return
        node = element.as_node()
        if node.size and not self._is_furniture(node, element.is_suspect):
            self._open[-1].end_block()
            self._open[-1].add(node)

    def _is_furniture(self, node: Node, is_boilerplate_candidate: bool) -> bool:
        """Return whether a just-closed element is boilerplate, based on its content and its open ancestors.

        A header is kept if it contains an article's headline, and a form if it wraps an article. A nested article
        that is shorter than the preceding text of the enclosing article is treated as a user comment.
        """
        if node.tag == "header":
            in_article = any(
                _ARTICLE_LABEL.search(element.label) for element in (node, *self._open)
            )
            return not (in_article and (node.is_landmark or node.holds("h2")))
        if node.is_landmark or (node.tag == "form" and node.holds("article")):
            return False
        if node.tag == "article" and not is_boilerplate_candidate:
            ancestors = dropwhile(lambda element: element.tag != "article", self._open)
            return node.size < sum(element.size for element in ancestors)
        return is_boilerplate_candidate


def _make_open_element(tag: str, attributes: str) -> _OpenElement:
    if not attributes:
        return _OpenElement(
            tag, tag, tag in _BOILERPLATE_TAGS, tag in _BOILERPLATE_WORDS
        )
    normalized = (
        attributes
        if attributes.islower()
        else _CAMEL_CASE_BOUNDARY.sub("-", attributes).lower()
    )
    attr_values = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(normalized)
    }
    identifiers = " ".join(
        attr_values.get(name, "") for name in ("class", "id", "role")
    )
    words = [
        tag,
        *re.findall(
            "[a-z]+",
            " ".join(
                name for name in identifiers.split() if not _LAYOUT_CLASS.search(name)
            ),
        ),
    ]
    is_hidden = (
        tag in _BOILERPLATE_TAGS
        or "hidden" in attr_values
        or bool(_HIDDEN_STYLE.search(attr_values.get("style", "")))
    )
    label = ".".join([tag, *re.sub(r"\d+", "", identifiers).split()[:1]])[:60]
    is_boilerplate_candidate = attr_values.get(
        "role"
    ) in _BOILERPLATE_ROLES or not _BOILERPLATE_WORDS.isdisjoint(words)
    return _OpenElement(tag, label, is_hidden, is_boilerplate_candidate)
