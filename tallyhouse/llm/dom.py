"""Parse HTML into a tree of block elements and align trees using simple tree matching."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# HTML tags grouped by their role in a page.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav"
    " ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg template"
    " video".split()
)
_CONTAINER_TAGS = frozenset("body html main".split())

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies footer header masthead menu nav navbar"
    " navigation newsletter notice popup promo related share sidebar sponsor sponsored".split()
)
# Keywords that indicate a layout modifier rather than boilerplate, as in "has-sidebar".
_LAYOUT_WORDS = frozenset("has no with without".split())

# Deeper elements are attached at this depth, as in browsers. Their text is preserved.
_MAX_DEPTH = 100

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>?
    | <(iframe|noscript|script|style|textarea|title)(?![^\s/>]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Eight digits already exceed the Unicode range, and Python rejects ints with thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# An element's label and the shapes of its children, with identical siblings deduplicated.
TreeShape = tuple[str, tuple]
# The path from the root of a shape to a node, as the child index at each level.
NodePath = tuple[int, ...]


class TextBlock(NamedTuple):
    """A block of text with its node path and its boilerplate (``furniture``) and article flags."""

    place: NodePath
    text: str
    furniture: bool
    in_article: bool


@dataclass(slots=True)
class _Element:
    tag: str
    label: str = ""
    furniture: bool = False
    in_article: bool = False
    # Whether the element is boilerplate for a reason other than being inside a form.
    aside: bool = False
    children: list = field(default_factory=list)
    position: int = 0
    place: NodePath = ()


def parse(html: str) -> tuple[TreeShape, list[TextBlock]]:
    """Parse any string as HTML and return its tree shape and text blocks in document order."""
    builder, offset = _TreeBuilder(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        if match.start() > offset:
            builder.add_text(html[offset : match.start()])
        offset = match.end()
        _, closing_slash, tag, attributes = match.groups()
        if closing_slash:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
    builder.add_text(html[offset:])
    return builder.finish()


def align_trees(shape: TreeShape, exemplar: TreeShape) -> dict[NodePath, NodePath]:
    """Return a maximum node matching that preserves labels, depth and order (Yang, 1991)."""
    if shape[0] != exemplar[0]:
        return {}
    children = shape[1]
    exemplar_children = exemplar[1]
    if children == exemplar_children:
        child_matches = [
            (i, i, align_trees(child, child)) for i, child in enumerate(children)
        ]
    else:
        child_matches = _match_children(
            [
                [align_trees(left, right) for right in exemplar_children]
                for left in children
            ]
        )
    descendant_matches = {
        (i, *a): (j, *b) for i, j, pairs in child_matches for a, b in pairs.items()
    }
    return {(): (), **descendant_matches}


def _match_children(alignments: list[list[dict]]) -> list[tuple[int, int, dict]]:
    """Find the order-preserving pairing of children that maximizes the number of matched nodes."""
    i, j = len(alignments), len(alignments[0]) if alignments else 0
    scores = [[0] * (j + 1) for _ in range(i + 1)]
    for a, row in enumerate(alignments):
        for b, alignment in enumerate(row):
            scores[a + 1][b + 1] = max(
                scores[a][b + 1], scores[a + 1][b], scores[a][b] + len(alignment)
            )
    matches = []
    while scores[i][j]:
        if scores[i][j] == scores[i - 1][j]:
            i -= 1
        elif scores[i][j] == scores[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            matches.append((i, j, alignments[i][j]))
    return matches


def _parse_attributes(attributes: str) -> tuple[str, bool, bool]:
    """Return an element's first class, whether it is boilerplate, and whether its role is main."""
    if not attributes:
        return "", False, False
    values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    names = " ".join(values.get(key, "") for key in ("class", "id", "role")).split()
    word_sets = (set(re.split(r"[^a-z]+", name)) for name in names)
    has_boilerplate_name = any(
        words & _BOILERPLATE_WORDS and not words & _LAYOUT_WORDS for words in word_sets
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    first_class = re.match(r"[a-z_-]*", values.get("class", ""))[0]
    return first_class, has_boilerplate_name or is_hidden, values.get("role") == "main"


class _TreeBuilder:
    """Builds a tree of block elements, closing any tags left open by malformed HTML."""

    def __init__(self) -> None:
        self._open = [_Element("")]
        self._counts = Counter()
        self._blocks: list[tuple[_Element, str, bool]] = []
        self._texts: list[str] = []
        self._in_link, self._has_plain_text = False, False
        # Inline boilerplate, such as a button, is skipped without ending the enclosing block.
        self._muted: list[str] = []
        self._muted_depth = 0

    def add_text(self, text: str) -> None:
        if not self._muted:
            if "&#" in text:
                text = _LONG_CHAR_REF_PATTERN.sub(r"&#\1", text)
            self._texts.append(text := unescape(text))
            if not self._in_link and not self._has_plain_text:
                self._has_plain_text = any(map(str.isalnum, text))

    def open(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            if tag == "br":
                self.add_text(" ")
            elif tag == "hr":
                self._end_block()
            return
        if tag == "a":
            self._in_link = True
            return
        first_class, has_boilerplate_attr, is_main = _parse_attributes(attributes)
        if tag in _BLOCK_TAGS:
            self._open_block(
                tag,
                f"{tag}.{first_class}",
                has_boilerplate_attr,
                is_main or tag == "main",
            )
        elif (
            has_boilerplate_attr or tag in _BOILERPLATE_TAGS or tag in self._muted[:1]
        ) and attributes[-1:] != "/":
            if not self._muted:
                self._muted_depth = len(self._open)
            if not self._muted or self._muted[0] == tag:
                self._muted.append(tag)

    def close(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag in self._muted[:1]:
            self._muted.pop()
        elif self._counts[tag] and tag not in ("body", "html"):
            self._end_block()
            while self._pop() != tag:
                pass

    def finish(self) -> tuple[TreeShape, list[TextBlock]]:
        self._muted.clear()
        self._end_block()
        shape = _build_tree_shape(self._open[0])
        queue = [self._open[0]]
        for element in queue:
            for child in element.children:
                child.place = (*element.place, child.position)
                queue.append(child)
        return shape, [
            TextBlock(
                node.place,
                text,
                node.furniture or (only_links and not node.in_article),
                node.in_article,
            )
            for node, text, only_links in self._blocks
        ]

    def _open_block(
        self, tag: str, label: str, has_boilerplate_attr: bool, is_main: bool
    ) -> None:
        self._end_block()
        while self._open[-1].tag == "p" or self._open[-1].tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._pop()
        parent = self._open[-1]
        # A header inside an article contains the headline, so it is not boilerplate.
        is_headline = tag == "header" and parent.in_article
        starts_boilerplate = (
            (has_boilerplate_attr or tag in _BOILERPLATE_TAGS)
            and tag not in _CONTAINER_TAGS
            and not is_headline
        )
        is_aside = (
            parent.aside
            or (starts_boilerplate and (has_boilerplate_attr or tag != "form"))
        ) and not is_main
        # Some sites wrap the entire page in a form, which must not make the article boilerplate.
        starts_article = is_main or (tag == "article" and not parent.in_article)
        is_boilerplate = (
            is_aside if starts_article else starts_boilerplate or parent.furniture
        )
        element = _Element(
            tag, label, is_boilerplate, parent.in_article or starts_article, is_aside
        )
        self._open[min(len(self._open), _MAX_DEPTH) - 1].children.append(element)
        self._open.append(element)
        self._counts[tag] += 1

    def _pop(self) -> str:
        if self._muted and len(self._open) <= self._muted_depth:
            self._muted.clear()
            self._end_block()
        self._in_link = False
        tag = self._open.pop().tag
        self._counts[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if self._texts and not self._muted:
            if text := " ".join("".join(self._texts).split()):
                self._blocks.append((self._open[-1], text, not self._has_plain_text))
            self._texts, self._has_plain_text = [], False


def _build_tree_shape(element: _Element) -> TreeShape:
    positions: dict[TreeShape, int] = {}
    for child in element.children:
        child.position = positions.setdefault(_build_tree_shape(child), len(positions))
    return element.label, tuple(positions)
