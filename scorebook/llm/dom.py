"""Parse the block structure of HTML pages into flat arrays and extract per-node features."""

import html
import re
from collections.abc import Iterable

import numpy as np

from scorebook.llm.arrays import lengths_to_offsets

_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|[!?/][^>]*+(?:>|\Z))",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*", re.ASCII)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Block-level tags by kind. Other tags only contribute their text, unless they wrap boilerplate.
TAG_KINDS = {
    "paragraph": "p pre blockquote address figcaption caption summary",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl li dt dd",
    "table": "table thead tbody tfoot tr td th",
    "box": "div section center figure details hgroup",
    "article": "article",
    "main": "main",
    "menu": "nav menu",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form fieldset",
    "notice": "dialog",
}

# Keywords in class, id and role attributes, grouped by the page section they usually indicate.
NAME_KINDS = {
    "content": "article content entry main post story text body prose",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager topbar toolbar",
    "header": "header masthead banner",
    "footer": "footer contentinfo copyright legal colophon",
    "sidebar": "sidebar side aside widget rail complementary related recommended popular",
    "form": "form search login signup subscribe newsletter",
    "notice": "cookie cookies consent gdpr notice alert popup modal dialog disclaimer",
    "advert": "ad ads advert adverts advertisement advertising sponsor sponsored promo",
    "comments": "comment comments reply replies discussion responses feedback",
    "extras": "share sharing social tags byline meta",
}
KIND_FLAGS = {kind: 1 << i for i, kind in enumerate({**TAG_KINDS, **NAME_KINDS})}
_TAG_FLAGS = {
    tag: KIND_FLAGS[kind] for kind, tags in TAG_KINDS.items() for tag in tags.split()
}
_NAME_FLAGS = {
    name: KIND_FLAGS[kind]
    for kind, names in NAME_KINDS.items()
    for name in names.split()
}
# Long keywords also match as a prefix, as in "commentlist".
_LONG_NAME_PATTERN = re.compile(
    "|".join(name for name in _NAME_FLAGS if len(name) >= 6)
)
_BOILERPLATE_MASK = sum(KIND_FLAGS[kind] for kind in NAME_KINDS if kind != "content")
_PROSE_MASK = (
    KIND_FLAGS["paragraph"]
    | KIND_FLAGS["title"]
    | KIND_FLAGS["heading"]
    | KIND_FLAGS["list"]
    | KIND_FLAGS["table"]
)

# Void elements, elements whose content is not rendered as text, and the open elements that each
# start tag implicitly closes.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = set(
    "title template noscript iframe object svg canvas audio video select button".split()
)
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Always treated as visible, because pages hide these only until their scripts have run.
_ROOT_TAGS = ("html", "body")
_MAX_DEPTH = 200


def _unescape_html(text: str) -> str:
    """Decode HTML character references.

    Decimal references are truncated to eight significant digits, which is already beyond the
    Unicode range, because Python refuses to parse very long integers.
    """
    return (
        html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
        if "&" in text
        else text
    )


def _is_implicitly_closed_by(open_tag: str, start_tag: str) -> bool:
    """Return whether ``start_tag`` closes an open element whose end tag is optional."""
    return start_tag in _TAG_FLAGS and (
        open_tag == "p" or open_tag in _IMPLIED_END_TAGS.get(start_tag, ())
    )


def _get_name_flags(names: str) -> int:
    flags = 0
    for token in map(str.lower, _NAME_TOKEN_PATTERN.findall(names)):
        if token in _NAME_FLAGS:
            flags |= _NAME_FLAGS[token]
        elif prefix_match := _LONG_NAME_PATTERN.match(token):
            flags |= _NAME_FLAGS[prefix_match[0]]
    return flags


def _get_element_flags(tag: str, attributes: str) -> int | None:
    """Return the kind flags implied by an element's attributes or custom tag, or None if hidden."""
    flags = _get_name_flags(tag) if "-" in tag else 0
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name == "hidden" or name == "style" and _HIDDEN_STYLE_PATTERN.search(value):
            return None
        if name in ("class", "id", "role", "itemprop"):
            flags |= _get_name_flags(value)
    return flags


class DomForest:
    """DOM nodes of a batch of pages in document order: page roots, block elements and text nodes.

    An element whose only child is a text node stores that text directly. Missing and unmatched
    tags are tolerated much as they are in a browser.
    """

    def __init__(self, pages: Iterable[str | None]):
        self.roots: list[int] = []
        self.parents: list[int] = []
        self.texts: list[str] = []
        self._ends: list[int] = []
        self._link_chars: list[int] = []
        # Per node: (own flags, own and ancestor flags, depth, nearest boilerplate node).
        self._places: list[tuple[int, int, int, int]] = []
        for page in pages:
            self.roots.append(self._add(None, 0))
            self._read(page or "")

    def _add(self, parent: int | None, flags: int) -> int:
        node = len(self.parents)
        _, inherited_flags, depth, boilerplate_node = (
            (0, 0, 0, node) if parent is None else self._places[parent]
        )
        self.parents.append(node if parent is None else parent)
        self.texts.append("")
        self._ends.append(node + 1)
        self._link_chars.append(0)
        boilerplate_node = node if flags & _BOILERPLATE_MASK else boilerplate_node
        self._places.append(
            (flags, inherited_flags | flags, depth + 1, boilerplate_node)
        )
        return node

    def _read(self, page: str) -> None:
        open_tags = [""]
        open_nodes = [self.roots[-1]]
        text_buffer = []
        link_buffer = []
        link_depth, hidden_tags = 0, []

        def flush_text(closing: bool) -> None:
            if text := " ".join("".join(text_buffer).split()):
                is_only_child = closing and open_nodes[-1] == len(self.parents) - 1
                node = open_nodes[-1] if is_only_child else self._add(open_nodes[-1], 0)
                self.texts[node] = text
                self._link_chars[node] = min(sum(map(len, link_buffer)), len(text))
            text_buffer.clear()
            link_buffer.clear()

        def close_element() -> str:
            flush_text(closing=True)
            self._ends[open_nodes.pop()] = len(self.parents)
            return open_tags.pop()

        def is_container(tag: str, flags: int) -> bool:
            """Return whether an inline tag is boilerplate between blocks or is already open."""
            if tag in open_tags or not flags & _BOILERPLATE_MASK or tag == "a":
                return tag in open_tags
            return not (
                _TAG_FLAGS.get(open_tags[-1], 0) & _PROSE_MASK
                or any(map(str.strip, text_buffer))
            )

        parts = iter([None] * 4 + _MARKUP_PATTERN.split(page))
        for _, is_end_tag, tag, attributes, text in zip(*[parts] * 5):
            tag = tag and tag.lower()
            if is_end_tag and tag in hidden_tags:
                while hidden_tags.pop() != tag:
                    continue
            elif is_end_tag and tag in open_tags:
                hidden_tags.clear()
                while close_element() != tag:
                    continue
                link_depth *= link_depth <= len(open_tags)
            elif is_end_tag:
                link_depth *= tag != "a"
            elif tag in ("br", "hr") and not hidden_tags:
                flush_text(closing=False)
            elif tag and tag not in _VOID_TAGS and tag not in _ROOT_TAGS:
                while hidden_tags and _is_implicitly_closed_by(hidden_tags[-1], tag):
                    hidden_tags.pop()
                flags, has_content = _get_element_flags(
                    tag, attributes
                ), not attributes.endswith("/")
                if hidden_tags or flags is None or tag in _SKIPPED_TAGS:
                    if has_content and len(hidden_tags) < _MAX_DEPTH:
                        hidden_tags.append(tag)
                elif tag in _TAG_FLAGS or has_content and is_container(tag, flags):
                    while (
                        _is_implicitly_closed_by(open_tags[-1], tag)
                        or len(open_tags) > _MAX_DEPTH
                    ):
                        close_element()
                    link_depth *= link_depth <= len(open_tags)
                    flush_text(closing=False)
                    open_nodes.append(
                        self._add(
                            open_nodes[-1],
                            flags | _TAG_FLAGS.get(tag, KIND_FLAGS["box"]),
                        )
                    )
                    open_tags.append(tag)
                elif tag == "a":
                    link_depth = len(open_tags)
            if text and not hidden_tags:
                text_buffer.append(_unescape_html(text))
                if link_depth:
                    link_buffer.append(text_buffer[-1])
        while open_tags:
            close_element()

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self._ends] - prefix_sums[:-1]

    def features(self) -> np.ndarray:
        """Return per-node features: own and ancestor kinds, depth, densities and sibling stats."""
        own_flags, inherited_flags, depth, boilerplate_node = np.array(self._places).T
        parent = np.array(self.parents)
        node = np.arange(len(own_flags))
        root = np.repeat(self.roots, np.diff(self.roots, append=len(own_flags)))
        own_chars = np.fromiter(map(len, self.texts), np.int64, len(own_flags))
        chars = self.subtree_sums(own_chars)
        blocks = self.subtree_sums(own_chars > 0)
        link_density = self.subtree_sums(np.array(self._link_chars)) / np.maximum(
            chars, 1
        )
        page_fraction = chars / np.maximum(chars[root], 1)
        text_density = chars / np.maximum(blocks, 1)
        titles, articles, mains, contents, paragraphs = (
            self.subtree_sums(own_flags & KIND_FLAGS[kind] > 0)
            for kind in ("title", "article", "main", "content", "paragraph")
        )
        non_boilerplate_ratio = self.subtree_sums(
            own_chars * (inherited_flags & _BOILERPLATE_MASK == 0)
        ) / np.maximum(chars, 1)
        chars_before = lengths_to_offsets(own_chars)[:-1]
        is_title = own_flags & KIND_FLAGS["title"] > 0
        titles_before = lengths_to_offsets(is_title)[:-1]

        next_sibling = np.minimum(self._ends, len(own_flags) - 1)
        has_next = (
            (next_sibling > node)
            & (next_sibling == self._ends)
            & (parent[next_sibling] == parent)
        )
        next_sibling = np.where(has_next, next_sibling, -1)
        prev_sibling = np.full(len(own_flags), -1)
        prev_sibling[next_sibling[has_next]] = node[has_next]
        num_siblings = np.bincount(parent)[parent]
        num_paragraph_siblings = np.bincount(
            parent, own_flags & KIND_FLAGS["paragraph"] > 0
        )[parent]

        columns = [
            flags & bit > 0
            for flags in (own_flags, inherited_flags)
            for bit in KIND_FLAGS.values()
        ]
        columns += [
            own_flags & _BOILERPLATE_MASK > 0,
            inherited_flags & _BOILERPLATE_MASK > 0,
            depth,
            depth - depth[boilerplate_node],
        ]
        for metric in (
            page_fraction,
            link_density,
            text_density,
            blocks,
            titles,
            paragraphs,
        ):
            columns += [metric, metric[parent], metric[parent[parent]]]
        for metric in (chars, link_density, titles):
            columns += [
                np.append(metric, -1)[sibling]
                for sibling in (prev_sibling, next_sibling)
            ]
        columns += [
            chars,
            non_boilerplate_ratio,
            chars / np.maximum(chars[parent], 1),
            articles,
            mains,
            contents,
        ]
        columns += [
            page_fraction[boilerplate_node],
            titles[boilerplate_node],
            articles[root],
            contents[root],
            titles[root],
        ]
        columns += [
            non_boilerplate_ratio[root] * chars[root],
            contents[boilerplate_node] + articles[boilerplate_node],
        ]
        columns += [
            self.subtree_sums(is_title & (inherited_flags & _BOILERPLATE_MASK == 0))[
                root
            ]
        ]
        columns += [
            num_siblings,
            num_paragraph_siblings / num_siblings,
            titles_before - titles_before[root],
        ]
        columns += [(chars_before - chars_before[root]) / np.maximum(chars[root], 1)]
        return np.ascontiguousarray(np.array(columns, np.float32).T)
