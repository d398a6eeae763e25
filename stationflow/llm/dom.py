"""Parse web pages into trees of block elements and text nodes, and compute features for each node."""

import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

from stationflow.llm.tree_model import Forest

# Block elements grouped by their typical role. All other elements are inline.
_KINDS = {
    "text": "",
    "page": "body",
    "box": "div section center details figure",
    "article": "article",
    "main": "main",
    "paragraph": "p pre blockquote figcaption dt dd caption summary",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl",
    "item": "li",
    "table": "table thead tbody tfoot tr",
    "cell": "td th",
    "header": "header hgroup",
    "form": "form fieldset",
    "furniture": "nav aside footer menu dialog address",
}
_KIND = {name: index for index, name in enumerate(_KINDS)}
_KIND_OF_TAG = {
    tag: _KIND[name] for name, tags in _KINDS.items() for tag in tags.split()
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORM_CONTROL_TAGS = frozenset("button input select textarea".split())
_NON_CONTENT_TAGS = _FORM_CONTROL_TAGS.union(
    "audio canvas iframe label noscript object script style svg template title video".split()
)
# The open elements that each start tag implicitly closes, as in a browser. Any block element closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"tr", "td", "th"}}
# Keywords in class, id and role attributes that indicate boilerplate or article content.
_BOILERPLATE_WORDS = re.compile(
    r"\b(ads?|alert|banner|bottom|byline|complementary|contentinfo|dialog|foot|gdpr|legal|meta|more|nav|pager|rail"
    r"|repl(y|ies)|search|side|tags|top)\b|advert|breadcrumb|comment(?!ary)|consent|cookie|copyright|discussion|disqus"
    r"|footer|masthead|menu|modal|navbar|navigation|newsletter|notice|pagination|popup|promo|recommend|related"
    r"|respon[ds](?!ive)|share|sidebar|signup|social|sponsor|subscri|teaser|toolbar|topbar|widget"
)
_ARTICLE_WORDS = re.compile(
    r"\b(article|body|content|entry|main|post|prose|story|text)\b"
)
# Generic layout words that appear alongside those keywords and do not indicate a topic.
_LAYOUT_WORDS = re.compile(
    r"\b(all|area|bar|block|box|button|container|form|left|link|list|module|page|panel|posts|reader|right|section|site"
    r"|articles|stories|thread|tool|user|wrap|wrapper)s?\b"
)
# Elements whose id, inside an article, is usually a link anchor generated from a heading.
_LINK_TARGET_TAGS = frozenset("section h2 h3 h4 h5 h6".split())
_WORD_BREAK = re.compile(r"[\d_]|(?<=[a-z])(?=[A-Z])")
# Python rejects integer strings with thousands of digits. Eight significant digits already exceed the last code point.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Weight applied to text for each enclosing element that looks like boilerplate.
_BOILERPLATE_DISCOUNT = 0.002


class Node(NamedTuple):
    parent: int
    depth: int
    kind: int
    shape: int = 0
    furniture_words: bool = False
    article_words: bool = False
    unclear_id: bool = False
    doubts: int = 0
    controls_before: int = 0
    chars: int = 0
    link_chars: int = 0
    is_title: bool = False


class _OpenElement(NamedTuple):
    tag: str
    node: int
    block_tag: str
    unseen: bool
    link: bool


class PageBatch(HTMLParser):
    """A batch of parsed pages. ``nodes`` is in document order, and ``texts`` maps text node indices to their text."""

    def __init__(self, html_docs: Iterable[str | None]):
        super().__init__()
        self.nodes: list[Node] = []
        self.texts: dict[int, str] = {}
        self.roots: list[int] = []
        self._shapes: dict[tuple, tuple[int, bool, bool]] = {}
        self._controls = 0
        for html in html_docs:
            self._parse(html or "")

    def page_of_nodes(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.roots)), np.diff([*self.roots, len(self.nodes)])
        )

    def forest(self) -> Forest:
        nodes = Node(*np.array(self.nodes, np.int64).reshape(-1, len(Node._fields)).T)
        topology = Forest(nodes.parent, nodes.depth, np.empty(0))
        controls = np.diff(nodes.controls_before, append=self._controls)
        return Forest(
            nodes.parent,
            nodes.depth,
            _build_node_features(nodes, topology, self.page_of_nodes(), controls),
        )

    def _parse(self, html: str) -> None:
        self.roots.append(len(self.nodes))
        self._stack = [_OpenElement("", len(self.nodes), "", False, False)]
        self.nodes.append(Node(-1, 0, _KIND["page"], controls_before=self._controls))
        self._open_tags: Counter[str] = Counter()
        self._run: list[str] = []
        self._link_chars, self._title = 0, ""
        self.reset()
        # HTMLParser raises on overlong character references and "<![", which browsers treat as an invalid character
        # and a comment respectively.
        self.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html).replace("<![", "<! ["))
        self.close()
        self._end_run()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._controls += tag in _FORM_CONTROL_TAGS
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self._run.append(" ")
            return
        attributes = dict(attrs)
        hidden = tag in _NON_CONTENT_TAGS or (
            bool(attributes) and tag not in ("html", "body") and _is_hidden(attributes)
        )
        if tag in _KIND_OF_TAG:
            while (
                not self._stack[-1].unseen
                or self._stack[-1].tag == self._stack[-1].block_tag
            ):
                if (
                    block_tag := self._stack[-1].block_tag
                ) != "p" and block_tag not in _IMPLIED_END_TAGS.get(tag, ()):
                    break
                self.handle_endtag(block_tag)
        elif tag == "a" == self._stack[-1].tag:
            self.handle_endtag(tag)

        _, node, block_tag, in_hidden, in_link = self._stack[-1]
        in_hidden = in_hidden or hidden
        if tag in _KIND_OF_TAG:
            node = node if in_hidden else self._add_block(tag, attributes)
            block_tag = tag
        elif not in_hidden and tag != "a":
            return
        self._stack.append(
            _OpenElement(
                tag, node, block_tag, in_hidden, in_link or "href" in attributes
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _KIND_OF_TAG and not self._stack[-1].unseen:
            self._end_run()
        if not self._open_tags[tag]:
            return
        while True:
            if self._stack[-1].node != self._stack[-2].node:
                self._end_run()
            closed_tag = self._stack.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if not element.unseen:
            self._run.append(data)
            self._link_chars += element.link * len(data.strip())
        elif element.tag == "title" and not self._title:
            self._title = " ".join(data.split())

    def _add_block(self, tag: str, attributes: dict[str, str | None]) -> int:
        self._end_run()
        element_id = attributes.get("id")
        in_article = self._open_tags["article"] + self._open_tags["main"] > 0
        has_topical_id = (
            bool(element_id)
            and in_article
            and tag in _LINK_TARGET_TAGS
            and _is_topical_id(element_id)
        )
        names = (
            attributes.get("class"),
            None if has_topical_id else element_id,
            attributes.get("role"),
        )
        if (tag, names) not in self._shapes:
            words = _normalise_identifier(" ".join(filter(None, names)))
            boilerplate = bool(_BOILERPLATE_WORDS.search(words)) and tag != "body"
            self._shapes[tag, names] = (
                len(self._shapes) + 1,
                boilerplate,
                not boilerplate and bool(_ARTICLE_WORDS.search(words)),
            )
        shape, boilerplate, article = self._shapes[tag, names]
        parent_id = self._stack[-1].node
        kind = _KIND_OF_TAG[tag]
        parent = self.nodes[parent_id]
        penalty = parent.doubts + (boilerplate or kind >= _KIND["form"])
        ambiguous = has_topical_id and bool(
            _BOILERPLATE_WORDS.search(_normalise_identifier(element_id))
        )
        self.nodes.append(
            Node(
                parent_id,
                parent.depth + 1,
                kind,
                shape,
                boilerplate,
                article,
                ambiguous,
                penalty,
                self._controls,
            )
        )
        return len(self.nodes) - 1

    def _end_run(self) -> None:
        if not self._run:
            return
        if text := " ".join("".join(self._run).split()):
            parent_id = self._stack[-1].node
            parent = self.nodes[parent_id]
            is_title = 2 * len(text) > len(self._title) and text in self._title
            text_fields = {
                "chars": len(text),
                "link_chars": min(self._link_chars, len(text)),
                "is_title": is_title,
            }
            context_fields = {
                "doubts": parent.doubts,
                "controls_before": self._controls,
            }
            self.texts[len(self.nodes)] = text
            self.nodes.append(
                Node(
                    parent_id,
                    parent.depth + 1,
                    _KIND["text"],
                    **context_fields,
                    **text_fields,
                )
            )
        self._run, self._link_chars = [], 0


def subtree_sums(forest: Forest, values: np.ndarray) -> np.ndarray:
    totals = values.astype(float)
    for level in reversed(forest.levels[1:]):
        np.add.at(totals, forest.parents[level], totals[level])
    return totals


def _normalise_identifier(name: str) -> str:
    return _WORD_BREAK.sub(" ", name).lower()


def _is_topical_id(element_id: str) -> bool:
    """Return whether an id contains a non-layout word, e.g. ``emergency-response`` but not ``user-responses``."""
    layout_patterns = (_BOILERPLATE_WORDS, _ARTICLE_WORDS, _LAYOUT_WORDS)
    words = re.findall(r"\w{3,}", _normalise_identifier(element_id))
    return any(
        not any(pattern.search(word) for pattern in layout_patterns) for word in words
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )


def _build_node_features(
    nodes: Node, topology: Forest, page_ids: np.ndarray, controls: np.ndarray
) -> np.ndarray:
    """Build the feature matrix, one row per node, from a ``Node`` whose fields are column arrays.

    A page's *main block* is the element that directly contains the most prose (weighted non-link text).
    """
    index = np.arange(len(page_ids))
    roots = topology.levels[0]
    root = roots[page_ids]
    parent = np.where(nodes.parent < 0, index, nodes.parent)
    kind_one_hot = np.eye(len(_KINDS), dtype=bool)[nodes.kind]
    is_kind = dict(zip(_KINDS, kind_one_hot.T, strict=True))

    prose_score = (nodes.chars - nodes.link_chars) * _BOILERPLATE_DISCOUNT**nodes.doubts
    is_text_block = (
        is_kind["paragraph"]
        | is_kind["headline"]
        | is_kind["heading"]
        | is_kind["item"]
    )
    block_score = np.bincount(
        np.where(is_text_block[parent], parent[parent], parent), prose_score, len(index)
    )
    main_block = np.lexsort((-block_score, page_ids))[roots][page_ids]

    stats = (
        nodes.chars,
        nodes.link_chars,
        prose_score,
        is_kind["text"],
        index == main_block,
        controls,
        nodes.is_title,
    )
    stats += (
        is_kind["headline"],
        is_kind["article"] | is_kind["main"],
        is_kind["paragraph"],
        nodes.article_words,
    )
    chars, link_chars, prose_score, n_text_nodes, *subtree_counts = subtree_sums(
        topology, np.column_stack(stats)
    ).T
    _, sibling_group, group_sizes = np.unique(
        parent << 32 | nodes.shape, return_inverse=True, return_counts=True
    )
    is_compound = (n_text_nodes > 1) & ~is_kind["table"]

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return np.divide(
            numerator, denominator, out=np.zeros(len(numerator)), where=denominator > 0
        )

    features = (
        np.ones(len(index)),
        kind_one_hot,
        is_text_block[parent] | is_kind["list"][parent] | is_kind["table"][parent],
        is_kind["header"][parent],
        is_kind["article"][parent],
        nodes.furniture_words,
        nodes.article_words,
        nodes.unclear_id,
        *(count > 0 for count in subtree_counts),
        safe_divide(link_chars, chars),
        safe_divide(link_chars, chars) > 0.5,
        np.log1p(chars) / 5,
        np.log1p(safe_divide(chars, n_text_nodes)) / 5,
        chars == 0,
        safe_divide(prose_score, prose_score[root]),
        safe_divide(prose_score, prose_score[parent]),
        chars == chars[parent],
        index == main_block,
        parent == main_block,
        (index > main_block) & (parent != main_block),
        (nodes.shape == nodes.shape[main_block]) & (parent == parent[main_block]),
        is_compound & (group_sizes[sibling_group] > 1),
    )
    return np.column_stack(features)
