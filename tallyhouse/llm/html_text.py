"""Main content extraction from HTML using composite text density (Sun, Song and Liao, 2011).

Main content has many characters per tag and little link text. Each node is assigned a text density
and the sum of its children's densities. The container with the highest sum is the main content,
and the minimum density on its path to the body is the threshold for any additional content. Text
that the markup identifies as boilerplate (the ``furniture`` flag), such as a ``nav`` or an advert,
counts as link text and is never returned. Pages are processed independently, in linear time and
without a shuffle.
"""

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import apply_text_udf, values
from tallyhouse.llm.frames import sanitize_text

# Tags grouped by their role in text extraction. Any other tag is a block-level container.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object select svg template video".split()
)
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture "
    "q rp rt ruby s samp small span strike strong sub sup time tt u var".split()
).union(_VOID_TAGS, _NON_TEXT_TAGS) - {"hr"}
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = (
    set("blockquote caption dd dt figcaption li p pre".split()) | _HEADING_TAGS
)
_LIST_TAGS = set("dl ol table tbody tfoot thead tr ul".split())
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())

# Open elements that each start tag implicitly closes. Every block tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu nav navbar "
    "navigation newsletter notice popup promo related share sidebar social sponsored".split()
)

# Content outside the densest subtree must reach this fraction of that subtree's density sum.
_MIN_RELATIVE_DENSITY = 0.3

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(?P<raw>script|style|textarea|title)(?=[\s/>]).*?(?:</(?P=raw)\b[^>]*+>?|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
      | <[!?/][^>]*+>?
      | (?P<text>.(?:[^<]++|<(?![a-z!?/]))*+)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{32,};?")


def extract_text(pages: DataFrame, column: Column | str = "html") -> DataFrame:
    """Add each page's main content as ``text`` and its length in code points as ``n_chars``.

    Character references are decoded and whitespace is collapsed within each block. Blocks are
    trimmed and joined in document order with two newlines. Null, empty or content-free HTML gives
    an empty string. Malformed HTML of any length or depth is parsed on a best-effort basis. If two
    subtrees have the same density sum, the first is chosen. All rows are kept, including
    duplicates, and other columns are passed through unless they share an output column's name.
    Empty input produces an empty result.
    """
    text = apply_text_udf(
        lambda: _extract_main_text_batch, "string", sanitize_text(column)
    )
    return pages.withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def main_text(markup: str) -> str:
    nodes = _parse_html(markup)
    _compute_node_stats(nodes)
    blocks = groupby(_iter_content_nodes(nodes), lambda node: node.block)
    texts = (
        " ".join("".join(node.text for node in block_nodes).split())
        for _, block_nodes in blocks
    )
    return "\n\n".join(filter(None, texts))


def _extract_main_text_batch(pages: pa.Array) -> pa.Array:
    return pa.array(map(main_text, values(pages)), pa.string())


class _Node:
    """An HTML element, or a text node if ``tag`` is empty. Counts include all descendants."""

    text, block = "", 0
    chars = link_chars = tags = link_tags = 0
    density = density_sum = 0.0
    furniture = has_title = has_main = False

    def __init__(self, tag: str, parent: "_Node | None"):
        self.tag, self.parent = tag, parent
        self.box = parent.box if parent and (tag in _INLINE_TAGS or not tag) else self
        self.article = self if tag == "article" else parent and parent.article
        self.in_link = tag == "a" or bool(parent and parent.in_link)
        self.unseen = tag in _NON_TEXT_TAGS or bool(parent and parent.unseen)

    def describe(self, attributes: str) -> None:
        parsed_attrs = dict(_ATTRIBUTE_PATTERN.findall(attributes.lower()))
        style = parsed_attrs.get("style", "").replace(" ", "")
        self.unseen |= "hidden" in parsed_attrs or "display:none" in style
        if self.box is self and self.tag not in _HEADING_TAGS:
            labels = " ".join(
                parsed_attrs.get(name, "") for name in ("class", "id", "role")
            )
            markers = _BOILERPLATE_KEYWORDS.intersection(
                re.findall("[a-z0-9]+", labels)
            )
            markers |= _BOILERPLATE_TAGS & {self.tag}
            # A header inside an article contains its title, so it is not boilerplate.
            self.furniture = bool(markers - {"header"} if self.article else markers)

    def is_container(self) -> bool:
        return (
            self.box is self
            and self.tag not in _PARAGRAPH_TAGS
            and self.tag not in _LIST_TAGS
        )


def _parse_html(markup: str) -> list[_Node]:
    """Parse HTML into nodes in document order, body first. Text nodes carry their block index."""
    current = _Node("body", None)
    nodes, open_tags, block_index = [current], Counter(), 0

    def close_tag(tag: str) -> None:
        nonlocal current
        remaining = open_tags[tag] - 1
        while open_tags[tag] > remaining >= 0:
            open_tags[current.tag] -= 1
            current = current.parent

    for token in _MARKUP_PATTERN.finditer(markup):
        tag = (token["tag"] or "").lower()
        if (token["text"] or tag == "br") and not current.unseen:
            nodes.append(text_node := _Node("", current))
            text_node.text = html.unescape(
                _OVERLONG_CHAR_REF_PATTERN.sub("&#xFFFD;", token["text"] or " ")
            )
            text_node.block, text_node.chars = block_index, len(
                " ".join(text_node.text.split())
            )
        if tag in ("", "html", "head", "body"):
            continue
        block_index += tag not in _INLINE_TAGS and not current.unseen
        if token["end"] or tag == "a":
            close_tag(tag)
        if token["end"]:
            continue
        while (
            tag not in _INLINE_TAGS
            and not current.unseen
            and _is_implicitly_closed(current.box.tag, tag)
        ):
            close_tag(current.box.tag)
        nodes.append(element := _Node(tag, current))
        element.describe(token["attributes"])
        if tag not in _VOID_TAGS and not (
            element.unseen and token["attributes"].endswith("/")
        ):
            open_tags[tag] += 1
            current = element
    return nodes


def _is_implicitly_closed(open_tag: str, next_tag: str) -> bool:
    return open_tag == "p" or open_tag in _IMPLIED_END_TAGS.get(next_tag, ())


def _compute_node_stats(nodes: list[_Node]) -> None:
    """Set each node's counts, text density and sum of child densities in place."""
    body, *descendants = nodes
    for node in reversed(descendants):
        node.has_title |= node.tag == "h1"
        node.has_main |= node.tag == "main"
        node.parent.has_title |= node.has_title
        node.parent.has_main |= node.has_main
        node.parent.chars += node.chars
    for node in descendants:
        # A form or "with-sidebar" layout that wraps the whole page is not boilerplate.
        can_be_wrapper = node.tag == "form" or node.tag not in _BOILERPLATE_TAGS
        is_wrapper = node.has_main or (
            can_be_wrapper and node.has_title and 2 * node.chars > body.chars
        )
        node.furniture = node.parent.furniture or (node.furniture and not is_wrapper)
    for node in reversed(descendants):
        if node.furniture or node.in_link:
            node.link_chars = node.chars
        node.parent.link_chars += node.link_chars
        node.parent.tags += node.tags + bool(node.tag)
        node.parent.link_tags += node.link_tags + (node.tag == "a")
    for node in nodes:
        if node.chars and not node.furniture:
            node.density = _text_density(node, body.link_chars / body.chars)
            if node.parent:
                node.parent.density_sum += node.density


def _text_density(node: _Node, page_link_ratio: float) -> float:
    """Return characters per tag, scaled by a log factor that penalizes link text and link tags."""
    tags = max(node.tags, 1)
    link_tags = max(node.link_tags, 1)
    link_chars = max(node.link_chars, 1)
    non_link_chars = max(node.chars - node.link_chars, 1)
    base = math.log(
        node.chars / non_link_chars * link_chars + page_link_ratio * node.chars + math.e
    )
    return (
        node.chars / tags * math.log(node.chars / link_chars * tags / link_tags, base)
    )


def _iter_content_nodes(nodes: list[_Node]) -> Iterator[_Node]:
    """Yield text nodes in the selected subtrees, skipping boilerplate and low-density link lists."""
    containers = (node for node in nodes if node.is_container() and not node.furniture)
    path = [max(containers, key=lambda node: node.density_sum)]
    while path[-1].parent:
        path.append(path[-1].parent)
    densest = path[0]
    threshold = min(node.density for node in path)
    ancestors = set(path[1:])

    # If the densest node is in an article, select that whole article and nothing outside it.
    selected = {densest.article or densest}
    reachable = set() if densest.article else {nodes[0]}
    for node in nodes[1:]:
        if node.furniture:
            continue
        if node.parent in selected:
            is_menu = node.link_tags > 1 and 4 * node.link_chars > 3 * node.chars
            is_prunable = node.box is node and node.tag not in _PARAGRAPH_TAGS
            if not (is_prunable and is_menu and node.density < threshold):
                selected.add(node)
        elif node.parent in reachable and node.density >= threshold:
            reachable.add(node)
            is_sibling_paragraph = (
                node.tag in _PARAGRAPH_TAGS and node.parent is densest.parent
            )
            is_dense = node.density_sum >= _MIN_RELATIVE_DENSITY * densest.density_sum
            if is_sibling_paragraph or (
                is_dense and node.box is node and node not in ancestors
            ):
                selected.add(node)
        if node.text and node in selected:
            yield node
