"""Parse HTML into a simplified DOM of block elements, with runs of visible text as leaves."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Attribute that marks the main text in labelled pages.
MARKER = "data-main"

_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre search section summary table tbody td tfoot th thead tr ul".split()
)
# Block elements that group other blocks, as opposed to paragraphs, headings or list items.
_CONTAINER_TAGS = frozenset("article body div main section td".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORM_CONTROL_TAGS = frozenset("button input select textarea".split())
# Elements whose content is not visible text. Raw text content is not parsed as markup either.
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Start tag -> (tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "a": (("a",), _BLOCK_TAGS),
    **dict.fromkeys(_HEADING_TAGS, (_HEADING_TAGS, _BLOCK_TAGS)),
}
# As in browsers, elements nested deeper than this become siblings. Their text is kept.
_MAX_DEPTH = 256

# Every alternative also matches at end of input, so malformed markup is parsed in linear time.
_MARKUP = re.compile(
    r"""<(?:(?P<end>/)?(?P<tag>[A-Za-z][^\s/>]*+)
            (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
          |!--(?:-?>|.*?(?:--!?>|\Z))
          |[!?/][^>]*+(?:>|\Z))""",
    re.VERBOSE | re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")
_OVERLONG_REFERENCE = re.compile(r"&#\d{64,};?")


@dataclass(slots=True)
class Node:
    """A block element, or a text node with the tag "#text". ``parent`` indexes the node list."""

    tag: str
    parent: int
    names: str = ""
    text: str = ""
    link_chars: int = 0
    controls: int = 0
    marked: bool = False


def parse(html: str, marker: str | None = None) -> list[Node]:
    """Parse HTML into nodes in document order, root first. Accepts any string.

    Text runs end at block elements and line breaks; character references are decoded and whitespace
    is collapsed. Text is ``marked`` if its nearest ancestor with the ``marker`` attribute sets it to
    anything other than "false".

    Inline and custom elements do not become nodes, but nested blocks inherit their names (class, id,
    role, etc.). One that spans a whole text run in a container, such as <ins class="advert"> between
    paragraphs, is treated as a div.
    """
    builder = _TreeBuilder(marker)
    position = int(html.startswith("\N{BYTE ORDER MARK}"))
    while match := _MARKUP.search(html, position):
        builder.add_text(html[position : match.start()])
        position = match.end()
        tag = (match["tag"] or "").lower()
        if not tag or tag in _DOCUMENT_TAGS:
            continue
        if match["end"]:
            builder.end(tag)
            continue
        builder.start(tag, match["attributes"])
        if tag in _RAW_TEXT_END_PATTERNS and not _is_self_closing(match["attributes"]):
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
    builder.add_text(html[position:])
    builder.end_run()
    return builder.nodes


def _is_self_closing(attribute_text: str) -> bool:
    """Return whether a tag is self-closing. In <a href=/news/>, the slash is part of the URL."""
    if not attribute_text.endswith("/"):
        return False
    return all(
        match.end() < len(attribute_text)
        for match in _ATTRIBUTE.finditer(attribute_text)
    )


@dataclass(slots=True)
class _OpenElement:
    tag: str
    node: int
    hidden: bool
    linked: bool
    marked: bool
    inline_names: str = ""


class _TreeBuilder:
    def __init__(self, marker: str | None):
        self.nodes = [Node("body", -1)]
        self._marker = marker
        self._open = [_OpenElement("body", 0, False, False, False)]
        self._open_tags = Counter()
        self._run = []
        self._run_names = set()
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        if text and not self._open[-1].hidden:
            if "&" in text:
                text = unescape(
                    _OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text)
                )
            self._run.append(text)
            if not text.isspace():
                self._run_names.add(self._open[-1].inline_names)
            if self._open[-1].linked:
                self._link_chars += len(text.strip())

    def end_run(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                enclosing = self._open[-1]
                link_chars = min(self._link_chars, len(text))
                parent = enclosing.node
                if all(self._run_names) and self.nodes[parent].tag in _CONTAINER_TAGS:
                    self.nodes.append(
                        Node("div", parent, " ".join(sorted(self._run_names)))
                    )
                    parent = len(self.nodes) - 1
                self.nodes.append(
                    Node("#text", parent, "", text, link_chars, 0, enclosing.marked)
                )
            self._run, self._run_names, self._link_chars = [], set(), 0

    def start(self, tag: str, attribute_text: str) -> None:
        if tag in _BLOCK_TAGS or tag == "hr":
            self._close(("p",), _IGNORED_TAGS)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if len(self._open) > _MAX_DEPTH:
            self._close((self._open[-1].tag,), ())
        enclosing = self._open[-1]
        if not enclosing.hidden and (tag in _BLOCK_TAGS or tag in ("br", "hr")):
            self.end_run()
        self.nodes[enclosing.node].controls += tag in _FORM_CONTROL_TAGS
        is_empty = (
            tag in _VOID_TAGS
            or tag not in _BLOCK_TAGS
            and _is_self_closing(attribute_text)
        )
        if is_empty or tag in _RAW_TEXT_END_PATTERNS:
            return

        attrs = {
            name.lower(): a or b or c
            for name, a, b, c in _ATTRIBUTE.findall(attribute_text)
        }
        hidden = enclosing.hidden or tag in _IGNORED_TAGS or "hidden" in attrs
        hidden = hidden or bool(_INVISIBLE_STYLE.search(attrs.get("style", "")))
        marked = (
            attrs[self._marker] != "false"
            if self._marker in attrs
            else enclosing.marked
        )
        names = [attrs[name] for name in _NAMING_ATTRIBUTES if name in attrs]
        if tag in _BLOCK_TAGS and not hidden:
            node_index, inline_names = len(self.nodes), ""
            names = " ".join([*names, enclosing.inline_names]).strip()
            self.nodes.append(Node(tag, enclosing.node, names))
        else:
            is_custom = "-" in tag
            node_index = enclosing.node
            inline_names = enclosing.inline_names or " ".join(names + [tag] * is_custom)
        in_link = enclosing.linked or tag == "a" and "href" in attrs
        self._open.append(
            _OpenElement(tag, node_index, hidden, in_link, marked, inline_names)
        )
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag in _IGNORED_TAGS or tag == "a":
            self._close(_HEADING_TAGS if tag in _HEADING_TAGS else (tag,), ())
        elif tag == "br":
            self.end_run()
        else:
            # An unmatched or misnested inline end tag must not close enclosing visible blocks.
            self._close((tag,), () if self._open[-1].hidden else _BLOCK_TAGS)

    def _close(self, tags: tuple[str, ...], boundary_tags) -> None:
        """Close the innermost open element matching ``tags``, along with its open descendants."""
        if not any(map(self._open_tags.get, tags)):
            return
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                if self._open[-1].node != self._open[depth - 1].node:
                    self.end_run()
                while len(self._open) > depth:
                    self._open_tags[self._open.pop().tag] -= 1
                return
            if self._open[depth].tag in boundary_tags:
                return
