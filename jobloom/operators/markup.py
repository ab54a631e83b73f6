"""HTML parsing and URL resolution for job card extraction. Each page is parsed into a flat list of elements.

Spark has no HTML parser, so this step runs in Python. The parser infers omitted end tags as a browser does and
accepts any input, but does not reopen misnested formatting elements or relocate misplaced text inside tables.
"""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from html import unescape

# Element categories from the HTML standard.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = {"script", "style", "template"}
_RAW_TEXT_TAGS = _HIDDEN_TAGS | {
    "iframe",
    "noembed",
    "noframes",
    "textarea",
    "title",
    "xmp",
}
_FORMATTING_TAGS = set("a b big code em font i nobr s small strike strong tt u".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_ROW_GROUP_TAGS = {"thead", "tbody", "tfoot"}
_TABLE_CONTAINER_TAGS = _ROW_GROUP_TAGS | {"table", "tr"}
_TABLE_CHILD_TAGS = _ROW_GROUP_TAGS | {"caption", "colgroup", "tr", "td", "th"}
_SCOPE_TAGS = {"table", "caption", "td", "th", "button", "object"}
_BLOCK_TAGS = _HEADING_TAGS | set(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "header hgroup hr li main menu nav ol p pre search section summary table ul".split()
)
_STRUCTURAL_TAGS = _BLOCK_TAGS | _SCOPE_TAGS

# Elements that prevent their ancestors from being closed. Keys are uppercase to avoid colliding with tag names.
_SCOPE_BOUNDARIES = {
    "STRUCTURE": _STRUCTURAL_TAGS,
    "ITEM": _STRUCTURAL_TAGS - {"address", "div", "p"},
    "SCOPE": _SCOPE_TAGS,
    "LIST": _SCOPE_TAGS | {"ul", "ol"},
}
_STACK_KEYS_BY_TAG = {
    tag: (tag, *(name for name, tags in _SCOPE_BOUNDARIES.items() if tag in tags))
    for tag in _STRUCTURAL_TAGS
}

# Maps a start tag to the open elements it implicitly closes and the scope boundary that limits the search.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, "ITEM"),
    "dd": ({"dd", "dt"}, "ITEM"),
    "dt": ({"dd", "dt"}, "ITEM"),
    "a": ({"a"}, "STRUCTURE"),
    "option": ({"option"}, "SCOPE"),
    "body": ({"head"}, "SCOPE"),
}

# Matches a complete tag; a truncated tag, a comment or a declaration; or text.
_TOKEN = re.compile(
    r"""<(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>"""
    r"|<[a-z].*|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?"
    r"|(?P<text>.[^<]*+)",
    re.ASCII | re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
# Named entities in attributes require a semicolon, so the `&reg` in `?a=1&region=2` is not decoded.
_ENTITY_IN_TEXT = re.compile(r"&#?\w{1,32};?")
_ENTITY_IN_ATTRIBUTE = re.compile(r"&#\w{1,32};?|&\w{1,32};")
_SELECTOR = re.compile(
    r"(?P<tag>[A-Za-z][\w-]*)?(?P<classes>(?:\.[\w-]+)*)"
    r"(?:\[(?P<name>class|href)(?:\*=['\"](?P<part>[^'\"]+)['\"])?\])?"
    r"(?::(?:(?P<edge>first|last)-child|nth-child\((?P<nth>\d+)\)))?"
)
_URI = re.compile(
    r"([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?", re.DOTALL
)


@dataclass(slots=True)
class Element:
    """An HTML element. Its descendants follow it in the document's element list, up to index `end` (exclusive)."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None" = None
    index: int = -1
    child_number: int = 0
    text_start: int = 0
    text_end: int = 0
    end: int = 0
    children: int = 0


class HtmlDocument:
    """A parsed page: its elements in document order and their visible text. Parsing takes linear time."""

    def __init__(self, html: str) -> None:
        self._elements: list[Element] = []
        self._texts: list[str] = []
        self._text_node: list[str] = []
        self._text_length = 0
        self._open = [Element("", {})]
        # Stack depths of open elements, by tag and scope boundary. Depth 0 is the root and means none is open.
        self._depths: dict[str, list[int]] = defaultdict(lambda: [0])
        self._matches: dict[str, list[int]] = {}
        # Cache parsed attributes, since the cards on a page repeat the same attribute strings.
        self._attributes: dict[str, dict[str, str]] = {}
        position = 0
        while position < len(html):
            position = self._read_markup(html, position)
        self._close_from(1)
        self._text = "".join(self._texts)

    def select(self, selector: str) -> list[Element]:
        """Return all elements that match the selector."""
        return [self._elements[index] for index in self._indexes(selector)]

    def first(self, selector: str, within: Element) -> Element | None:
        """Return the first descendant of `within` that matches the selector, or None."""
        indexes = self._indexes(selector)
        pos = bisect_right(indexes, within.index)
        return (
            self._elements[indexes[pos]]
            if pos < len(indexes) and indexes[pos] < within.end
            else None
        )

    def text(self, element: Element, length: int | None = None) -> str:
        """Return the element's text nodes joined by single spaces, optionally truncated to `length` characters."""
        start = element.text_start + 1
        end = element.text_end
        return self._text[start : end if length is None else min(end, start + length)]

    def _indexes(self, selector: str) -> list[int]:
        if selector not in self._matches:
            self._matches[selector] = [
                element.index for element in _match_selector(self._elements, selector)
            ]
        return self._matches[selector]

    def _read_markup(self, html: str, start: int) -> int:
        """Parse to the end of the page or of the next raw text element's content, and return that offset."""
        for token in _TOKEN.finditer(html, start):
            closing, tag, attributes, text = token.groups()
            if text:
                self._text_node.append(_decode_entities(text, _ENTITY_IN_TEXT))
            elif not tag:
                self._end_text_node()
            elif closing:
                self._end_tag(tag.lower())
            elif (
                self._start_tag(tag := tag.lower(), attributes)
                and tag in _RAW_TEXT_TAGS
            ):
                end = (
                    re.compile(rf"</{tag}[\s/>]|\Z", re.ASCII | re.IGNORECASE)
                    .search(html, token.end())
                    .start()
                )
                if tag not in _HIDDEN_TAGS:
                    self._text_node.append(
                        _decode_entities(html[token.end() : end], _ENTITY_IN_TEXT)
                    )
                return end
        return len(html)

    def _start_tag(self, tag: str, attributes: str) -> bool:
        """Handle a start tag and return whether it leaves an element open."""
        if tag in _TABLE_CHILD_TAGS and not self._make_room_in_table(tag):
            return False
        if tag in _IMPLIED_END_TAGS:
            self._end(*_IMPLIED_END_TAGS[tag])
        if tag in _BLOCK_TAGS:
            if self._depths["p"][-1]:
                self._end(["p"], "STRUCTURE")
            if tag in _HEADING_TAGS and self._open[-1].tag in _HEADING_TAGS:
                self._close_from(len(self._open) - 1)
        self._push(tag, attributes)
        if (
            is_empty := tag in _VOID_TAGS
            or attributes[-1:] == "/"
            and self._depths["svg"][-1] + self._depths["math"][-1]
        ):
            self._close_from(len(self._open) - 1)
        return not is_empty

    def _end_tag(self, tag: str) -> None:
        if tag == self._open[-1].tag:
            self._close_from(len(self._open) - 1)
        elif tag == "table" or tag in _TABLE_CHILD_TAGS:
            self._end([tag], "table")
        elif tag in _STRUCTURAL_TAGS:
            boundary = "LIST" if tag == "li" else "SCOPE"
            if (
                not self._end(
                    _HEADING_TAGS if tag in _HEADING_TAGS else [tag], boundary
                )
                and tag == "p"
            ):
                self._push("p")
                self._end_tag("p")
        elif tag == "br":
            self._start_tag(tag, "")
        elif tag not in ("body", "html") and not self._end([tag], "STRUCTURE"):
            if (
                tag in _FORMATTING_TAGS
                and self._depths[tag][-1] > self._depths["SCOPE"][-1]
            ):
                # Misnested formatting, e.g. `<a><h3>Cook</a>`: close the link but leave its nested blocks open.
                self._end_text_node()
                self._close(self._open[self._depths[tag][-1]])

    def _push(self, tag: str, attributes: str = "") -> None:
        if attributes not in self._attributes:
            self._attributes[attributes] = _parse_attributes(attributes)
        parent = self._open[-1]
        if (
            parent.tag in _TABLE_CONTAINER_TAGS
            and tag not in _TABLE_CHILD_TAGS
            and tag not in _HIDDEN_TAGS
        ):
            parent = self._open[self._depths["table"][-1]].parent
        parent.children += 1
        self._end_text_node()
        position = len(self._elements), parent.children, self._text_length
        element = Element(tag, self._attributes[attributes], parent, *position)
        for stack_key in _STACK_KEYS_BY_TAG.get(tag) or [tag]:
            self._depths[stack_key].append(len(self._open))
        self._elements.append(element)
        self._open.append(element)

    def _end(
        self, tags: Collection[str], boundary: str, inside_only: bool = False
    ) -> bool:
        """Close the innermost open element in `tags`, or only its descendants, unless `boundary` is reached first."""
        depth = max([self._depths[tag][-1] for tag in tags])
        if in_scope := depth > 0 and depth >= self._depths[boundary][-1]:
            self._close_from(depth + inside_only)
        return in_scope

    def _close_from(self, depth: int) -> None:
        self._end_text_node()
        while len(self._open) > depth or self._open[-1].end:
            if not (element := self._open.pop()).end:
                self._close(element)

    def _close(self, element: Element) -> None:
        element.end, element.text_end = len(self._elements), self._text_length
        for stack_key in _STACK_KEYS_BY_TAG.get(element.tag) or [element.tag]:
            self._depths[stack_key].pop()

    def _end_text_node(self) -> None:
        if self._text_node:
            if words := "".join(self._text_node).split():
                self._texts.append(" " + " ".join(words))
                self._text_length += len(self._texts[-1])
            self._text_node = []

    def _make_room_in_table(self, tag: str) -> bool:
        """Unwind to a valid parent for a table child and open any implied elements. Return False outside a table."""
        is_cell = tag in ("td", "th")
        parent_tags = (
            _TABLE_CONTAINER_TAGS
            if is_cell
            else {"table", *_ROW_GROUP_TAGS} if tag == "tr" else {"table"}
        )
        if not self._end(parent_tags, "table", inside_only=True):
            return False
        if (is_cell or tag == "tr") and self._open[-1].tag == "table":
            self._push("tbody")
        if is_cell and self._open[-1].tag != "tr":
            self._push("tr")
        return True


def _match_selector(elements: list[Element], selector: str) -> list[Element]:
    """Select by `tag`, `.class`, `[class*='x']`, `[href]`, `:first-child`, `:last-child` and `:nth-child(n)`."""
    parts = _SELECTOR.fullmatch(selector or "")
    if not selector or not parts:
        raise ValueError(f"Unsupported selector: {selector!r}")
    if tag := (parts["tag"] or "").lower():
        elements = [element for element in elements if element.tag == tag]
    for name in parts["classes"].split(".")[1:]:
        elements = [
            element
            for element in elements
            if name in element.attributes.get("class", "")
        ]
        elements = [
            element
            for element in elements
            if name in element.attributes["class"].split()
        ]
    if name := parts["name"]:
        substring = parts["part"] or ""
        elements = [
            element
            for element in elements
            if name in element.attributes and substring in element.attributes[name]
        ]
    if parts["edge"] == "last":
        return [
            element
            for element in elements
            if element.child_number == element.parent.children
        ]
    if parts["edge"] or parts["nth"]:
        return [
            element
            for element in elements
            if element.child_number == int(parts["nth"] or 1)
        ]
    return elements


def _parse_attributes(attributes: str) -> dict[str, str]:
    values: dict[str, str] = {}
    for name, *value_groups in _ATTRIBUTE.findall(attributes):
        values.setdefault(
            name.lower(), _decode_entities("".join(value_groups), _ENTITY_IN_ATTRIBUTE)
        )
    return values


def _decode_entities(text: str, entity_pattern: re.Pattern) -> str:
    return (
        entity_pattern.sub(lambda match: unescape(match[0]), text)
        if "&" in text
        else text
    )


def resolve_url(base: str, href: str) -> str:
    """Resolve a URL per RFC 3986, section 5.2. Unlike `urljoin`, this preserves empty components and never raises."""
    scheme, host, path, query, fragment = _URI.fullmatch(href).groups("")
    base_scheme, base_host, base_path, base_query, _ = _URI.fullmatch(base).groups("")
    if not scheme and not host:
        host = base_host
        if not path:
            return base_scheme + host + base_path + (query or base_query) + fragment
        if not path.startswith("/"):
            path = (base_path[: base_path.rfind("/") + 1] or "/") + path

    segments: list[str] = []
    for segment in path.split("/"):
        if segment == ".." and len(segments) > 1:
            segments.pop()
        elif segment not in (".", ".."):
            segments.append(segment)
    if path.endswith(("/.", "/..")):
        segments.append("")
    return (scheme or base_scheme) + host + "/".join(segments) + query + fragment
