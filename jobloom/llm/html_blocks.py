"""Parse HTML into leaf blocks: runs of visible text between block-level tags, each with its tag path."""

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

# Element categories from the HTML standard. Any non-inline element starts and ends a block.
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s "
    "samp small source span strike strong sub sup svg time tt u var wbr".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set("audio canvas datalist object select svg template video".split())
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}, "body": {"head"}}

# A path contains each tag and class token once. Longer paths are truncated in the middle, so the labeller sees the
# outermost and innermost tokens.
MAX_PATH_TOKENS = 48

# Class tokens are truncated to this length, so that `cookiebar` and `cookies` map to the same token.
STEM_LENGTH = 6

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
# Matches text or a lone `<`; an element whose content is not page text; a tag; a truncated tag, comment or declaration.
_TOKEN_RE = re.compile(
    r"([^<]++|<(?![a-z!?/]))"
    rf"|<(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES_PATTERN}(?:(?<=/)>|>.*?(?:</\2[^>]*+>?|\Z))"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>"
    r"|<[a-z].*|<!--(?:-?>|.*?(?:--!?>|\Z))|<[^>]*+>?",
    re.ASCII | re.IGNORECASE | re.DOTALL,
)
_RELEVANT_ATTRIBUTE_RE = re.compile(r"class|\bid\b|role|hidden|style", re.IGNORECASE)
_ATTRIBUTE_RE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF_RE = re.compile(
    r"&#(?:0++(?=[1-9])|0(?=0)0*+|([1-9][0-9]{8})[0-9]++)"
)


class Block(NamedTuple):
    """A run of text with its ancestors' tag and class tokens and its link density.

    `depth` is the number of block-level ancestors, of which `shared_depth` are shared with the previous block.
    Blocks whose elements have the same parent have the same `container`.
    """

    text: str
    path: tuple[str, ...]
    link_share: float
    container: int
    depth: int
    shared_depth: int


class _BlockElement(NamedTuple):
    """A block-level element's index in the open element stack, its depth, its id and its parent's id."""

    place: int
    depth: int
    number: int
    container: int


class _Element(NamedTuple):
    tag: str
    path: tuple[str, ...]
    hidden: bool
    box: _BlockElement


def tokenize_class_names(class_names: str) -> list[str]:
    """Split class names into lowercase, stemmed path tokens prefixed with a dot."""
    return [
        f".{word[:STEM_LENGTH].lower()}" for word in _NAME_WORD_RE.findall(class_names)
    ]


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return the non-empty blocks in document order.

    Character references are decoded and whitespace is collapsed. Any string is accepted, including malformed HTML.
    """
    parser = _BlockParser()
    for text, _, closing_slash, tag, attributes in _TOKEN_RE.findall(html):
        if text:
            parser.add_text(text)
        elif closing_slash:
            parser.end_tag(tag.lower())
        elif tag:
            parser.start_tag(tag.lower(), attributes)
    parser.end_block()
    return parser.blocks


class _BlockParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._open = [_Element("", (), False, _BlockElement(0, 0, 0, 0))]
        self._places: dict[str, list[int]] = defaultdict(list)
        self._boxes = self._shared_depth = 0
        # Current block state: text fragments, link text length, and the outermost element that contributes text.
        self._pieces: list[str] = []
        self._linked = 0
        self._outermost: tuple[int, _Element] | None = None

    def add_text(self, text: str) -> None:
        if self._open[-1].hidden:
            return
        if "&" in text:
            text = unescape(
                _OVERLONG_CHAR_REF_RE.sub(lambda match: f"&#{match[1] or 0}", text)
            )
        self._pieces.append(text)
        if not text.isspace():
            self._linked += len(text) if self._places["a"] else 0
            if not self._outermost or len(self._open) < self._outermost[0]:
                self._outermost = len(self._open), self._open[-1]

    def start_tag(self, tag: str, attributes: str) -> None:
        tokens, is_hidden = _parse_element(tag, attributes)
        if is_block := tag not in _INLINE_TAGS and not self._places["svg"]:
            auto_closed_tags = ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            while self._open[self._open[-1].box.place].tag in auto_closed_tags:
                self._close_from(self._open[-1].box.place)
            self.end_block()
        elif tag == "br":
            self._pieces.append(" ")
        if tag in _VOID_TAGS or is_hidden and attributes.endswith("/"):
            return

        parent = self._open[-1]
        stack_index = len(self._open)
        path = parent.path + tuple(
            token for token in tokens if token not in parent.path
        )
        if len(path) > MAX_PATH_TOKENS:
            path = path[: MAX_PATH_TOKENS // 2] + path[-MAX_PATH_TOKENS // 2 :]
        self._boxes += is_block
        block_element = (
            _BlockElement(
                stack_index, parent.box.depth + 1, self._boxes, parent.box.number
            )
            if is_block
            else parent.box
        )
        self._open.append(
            _Element(tag, path, is_hidden or parent.hidden, block_element)
        )
        self._places[tag].append(stack_index)

    def end_tag(self, tag: str) -> None:
        stack_indices = self._places[tag]
        # An inline end tag must not close a block opened inside it, except for `a`, which may wrap whole blocks.
        if stack_indices and (
            tag not in _INLINE_TAGS
            or tag == "a"
            or stack_indices[-1] > self._open[-1].box.place
        ):
            self._close_from(stack_indices[-1])
        elif tag == "p":
            self.end_block()

    def end_block(self) -> None:
        if self._outermost and (text := " ".join("".join(self._pieces).split())):
            _, (_, path, _, block_element) = self._outermost
            link_density = min(self._linked / len(text), 1)
            self.blocks.append(
                Block(
                    text,
                    path,
                    link_density,
                    block_element.container,
                    block_element.depth,
                    self._shared_depth,
                )
            )
            self._shared_depth = block_element.depth
        self._pieces, self._outermost, self._linked = [], None, 0

    def _close_from(self, stack_index: int) -> None:
        if self._open[-1].box.place >= stack_index:
            self.end_block()
        while len(self._open) > stack_index:
            self._places[self._open.pop().tag].pop()
        self._shared_depth = min(self._shared_depth, self._open[-1].box.depth)


def _parse_element(tag: str, attributes: str) -> tuple[list[str], bool]:
    """Return the path tokens from an element's tag, class, id and role, and whether the element is hidden."""
    if tag in ("html", "body"):
        return [], False
    if not _RELEVANT_ATTRIBUTE_RE.search(attributes):
        return [tag], tag in _NON_TEXT_TAGS
    values = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE_RE.findall(attributes)
    }
    names = " ".join(
        values.get(attribute, "") for attribute in ("class", "id", "role")
    ).split()
    # Skip names like `has-sidebar` and `tag-cookies`, which describe an element's contents or topic, not its role.
    filtered_names = " ".join(
        name
        for name in names
        if not name.startswith(("has-", "with-", "no-", "tag-", "category-"))
    )
    is_hidden = (
        tag in _NON_TEXT_TAGS
        or "hidden" in values
        or bool(_HIDDEN_STYLE_RE.search(values.get("style", "")))
    )
    return (
        list(
            dict.fromkeys(
                [
                    tag,
                    *tokenize_class_names(
                        filtered_names.replace("contentinfo", "footer")
                    ),
                ]
            )
        ),
        is_hidden,
    )
