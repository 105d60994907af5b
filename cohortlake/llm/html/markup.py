"""Parse HTML into a well-formed tree of block elements and text blocks.

Inline tags are flattened into the surrounding text, missing end tags are inferred, and content that
is not rendered as text (scripts, styles, controls, hidden elements) is dropped.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

from cohortlake.llm.html.names import (
    declares_advert,
    is_semantic_id,
    extract_template_names,
)

TEXT = "#text"
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Element categories from the HTML standard.
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre search section
    summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("body head html".split())
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT = "iframe|noembed|noframes|noscript|script|style|textarea|title"
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead"},
    **dict.fromkeys(HEADINGS, HEADINGS),
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN = re.compile(
    rf"<!--(?:-?>|.*?(?:-->|\Z))"
    rf"|<({_RAW_TEXT})(?=[\s/>]){_ATTRIBUTES}.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    rf"|<[!?/][^>]*+>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTES = re.compile("class|hidden|id|itemprop|role|style", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Python rejects integer strings with thousands of digits. Eight already exceed the Unicode range.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
# The ids of these elements are often link targets generated from heading text.
_ANCHOR_TARGET_TAGS = frozenset(["p", "section"])
_TRAILING_NUMBER = re.compile(r"(?<=[g-z])\d++\Z")


@dataclass(eq=False)
class Element:
    """A block element, or a text block if the tag is ``TEXT``.

    ``index`` is the number of preceding text blocks. ``names`` holds the classes and role, plus the
    id if it is semantic. Any other id is stored in ``label``, and may be either part of the
    template or specific to this page.
    """

    tag: str
    names: tuple[str, ...] = ()
    index: int = 0
    children: list["Element"] = field(default_factory=list)
    text: str = ""
    link_chars: int = 0
    label: str = ""

    def walk(self) -> Iterator["Element"]:
        """Yield this element and its descendants in document order."""
        stack = [self]
        while stack:
            yield (element := stack.pop())
            stack += element.children[::-1]

    def texts(self) -> list["Element"]:
        """Return the text blocks in this subtree in document order."""
        return [element for element in self.walk() if element.tag == TEXT]


def parse(html: str) -> Element:
    """Parse any string into an element tree, tolerating malformed markup."""
    builder, pos = _TreeBuilder(), 0
    for token in _TOKEN.finditer(html):
        if token.start() > pos:
            builder.add_text(html[pos : token.start()])
        pos = token.end()
        if token[3] and token[2]:
            builder.close(token[3].lower())
        elif token[3]:
            builder.open(token[3].lower(), token[4])
    builder.add_text(html[pos:])
    builder.end_block()
    return builder.blocks[0]


def _parse_attributes(tag: str, attributes: str) -> tuple[tuple[str, ...], str, bool]:
    """Parse an element's attributes into ``(names, label, is_hidden)``."""
    if not _RELEVANT_ATTRIBUTES.search(attributes):
        return (), "", False
    values = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = extract_template_names(
        " ".join(values.get(name, "") for name in ("class", "role", "itemprop"))
    )
    label = _TRAILING_NUMBER.sub(
        "", min(extract_template_names(values.get("id", "")), default="")
    )
    if (
        label
        and tag not in HEADINGS
        and is_semantic_id(label, tag in _ANCHOR_TARGET_TAGS)
    ):
        names, label = names | {label}, ""
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", ""))
    )
    return tuple(sorted(names)), label, is_hidden


class _TreeBuilder:
    def __init__(self):
        self.blocks = [Element("body")]
        self._open: list[tuple[str, bool, bool]] = []
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = self._muted = self._texts = 0

    def add_text(self, raw: str) -> None:
        if not self._muted:
            text = unescape(_LONG_REFERENCE.sub(r"&#\1", raw) if "&#" in raw else raw)
            self._parts.append(text)
            if self._open_tags["a"]:
                self._link_chars += len(text)

    def end_block(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            link_chars = min(self._link_chars, len(text))
            self.blocks[-1].children.append(
                Element(TEXT, (), self._texts, [], text, link_chars)
            )
            self._texts += 1
        self._parts, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            if tag in ("br", "hr"):
                self.add_text(" ")
            return
        names, label, skip_text = _parse_attributes(tag, attributes)
        if is_block := tag in _BLOCK_TAGS:
            self.end_block()
            while (
                innermost := self.blocks[-1].tag
            ) == "p" or innermost in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(innermost)
            self.blocks.append(Element(tag, names, self._texts, label=label))
            self.blocks[-2].children.append(self.blocks[-1])
        elif (
            "href" not in attributes.lower() if tag == "a" else attributes.endswith("/")
        ):
            # An anchor without href is not a link, and a self-closing element has no content.
            return
        else:
            skip_text |= tag in _IGNORED_TAGS or any(map(declares_advert, names))
        self._open.append((tag, is_block, skip_text))
        self._open_tags[tag] += 1
        self._muted += skip_text

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        while self._open_tags[tag]:
            innermost, is_block, skip_text = self._open.pop()
            self._open_tags[innermost] -= 1
            self._muted -= skip_text
            if is_block:
                self.end_block()
                self.blocks.pop()
            if innermost == tag:
                break
