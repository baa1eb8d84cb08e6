"""Parse an HTML page into a tree of layout elements and the text blocks each one directly contains."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from functools import lru_cache

# HTML tags grouped by their role in a page.
_TEXT_BLOCK_TAGS = {
    *(
        "p",
        "h1",
        "h2",
        "h3",
        "h4",
        "h5",
        "h6",
        "hgroup",
        "li",
        "dt",
        "dd",
        "pre",
        "blockquote",
        "address",
    ),
    *("caption", "figcaption", "summary", "legend", "hr"),
}
_TEXT_STRUCTURE_TAGS = {"ul", "ol", "dl", "table", "tr", "td", "th", "figure"}
_BOILERPLATE_TAGS = {"nav", "aside", "footer", "form", "menu", "dialog"}
_LAYOUT_TAGS = (
    {"div", "section", "article", "main", "header", "center", "details", "fieldset"}
    | _TEXT_STRUCTURE_TAGS
    | _BOILERPLATE_TAGS
)
_SKIPPED_TAGS = {
    "noscript",
    "template",
    "svg",
    "iframe",
    "object",
    "canvas",
    "audio",
    "video",
    "select",
    "button",
}
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
_IMPLIED_TAGS = {"html", "head", "body"}
# Maps a start tag to the open tags it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?<!has.)(?<!with.)(?<!no.)(?<!tag.)(?<!category.)"
    r"(?:ad|advert|advertisement|sponsor|sponsored|promo|banner|nav|navbar|navigation|menu|breadcrumb|pagination"
    r"|sidebar|complementary|footer|contentinfo|copyright|cookie|consent|notice|popup|modal|newsletter|subscribe"
    r"|share|social|related|comment|reply|replies)s?(?![a-z])"
)
_HEADER_NAME_PATTERN = re.compile(r"(?<![a-z])(?:header|masthead)(?![a-z])")
_ARTICLE_NAME_PATTERN = re.compile(r"(?<![a-z])(?:article|entry|post|story)(?![a-z])")
_MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))"
    r"|<(script|style|title|textarea)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S+))?""")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class ElementRole(IntEnum):
    """An element's semantic role, declared by its own markup or inherited from an ancestor."""

    FURNITURE = 0
    UNDECLARED = 1
    MAIN = 2
    ARTICLE = 3


@dataclass(slots=True)
class Element:
    parent: int
    label: str
    role: ElementRole
    # Labels of the child elements and text blocks, in document order.
    style: list[str] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0


class PageOutline:
    """A parsed page: `elements` (root first) and `blocks` of (element index, text), both in document order.

    Accepts any string. Unclosed elements are closed with their parent, and unmatched end tags are ignored.
    """

    def __init__(self, source: str) -> None:
        self.elements = [Element(-1, "body", ElementRole.UNDECLARED)]
        self.blocks: list[tuple[int, str]] = []
        # Stack of open tags: (tag, index of the element that receives its text, whether that text is visible).
        self._open: list[tuple[str, int, bool]] = [("body", 0, True)]
        self._depths: Counter[str] = Counter()
        self._runs: list[str] = []
        self._in_link = False
        self._roles_but_for_form: dict[int, ElementRole] = {}

        parts = _MARKUP_PATTERN.split(source.removeprefix("\N{BYTE ORDER MARK}"))
        self._add_text(parts[0])
        for closing_slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag == "br":
            self._add_text(" ")
        label, is_boilerplate = _classify_element(tag, attributes)
        if tag in _TEXT_BLOCK_TAGS or tag in _LAYOUT_TAGS:
            self._end_block()
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self._depths[self._open.pop()[0]] -= 1
            self._push(tag, self._element_for(tag, label, is_boilerplate), True)
        elif (
            (is_boilerplate or self._depths[tag])
            and tag not in _IMPLIED_TAGS
            and not attributes.endswith("/")
        ):
            self._push(tag, self._open[-1][1], not is_boilerplate)

    def _element_for(self, tag: str, label: str, is_boilerplate: bool) -> int:
        """Return the index of the element that receives this tag's text, creating it if needed.

        Paragraphs, and lists and tables inside an article, are classified as part of their parent element.
        """
        parent_idx = self._open[-1][1]
        if tag in ("h1", "article", "main") and self._depths["form"]:
            self._excuse_form(parent_idx)
        role = self.elements[parent_idx].role
        self.elements[parent_idx].style.append(label)
        # A nested article is treated as a comment. An article's own header holds its title, so it is not a banner.
        is_comment = tag == "article" and role == ElementRole.ARTICLE
        is_banner = role < ElementRole.MAIN and _HEADER_NAME_PATTERN.search(label)
        is_banner = is_banner and not _ARTICLE_NAME_PATTERN.search(
            f"{self.elements[parent_idx].label} {label}"
        )
        if is_boilerplate or is_comment or is_banner:
            if (
                tag == "form"
                and role != ElementRole.FURNITURE
                and not _BOILERPLATE_NAME_PATTERN.search(label)
            ):
                self._roles_but_for_form[len(self.elements)] = role
            role = ElementRole.FURNITURE
        elif tag in _TEXT_BLOCK_TAGS or (
            role == ElementRole.ARTICLE and label in _TEXT_STRUCTURE_TAGS
        ):
            return parent_idx
        elif tag == "main":
            role = max(role, ElementRole.MAIN)
        elif tag == "article" and role != ElementRole.FURNITURE:
            role = ElementRole.ARTICLE
        elif parent_idx in self._roles_but_for_form:
            self._roles_but_for_form[len(self.elements)] = self._roles_but_for_form[
                parent_idx
            ]
        self.elements.append(Element(parent_idx, label, role))
        return len(self.elements) - 1

    def _excuse_form(self, element_idx: int) -> None:
        """Restore the roles of an element and its ancestors that were marked as boilerplate only because of a form.

        Some sites wrap the whole page in a form, which is detectable only once the title or main content appears in it.
        """
        while element_idx in self._roles_but_for_form:
            self.elements[element_idx].role = self._roles_but_for_form.pop(element_idx)
            element_idx = self.elements[element_idx].parent

    def _push(self, tag: str, element_idx: int, is_visible: bool) -> None:
        if tag not in _VOID_TAGS:
            self._open.append((tag, element_idx, is_visible and self._open[-1][2]))
            self._depths[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in _TEXT_BLOCK_TAGS or tag in _LAYOUT_TAGS:
            self._end_block()
        if tag == "a" or tag in _LAYOUT_TAGS:
            self._in_link = False
        depth = self._depths[tag]
        while depth and self._depths[tag] == depth:
            self._depths[self._open.pop()[0]] -= 1

    def _add_text(self, text: str) -> None:
        _, element_idx, is_visible = self._open[-1]
        if is_visible:
            text = (
                html.unescape(
                    _OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
                )
                if "&" in text
                else text
            )
            self._runs.append(text)
            if self._in_link:
                self.elements[element_idx].link_chars += len(text.strip())

    def _end_block(self) -> None:
        if self._runs and (text := " ".join("".join(self._runs).split())):
            self.blocks.append((self._open[-1][1], text))
            self.elements[self._open[-1][1]].chars += len(text)
        self._runs.clear()


@lru_cache(maxsize=1024)
def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's label (tag plus digit-stripped class, id and role) and whether it is hidden or boilerplate."""
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    names = re.sub(
        "[0-9]+", "", " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    ).split()
    is_hidden = "hidden" in attrs or re.search(
        r"display:\s*none|visibility:\s*hidden", attrs.get("style", "")
    )
    # A heading's id is usually a slug of its text and says nothing about its role in the page.
    role_hints = (
        attrs.get("class", "") if re.fullmatch("h[1-6]", tag) else " ".join(names)
    )
    is_boilerplate = (
        is_hidden
        or tag in _BOILERPLATE_TAGS
        or tag in _SKIPPED_TAGS
        or _BOILERPLATE_NAME_PATTERN.search(role_hints)
    )
    return " ".join([tag, *names]), bool(is_boilerplate)
