"""Lenient HTML parser that splits a page into text blocks and the tags between them."""

import html
import re
from collections import Counter
from typing import NamedTuple

from sheetmill.storage.task_files import register_pickle_by_value

# Block roles inferred from markup. FURNITURE is boilerplate, and STRAY_ARTICLE is an article nested
# inside boilerplate, such as a user comment.
ARTICLE, MAIN, PLAIN, STRAY_ARTICLE, FURNITURE = "amps-"

# Elements that do not end a block.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br button cite code data del dfn em font i img input ins kbd label mark "
    "nobr q rp rt ruby s samp small span strike strong sub sup svg time tt u var wbr".split()
)
# Elements without an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements implicitly closed by the next sibling with the same tag.
SIBLING_TAGS = frozenset("dd dt li option td th tr".split())
# Tags, and keywords in a class, id or role attribute, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg video".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies reply search share "
    "sharing sidebar social sponsor sponsored subscribe toolbar".split()
)

_MARKUP_RE = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z))
           | (script|style|title|textarea|noscript|template|iframe)(?=[\s/>])
             (?:[^<>]*/>|.*?(?:</\1\s*>|\Z))
           | (/?)([a-z][^\s/>]*+)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)
           | [!?/][^>]*(?:>|\Z) )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Class names such as "has-sidebar" that describe an element's state or topic rather than its role.
_DESCRIPTIVE_NAME_RE = re.compile(r"\b(?:has|is|no|with|without|tag|category)[-_]\S*")
_OVERLONG_REFERENCE_RE = re.compile(r"&#[0-9]{100,};?")


class Page(NamedTuple):
    """A parsed page with one character in ``roles`` per block.

    ``parts`` alternates between tags and block text, starting and ending with tags.
    """

    roles: str
    parts: list[str]


class _Element(NamedTuple):
    tag: str
    role: str
    is_link: bool = False
    is_muted: bool = False


def parse_page(source: str) -> Page:
    """Parse HTML into text blocks, decoding character references and collapsing whitespace.

    Scripts, styles, comments and the title are skipped. Line breaks are treated as whitespace.
    """
    parser, position = _BlockParser(), 0
    source = source.removeprefix("\ufeff")
    for markup in _MARKUP_RE.finditer(source):
        if position < markup.start():
            parser.read_text(source[position : markup.start()])
        position = markup.end()
        _, closing_slash, tag, attributes = markup.groups()
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes.lower())
    parser.read_text(source[position:])
    parser.end_block()
    return Page("".join(parser.roles), [*parser.parts, " ".join(parser.tags)])


class _BlockParser:
    def __init__(self):
        self.roles = []
        self.parts = []
        self.tags = []
        self.texts = []
        self.stack = [_Element("", PLAIN)]
        self.open_tags = Counter()
        self.role, self.link_chars = PLAIN, 0

    def read_text(self, text: str) -> None:
        element = self.stack[-1]
        if text and not element.is_muted:
            if "&" in text:
                text = html.unescape(_OVERLONG_REFERENCE_RE.sub("\ufffd", text))
            self.texts.append(text)
            self.role = element.role
            self.link_chars += len(text.strip()) if element.is_link else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self.texts).split()):
            is_menu = self.role == PLAIN and self.link_chars >= 0.7 * len(text)
            self.roles.append(FURNITURE if is_menu else self.role)
            self.parts += (" ".join(self.tags), text)
            self.tags = []
        self.texts, self.link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        is_inline = tag in INLINE_TAGS or self.open_tags["svg"] > 0
        if tag == "br":
            self.read_text(" ")
        elif not is_inline:
            self.end_block()
            self.tags.append(f"<{tag}>")
            self._pop_to("p")
            if tag in SIBLING_TAGS and self.stack[-1].tag == tag:
                self._pop_to(tag)
        if (
            tag in VOID_TAGS
            or attributes.endswith(("'/", '"/', " /"))
            or attributes == "/"
        ):
            return
        parent = self.stack[-1]
        role = _infer_role(tag, attributes, parent.role)
        is_muted = is_inline and (parent.is_muted or role == FURNITURE != parent.role)
        is_link = parent.is_link or (tag == "a" and "href" in attributes)
        self.stack.append(_Element(tag, role, is_link, is_muted))
        self.open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag not in INLINE_TAGS and not self.open_tags["svg"]:
            self.end_block()
            self.tags.append(f"</{tag}>")
        self._pop_to(tag)

    def _pop_to(self, tag: str) -> None:
        target_count = self.open_tags[tag] - 1
        while self.open_tags[tag] > target_count >= 0:
            self.open_tags[self.stack.pop().tag] -= 1


def _infer_role(tag: str, attributes: str, parent_role: str) -> str:
    if tag in ("html", "body"):
        return PLAIN
    attrs, boilerplate_hints = {}, {tag} & BOILERPLATE_TAGS
    if attributes:
        attrs = {
            name: value.strip("\"'")
            for name, value in _ATTRIBUTE_RE.findall(attributes)
        }
        names = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
        boilerplate_hints |= (
            set(re.findall("[a-z]+", _DESCRIPTIVE_NAME_RE.sub("", names)))
            & BOILERPLATE_KEYWORDS
        )
        if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
            " ", ""
        ):
            return FURNITURE
    if tag == "main" or attrs.get("role") == "main":
        return ARTICLE if parent_role == ARTICLE else MAIN
    if parent_role == ARTICLE:
        boilerplate_hints.discard("header")
    if boilerplate_hints:
        return FURNITURE
    if tag == "article" or attrs.get("itemprop") == "articlebody":
        return STRAY_ARTICLE if parent_role in (FURNITURE, STRAY_ARTICLE) else ARTICLE
    return parent_role


register_pickle_by_value(__name__)
