"""A lenient HTML parser that extracts the tree of block elements and their text."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

from skytables.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

# Block-level HTML elements: text content, the structures that contain it, and page layout containers.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS | frozenset(
    "p li dt dd pre blockquote figcaption caption address summary".split()
)
PROSE = PARAGRAPHS | frozenset(
    "ul ol dl table thead tbody tfoot tr td th figure hgroup details".split()
)
_BLOCKS = PROSE | frozenset(
    "div section article main header footer nav aside form fieldset menu dialog center".split()
)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())

# Tags, ARIA roles and class/id keywords that indicate boilerplate rather than article content.
_BOILERPLATE_TAGS = frozenset(
    "nav aside footer menu dialog button select label svg canvas object video audio template".split()
)
_BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search menu dialog alert alertdialog".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner sponsor sponsored promo nav navbar navigation menu
    breadcrumb breadcrumbs pagination pager masthead topbar footer copyright sidebar widget related recommended
    share sharing social cookie cookies consent gdpr notice popup modal newsletter subscribe signup login comment
    comments replies disqus""".split()
)

# Keywords that only describe position or layout, as in "comment-list" and "top-banner".
_LAYOUT_WORDS = frozenset(
    """site page main primary secondary top bottom left right inner outer inline mobile area section block box bar
    panel container wrap wrapper slot unit list item items thread body text link links button buttons icons post
    posts articles reader user""".split()
)

# Classes such as "has-sidebar" and "tag-social" describe the content rather than the element's purpose.
_DESCRIPTIVE_CLASSES = ("has-", "no-", "with-", "tag-", "category-")

# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY |= {"tr": {"td", "th", "tr"}} | dict.fromkeys(HEADINGS, HEADINGS)

# Matches comments, raw text elements, declarations and tags. Unterminated markup consumes the rest of the page.
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|iframe)(?![^\s/>]).*?(?:</\1\s*>|\Z)"
    r"|[!?][^>]*>?"
    r"""|(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?)""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NUMERIC_SUFFIX = re.compile(r"[-_]\d+$")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


class BoilerplateSignal:
    """How strongly the markup indicates that an element is boilerplate, such as a menu, ad or comment.

    ``HINT``: a class or id mixes a boilerplate keyword with unrelated words, as in "social-history".
    ``NAME``: a class or id has only boilerplate keywords and optional layout words, or the element is a form.
    ``CERTAIN``: the element has a boilerplate tag or role, or is hidden.
    """

    NONE, HINT, NAME, CERTAIN = range(4)


@dataclass
class Element:
    """A block element. ``name`` is its first class or its id, with any numeric suffix removed."""

    tag: str
    parent: int
    name: str = ""
    sign: int = BoilerplateSignal.NONE
    is_article: bool = False


@dataclass
class Block:
    """A run of text directly inside an element. ``link_chars`` is the approximate length of its link text."""

    element: int
    text: str
    link_chars: int


@dataclass
class Page:
    """Elements and blocks in document order. Element 0 is the body, and parents come before their children."""

    elements: list[Element] = field(default_factory=lambda: [Element("body", -1)])
    blocks: list[Block] = field(default_factory=list)


def parse_page(source: str) -> Page:
    """Parse any string as HTML, decoding character references and collapsing whitespace within each block."""
    builder = _PageBuilder()
    tokens = _MARKUP.split(source)
    builder.add_text(tokens[0].lstrip("\ufeff"))
    for closing_slash, tag, attributes, text in zip(
        tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5]
    ):
        if closing_slash:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    builder.end_block()
    return builder.page


class _PageBuilder:
    """Builds a page by tracking open block elements. Inline elements only mark links or suppress their content."""

    def __init__(self) -> None:
        self.page = Page()
        self._current = 0
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = self._in_code = False
        self._muting_tag = ""
        self._muting_depth = 0
        self._muted_in = 0

    def open(self, tag: str, attributes: str) -> None:
        elements = self.page.elements
        if tag in _BLOCKS:
            self.end_block()
            while elements[self._current].tag == "p" or elements[
                self._current
            ].tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._leave()
            elements.append(_build_element(tag, attributes, self._current))
            self._current = len(elements) - 1
            self._n_open[tag] += 1
        elif tag in ("br", "hr"):
            self.end_block()
        elif self._muting_depth:
            self._muting_depth += tag == self._muting_tag
        elif tag not in _VOID_TAGS and tag not in _DOCUMENT_TAGS:
            self._in_link |= tag == "a" and "href" in attributes.lower()
            self._in_code |= tag == "code"
            # Inside code, classes such as "comment" come from syntax highlighting and do not indicate boilerplate.
            min_signal = (
                BoilerplateSignal.CERTAIN
                if self._in_code or self._n_open["pre"]
                else BoilerplateSignal.NAME
            )
            if (
                not attributes.endswith("/")
                and _build_element(tag, attributes, self._current).sign >= min_signal
            ):
                self._muting_tag, self._muting_depth, self._muted_in = (
                    tag,
                    1,
                    self._current,
                )

    def close(self, tag: str) -> None:
        if tag in _BLOCKS:
            self.end_block()
            if self._n_open[tag]:
                while self._leave() != tag:
                    pass
        else:
            self._in_link &= tag != "a"
            self._in_code &= tag != "code"
            self._muting_depth -= self._muting_depth > 0 and tag == self._muting_tag

    def add_text(self, text: str) -> None:
        if not self._muting_depth:
            self._pieces.append(
                html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", text))
                if "&" in text
                else text
            )
            self._link_chars += len(text) * self._in_link

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.page.blocks.append(
                    Block(self._current, text, min(self._link_chars, len(text)))
                )
            self._pieces, self._link_chars = [], 0

    def _leave(self) -> str:
        element = self.page.elements[self._current]
        if self._current == self._muted_in:
            self._muting_depth = 0
        self._n_open[element.tag] -= 1
        self._current, self._in_link = element.parent, False
        return element.tag


def _build_element(tag: str, attribute_text: str, parent: int) -> Element:
    signal = (
        BoilerplateSignal.CERTAIN
        if tag in _BOILERPLATE_TAGS
        else BoilerplateSignal.NAME if tag == "form" else BoilerplateSignal.NONE
    )
    element = Element(tag, parent, "", signal, tag in ("article", "main"))
    if attribute_text:
        attributes = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(attribute_text)
        }
        names = f"{attributes.get('class', '')} {attributes.get('id', '') * (tag not in HEADINGS)}".split()
        role = attributes.get("role", "")
        element.is_article |= (
            role in ("main", "article") or attributes.get("itemprop") == "articleBody"
        )
        if (
            role in _BOILERPLATE_ROLES
            or "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style", ""))
        ):
            signal = BoilerplateSignal.CERTAIN
        element.sign = max([signal, *map(_classify_name, names)])
        element.name = _NUMERIC_SUFFIX.sub("", names[0]) if names else ""
    return element


def _classify_name(name: str) -> int:
    words = set(map(str.lower, _NAME_WORD.findall(name)))
    if name.startswith(_DESCRIPTIVE_CLASSES) or _BOILERPLATE_WORDS.isdisjoint(words):
        return BoilerplateSignal.NONE
    return (
        BoilerplateSignal.HINT
        if words - _BOILERPLATE_WORDS - _LAYOUT_WORDS
        else BoilerplateSignal.NAME
    )
