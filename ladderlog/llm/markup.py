"""Tokenize HTML into a flat sequence of tags and text runs, tolerating malformed markup."""

import html
import re
from collections import Counter
from itertools import groupby
from typing import NamedTuple

TEXT, LINK_TEXT, FURNITURE = "#text", "#link", "#furniture"
# Content marks: how strongly the markup identifies an element as main content, weakest first.
UNMARKED, CONTAINER, ARTICLE = range(3)

# HTML elements grouped by their role on a page.
PROSE_BLOCKS = frozenset(
    "blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre ul".split()
)
LAYOUT_BLOCKS = frozenset(
    "address article aside body center details dialog div fieldset footer form head header hgroup "
    "html main menu nav section summary table tbody td tfoot th thead tr".split()
)
INLINE = frozenset(
    "a abbr b cite code em font i img mark q s small span strong sub sup u".split()
)
BLOCKS = PROSE_BLOCKS | LAYOUT_BLOCKS | {FURNITURE}
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form label menu nav object select svg template "
    "video".split()
)
# Maps each start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "a": {"a"}}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}

# Keywords commonly found in class, id and role attributes.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs "
    "comment commentlist comments complementary consent contentinfo cookie cookies copyright "
    "dialog disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
# Classes such as "has-sidebar" or "comments-open" describe an element's state, not its role.
_DESCRIPTIVE_WORDS = frozenset(
    "allowed category closed disabled enabled has is layout no open ready tag with without".split()
)
# Boilerplate elements that may wrap the main content if they are misnamed or left unclosed.
_WRAPPERS = frozenset("div header nav".split())

# Every alternative can also terminate at the end of the input, so nothing is scanned twice.
_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (?P<raw>script|style|title|textarea|noscript|iframe|noframes)(?=[\s/>])
        (?:[^>]*+(?<=/)>|.*?(?:</(?P=raw)\b[^>]*+>?|\Z))
      | (?P<slash>/?)(?P<name>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# The trailing slash in `<a href=/news/>` is part of the URL and does not close the tag.
_SELF_CLOSING = re.compile(r"""(?<![^\s"'])/\Z""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#\d{20,};?")


class Token(NamedTuple):
    """An HTML tag or a run of decoded text. End tag names are prefixed with a slash."""

    name: str
    mark: int
    text: str = ""
    words: int = 0

    @property
    def element(self) -> str:
        return self.name.removeprefix("/")


class _Element(NamedTuple):
    """An open element and the state that its children inherit."""

    name: str
    mark: int = UNMARKED
    furniture: str = ""
    in_link: bool = False
    in_code: bool = False


def tokenize(page: str) -> list[Token]:
    """Tokenize an HTML page in linear time.

    Scripts, styles and HTML comments are dropped. An element marked up as boilerplate, such as a
    menu, an ad or a comment section, is collapsed into a single `FURNITURE` token.
    """
    tokens = _read(page, content_elements={"main"})
    if not any(token.words for token in tokens):
        tokens = _read(page, content_elements={"main", "article"})
    if sum(token.name == "article" for token in tokens) > 1:
        tokens = _mark_side_articles_as_boilerplate(tokens)
    return tokens


def _mark_side_articles_as_boilerplate(tokens: list[Token]) -> list[Token]:
    """Replace secondary `<article>` elements, such as teasers or comments, with boilerplate tokens.

    The main article is the only one with an `<h1>` or, failing that, one at least twice as long as
    any other candidate. If there is no clear main article, as in a forum thread, all are kept.
    """

    def count_words(run: list[Token]) -> int:
        return sum(token.words for token in run)

    runs = [
        list(run) for _, run in groupby(tokens, lambda token: token.mark == ARTICLE)
    ]
    articles = [run for run in runs if run[0].mark == ARTICLE]
    if not articles:
        return tokens
    titled_articles = [
        run for run in articles if any(token.name == "h1" for token in run)
    ]
    *other_articles, main_article = sorted(titled_articles or articles, key=count_words)
    if other_articles and count_words(main_article) < 2 * count_words(
        other_articles[-1]
    ):
        return tokens
    placeholder = [Token(FURNITURE, UNMARKED)]
    output_runs = (
        run if run is main_article or run[0].mark != ARTICLE else placeholder
        for run in runs
    )
    return [token for run in output_runs for token in run]


def _read(page: str, content_elements: set[str]) -> list[Token]:
    """Tokenize a page, treating `content_elements` as content even inside boilerplate wrappers."""
    tokenizer = _HtmlTokenizer(content_elements)
    offset = 0
    for match in _MARKUP.finditer(page):
        start, end = match.span()
        if start > offset:
            tokenizer.text(page[offset:start])
        offset = end
        _, slash, name, attributes = match.groups()
        if slash:
            tokenizer.end_tag(name.lower())
        elif name:
            tokenizer.start_tag(name.lower(), attributes)
    tokenizer.text(page[offset:])
    return tokenizer.tokens


class _HtmlTokenizer:
    def __init__(self, content_elements: set[str]):
        self._content_elements = content_elements
        self.tokens: list[Token] = []
        self._open = [_Element("")]
        self._open_names = Counter()

    def text(self, raw: str) -> None:
        parent = self._open[-1]
        if raw and not parent.furniture:
            text = (
                html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", raw))
                if "&" in raw
                else raw
            )
            words = text.split()
            name = LINK_TEXT if parent.in_link else TEXT
            self.tokens.append(Token(name, parent.mark, text, len(words)))

    def start_tag(self, name: str, attributes: str) -> None:
        if self._open_names["p"] and name in BLOCKS and name != "br":
            self._close("p")
        while self._open[-1].name in _IMPLIED_END_TAGS.get(name, ()):
            self._close(self._open[-1].name)
        parent = self._open[-1]
        # Some sites wrap the whole page in a form, or name a wrapper after the sidebar it contains.
        is_wrapper = parent.furniture == "form" or (
            parent.furniture in _WRAPPERS and name in self._content_elements
        )
        if parent.furniture and not is_wrapper:
            element = _Element(name, parent.mark, parent.furniture)
        else:
            element = _create_child_element(parent, name, attributes)
        if not element.furniture:
            self._tag("", name, parent.mark)
        elif not parent.furniture and name in BLOCKS:
            self.tokens.append(Token(FURNITURE, parent.mark))
        if name not in _VOID and not _SELF_CLOSING.search(attributes[-2:]):
            self._open.append(element)
            self._open_names[name] += 1

    def end_tag(self, name: str) -> None:
        element = self._close(name) if self._open_names[name] else self._open[-1]
        if not element.furniture:
            self._tag("/", name, self._open[-1].mark)

    def _close(self, name: str) -> _Element:
        while True:
            element = self._open.pop()
            self._open_names[element.name] -= 1
            if element.name == name:
                return element

    def _tag(self, prefix: str, name: str, mark: int) -> None:
        normalized_name = name if name in BLOCKS or name in INLINE else "span"
        self.tokens.append(Token(prefix + normalized_name, mark))


def _create_child_element(parent: _Element, name: str, attributes: str) -> _Element:
    hints, is_hidden = (
        _parse_attributes(attributes) if attributes else (frozenset(), False)
    )
    # Classes on these elements describe the whole page, and a heading's id often repeats its text.
    if name in ("html", "body", "main") or (
        name in _HEADINGS and "class" not in attributes
    ):
        hints = frozenset()
    # Syntax highlighters use classes such as "comment" inside code blocks.
    in_code = parent.in_code or name in ("pre", "code")
    if in_code and name not in LAYOUT_BLOCKS:
        hints = frozenset()
    is_page_header = (name == "header" or "header" in hints) and parent.mark == UNMARKED
    if (
        is_hidden
        or is_page_header
        or name in _BOILERPLATE_TAGS
        or hints & _BOILERPLATE_WORDS
    ):
        return _Element(name, parent.mark, furniture=name)

    is_container = name == "main" or (name in LAYOUT_BLOCKS and hints & _CONTENT_WORDS)
    mark = ARTICLE if name == "article" else CONTAINER if is_container else UNMARKED
    boilerplate_tag = parent.furniture if mark == UNMARKED else ""
    in_link = parent.in_link or name == "a"
    return _Element(name, max(mark, parent.mark), boilerplate_tag, in_link, in_code)


def _parse_attributes(attributes: str) -> tuple[set[str], bool]:
    """Return the keywords that indicate an element's role, and whether the element is hidden."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    hints = set()
    for attribute in ("class", "id", "role", "itemprop"):
        for label in values.get(attribute, "").split():
            words = {part.lower() for part in _NAME_PART.findall(label)}
            if words.isdisjoint(_DESCRIPTIVE_WORDS):
                hints |= words
    return hints, "hidden" in values or bool(_INVISIBLE.search(values.get("style", "")))
