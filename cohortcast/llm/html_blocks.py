"""Parse an HTML page into text blocks, recording each block's position in the element tree."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from enum import Enum, auto
from functools import lru_cache
from html import unescape

# Tag names grouped by how they affect text extraction.
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer menu nav object select svg template video".split()
)
ARTICLE_TAGS = frozenset(["article", "main"])
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Words in a class, id or role that indicate boilerplate, and whole values that indicate the article.
BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot footer gdpr
    header legal login masthead menu modal nav navbar navigation newsletter notice pager pagination paywall popup promo
    recommended related replies reply respond share sharing side sidebar signup social sponsor sponsored subscribe
    toolbar topbar widget""".split()
)
ARTICLE_NAME_PATTERN = re.compile(
    r"main|article|story|(?:article|entry|main|post|story)[-_]*(?:body|content|text)",
    re.I,
)
# Modifier classes such as `has-sidebar` or `tag-social` do not indicate the element's own role.
MODIFIER_NAME_PATTERN = re.compile(r"(?:category|has|no|tag|with|without)[-_]", re.I)

# Every alternative can also end at the end of the input, so malformed markup is parsed in linear time.
MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z)) | [!?][^>]*+>?
           | (/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>? )""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.I) for name in RAW_TEXT_TAGS
}


class Role(Enum):
    PLAIN = auto()
    ARTICLE = auto()
    FURNITURE = auto()
    # Treated as boilerplate based on its name, unless it wraps the page's main content.
    SUSPECT = auto()


@dataclass(slots=True, eq=False)
class Element:
    name: str
    role: Role
    parent: Element | None
    chars: int = 0
    has_title: bool = False
    has_main: bool = False
    in_furniture: bool = False
    in_article: bool = False


@dataclass(slots=True)
class Block:
    text: str
    link_chars: int
    element: Element
    # Depth of the lowest common ancestor of this block and the previous one.
    shared_depth: int


def parse_blocks(html: str) -> list[Block]:
    """Return the non-empty blocks in document order, with character references decoded and whitespace collapsed."""
    state, position = _ParserState(), 0
    while tag_match := MARKUP_PATTERN.search(html, position):
        if tag_match.start() > position:
            state.add_text(html[position : tag_match.start()])
        position = tag_match.end()
        closing_slash, name, attributes = tag_match.groups()
        if not name:
            continue
        name = name.lower()
        if closing_slash:
            state.close(name)
        elif name not in RAW_TEXT_TAGS:
            state.open(name, attributes)
        elif not attributes.endswith("/"):
            position = RAW_TEXT_END_PATTERNS[name].search(html, position).start()
    state.add_text(html[position:])
    return state.finish()


@lru_cache(maxsize=4096)
def _classify_element(name: str, attributes: str) -> Role:
    if name in BOILERPLATE_TAGS:
        return Role.FURNITURE
    if name in ("html", "body"):
        return Role.PLAIN
    attr_values = {
        key.lower(): value.strip("\"'")
        for key, value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    if (
        "hidden" in attr_values
        or attr_values.get("aria-hidden") == "true"
        or HIDDEN_STYLE_PATTERN.search(attr_values.get("style", ""))
    ):
        return Role.FURNITURE
    tokens = " ".join(
        attr_values.get(key, "") for key in ("class", "id", "role", "itemprop")
    ).split()
    words = (
        word.lower()
        for token in tokens
        if not MODIFIER_NAME_PATTERN.match(token)
        for word in NAME_WORD_PATTERN.findall(token)
    )
    if name in ("form", "header") or not BOILERPLATE_WORDS.isdisjoint(words):
        return Role.SUSPECT
    return (
        Role.ARTICLE if any(map(ARTICLE_NAME_PATTERN.fullmatch, tokens)) else Role.PLAIN
    )


class _ParserState:
    """Tracks the stack of open elements and the current text block during parsing."""

    def __init__(self):
        root = Element("", Role.PLAIN, None)
        self.containers = [root]
        self.open_containers = [root]
        self.open_elements = [root]
        self.open_names = Counter()
        self.blocks, self.pieces = [], []
        self.link_chars = self.muted = self.shared_depth = 0
        self.after_break = False

    def add_text(self, raw_text: str) -> None:
        if self.muted:
            return
        text = (
            unescape(OVERLONG_CHARREF_PATTERN.sub("\ufffd", raw_text))
            if "&" in raw_text
            else raw_text
        )
        self.pieces.append(text)
        self.after_break &= text.isspace()
        if self.open_names["a"]:
            self.link_chars += len(" ".join(text.split()))

    def open(self, name: str, attributes: str) -> None:
        if name == "br":
            if self.after_break:
                self.end_block()
            self.pieces.append(" ")
            self.after_break = True
        elif name in BLOCK_TAGS:
            self.end_block()
            tags_to_close = ("p", *IMPLIED_END_TAGS.get(name, "").split())
            while self.open_containers[-1].name in tags_to_close:
                self.close(self.open_containers[-1].name)
        elif name == "a":
            self.close("a")
        if name in VOID_TAGS or (
            attributes[-2:] in ("/", " /", '"/', "'/") and name not in BLOCK_TAGS
        ):
            return
        element = Element(
            name,
            Role.PLAIN if name == "a" else _classify_element(name, attributes),
            self.open_containers[-1],
        )
        self.open_elements.append(element)
        self.open_names[name] += 1
        if name in BLOCK_TAGS:
            element.has_title, element.has_main = name == "h1", name == "main"
            self.containers.append(element)
            self.open_containers.append(element)
        elif element.role in (Role.FURNITURE, Role.SUSPECT):
            self.muted += 1

    def close(self, name: str) -> None:
        if name in BLOCK_TAGS:
            self.end_block()
        target_count = self.open_names[name] - 1
        while 0 <= target_count < self.open_names[name]:
            element = self.open_elements.pop()
            self.open_names[element.name] -= 1
            if element.name in BLOCK_TAGS:
                self.end_block()
                self.open_containers.pop()
                self.shared_depth = min(self.shared_depth, len(self.open_containers))
            elif element.role in (Role.FURNITURE, Role.SUSPECT):
                self.muted -= 1

    def end_block(self) -> None:
        if not self.pieces:
            return
        if text := " ".join("".join(self.pieces).split()):
            self.blocks.append(
                Block(
                    text, self.link_chars, self.open_containers[-1], self.shared_depth
                )
            )
            self.open_containers[-1].chars += len(text) - self.link_chars
            self.shared_depth = len(self.open_containers)
        self.pieces, self.link_chars, self.after_break = [], 0, False

    def finish(self) -> list[Block]:
        self.end_block()
        root, *descendants = self.containers
        for element in reversed(descendants):
            if element.role is not Role.FURNITURE:
                element.parent.chars += element.chars
                element.has_main |= element.name == "article" and element.has_title
                element.parent.has_title |= element.has_title
                element.parent.has_main |= element.has_main
        for element in descendants:
            parent = element.parent
            is_content_wrapper = (
                element.has_title
                and element.name != "header"
                and 2 * element.chars > root.chars
            )
            passes_suspect_check = (
                element.role is not Role.SUSPECT
                or element.has_main
                or is_content_wrapper
            )
            is_boilerplate = element.role is Role.FURNITURE or not passes_suspect_check
            # Treat an article's own header as boilerplate, except for the headline.
            in_header = (
                parent.role is Role.SUSPECT
                and parent.in_article
                and not parent.parent.in_furniture
            )
            is_headline = element.name == "h1" and in_header
            element.in_furniture = is_boilerplate or (
                parent.in_furniture and not is_headline
            )
            element.in_article = (
                parent.in_article
                or element.role is Role.ARTICLE
                or element.name in ARTICLE_TAGS
            )
        return self.blocks
