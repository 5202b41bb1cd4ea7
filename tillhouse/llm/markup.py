"""Parse HTML into a balanced stream of block-level tokens and the text blocks between them."""

import re
from dataclasses import dataclass
from html import unescape
from itertools import filterfalse
from typing import NamedTuple

# HTML elements grouped by their role in text extraction. Others are treated as inline formatting.
PROSE_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption address"
    " table caption thead tbody tfoot tr th details summary hgroup".split()
)
CONTAINER_TAGS = set("div section article main td center".split())
BOILERPLATE_TAGS = set("nav aside header footer menu dialog form fieldset".split())
CODE_TAGS = set("script style".split())
IGNORED_TAGS = CODE_TAGS | set(
    "title textarea noscript template iframe svg select button".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
DOCUMENT_TAGS = set("html head body".split())
BLOCK_TAGS = PROSE_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS

# Start tag -> (open elements it implicitly closes, ancestors at which the search stops).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}

# Keywords in a class, id or role that indicate ads, user comments and other boilerplate.
ADVERT_WORDS = set(
    "ad ads advert advertisement advertising adsbygoogle sponsor sponsored".split()
)
COMMENT_WORDS = set("comment comments reply replies respond discussion".split())
BOILERPLATE_WORDS = set(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar header"
    " masthead banner footer contentinfo copyright sidebar side aside complementary widget related"
    " recommended cookie cookies consent notice alert popup modal promo newsletter subscribe"
    " signup login search share sharing social byline".split()
)

# Elements that help locate the article. Note that user comments often use ``<article>`` too.
LANDMARK_TAGS = frozenset({"main", "h1", "article"})

# Text nested deeper than this is attributed to the deepest ancestor within the limit.
MAX_DEPTH = 100

MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*>?",
    re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
RELEVANT_ATTRIBUTE_PATTERN = re.compile(r"class|id|role|style|hidden", re.IGNORECASE)
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
NUMERIC_SUFFIX_PATTERN = re.compile(r"[-_]\d+\b")
# Classes such as has-sidebar or tag-social describe the page rather than the element.
MODIFIER_CLASS_PATTERN = re.compile(r"(?:has|with|no|tag|category)[-_]")
NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z\d]+|[A-Z]+")


class Tag(NamedTuple):
    """A start token: an element's name, its classes or id, and whether it is boilerplate."""

    name: str
    label: str = ""
    furniture: bool = False


# Special tokens: a text block, a block that is mostly link text, and the end of an element.
TEXT, LINKS, END = Tag("#text"), Tag("#links"), None


class Page(NamedTuple):
    """A page's tokens, and the text of each ``TEXT`` or ``LINKS`` token."""

    tokens: tuple[Tag | None, ...]
    blocks: list[str]


def _parse_attributes(attributes: str) -> tuple[str, set[str], bool]:
    """Return an element's label, the words in its class, id and role, and whether it is hidden."""
    if not RELEVANT_ATTRIBUTE_PATTERN.search(attributes):
        return "", set(), False
    values = {
        name.lower(): "".join(value)
        for name, *value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes = filterfalse(MODIFIER_CLASS_PATTERN.match, values.get("class", "").split())
    label = NUMERIC_SUFFIX_PATTERN.sub(
        "", " ".join(sorted(classes)) or values.get("id", "")
    )
    names = " ".join([label, values.get("id", ""), values.get("role", "")])
    is_hidden = "hidden" in values or bool(
        HIDDEN_STYLE_PATTERN.search(values.get("style", "").lower())
    )
    return label, {word.lower() for word in NAME_PART_PATTERN.findall(names)}, is_hidden


@dataclass
class _OpenElement:
    name: str
    token: int
    chars_before: int
    telling_landmarks: frozenset[str]


class _PageBuilder:
    """Builds a page from tags and text, automatically closing unclosed elements."""

    def __init__(self):
        self.tokens, self.blocks, self.open = [], [], []
        self.pending = []
        self.link_chars = 0
        self.link_depth = None
        self.chars = 0
        self.last_landmarks = dict.fromkeys(LANDMARK_TAGS, -1)
        self.doubtful = []

    def text(self, raw: str) -> None:
        self.pending.append(unescape(raw))
        if self.link_depth is not None:
            self.link_chars += len(self.pending[-1].strip())

    def end_block(self) -> None:
        if self.pending and (block := " ".join("".join(self.pending).split())):
            self.tokens.append(LINKS if 2 * self.link_chars > len(block) else TEXT)
            self.blocks.append(block)
            self.chars += len(block)
        self.pending, self.link_chars = [], 0

    def start(self, name: str, attributes: str) -> None:
        if name in VOID_TAGS or name in DOCUMENT_TAGS:
            if name in ("br", "hr"):
                self.pending.append(" ")
            return
        label, words, is_hidden = _parse_attributes(attributes)
        is_hidden_or_ad = is_hidden or not words.isdisjoint(ADVERT_WORDS)
        if name in BLOCK_TAGS or "-" in name:
            self.end_block()
            if name in BLOCK_TAGS:
                self.end({"p"}, CONTAINER_TAGS)
            if name in IMPLIED_END_TAGS:
                self.end(*IMPLIED_END_TAGS[name])
        elif is_hidden_or_ad:
            self.end_block()
        else:
            if name == "a" and "href" in attributes.lower():
                self.link_depth = len(self.open)
            return
        if name in LANDMARK_TAGS:
            self.last_landmarks[name] = len(self.tokens)
        if len(self.open) < MAX_DEPTH:
            is_boilerplate = is_hidden or name in BOILERPLATE_TAGS and name != "form"
            is_comment = not words.isdisjoint(COMMENT_WORDS)
            maybe_boilerplate = (
                is_hidden_or_ad
                or is_comment
                or name == "form"
                or bool(words & BOILERPLATE_WORDS)
            )
            landmarks = LANDMARK_TAGS - {"article"} if is_comment else LANDMARK_TAGS
            landmarks = (
                landmarks if maybe_boilerplate and not is_boilerplate else frozenset()
            )
            self.open.append(
                _OpenElement(name, len(self.tokens), self.chars, landmarks)
            )
            self.tokens.append(Tag(name, label, is_boilerplate or maybe_boilerplate))

    def end(self, names: set[str], scope_tags: set[str] = frozenset()) -> None:
        """Close the innermost open element matching ``names``, along with its open descendants."""
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth].name in names:
                return self.close_to(depth)
            if self.open[depth].name in scope_tags:
                return None

    def close_to(self, depth: int) -> None:
        self.end_block()
        while len(self.open) > depth:
            element = self.open.pop()
            self.tokens.append(END)
            if any(
                self.last_landmarks[name] > element.token
                for name in element.telling_landmarks
            ):
                self.doubtful.append((element.token, self.chars - element.chars_before))
        if self.link_depth is not None and depth < self.link_depth:
            self.link_depth = None

    def page(self) -> Page:
        self.close_to(0)
        # Suspected boilerplate that contains a landmark and most of the text is a layout container.
        for index, num_chars in self.doubtful:
            if 2 * num_chars > self.chars:
                self.tokens[index] = self.tokens[index]._replace(furniture=False)
        return Page(tuple(self.tokens), self.blocks)


def parse_page(html: str) -> Page:
    """Tokenize an HTML string, tolerating malformed markup.

    Comments, scripts, styles and form controls are skipped. Character references are decoded, and
    whitespace within a block is collapsed to single spaces.
    """
    builder = _PageBuilder()
    position = 0
    ignored_tags = set(IGNORED_TAGS)
    while match := MARKUP_PATTERN.search(html, position):
        if match.start() > position:
            builder.text(html[position : match.start()])
        position = match.end()
        is_end_tag, name, attributes = match.groups()
        name = (name or "").lower()
        if is_end_tag:
            builder.end({name})
            if name == "a":
                builder.link_depth = None
            elif name in BLOCK_TAGS:
                builder.end_block()
        elif name in ignored_tags and not attributes.endswith("/"):
            end_match = re.compile(rf"</{name}\b[^>]*>?", re.IGNORECASE).search(
                html, position
            )
            if end_match or name in CODE_TAGS:
                position = end_match.end() if end_match else len(html)
            else:
                ignored_tags.remove(name)
        elif name:
            builder.start(name, attributes)
    builder.text(html[position:])
    return builder.page()
