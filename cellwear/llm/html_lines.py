"""Parse HTML into text lines, each annotated with its tag count and position in the element tree."""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tag names grouped by role.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PROSE_TAGS = HEADING_TAGS | set(
    "address blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary ul".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_LAYOUT_TAGS = set(
    "article body br center details div fieldset hr html main section".split()
)
_TABLE_TAGS = set("table tbody td tfoot th thead tr".split())
_BLOCK_TAGS = _PROSE_TAGS | _BOILERPLATE_TAGS | _LAYOUT_TAGS | _TABLE_TAGS
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}
# Keywords in a class, id or role that indicate boilerplate.
_BOILERPLATE_WORDS = set(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright dialog disqus footer gdpr header masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies reply share sharing sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)
# Neutral keywords that only describe position or presentation.
_LAYOUT_WORDS = set(
    """area article articles bar block body bottom box button buttons container content entry form global inline inner
    item left link links list main media outer page panel post posts primary reader right section site slot stories
    story text thread top unit user wrap wrapper""".split()
)
# Tags whose class, id or role refers to their position within a text or table, not the page layout.
_NAME_EXEMPT_TAGS = HEADING_TAGS | set(
    "body caption html tbody tfoot th thead tr".split()
)
_ARTICLE_WORDS = {"article", "entry", "post", "story"}
# Headings that introduce a comment section.
_COMMENTS_HEADING = re.compile(
    r"[\d ]*(readers?'? |leave a )?(comments?|repl(y|ies)|kommentare?|commentaires?|comentarios?)[\d ():]*"
    r"|\d+ responses?",
    re.IGNORECASE,
)
# Labels displayed above an advert.
_ADVERT_LABEL = re.compile(
    r"\W*(advertisements?|sponsored( content| links?)?|anzeige|werbung|publicité|publicidad)\W*",
    re.IGNORECASE,
)
# Modifier and taxonomy class names (e.g. has-sidebar, tag-social), which do not identify the element's role.
_DESCRIPTIVE_NAME = re.compile(
    r"(?<![^\s_-])(has|no|with|without)[_-]\S*|(?<!\S)(category|tag)-\S*"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Numeric character references with too many digits for the parser's ``int`` conversion.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{600,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_FULL_PARAGRAPH_CHARS = 100
# Weights for text in explicitly marked boilerplate and in suspected boilerplate.
NAMED_BOILERPLATE_WEIGHT = 1e-4
SUSPECTED_BOILERPLATE_WEIGHT = 0.15


class Element:
    """An HTML element and the state it inherits from its ancestors.

    Attributes:
        block: Nearest block-level element.
        container: Nearest block that groups paragraphs.
        host: Nearest container that is not a table element.
        article: Nearest ``article`` or ``main`` element.
        style: Hash of the tags and classes on the path from the root.
        titled: Whether the element is in an article that has its own headline.
        marks: Tags and keywords that mark the element as boilerplate.
        doubt: Outermost enclosing element suspected of being boilerplate.
    """

    def __init__(
        self, tag: str, attributes: dict[str, str | None], parent: "Element | None"
    ):
        self.tag = tag
        self.parent = parent
        self.chars = 0
        self.titled = False
        is_block = tag in _BLOCK_TAGS
        self.block = self if is_block else parent.block
        self.container = (
            self if is_block and tag not in _PROSE_TAGS else parent.container
        )
        self.host = (
            self if self.container is self and tag not in _TABLE_TAGS else parent.host
        )
        is_landmark = tag in ("article", "main") or attributes.get("role") == "main"
        self.article = self if is_landmark else parent and parent.article
        self.style = hash((parent and parent.style, tag, attributes.get("class")))
        self.is_bare = tag == "div" and not attributes.get("class")
        self.in_link = (tag == "a" and "href" in attributes) or bool(
            parent and parent.in_link
        )
        self.in_code = tag in ("pre", "code") or bool(parent and parent.in_code)
        self.in_story = is_landmark or bool(parent and parent.in_story)
        self.marks = _BOILERPLATE_TAGS & {tag}
        self.doubt = None
        self.hidden = tag in _NON_CONTENT_TAGS or bool(parent and parent.hidden)
        if attributes and tag not in ("html", "body"):
            self.hidden |= bool(
                "hidden" in attributes
                or _HIDDEN_STYLE.search(attributes.get("style") or "")
            )
        if attributes and not self.in_code and tag not in _NAME_EXEMPT_TAGS:
            self._read_names(attributes)
        # Count inline boilerplate as link text rather than removing it from the middle of a sentence.
        self.in_link |= bool(self.marks) and not is_block

    def _read_names(self, attributes: dict[str, str | None]) -> None:
        """Classify the element by its class, id and role.

        A name marks boilerplate only if all its words are boilerplate or layout keywords: 'related-posts' does,
        but 'related-work' does not.
        """
        names = " ".join(attributes.get(key) or "" for key in ("class", "id", "role"))
        for name in _DESCRIPTIVE_NAME.sub("", names).split():
            words = set(map(str.lower, _NAME_WORD.findall(name)))
            self.in_story |= bool(_ARTICLE_WORDS & words)
            if words - _BOILERPLATE_WORDS <= _LAYOUT_WORDS:
                self.marks |= _BOILERPLATE_WORDS & words
            elif self.tag == "div" and _BOILERPLATE_WORDS & words:
                self.doubt = self


@dataclass(eq=False)
class Line:
    """A single block of text. ``tags`` counts start tags since the previous line; ``furniture`` flags boilerplate."""

    text: str
    plain_chars: int
    tags: int
    block: Element
    furniture: bool = False

    @property
    def weight(self) -> float:
        """Weight of the line's text, reduced for marked or suspected boilerplate."""
        return (
            NAMED_BOILERPLATE_WEIGHT
            if self.furniture
            else SUSPECTED_BOILERPLATE_WEIGHT if self.block.doubt else 1.0
        )

    @property
    def is_link(self) -> bool:
        """Whether links make up most of the line."""
        return 2 * self.plain_chars < len(self.text)

    @property
    def is_prose(self) -> bool:
        """Whether the line is a paragraph, heading, list item or similar prose element."""
        return self.block.tag in _PROSE_TAGS


def parse_lines(html: str) -> list[Line]:
    """Return the page's visible lines in document order, with boilerplate lines flagged."""
    parser = _LineParser()
    parser.feed(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", html))
    parser.close()
    parser.end_line()
    _mark_boilerplate(parser.lines, parser.elements, parser.labelled)
    _mark_titled_containers(parser.lines, parser.elements)
    return parser.lines


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.current = Element("html", {}, None)
        self.elements = [self.current]
        self.lines = []
        self.labelled = []
        self.open = defaultdict(list)
        self.pieces = []
        self.link_chars = 0
        self.tags = 0
        self.first_empty = 0

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS:
            self.end_line()
            while tag != "br" and self._is_ended_by(tag):
                self._close(self.current.block)
        elif tag == "a":
            self.handle_endtag("a")
        self.tags += not self.current.hidden
        if tag not in _VOID_TAGS:
            self.current = Element(tag, dict(attrs), self.current)
            self.elements.append(self.current)
            self.open[tag].append(self.current)

    def handle_endtag(self, tag):
        if tag in _BLOCK_TAGS:
            self.end_line()
        if self.open[tag] and (
            tag in _BLOCK_TAGS
            or tag in _NON_CONTENT_TAGS
            or self.open[tag][-1].block is self.current.block
        ):
            self._close(self.open[tag][-1])

    def handle_data(self, data):
        if not self.current.hidden:
            self.pieces.append(data)
            if self.current.in_link:
                self.link_chars += len(" ".join(data.split())) + 1

    def parse_marked_section(self, i, report=1):
        # Treat "<![" as the start of a comment, as browsers do. The base class raises on unknown keywords.
        return self.parse_bogus_comment(i, report)

    def end_line(self):
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            block = self.current.block
            self.lines.append(
                Line(text, max(len(text) - self.link_chars, 0), self.tags, block)
            )
            block.chars += len(text)
            is_comments_heading = (
                block.tag in HEADING_TAGS
                and block.tag != "h1"
                and _COMMENTS_HEADING.fullmatch(text)
            )
            if is_comments_heading and self._opens(block.container):
                block.container.marks.add("comments")
            elif block.tag not in (
                "h1",
                "h2",
                "li",
                "td",
                "th",
            ) and _ADVERT_LABEL.fullmatch(text):
                self.lines[-1].furniture = True
                if block.container.tag == "div" and self._opens(block.container):
                    self.labelled.append(block.container)
            self.tags, self.first_empty = 0, len(self.elements)
        self.pieces, self.link_chars = [], 0

    def _opens(self, element):
        """Return whether the current line is the first line in ``element``."""
        return element in self.elements[self.first_empty :]

    def _is_ended_by(self, tag):
        block = self.current.block
        if self.current.hidden and not block.hidden:
            return False
        return (
            block.tag == "p"
            or block.tag in HEADING_TAGS
            or block.tag in _IMPLIED_END_TAGS.get(tag, ())
        )

    def _close(self, element):
        while self.current is not element.parent:
            self.open[self.current.tag].pop()
            self.current = self.current.parent


def _mark_boilerplate(
    lines: list[Line], elements: list[Element], advert_containers: list[Element]
) -> None:
    """Propagate boilerplate markers to descendants and flag lines in marked elements, except article header prose.

    An element that contains most of the page's text and either its first article or a headline is treated as a
    wrapper, regardless of its name. ``advert_containers`` are only suspected boilerplate, since the label may be
    all that remains of the advert.
    """
    first_by_tag = {
        element.tag: element
        for element in reversed(elements)
        if element.tag in ("main", "article")
    }
    landmark_ancestors = {
        *first_by_tag.values(),
        *(element for element in elements if element.tag == "h1"),
    }
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        if element in landmark_ancestors:
            landmark_ancestors.add(element.parent)
    for element in advert_containers:
        element.doubt = element
    for element in elements[1:]:
        is_wrapper = (
            element in landmark_ancestors
            and element.tag != "header"
            and 2 * element.chars > elements[0].chars
        )
        element.marks = (
            element.parent.marks if is_wrapper else element.parent.marks | element.marks
        )
        element.doubt = (
            None
            if element in landmark_ancestors
            else element.parent.doubt or element.doubt
        )
    for line in lines:
        is_article_header = (
            line.is_prose and line.block.in_story and line.block.marks == {"header"}
        )
        line.furniture |= bool(line.block.marks) and not is_article_header


def _mark_titled_containers(lines: list[Line], elements: list[Element]) -> None:
    """Set ``titled`` on containers with a headline and multiple full paragraphs, their ``article``, and descendants."""
    paragraph_counts = Counter(
        line.block.container
        for line in lines
        if line.plain_chars >= _FULL_PARAGRAPH_CHARS
    )
    for headline in (
        line.block for line in lines if line.block.tag == "h1" and not line.furniture
    ):
        article_root = (
            headline.article
            if headline.article and headline.article.tag == "article"
            else headline.container
        )
        article_root.titled |= paragraph_counts[headline.container] > 1
    for element in elements[1:]:
        element.titled |= element.parent.titled
