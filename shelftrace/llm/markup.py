"""Strip the markup from a web page, producing one weighted line per block.

Text is split by block because source line breaks are meaningless in minified pages. Only content
that a browser does not render as text is removed. Suspected boilerplate, detected by its tag, name,
wording or links, is downweighted and left for the caller to filter.
"""

import html
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from typing import NamedTuple

# Weight multiplier for each kind of boilerplate hint. Nested hints multiply.
BY_TAG, BY_NAME, IN_DOUBT = 1 / 128, 1 / 32, 1 / 4

# HTML tags grouped by how the parser treats them.
_LAYOUT_TAGS = frozenset("body main article div td center form".split())
_BLOCK_TAGS = _LAYOUT_TAGS | frozenset(
    """html address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure
    footer h1 h2 h3 h4 h5 h6 header hgroup hr legend li menu nav ol p pre section summary table th
    tr ul""".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CODE_TAGS = frozenset("pre code".split())
_TABLE_HEAD_TAGS = frozenset("thead tr th".split())
_RAW_TEXT_TAG_PATTERN = (
    "script|style|title|textarea|noscript|iframe|noembed|noframes|xmp"
)
_NON_TEXT_TAGS = frozenset(
    "button select label template svg object audio video canvas".split()
)
_LANDMARK_TAGS = frozenset("nav header footer aside menu dialog".split())
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "a": {"a"},
}
_IMPLICITLY_CLOSED_BY |= {
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tokens in class, id and role attributes, grouped as boilerplate, ambiguous (could also be a
# topic), layout-only and content.
_BOILERPLATE_NAMES = frozenset(
    """nav navbar navigation menu pagination pager header masthead topbar banner contentinfo
    copyright aside complementary widget notice consent gdpr popup modal dialog ad ads promo sponsor
    sponsored subscribe signup""".split()
)
_BOILERPLATE_STEM = re.compile(
    "advert|breadcrumb|comment(?!ary)|cookie|footer|newsletter|sidebar"
)
_AMBIGUOUS_BOILERPLATE_NAMES = frozenset(
    "related recommended alert login search share sharing social reply replies discussion".split()
)
_LAYOUT_NAMES = frozenset(
    """area articles bar block box buttons container form icons links list posts section stories
    this tools wrap wrapper""".split()
)
_CONTENT_NAMES = frozenset("article body content entry main post story".split())

# English, German, French and Spanish patterns for comment section headings, the first or last line
# of a comment, and cookie notices.
_COMMENTS_HEADING = re.compile(
    r"""(?:\d+\s+)? (?:(?:readers?'?|user)\s+)?
    (?:comments? | (?:leser)?kommentare? | commentaires? | comentarios?) [\s\d():]*
    | \d+\s+(?:replies|responses) | (?:leave|add|post)\s+a\s+(?:comment|reply)""",
    re.IGNORECASE | re.VERBOSE,
)
_COMMENT_BOUNDARY = re.compile(
    r""".{1,60}\ (?:wrote|says|commented|schrieb|a\ écrit|escribió) [^:]{0,40} :
    | reply | antworten | répondre | responder""",
    re.IGNORECASE | re.VERBOSE,
)
_COOKIE_NOTICE = re.compile(
    r"""(?:\bwe\ use | site\ uses | our\ use\ of | accept\ (?:all|our) | verwende[nt]
    | utilis(?:e|ons)\ des | utiliza(?:mos)? | usamos) \ cookies\b""",
    re.IGNORECASE | re.VERBOSE,
)
_NOTICE_PREFIX_CHARS = 160

# A link bar has no unlinked words except a label of at most this length.
_LABEL_CHARS = 40
_WORD = re.compile(r"\w")

_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z) | <(?P<raw>{_RAW_TEXT_TAG_PATTERN})(?=[\s/>]).*?(?:</(?P=raw)\b[^>]*>?|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*+)>?
    | <[!?/][^>]*>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_NAME = re.compile(r"(?:has|with|no|is|tag|category)[-_]|.*\d[a-z]")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    tag: str
    parent: "Element | None"
    number: int = 0
    last: int = 0
    """Number of the last element in this subtree. Elements are numbered in document order."""
    style: str = ""
    hint: float = 1.0
    weight: float = 1.0
    """Product of this element's hint and those of its ancestors."""
    chars: int = 0
    is_closed: bool = False
    is_hidden: bool = False
    is_code: bool = False
    """True inside a code block, where classes like "comment" are only syntax highlighting."""
    is_main: bool = False
    has_title: bool = False
    has_landmark: bool = False
    heading: "Element | None" = None
    header: "Element | None" = None
    """The enclosing header, if it belongs to the content rather than the site."""
    box: "Element | None" = None
    """The nearest enclosing element that could contain a single comment."""
    article: "Element | None" = None
    part: "Element | None" = None
    """The enclosing layout region. An article is a single region regardless of its contents."""
    path: int = 0
    """Hash of the tags and classes on the path from the root to this element."""

    def holds(self, other: "Element") -> bool:
        return self.number <= other.number <= self.last


@dataclass
class Line:
    text: str = ""
    length: int = 0
    """Character count, excluding link text."""
    weight: float = 0.0
    heading: str = ""
    """The heading tag, if the line is a heading."""
    element: Element | None = field(default=None, repr=False)

    @property
    def is_title(self) -> bool:
        return self.heading == "h1"


class _TextRun(NamedTuple):
    element: Element
    text: str
    is_link: bool


def _extract_name_tokens(tag: str, attrs: dict[str, str]) -> tuple[set[str], set[str]]:
    """Return an element's class, role and id tokens, and the subset that suggests boilerplate.

    Ambiguous tokens count only in a class or role made up entirely of boilerplate or layout tokens.
    A section's id is a slug of its heading, which can be on any topic, so it is ignored unless it
    contains "comments".
    """
    all_tokens, hint_tokens = set(), set()
    for attribute in ("class", "role", "id"):
        for name in attrs.get(attribute, "").split():
            is_anchor = (tag, attribute) == ("section", "id") and "comments" not in name
            if is_anchor or _STATE_NAME.match(name):
                continue
            tokens = set(map(str.lower, _NAME_WORD.findall(name)))
            strong_hints = tokens & _BOILERPLATE_NAMES | set(
                filter(_BOILERPLATE_STEM.search, tokens)
            )
            is_generic = (
                attribute != "id"
                and tokens
                <= strong_hints | _AMBIGUOUS_BOILERPLATE_NAMES | _LAYOUT_NAMES
            )
            hint_tokens |= strong_hints | (
                tokens & _AMBIGUOUS_BOILERPLATE_NAMES if is_generic else set()
            )
            all_tokens |= tokens
    return all_tokens, hint_tokens


def _build_element(tag: str, raw_attrs: str, parent: Element, number: int) -> Element:
    element = Element(tag, parent, number, number, header=parent.header)
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attrs)
    }
    element.style = attrs.get("class", "")
    element.heading = element if tag in _HEADING_TAGS else parent.heading
    element.box = element if tag in ("div", "li") else parent.box
    element.article = parent.article or (element if tag == "article" else None)
    element.is_code = parent.is_code or tag in _CODE_TAGS
    element.is_main = parent.is_main or "main" in (tag, attrs.get("role"))
    element.is_hidden = parent.is_hidden or tag in _NON_TEXT_TAGS or "hidden" in attrs
    tokens, hint_tokens = set(), set()
    if attrs:
        element.is_hidden |= attrs.get("aria-hidden") == "true"
        element.is_hidden |= _INVISIBLE.search(attrs.get("style", "")) is not None
        if not (parent.is_code or element.heading or tag in ("html", "body", "main")):
            tokens, hint_tokens = _extract_name_tokens(tag, attrs)

    in_content = parent.is_main or parent.article or tokens & _CONTENT_NAMES
    if in_content and hint_tokens | ({tag} & _LANDMARK_TAGS) == {"header"}:
        element.header, hint_tokens = element, (
            set() if tag in _TABLE_HEAD_TAGS else hint_tokens
        )
    if tag in _LANDMARK_TAGS or tag == "form":
        element.hint = BY_TAG
    elif hint_tokens - _AMBIGUOUS_BOILERPLATE_NAMES and not tokens & _CONTENT_NAMES:
        element.hint = BY_NAME
    elif hint_tokens or tag == "article" and parent.article:
        element.hint = IN_DOUBT
    return element


def _parse(page: str) -> tuple[list[Element], list[list[_TextRun]]]:
    """Parse a page into its elements and the visible text runs of each block."""
    elements = [Element("body", None)]
    stack = elements[:]
    open_counts = Counter()
    blocks = [[]]
    position = 0

    def close_tag(tag: str) -> None:
        target_count = open_counts[tag] - 1
        while open_counts[tag] > target_count >= 0:
            stack[-1].is_closed = stack[-1].tag in (tag, "p")
            open_counts[stack.pop().tag] -= 1

    for markup in _MARKUP.finditer(f"{page}<br>"):
        if (text := page[position : markup.start()]) and not stack[-1].is_hidden:
            is_link = open_counts["a"] > 0 and not open_counts["h1"]
            blocks[-1].append(_TextRun(stack[-1], html.unescape(text), is_link))
            stack[-1].chars += 0 if is_link else len(text.strip())
        position = markup.end()
        if not (tag := (markup["tag"] or "").lower()):
            continue
        if tag in _BLOCK_TAGS and blocks[-1]:
            blocks.append([])
        if markup["end"]:
            close_tag(tag)
        elif tag not in _VOID_TAGS and (
            tag in _BLOCK_TAGS or tag == "a" or markup[0][-2:] != "/>"
        ):
            if tag in _BLOCK_TAGS:
                close_tag("p")
            while stack[-1].tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                close_tag(stack[-1].tag)
            elements.append(
                _build_element(tag, markup["attributes"], stack[-1], len(elements))
            )
            stack.append(elements[-1])
            open_counts[tag] += 1
    return elements, blocks


def _aggregate_subtree_stats(elements: list[Element]) -> None:
    """Roll up subtree stats. Boilerplate adds to ``chars`` only if it may be a wrapper."""
    titles = [element for element in elements if element.tag == "h1"]
    for title in titles or [element for element in elements if element.tag == "h2"][:1]:
        title.has_title = True
    for element in reversed(elements[1:]):
        element.parent.has_title |= element.has_title
        element.parent.has_landmark |= (
            element.has_landmark or element.tag in _LANDMARK_TAGS
        )
        element.parent.last = max(element.parent.last, element.last)
        element.parent.chars += (
            element.chars if element.hint == 1 or _may_be_wrapper(element) else 0
        )


def _may_be_wrapper(element: Element) -> bool:
    """Return whether an element may wrap the title or the whole layout, even unintentionally."""
    if element.tag in _LANDMARK_TAGS:
        return not element.is_closed and element.tag != "footer"
    return element.has_title or element.tag == "form" and element.has_landmark


def _propagate_weights(elements: list[Element]) -> None:
    """Propagate weights and layout regions down the tree.

    A wrapper's hint is ignored if it contains most of the text. A content header's hint does not
    apply to its highest-level heading.
    """
    root = elements[0].part = elements[0]
    headings = sorted(
        (node for node in elements if node.tag in _HEADING_TAGS),
        key=lambda node: node.tag,
    )
    top_headings = {
        heading.header: heading for heading in reversed(headings) if heading.header
    }
    for element in elements[1:]:
        parent = element.parent
        is_wrapper = _may_be_wrapper(element) and 2 * element.chars >= root.chars
        element.weight = parent.weight * (1 if is_wrapper else element.hint)
        if top_headings.get(element.header) is element:
            element.weight = element.header.parent.weight
        element.part = element.article or (
            element if element.tag in _LAYOUT_TAGS else parent.part
        )
        element.path = hash((parent.path, element.tag, element.style))


def _join_runs(runs: Iterable[_TextRun]) -> str:
    return " ".join("".join(run.text for run in runs).split())


def _build_line(runs: list[_TextRun], nonblank_runs: list[_TextRun]) -> Line:
    """Build a line using the block's maximum run weight, so inline hints never split a sentence."""
    element = max(nonblank_runs, key=lambda run: run.element.weight).element
    text = _join_runs(runs)
    heading = element.heading.tag if element.heading else ""
    line = Line(text, len(text), element.weight, heading, element)
    if any(run.is_link for run in nonblank_runs):
        unlinked_text = _join_runs(run for run in runs if not run.is_link)
        line.length = len(unlinked_text) if _WORD.search(unlinked_text) else 0
        link_flags = [
            run.is_link
            for run in nonblank_runs
            if run.is_link or _WORD.search(run.text)
        ][1:]
        if len(link_flags) > 1 and all(link_flags) and line.length <= _LABEL_CHARS:
            line.weight *= BY_NAME
    if "ookies" in text and _COOKIE_NOTICE.search(text, 0, _NOTICE_PREFIX_CHARS):
        line.weight *= BY_NAME
    return line


def _downweight_comments(lines: list[Line]) -> None:
    """Downweight sections under headings like "3 comments", and repeated comment containers.

    A section ends with the element enclosing its heading and header, or at the next heading of the
    same or a higher level. Directly below the title, such a heading is only a comment count.
    """
    start_line = section = None
    for previous, line in zip([Line(), *lines], lines):
        is_sibling = start_line and line.heading and line.heading <= start_line.heading
        if start_line and (is_sibling or not section.holds(line.element)):
            start_line = None
        if (
            start_line
            or line.heading
            and not line.is_title
            and _COMMENTS_HEADING.fullmatch(line.text)
        ):
            line.weight *= BY_NAME
            if not (start_line or previous.is_title):
                start_line = line
                section = line.element.heading.parent
                section = section.parent if section.tag == "header" else section

    lines_by_container: dict[Element, list[Line]] = {}
    for line in lines:
        lines_by_container.setdefault(line.element.box, []).append(line)
    comments = [
        group
        for container, group in lines_by_container.items()
        if container and not container.has_title
        if _COMMENT_BOUNDARY.fullmatch(group[0].text)
        or _COMMENT_BOUNDARY.fullmatch(group[-1].text)
    ]
    for line in (line for group in comments for line in group if len(comments) > 1):
        line.weight *= BY_NAME


def _downweight_non_main_content(lines: list[Line], root: Element) -> None:
    """Downweight non-title lines outside the main content or article, if the page marks one."""

    def is_in_article(element: Element) -> bool:
        article = element.article
        return bool(article) and (article.has_title or 2 * article.chars >= root.chars)

    for is_content in (lambda element: element.is_main, is_in_article):
        if any(line.length and is_content(line.element) for line in lines):
            for line in lines:
                line.weight *= (
                    1 if line.is_title or is_content(line.element) else BY_TAG
                )


def strip_markup(page: str) -> list[Line]:
    """Return one weighted line for each block with visible text."""
    elements, blocks = _parse(page)
    _aggregate_subtree_stats(elements)
    _propagate_weights(elements)
    nonblank_by_block = ([run for run in runs if run.text.strip()] for runs in blocks)
    lines = [
        _build_line(runs, nonblank)
        for runs, nonblank in zip(blocks, nonblank_by_block)
        if nonblank
    ]
    _downweight_comments(lines)
    _downweight_non_main_content(lines, elements[0])
    return lines
