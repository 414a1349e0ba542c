"""Extract the main text of web pages by scoring their element trees.

Each paragraph is scored on its length and comma count, and the score is propagated to its ancestors
with decreasing weight. A container's score is then discounted by its link density. The top-scoring
container is selected as the article, along with any siblings that appear to continue it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import takewhile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.llm.texts import text_or_empty, with_computed_columns

# Elements that start a new text block, grouped by content type.
_SUBHEADING_TAGS = {"h2", "h3", "h4", "h5", "h6"}
_HEADING_TAGS = {"h1"} | _SUBHEADING_TAGS
_PARAGRAPH_TAGS = _HEADING_TAGS | set(
    "address caption dd dt figcaption legend li p pre summary".split()
)
_FIGURE_TAGS = set("blockquote dl figure ol table tbody tfoot thead tr ul".split())
_CONTAINER_TAGS = set(
    "article body center details div hgroup html main section td th".split()
)
_BOILERPLATE_TAGS = set("aside dialog fieldset footer form header menu nav".split())
_BLOCK_TAGS = _PARAGRAPH_TAGS | _FIGURE_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS
# Elements whose content is not readable text, and void elements, which have no content.
_IGNORED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role that indicate boilerplate or article content.
_BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb "
    "breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies "
    "copyright dialog disqus footer gdpr header masthead menu modal nav navbar navigation "
    "newsletter notice notices notification pager pagination popup promo recommended related "
    "replies reply respond share sharing sidebar signup social sponsor sponsored submenu subscribe "
    "toolbar topbar trending widget widgets".split()
)
# These also appear on layout wrappers around an article, e.g. "content-sidebar-wrap", "header-fixed".
_LAYOUT_WORDS = set("aside footer header menu nav navbar navigation sidebar".split())
# A header with one of these keywords, e.g. "entry-header", contains the article title.
_STORY_WORDS = set("article entry post story".split())
_ARTICLE_WORDS = _STORY_WORDS | set("body content main text".split())
# Comment section headings in English, French, German and Spanish, with an optional count.
_COMMENTS_HEADING = re.compile(
    r"[\W\d]*(?:(?:reader |user )?comments?|leave a (?:comment|reply)|commentaires?|kommentare?"
    r"|comentarios?)[\W\d]*",
    re.IGNORECASE,
)
# Modifier classes such as "has-sidebar" or "tag-social" do not describe the element's role.
_CLASS_MODIFIER = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_TAG_START = re.compile(r"<[a-zA-Z/!?]")
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{8})[0-9]*")

_COMMAS = ",،、，"
_MIN_PARAGRAPH_CHARS = 25
# Fraction of a paragraph's points propagated to its parent, grandparent and higher ancestors.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_ARTICLE_BONUS = 25
# A sibling must meet both the relative and absolute thresholds, or come close to the best score.
_SIBLING_SHARE = 0.2
_SIBLING_POINTS = 10
_RIVAL_SHARE = 0.75
_PROSE_LINK_DENSITY = 0.25
_LINK_LIST_DENSITY = 0.5


def with_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add a ``text`` column with each page's article, one line per block in document order.

    Character references are decoded, whitespace within a block is collapsed, and ``<br>`` ends a
    block. Trailing subheadings followed only by boilerplate or links are dropped. Null or empty
    HTML and boilerplate-only pages yield an empty string. Malformed markup of any depth or length
    is parsed in full. Rows are processed independently, so duplicates are preserved. Ties between
    containers go to the first one. An existing ``text`` column is replaced.
    """

    def extract_batch(sources: pa.Array) -> dict[str, list[str]]:
        return {"text": [extract_main_text(source) for source in sources.to_pylist()]}

    return with_computed_columns(
        pages, text_or_empty(html_col), extract_batch, "text string"
    )


def extract_main_text(source: str) -> str:
    """Extract the article text from a single HTML page."""
    page = _PageParser(source)
    blocks = [block for block in page.blocks if not block.owner.is_furniture]
    _score(page.elements, blocks)
    best = max(page.elements, key=lambda element: element.score)
    if not best.score:
        return ""
    best, selected = _find_article_root(best), set()
    for element in page.elements:
        if element.parent is best.parent:
            if element is best or _is_article_continuation(best, element):
                selected.add(element)
        elif element.parent in selected and not element.is_link_list:
            selected.add(element)
    selected -= _find_orphaned_headings(page.blocks, selected)
    return "\n".join(block.text for block in blocks if block.owner in selected)


@dataclass(eq=False)
class _Element:
    """An HTML element. ``parent`` is the nearest enclosing block element."""

    tag: str
    parent: _Element | None
    names: frozenset[str] = frozenset()
    is_unread: bool = False
    is_link: bool = False
    is_furniture: bool = False
    chars: int = 0
    link_chars: int = 0
    points: float = 0.0

    @property
    def link_density(self) -> float:
        return self.link_chars / self.chars if self.chars else 0.0

    @property
    def is_link_list(self) -> bool:
        is_container = self.tag not in _PARAGRAPH_TAGS and self.tag not in (
            "td",
            "th",
            "tr",
        )
        return is_container and self.link_density > _LINK_LIST_DENSITY

    @property
    def may_be_layout(self) -> bool:
        is_layout_name = (
            self.names & _BOILERPLATE_WORDS <= _LAYOUT_WORDS and len(self.names) > 1
        )
        return self.tag == "article" or (
            is_layout_name and self.tag not in _BOILERPLATE_TAGS
        )

    @property
    def score(self) -> float:
        if not self.points:
            return 0.0
        has_article_hint = self.tag in ("article", "main") or bool(
            self.names & _ARTICLE_WORDS
        )
        return (self.points + _ARTICLE_BONUS * has_article_hint) * (
            1 - self.link_density
        )

    def lineage(self) -> Iterator[_Element]:
        element = self
        while element is not None:
            yield element
            element = element.parent


class _TextBlock(NamedTuple):
    owner: _Element
    text: str
    link_chars: int


class _PageParser(HTMLParser):
    """Parse a page into block ``elements`` (parents first) and text ``blocks``, in document order."""

    def __init__(self, source: str) -> None:
        super().__init__()
        self.elements = [_Element("html", None)]
        self.blocks = []
        self._open = self.elements[:]
        self._open_tags = Counter()
        self._pieces, self._link_chars = [], 0
        self.feed(_repair_html(source))
        self.close()
        self._end_block()
        self._mark_comment_sections()
        self._settle_furniture()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if (tag in _BLOCK_TAGS or tag in ("br", "hr")) and not self._open[-1].is_unread:
            self._end_block()
        if tag in _VOID_TAGS or tag == "head":
            return
        if tag in _BLOCK_TAGS and self._open[-1].tag not in _IGNORED_TAGS:
            while (
                self._block().tag == "p"
                or self._block().tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close(self._block().tag)
        element = self._describe(tag, {name: value or "" for name, value in attrs})
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self.elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag] or tag in ("body", "html"):
            return
        if (
            tag in _BLOCK_TAGS
            or tag in _IGNORED_TAGS
            or self._open[-1].tag not in _BLOCK_TAGS
        ):
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unread:
            self._pieces.append(data)
            if self._open[-1].is_link:
                self._link_chars += len(" ".join(data.split()))

    def _describe(self, tag: str, attributes: dict[str, str]) -> _Element:
        enclosing = self._open[-1]
        element = _Element(tag, self._block(), is_link=enclosing.is_link)
        element.is_unread = enclosing.is_unread or tag in _IGNORED_TAGS
        if attributes and tag not in ("body", "html"):
            # Ignore heading ids, which are slugs of the heading text, e.g. "social-history".
            hint_attrs = (
                ("class", "role") if tag in _HEADING_TAGS else ("class", "id", "role")
            )
            hints = " ".join(attributes.get(name, "") for name in hint_attrs)
            element.names = frozenset(
                map(str.lower, _NAME_WORD.findall(_CLASS_MODIFIER.sub("", hints)))
            )
            element.is_link |= tag == "a" and "href" in attributes
            element.is_unread |= (
                "hidden" in attributes
                or attributes.get("aria-hidden") == "true"
                or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
            )
        boilerplate_hints = (element.names & _BOILERPLATE_WORDS) | (
            {tag} & _BOILERPLATE_TAGS
        )
        in_article = (
            self._open_tags["article"]
            or tag in _HEADING_TAGS
            or element.names & _STORY_WORDS
        )
        if boilerplate_hints and not (boilerplate_hints == {"header"} and in_article):
            element.is_furniture = True
            element.is_unread |= tag not in _BLOCK_TAGS and not self._open_tags["pre"]
        return element

    def _block(self) -> _Element:
        innermost = self._open[-1]
        return innermost if innermost.tag in _BLOCK_TAGS else innermost.parent

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            if self._open[-1].tag in _BLOCK_TAGS and not self._open[-1].is_unread:
                self._end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                _TextBlock(self._block(), text, min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars = [], 0

    def _mark_comment_sections(self) -> None:
        """Flag sections that start with a comments subheading as boilerplate, regardless of name."""
        seen = set()
        for owner, text, _ in self.blocks:
            newly_opened = list(
                takewhile(lambda element: element not in seen, owner.lineage())
            )
            seen.update(newly_opened)
            if (
                owner.tag in _SUBHEADING_TAGS
                and len(newly_opened) > 1
                and _COMMENTS_HEADING.fullmatch(text)
            ):
                owner.parent.is_furniture |= owner.parent.tag in ("div", "section")

    def _settle_furniture(self) -> None:
        """Clear boilerplate flags on main content wrappers and propagate the rest to descendants.

        If no tag identifies the main content, it is inferred from a headline with several paragraphs.
        """
        main_ancestors = set()
        article_ancestors = set()
        headline_ancestors = set()
        paragraph_counts = Counter(
            owner
            for owner, text, link_chars in self.blocks
            if owner.tag not in _HEADING_TAGS
            and len(text) - link_chars >= _MIN_PARAGRAPH_CHARS
        )
        for element in reversed(self.elements):
            if element.tag == "main" or element in main_ancestors:
                element.is_furniture = False
                main_ancestors.add(element.parent)
            if element.tag in ("article", "h1") or element in article_ancestors:
                element.is_furniture &= element.tag != "form"
                article_ancestors.add(element.parent)
            if element.tag == "h1" or element in headline_ancestors:
                element.is_furniture &= not (
                    element.may_be_layout and paragraph_counts[element] > 1
                )
                headline_ancestors.add(element.parent)
            if not element.is_furniture:
                paragraph_counts[element.parent] += paragraph_counts[element]
        for element in self.elements[1:]:
            element.is_furniture |= element.parent.is_furniture


def _repair_html(source: str) -> str:
    """Repair markup that the parser would raise on or treat as text, matching browser behavior."""
    if truncated_tag := _TAG_START.search(source, source.rfind(">") + 1):
        source = source[: truncated_tag.start()]
    source = _OVERLONG_REFERENCE.sub(r"&#\1", source).replace("<![", "<! [")
    return f"{source}<!-- ends a comment that was left open -->"


def _score(elements: list[_Element], blocks: list[_TextBlock]) -> None:
    for owner, text, link_chars in blocks:
        owner.chars += len(text)
        owner.link_chars += link_chars
        points = 1 + sum(map(text.count, _COMMAS)) + min(len(text) // 100, 3)
        points *= min(len(text) / _MIN_PARAGRAPH_CHARS, 1) ** 2
        container = owner.parent if owner.tag in _PARAGRAPH_TAGS else owner
        for weight, ancestor in zip(_ANCESTOR_WEIGHTS, container.lineage()):
            ancestor.points += weight * points
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars


def _find_article_root(best: _Element) -> _Element:
    """Return the ``article`` enclosing ``best``, or else its outermost wrapper with no other text."""
    for element in best.lineage():
        if element.tag == "article":
            return element
    while best.tag in _FIGURE_TAGS or best.tag in _PARAGRAPH_TAGS:
        best = best.parent
    while (
        best.parent is not None
        and best.parent.chars == best.chars
        and best.tag != "main"
    ):
        best = best.parent
    return best


def _find_orphaned_headings(
    blocks: list[_TextBlock], selected: set[_Element]
) -> set[_Element]:
    """Return the article's trailing subheadings whose section content was dropped."""
    orphaned, next_owner = set(), None
    for owner, *_ in reversed(blocks):
        if owner in selected and not owner.is_furniture:
            had_content = (
                next_owner is not None and owner.parent in next_owner.lineage()
            )
            if not (owner.tag in _SUBHEADING_TAGS and had_content):
                break
            orphaned.add(owner)
        next_owner = owner
    return orphaned


def _is_article_continuation(best: _Element, sibling: _Element) -> bool:
    """Return whether a sibling of the top-scoring container belongs to the same article."""
    if sibling.link_density > _PROSE_LINK_DENSITY:
        return False
    if best.tag in ("article", "main"):
        return (
            sibling.tag == best.tag and sibling.points >= _SIBLING_SHARE * best.points
        )
    threshold = max(_SIBLING_SHARE * best.score, _SIBLING_POINTS)
    has_high_score = sibling.score >= min(threshold, _RIVAL_SHARE * best.score)
    has_same_markup = bool(best.names) and (sibling.tag, sibling.names) == (
        best.tag,
        best.names,
    )
    is_prose = (
        sibling.tag in _PARAGRAPH_TAGS | _FIGURE_TAGS
        and sibling.chars >= _MIN_PARAGRAPH_CHARS
    )
    return has_high_score or has_same_markup or is_prose or sibling.tag in _HEADING_TAGS
