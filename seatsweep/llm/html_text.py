"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

An article has many characters per tag and few of them in links; menus and teasers are the
opposite. Each element is assigned this link-adjusted density and the sum of its children's
densities. The element with the largest sum is the main container. The lowest density on its path
to the body is the threshold that any additional part of the article must reach.

Density cannot distinguish a long comment or cookie notice from prose, so elements whose tag, role
or class marks them as boilerplate count towards the page's link ratio but are never extracted.
Pages are processed independently, so no shuffle is required.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame

from seatsweep.llm.batches import Columns, with_text_columns

# HTML element categories.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header main nav section "
    "td".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li menu ol p pre "
    "summary table tbody tfoot th thead tr ul".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Start tags that implicitly close an open element whose end tag is optional.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "tr": ("td", "th", "tr"),
}
_IMPLIED_END_TAGS |= {"td": ("td", "th"), "th": ("td", "th")}

# Tags, ARIA roles, and class or id keywords that identify boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply share sidebar social sponsor sponsored "
    "subscribe widget".split()
)
# Headlines and paragraphs inside elements with these keywords never belong to the article.
_NON_ARTICLE_KEYWORDS = frozenset(
    "comment comments header related replies reply".split()
)
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())
_FORM_CONTROL_TAGS = frozenset("button input select textarea".split())
_IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_MODIFIER_CLASS_PATTERN = re.compile(r"(?:^|\s)(?:has|with|no|tag|category)[-_]\S*")
# Python rejects very long integer strings, and these are not valid code points anyway.
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{1000,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# An additional article part must match the main container's markup, have multiple paragraphs, or
# reach both this character count and this fraction of the main container's density sum.
MIN_PART_CHARS = 250
MIN_PART_SHARE = 0.3
# A container with a headline counts as the article if it has this fraction of its wrapper's text.
MIN_ARTICLE_SHARE = 0.2
# A container or list with more than this fraction of its text in links is treated as navigation.
MAX_LINK_SHARE = 0.7
# Density sum multiplier for elements with a headline or inside markup declared as main content.
LIKELY_CONTENT_WEIGHT = 4
# Paragraphs after a name or date of at most this length, with no heading, are a user comment.
MAX_SIGNATURE_CHARS = 40


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of each row's ``html``, and ``n_chars``, its code point count.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space
    in document order. Null or empty HTML and boilerplate-only pages produce an empty string.
    Malformed markup is parsed on a best-effort basis, with no limit on length or nesting depth.
    Density ties resolve to the first element. All rows are kept, and existing columns with the
    output names are overwritten.
    """

    def extract_batch(html_batch: pa.Array) -> Columns:
        texts = [extract_page_text(html) for html in html_batch.to_pylist()]
        return {"text": texts, "n_chars": [len(text) for text in texts]}

    return with_text_columns(
        pages, extract_batch, "text string, n_chars long", text="html"
    )


def extract_page_text(html: str) -> str:
    """Extract the main text of a single page."""
    elements = _TreeBuilder.parse(html)
    _compute_element_stats(elements)
    body = elements[0]
    main_container = _unwrap_main_container(body.densest)
    path = list(main_container.lineage())
    threshold = min(element.density for element in path)
    # Semantic markup, where present, limits the extent of the article.
    article = next((element for element in path if element.tag == "article"), None)
    scope = next((element for element in path if element.declares_content), body)
    parts = (
        {article}
        if article
        else {
            *_iter_dense_containers(scope, main_container, threshold),
            *_iter_lead_elements(main_container),
        }
    )
    return " ".join("".join(_iter_text_runs(body, parts, threshold)).split())


class _Element:
    """A DOM element with statistics aggregated over its subtree."""

    chars = link_chars = tags = links = paragraphs = 0
    density = density_sum = 0.0
    is_furniture = may_wrap = declares_content = has_headline = is_titled = (
        has_control
    ) = False
    style_class = ""

    def __init__(self, tag: str, parent: _Element | None) -> None:
        self.tag = tag
        self.parent = parent
        self.children: list[_Element | str] = []
        self.densest: _Element | None = None
        self.block = self if tag in _BLOCK_TAGS else parent.block
        self.in_link = tag == "a" or bool(parent and parent.in_link)
        self.in_content = bool(parent and parent.in_content)
        self.is_unseen = tag in _NON_CONTENT_TAGS or bool(parent and parent.is_unseen)

    def describe(self, attributes: dict[str, str]) -> None:
        """Set the boilerplate, content and visibility flags from the tag and attributes."""
        role = attributes.get("role", "").lower()
        self.style_class = attributes.get("class", "")
        identifiers = f"{self.style_class} {attributes.get('id', '')}"
        words = {
            word.lower()
            for word in _IDENTIFIER_WORD_PATTERN.findall(
                _MODIFIER_CLASS_PATTERN.sub(" ", identifiers)
            )
        }
        boilerplate_markers = (words & _BOILERPLATE_KEYWORDS) | (
            {self.tag} & _BOILERPLATE_TAGS
        )
        if self.in_content or words & _ARTICLE_KEYWORDS:
            boilerplate_markers -= {"header"}
        self.is_furniture = (
            bool(boilerplate_markers) or role in _BOILERPLATE_ROLES
        ) and self.tag != "main"
        self.may_wrap = (
            self.tag in ("article", "div", "form")
            and not boilerplate_markers & _NON_ARTICLE_KEYWORDS
        )
        self.declares_content = self.tag in ("article", "main") or role == "main"
        self.in_content |= self.declares_content
        self.is_unseen |= (
            "hidden" in attributes or attributes.get("aria-hidden") == "true"
        )
        self.is_unseen |= bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )

    @property
    def is_skipped(self) -> bool:
        """Whether this is hidden, boilerplate that doesn't wrap an article, or a call to action."""
        if self.is_unseen:
            return True
        if self.is_furniture:
            return not (self.may_wrap and self.has_headline and self.paragraphs)
        return self.has_control and self.paragraphs < 2 and not self.has_headline

    @property
    def weighted_sum(self) -> float:
        """The weighted density sum used to rank main container candidates."""
        is_likely_content = self.in_content or self.is_titled
        return self.density_sum * (LIKELY_CONTENT_WEIGHT if is_likely_content else 1)

    @property
    def is_headline(self) -> bool:
        """Whether this element marks the start of an article."""
        return self.tag == "h1" or self.declares_content

    @property
    def own_paragraphs(self) -> int:
        """The number of direct children that are paragraphs."""
        return sum(child.tag == "p" for child in self.content())

    @property
    def is_remark(self) -> bool:
        """Whether this looks like a user comment: a short byline followed by paragraphs."""
        first_child = next(self.content(), None)
        if (
            first_child is None
            or self.has_headline
            or self.declares_content
            or not self.paragraphs
        ):
            return False
        is_label = first_child.tag == "div" or first_child.tag not in _BLOCK_TAGS
        return (
            is_label
            and 0 < first_child.chars <= MAX_SIGNATURE_CHARS
            and not first_child.paragraphs
        )

    def content(self) -> Iterator[_Element]:
        """Iterate over the child elements that are not skipped."""
        return (
            node
            for node in self.children
            if not (isinstance(node, str) or node.is_skipped)
        )

    def lineage(self) -> Iterator[_Element]:
        """Yield this element and its ancestors, innermost first."""
        element = self
        while element:
            yield element
            element = element.parent


class _TreeBuilder(HTMLParser):
    """HTML parser that builds the element tree and closes unclosed tags."""

    @classmethod
    def parse(cls, html: str) -> list[_Element]:
        """Return all elements in document order, starting with the root body element."""
        builder = cls()
        builder.feed(
            _OVERSIZED_CHAR_REF_PATTERN.sub("\ufffd", html.removeprefix("\ufeff"))
        )
        # Remaining input that opens a tag or comment is truncated markup, so don't emit it as text.
        if not re.match(r"<[a-zA-Z/!?]", builder.rawdata):
            builder.close()
        return builder._elements

    def __init__(self) -> None:
        super().__init__()
        self._current = _Element("body", None)
        self._elements = [self._current]
        self._open: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        tags_to_close = (
            ("p", *_IMPLIED_END_TAGS.get(tag, ())) if tag in _BLOCK_TAGS else ()
        )
        while self._current.block.tag in tags_to_close:
            self.handle_endtag(self._current.block.tag)
        if tag in ("br", "hr"):
            self.handle_data(" ")
        if (
            tag in _FORM_CONTROL_TAGS
            and self._current.tag == "div"
            and not self._current.in_content
        ):
            self._current.has_control = True
        if tag in _VOID_TAGS:
            return
        element = _Element(tag, self._current)
        if attrs or tag in _CONTAINER_TAGS or tag in _BOILERPLATE_TAGS:
            element.describe({name: value or "" for name, value in attrs})
        self._current.children.append(element)
        self._elements.append(element)
        self._open[tag] += 1
        self._current = element

    def handle_endtag(self, tag: str) -> None:
        if not self._open[tag]:
            self.handle_data(" " if tag in _BLOCK_TAGS or tag == "br" else "")
            return
        closed_tag = None
        while closed_tag != tag:
            closed_tag, self._current = self._current.tag, self._current.parent
            self._open[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        element = self._current
        if not element.is_unseen:
            element.children.append(data)
            element.chars += len(data.strip())
            element.link_chars = element.chars if element.in_link else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class may raise an error."""
        return self.parse_bogus_comment(start, report)


def _compute_text_density(
    chars: int, link_chars: int, tags: int, links: int, page_link_ratio: float
) -> float:
    """Compute characters per tag, scaled to penalize link text and link tags."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    link_weight = (
        chars / max(chars - link_chars, 1) * link_chars + page_link_ratio * chars
    )
    # The offset keeps the base of the logarithm at e or more, even on a page without links.
    base = math.log(link_weight + math.e**math.e)
    return (
        chars / tags * math.log(chars / max(link_chars, 1) * tags / max(links, 1), base)
    )


def _compute_element_stats(elements: list[_Element]) -> None:
    """Populate counts, densities, density sums and the densest container in each subtree."""
    page_chars = sum(element.chars for element in elements)
    link_ratio = sum(element.link_chars for element in elements) / max(page_chars, 1)
    for element in elements:
        # Text directly inside a container counts as an additional child.
        if element.tag in _CONTAINER_TAGS:
            element.density_sum = _compute_text_density(
                element.chars, element.link_chars, 0, 0, link_ratio
            )
    for element in reversed(elements):
        if element.is_skipped:
            continue
        counts = element.chars, element.link_chars, element.tags, element.links
        element.density = _compute_text_density(*counts, link_ratio)
        best_descendant = element.densest
        if element.tag in _CONTAINER_TAGS and (
            not best_descendant or element.weighted_sum > best_descendant.weighted_sum
        ):
            element.densest = element
        if parent := element.parent:
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.tags += element.tags + 1
            parent.links += element.links + (element.tag == "a")
            parent.density_sum += 0 if element.is_remark else element.density
            parent.is_titled |= element.tag == "h1" and not element.link_chars
            parent.has_headline |= element.has_headline or element.is_headline
            parent.paragraphs += element.paragraphs + (element.tag == "p")
            candidate = element.densest
            current_best = parent.densest
            if candidate and (
                not current_best or candidate.weighted_sum >= current_best.weighted_sum
            ):
                parent.densest = candidate


def _unwrap_main_container(container: _Element) -> _Element:
    """Descend through wrappers, whose density sum can exceed that of a very short article."""
    while not container.own_paragraphs and container.tag != "article":
        titled_children = [
            child
            for child in container.content()
            if child.has_headline or child.declares_content
        ]
        candidates = [
            child
            for child in titled_children
            if child.tag in _CONTAINER_TAGS and child.paragraphs
        ]
        if not candidates:
            break
        longest = max(candidates, key=lambda child: child.chars)
        if (
            not longest.in_content
            and longest.chars < MIN_ARTICLE_SHARE * container.chars
        ):
            break
        container = longest
    return container


def _iter_dense_containers(
    scope: _Element, main_container: _Element, threshold: float
) -> Iterator[_Element]:
    """Yield the main container and other article containers in subtrees that meet the threshold."""
    yield main_container
    markup = main_container.tag, main_container.style_class
    is_distinctive = main_container.tag == "section" or bool(main_container.style_class)
    main_path = set(main_container.lineage())
    stack = [scope]
    while stack:
        element = stack.pop()
        candidate = element.densest
        if candidate and element is not main_container and element.density >= threshold:
            has_same_markup = (
                is_distinctive and (candidate.tag, candidate.style_class) == markup
            )
            is_dense = (
                candidate.density_sum >= MIN_PART_SHARE * main_container.density_sum
            )
            is_prose = candidate.own_paragraphs > 1 or (
                is_dense and candidate.chars >= MIN_PART_CHARS
            )
            if (
                (has_same_markup or is_prose)
                and candidate not in main_path
                and not candidate.is_remark
            ):
                yield candidate
            stack.extend(child for child in element.content() if not child.is_remark)


def _iter_lead_elements(main_container: _Element) -> Iterator[_Element]:
    """If the container has no headline, yield the nearest preceding one and its lead paragraphs."""
    for ancestor in main_container.lineage():
        if ancestor.has_headline or not ancestor.parent:
            return
        preceding_siblings = takewhile(
            lambda sibling: sibling is not ancestor, ancestor.parent.content()
        )
        lead_elements: list[_Element] = []
        for element in preceding_siblings:
            while element.tag != "h1" and element.has_headline:
                element = next(
                    e for e in element.content() if e.has_headline or e.is_headline
                )
            if element.tag == "h1" and not element.link_chars:
                lead_elements = [element]
            elif lead_elements and element.tag == "p":
                lead_elements.append(element)
        yield from lead_elements


def _iter_text_runs(
    body: _Element, parts: set[_Element], threshold: float
) -> Iterator[str]:
    """Yield the text inside ``parts`` in document order, with spaces around each block."""
    stack: list[tuple[_Element | str, bool]] = [(body, False)]
    while stack:
        node, is_content = stack.pop()
        if isinstance(node, str):
            yield node if is_content else ""
            continue
        if node.tag in _BLOCK_TAGS:
            yield " "
            stack.append((" ", True))
        if not node.is_skipped and not (is_content and _is_link_list(node, threshold)):
            is_content = is_content or node in parts
            stack.extend((child, is_content) for child in reversed(node.children))


def _is_link_list(element: _Element, threshold: float) -> bool:
    is_list = element.tag in ("dl", "ol", "table", "ul") and element.links > 1
    is_container = (
        element.tag in _CONTAINER_TAGS
        and element.tag != "td"
        and not element.has_headline
    )
    is_mostly_links = element.link_chars > MAX_LINK_SHARE * element.chars
    return (
        (is_list or is_container) and is_mostly_links and element.density <= threshold
    )
