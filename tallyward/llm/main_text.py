"""Extract the main text of web pages by scoring their DOM trees.

Each paragraph is scored by its length and comma count, and the score is propagated to its ancestors with a weight
that decays at each level. Container scores are penalised by link density. The highest-scoring container is selected,
along with any siblings that also look like article content.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame

from tallyward.llm.batches import with_computed_columns
from tallyward.llm.columns import sanitize_text
from tallyward.llm.html_tree import HEADINGS, Block, PageTree

# Elements whose content is never prose.
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template "
    "textarea title video".split()
)
# Tags and class/id/role tokens that identify boilerplate.
CLUTTER_TAGS = frozenset("aside dialog footer form header menu nav".split())
ADVERT_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
COMMENT_NAMES = frozenset("comment comments replies reply".split())
PAGE_CHROME_NAMES = frozenset(
    "alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies dialog disclaimer footer "
    "gdpr header masthead menu modal nav navbar navigation newsletter notice pager pagination popup related share "
    "sharing sidebar signup social subscribe toolbar widget".split()
)
CLUTTER_NAMES = ADVERT_NAMES | COMMENT_NAMES | PAGE_CHROME_NAMES
# Tags and class/id/role tokens that identify article content.
CONTENT_TAGS = frozenset("article main".split())
ARTICLE_NAMES = frozenset("article entry post story".split())
CONTENT_NAMES = ARTICLE_NAMES | {"content", "main"}
# Elements that contain paragraph text directly, and elements that only group them.
PARAGRAPH_TAGS = HEADINGS | frozenset(
    "address blockquote caption dd dt figcaption li p pre summary".split()
)
GROUPING_TAGS = frozenset("dl figure hgroup ol ul".split())

FULL_PARAGRAPH_CHARACTERS = 25
CHARACTERS_PER_POINT = 100
# Fraction of a paragraph's score propagated to its container and the next four ancestors.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
CONTENT_FACTOR = 2.0
SIBLING_SCORE_RATIO = 0.2
MENU_LINK_DENSITY = 0.5

_COMMAS = ",،、，"
_PROSE_TAGS = PARAGRAPH_TAGS | GROUPING_TAGS
_PAGE_TAGS = ("#document", "html", "body")


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add a ``text`` column with each page's article, stripped of boilerplate, markup and comments.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined in document
    order with a blank line. Ties go to the first container. Malformed HTML is parsed on a best-effort basis, with
    no length or depth limit. Null pages, empty pages and pages without an article produce an empty string.

    All rows (including duplicates) and columns are preserved, except that an existing ``text`` column is replaced.
    Does not trigger a shuffle.
    """
    return with_computed_columns(
        pages,
        sanitize_text(html),
        "text string",
        lambda batch: [list(map(main_text, batch.to_pylist()))],
    )


def main_text(html: str) -> str:
    """Extract the article text from a single page."""
    page = ScoredPage(PageTree(html, NON_TEXT_TAGS, ADVERT_NAMES))
    return "\n\n".join(block.text for block in page.article())


def score_paragraph(block: Block) -> float:
    """Score a paragraph as 1, plus 1 per comma and 1 per 100 characters, scaled down for very short text."""
    length = len(block.text)
    score = 1 + sum(map(block.text.count, _COMMAS)) + length / CHARACTERS_PER_POINT
    return score * min(1.0, length / FULL_PARAGRAPH_CHARACTERS)


class ScoredPage:
    """A page with boilerplate removed, and a score and link density for each element."""

    def __init__(self, tree: PageTree) -> None:
        self.elements = tree.elements
        self.blocks = self._without_clutter(tree.blocks)
        text_lengths = self._totals(
            self.blocks, [len(block.text) for block in self.blocks]
        )
        link_lengths = self._totals(
            self.blocks, [block.link_characters for block in self.blocks]
        )
        self.link_density = [
            link_length / (total or 1)
            for link_length, total in zip(link_lengths, text_lengths)
        ]

        self.block_counts = self._totals(self.blocks, [1] * len(self.blocks))
        # Treat a div that contains only a single text block as a paragraph.
        self.bare_paragraphs = {
            block.element: score_paragraph(block)
            for block in self.blocks
            if self.block_counts[block.element] == 1
            and self.elements[block.element].tag == "div"
            and not self._is_content(block.element)
        }

        raw_scores = [0.0] * len(self.elements)
        for block in self.blocks:
            score = score_paragraph(block)
            for weight, ancestor in zip(
                ANCESTOR_WEIGHTS, self._containers(block.element)
            ):
                raw_scores[ancestor] += score * weight
        self.scores = [
            score
            * (1 - self.link_density[idx])
            * (CONTENT_FACTOR if self._is_content(idx) else 1)
            for idx, score in enumerate(raw_scores)
        ]

    def article(self) -> list[Block]:
        """Return the blocks of the top-scoring container and its qualifying siblings, excluding link lists."""
        best = max(range(len(self.scores)), key=self.scores.__getitem__)
        if self.scores[best] <= 0 or self._is_link_list(best):
            return []
        min_score = self.scores[best] * SIBLING_SCORE_RATIO
        best = self._whole_article(best)
        is_selected = [idx == best for idx in range(len(self.elements))]
        for idx, element in enumerate(self.elements):
            if idx in (0, best):
                continue
            if is_selected[element.parent]:
                is_selected[idx] = not self._is_link_list(idx)
            elif element.parent == self.elements[best].parent:
                is_selected[idx] = self._continues(idx, best, min_score)
        return [block for block in self.blocks if is_selected[block.element]]

    def _whole_article(self, best: int) -> int:
        """Expand ``best`` to its enclosing ``<article>``, or else to the outermost wrapper with the same blocks."""
        ancestors = list(self._containers(best))
        counts = self.block_counts
        articles = [idx for idx in ancestors if self.elements[idx].tag == "article"]
        return (
            articles[0]
            if articles
            else min(idx for idx in ancestors if counts[idx] == counts[best])
        )

    def _continues(self, sibling: int, best: int, min_score: float) -> bool:
        element = self.elements[sibling]
        selected = self.elements[best]
        if self.link_density[sibling] >= MENU_LINK_DENSITY:
            return False
        if selected.tag in CONTENT_TAGS:
            # An <article> or <main> tag marks the article boundary explicitly.
            return element.tag == "h1" or (
                element.tag == selected.tag and self.scores[sibling] >= min_score
            )
        has_same_markup = bool(selected.names) and (element.tag, element.names) == (
            selected.tag,
            selected.names,
        )
        score = self.bare_paragraphs.get(sibling, self.scores[sibling])
        return has_same_markup or element.tag in _PROSE_TAGS or score >= min_score

    def _without_clutter(self, blocks: list[Block]) -> list[Block]:
        """Filter out blocks that the markup identifies as boilerplate.

        A wrapper such as ``<div class="sidebar-layout">`` is kept if it contains an ``<h1>`` or ``<main>`` element and
        most of the prose. Within the article's own header, only headings are kept.
        """
        has_h1_or_main = [element.tag in ("h1", "main") for element in self.elements]
        for idx in range(len(self.elements) - 1, 0, -1):
            has_h1_or_main[self.elements[idx].parent] |= has_h1_or_main[idx]
        prose_chars = self._prose(blocks, has_h1_or_main)

        is_clutter, in_article, in_title = (
            [False] * len(self.elements) for _ in range(3)
        )
        for idx, element in enumerate(self.elements):
            markers = (element.names & CLUTTER_NAMES) | (CLUTTER_TAGS & {element.tag})
            can_wrap = element.tag == "form" or element.tag not in CLUTTER_TAGS
            if element.tag in _PAGE_TAGS or (
                can_wrap
                and has_h1_or_main[idx]
                and 2 * prose_chars[idx] > prose_chars[0]
            ):
                markers = frozenset()
            is_title = markers == {"header"} and (
                in_article[element.parent] or bool(element.names & ARTICLE_NAMES)
            )
            is_clutter[idx] = is_clutter[element.parent] or (
                bool(markers) and not is_title
            )
            in_article[idx] = in_article[element.parent] or element.tag in CONTENT_TAGS
            in_title[idx] = in_title[element.parent] or is_title
        return [
            block
            for block in blocks
            if not is_clutter[block.element]
            and (
                not in_title[block.element]
                or self.elements[block.element].tag in HEADINGS
            )
        ]

    def _prose(self, blocks: list[Block], has_h1_or_main: list[bool]) -> list[int]:
        """Count characters per element, excluding links and user comments (which can far exceed the article)."""
        in_comments = [False] * len(self.elements)
        for idx, element in enumerate(self.elements):
            is_comment = not has_h1_or_main[idx] and not element.names.isdisjoint(
                COMMENT_NAMES
            )
            in_comments[idx] = in_comments[element.parent] or is_comment
        prose_blocks = [block for block in blocks if not in_comments[block.element]]
        return self._totals(
            prose_blocks,
            [len(block.text) - block.link_characters for block in prose_blocks],
        )

    def _totals(self, blocks: list[Block], values: list[int]) -> list[int]:
        """Sum the per-block ``values`` over each element's subtree."""
        totals = [0] * len(self.elements)
        for block, value in zip(blocks, values):
            totals[block.element] += value
        for idx in range(len(totals) - 1, 0, -1):
            totals[self.elements[idx].parent] += totals[idx]
        return totals

    def _containers(self, idx: int) -> Iterator[int]:
        """Yield container indices from ``idx`` up to the document root."""
        while idx:
            if self._is_container(idx):
                yield idx
            idx = self.elements[idx].parent
        yield 0

    def _is_container(self, idx: int) -> bool:
        return (
            self.elements[idx].tag not in _PROSE_TAGS
            and idx not in self.bare_paragraphs
        )

    def _is_content(self, idx: int) -> bool:
        element = self.elements[idx]
        return element.tag in CONTENT_TAGS or not element.names.isdisjoint(
            CONTENT_NAMES
        )

    def _is_link_list(self, idx: int) -> bool:
        is_group = self.elements[idx].tag in ("div", "ol", "section", "ul", *_PAGE_TAGS)
        return is_group and self.link_density[idx] > MENU_LINK_DENSITY
