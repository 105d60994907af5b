"""Identify the wrapper slots that contain a page's article.

Statistics are aggregated over all pages of the wrapper: article slots contain a lot of non-link
text that varies between articles. Menus consist of links, notices and ads recur across pages, and
reader comments follow the titled text. Within the article, varying non-link content is kept unless
its tag or an exact name match marks it as boilerplate. All amounts are per-page averages, so they
don't depend on the size of the host.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

from cohortlake.llm.html import names
from cohortlake.llm.html.markup import HEADINGS, TEXT, Element
from cohortlake.llm.html.wrapper import PROSE

_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_TABLE_TAGS = frozenset("caption table tbody td tfoot th thead tr".split())
_NO_HEADING = 7

_MAX_LINK_SHARE = 0.5
_MAX_RECURRING_SHARE = 0.6
_MIN_SIBLING_SHARE = 0.3
_MIN_FRAMED_SHARE = 0.5
_DOMINANT_SHARE = 0.9
_MAX_LABEL_CHARS = 40
_MIN_SENTENCE_CHARS = 60
# Scoring multipliers applied to character counts.
_RECURRING_WEIGHT = 0.05
_BOILERPLATE_WEIGHT = 0.1
_MENTION_WEIGHT = 0.5
_DECLARED_BONUS = 4
_TITLE_BONUS = 2


class WrapperTermStats(NamedTuple):
    """Totals for one wrapper term over all pages; ``fresh`` counts non-link, non-recurring text."""

    slot: int
    repeated: bool
    pages: int
    elements: int
    chars: int
    linked: int
    recurring: int
    fresh: int


def score_text_blocks(page: Element) -> Iterator[tuple[Element, int, bool]]:
    """Yield each text block, its standalone content score and whether it looks like a title."""
    stack = [(page, False, False)]
    while stack:
        element, in_boilerplate, is_heading = stack.pop()
        if element.tag == TEXT:
            non_link_chars = len(element.text) - element.link_chars
            weight = _BOILERPLATE_WEIGHT if in_boilerplate else 1
            yield element, int(
                non_link_chars * weight
            ), is_heading and not in_boilerplate and non_link_chars > 0
        else:
            state = (
                in_boilerplate or _is_marked_boilerplate(element),
                element.tag in HEADINGS,
            )
            stack += [(child, *state) for child in element.children]


def extract_article_blocks(
    page: Element, element_stats: Sequence[WrapperTermStats]
) -> list[str]:
    """Return the article's text blocks in document order, given statistics for each page element."""
    return [block.text for block in _ArticleExtractor(page, element_stats).article()]


def _is_marked_boilerplate(element: Element) -> bool:
    return element.tag in _BOILERPLATE_TAGS or any(
        map(names.declares_furniture, element.names)
    )


@dataclass(eq=False)
class _Part:
    """A wrapper slot present on the page, with its character counts.

    ``own`` measures the non-link, non-recurring text in the slot's own paragraphs.
    """

    sample: Element
    repeated: bool
    turns: float
    chars: float
    linked: float
    recurring: float
    fresh: float
    own: float
    children: list["_Part"] = field(default_factory=list)
    landmarks: set[str] = field(default_factory=set)
    varies: bool = False
    is_declared: bool = False
    is_furniture: bool = False
    is_masthead: bool = False
    score: float = 0.0

    @classmethod
    def of(cls, element: Element, stats: WrapperTermStats) -> "_Part":
        weighted_chars = stats.fresh + _RECURRING_WEIGHT * (
            stats.chars - stats.linked - stats.fresh
        )
        totals = (
            stats.elements,
            stats.chars,
            stats.linked,
            stats.recurring,
            stats.fresh,
            weighted_chars,
        )
        # The wrapper also marks a term as repeated when only its position varies between pages.
        repeated = stats.repeated and stats.elements > stats.pages
        return cls(element, repeated, *(total / stats.pages for total in totals))

    @property
    def tag(self) -> str:
        return self.sample.tag

    def add_up(self) -> None:
        """Roll up the children's statistics, which must already be aggregated."""
        for child in self.children:
            self.chars += child.chars
            self.linked += child.linked
            self.recurring += child.recurring
            self.fresh += child.fresh
            self.own += child.own if child.is_paragraph() else 0
            self.landmarks |= child.landmarks
            self.varies |= child.varies
        self.varies |= self.tag == TEXT and not (self.recurs() or self.is_links())
        is_title = self.tag == "h1"
        is_body = self.tag == "p" and self.repeated
        if self.tag in ("article", "main") or (
            (is_title or is_body) and not self.recurs()
        ):
            self.landmarks.add(self.tag)

    def recurs(self) -> bool:
        return self.recurring > _MAX_RECURRING_SHARE * self.chars

    def is_links(self) -> bool:
        return self.linked > _MAX_LINK_SHARE * self.chars

    def is_paragraph(self) -> bool:
        only_text = all(child.tag == TEXT for child in self.children)
        return not self.is_furniture and (
            self.tag in PROSE or (self.repeated and only_text)
        )

    def is_running_text(self) -> bool:
        """Return whether this slot's elements contain multiple paragraphs on any page."""
        return any(
            child.tag == "p" and child.turns > self.turns for child in self.children
        )

    def signs(self, record: "_Part") -> bool:
        """Return whether this is a short metadata field, such as author or date, on each record."""
        return self.turns >= record.turns and self.chars < _MAX_LABEL_CHARS * self.turns

    def title_rank(self) -> int:
        """Return the level of the highest-ranking heading that varies between articles."""
        candidates = [
            *self.children,
            *(
                grandchild
                for c in self.children
                if c.is_masthead
                for grandchild in c.children
            ),
        ]
        levels = [
            int(part.tag[1])
            for part in candidates
            if part.tag in HEADINGS and not part.recurs()
        ]
        return min(levels, default=_NO_HEADING)

    def frames_article(self, page: "_Part") -> bool:
        """Return whether this slot contains the article despite a boilerplate tag or name."""
        element_names = self.sample.names
        has_body = not self.landmarks.isdisjoint(("article", "p"))
        if self.tag == "form" or any(map(names.declares_frame, element_names)):
            min_share = 0 if "article" in self.landmarks else _MIN_FRAMED_SHARE
        else:
            is_clear_boilerplate = self.tag in _BOILERPLATE_TAGS or any(
                map(names.mentions_comments, element_names)
            )
            min_share = math.inf if is_clear_boilerplate else _DOMINANT_SHARE
        has_title = "h1" in self.landmarks and self.tag != "header"
        meets_min_share = self.fresh >= min_share * max(page.fresh, 1)
        return "main" in self.landmarks or (has_body and (has_title or meets_min_share))

    def is_caption(self, in_article: bool) -> bool:
        """Return whether this header is only a table or section caption within the article."""
        is_text_line = self.tag != "header" and all(
            child.tag == TEXT for child in self.children
        )
        return in_article and (is_text_line or self.tag in _TABLE_TAGS)


class _ArticleExtractor:
    def __init__(self, page: Element, element_stats: Sequence[WrapperTermStats]):
        self._page = page
        self._parent_of = {}
        self._part_of = {}
        parts_by_slot: dict[int, _Part] = {}
        for element, stats in zip(page.walk(), element_stats, strict=True):
            if (part := parts_by_slot.get(stats.slot)) is None:
                part = parts_by_slot[stats.slot] = _Part.of(element, stats)
                if element is not page:
                    self._part_of[self._parent_of[element]].children.append(part)
            self._part_of[element] = part
            for child in element.children:
                self._parent_of[child] = element
        for part in reversed(parts_by_slot.values()):
            part.add_up()
        self._judge(self._part_of[page])

    def _judge(self, root: _Part) -> None:
        """Traverse top-down, flagging explicit boilerplate and scoring the other containers."""
        candidates, stack = [], [(root, root, 1.0, False)]
        while stack:
            part, parent, weight, in_article = stack.pop()
            element_names = part.sample.names
            if _is_marked_boilerplate(part.sample) and not part.frames_article(root):
                is_header = part.tag == "header" or any(
                    map(names.declares_header, element_names)
                )
                if not (is_header and part.is_caption(in_article)):
                    # Headings in a header nested inside the content still belong to the article.
                    part.is_furniture, part.is_masthead = (
                        True,
                        is_header and parent is not root,
                    )
                    continue
            if part.tag in ("article", "main") or any(
                map(names.declares_article, element_names)
            ):
                part.is_declared, weight, in_article = True, _DECLARED_BONUS, True
            elif any(map(names.mentions_furniture, element_names)):
                weight *= _MENTION_WEIGHT
            if not part.is_paragraph():
                candidates.append((part, weight))
            stack += [(child, part, weight, in_article) for child in part.children]
        for part, weight in candidates:
            bonus = _TITLE_BONUS if part.title_rank() <= 2 else 1
            part.own = sum(child.own for child in part.children if child.is_paragraph())
            part.score = part.own * weight * bonus / part.turns

    def article(self) -> list[Element]:
        containers = [element for element, part in self._part_of.items() if part.score]
        if not containers:
            return []
        path = self._path_to(self._best(containers))
        best_rank = min(self._part_of[element].title_rank() for element in containers)
        titled_containers = [
            c
            for c in containers
            if self._part_of[c].title_rank() == best_rank < _NO_HEADING
        ]
        if preferred := [
            element for element in titled_containers if self._outranks(element, path)
        ]:
            path = self._path_to(self._best(preferred))
        path_parts = [self._part_of[element] for element in path]
        body_depth = self._widen(path_parts)
        blocks = self._blocks(path[body_depth], path_parts)
        if blocks and (
            path[body_depth].tag != "article" or self._rank_of(blocks[0]) == _NO_HEADING
        ):
            blocks = self._lead(path[: body_depth + 1], blocks, path_parts) + blocks
        return blocks

    def _best(self, containers: list[Element]) -> Element:
        """Return the highest-scoring container, breaking ties by text length."""
        max_score = max(self._part_of[element].score for element in containers)
        tied = [
            element
            for element in containers
            if self._part_of[element].score == max_score
        ]
        return tied[0] if len(tied) == 1 else max(tied, key=_text_sizes(self._page).get)

    def _path_to(self, element: Element) -> list[Element]:
        path = [element]
        while path[-1] is not self._page:
            path.append(self._parent_of[path[-1]])
        return path[::-1]

    def _outranks(self, element: Element, best_path: list[Element]) -> bool:
        """Return whether a titled element is the article and the top scorer a comment or sidebar."""
        part = self._part_of[element]
        best_part = self._part_of[best_path[-1]]
        rank = part.title_rank()
        ancestors = set(self._path_to(element))
        diverging_path = [node for node in best_path if node not in ancestors]
        if not diverging_path or (rank > 1 and element.index > best_path[-1].index):
            return False
        has_title = any(self._part_of[node].title_rank() <= rank for node in best_path)
        if has_title or any(self._part_of[node].is_declared for node in diverging_path):
            return False
        paragraphs = [
            child for child in element.children if child.tag in PROSE - HEADINGS
        ]
        n_sentences = sum(
            len(t.text) >= _MIN_SENTENCE_CHARS for p in paragraphs for t in p.texts()
        )
        if n_sentences > 1:
            return True
        # A single paragraph could be the intro to the longer text, so require more signals.
        has_byline = any(
            self._part_of[block].signs(best_part) for block in diverging_path[0].texts()
        )
        n_signals = (
            has_byline + part.is_running_text() + (not best_part.is_running_text())
        )
        return (
            n_signals > 1 and bool(paragraphs) and part.own >= 2 * _MIN_SENTENCE_CHARS
        )

    def _widen(self, path_parts: list[_Part]) -> int:
        """Return the depth of the full body's container, as the path may end in a fragment of it."""
        if article_depths := [
            depth for depth, part in enumerate(path_parts) if part.tag == "article"
        ]:
            return article_depths[-1]
        min_chars = _MIN_SIBLING_SHARE * path_parts[-1].own
        body_depth = len(path_parts) - 1
        for depth in range(body_depth - 1, -1, -1):
            parent, part = path_parts[depth : depth + 2]
            element_names = part.sample.names
            matching_siblings = [
                c
                for c in parent.children
                if (c.tag, c.sample.names) == (part.tag, element_names)
            ]
            matching_siblings.remove(part)
            parent_has_title = parent.title_rank() < part.title_rank() and depth > 0
            is_split = (element_names or parent_has_title) and any(
                s.own >= min_chars for s in matching_siblings
            )
            is_section = part.tag == "section" and (
                (matching_siblings and not element_names) or parent_has_title
            )
            if part.repeated or is_split or is_section or parent.own >= min_chars:
                body_depth = depth
            elif len(parent.children) > 1:
                break
        return body_depth

    def _lead(
        self, path: list[Element], body_blocks: list[Element], path_parts: list[_Part]
    ) -> list[Element]:
        """Return the title and the paragraphs between it and the body, if it precedes the body."""
        if any(self._parent_of[block].tag == "h1" for block in body_blocks):
            return []
        preceding_blocks = [
            block
            for block in self._blocks(path[0], path_parts)
            if block.index < path[-1].index
        ]
        ranks = [self._rank_of(block) for block in preceding_blocks]
        if 1 in ranks:
            return preceding_blocks[len(ranks) - 1 - ranks[::-1].index(1) :]
        # An h2-h6 counts as the title only if it comes first in the element enclosing the body.
        for child, parent in pairwise(reversed(path)):
            if lead_blocks := [
                block
                for block in preceding_blocks
                if parent.index <= block.index < child.index
            ]:
                return (
                    lead_blocks
                    if self._rank_of(lead_blocks[0]) < self._rank_of(body_blocks[0])
                    else []
                )
        return []

    def _rank_of(self, block: Element) -> int:
        parent = self._part_of[self._parent_of[block]]
        return (
            int(parent.tag[1])
            if parent.tag in HEADINGS and not parent.recurs()
            else _NO_HEADING
        )

    def _blocks(self, element: Element, path_parts: list[_Part]) -> list[Element]:
        # If even the body's main paragraphs recur, recurrence is not a useful boilerplate signal.
        paragraphs = [
            child for child in path_parts[-1].children if child.is_paragraph()
        ]
        use_recurrence = not max(
            paragraphs, key=lambda p: (p.tag not in HEADINGS, p.own)
        ).recurs()
        protected_parts = set(path_parts)
        blocks = []
        stack = [element]
        while stack:
            part = self._part_of[node := stack.pop()]
            if part.tag == TEXT:
                blocks.append(node)
            elif part.is_masthead:
                blocks += self._headings(node, has_title=paragraphs[0].tag in HEADINGS)
            elif part in protected_parts or not (
                part.is_furniture or _is_boilerplate(part, node, use_recurrence)
            ):
                stack += node.children[::-1]
        return blocks

    def _headings(self, header: Element, has_title: bool) -> list[Element]:
        """Return a header's heading blocks, skipping those likely to be the site name."""
        path_parts = [self._part_of[node] for node in self._path_to(header)]
        in_article = any(part.tag in ("article", "section") for part in path_parts)
        is_declared = any(part.is_declared for part in path_parts)
        blocks = []
        for heading in (
            element for element in header.walk() if element.tag in HEADINGS
        ):
            part = self._part_of[heading]
            may_be_site_name = not is_declared and (has_title or part.is_links())
            if in_article or not (part.recurs() or may_be_site_name):
                blocks += heading.texts()
        return blocks


def _is_boilerplate(part: _Part, element: Element, use_recurrence: bool) -> bool:
    """Return whether an element distinct from the body text is mostly links or recurring text."""
    if part.tag in HEADINGS:
        return False
    is_plain = not (element.names or element.label) or part.tag == "th"
    if is_plain and (part.tag in PROSE or part.tag in _TABLE_TAGS):
        return part.is_links() and part.tag in ("ol", "ul", "table")
    return part.is_links() or (use_recurrence and not part.varies)


def _text_sizes(page: Element) -> dict[Element, int]:
    sizes: dict[Element, int] = {}
    for element in reversed(list(page.walk())):
        sizes[element] = len(element.text) + sum(
            sizes[child] for child in element.children
        )
    return sizes
