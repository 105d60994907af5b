"""Infer a site's template as a union-free regular expression over tags.

The wrapper starts empty and is aligned with each page in turn. Text becomes a slot. A tag mismatch
is treated as another iteration of a repeated group if it resembles a sibling, and as optional
otherwise (Crescenzi, Mecca and Merialdo, "RoadRunner", 2001). The wrapper only ever becomes more
general, so it matches every page processed so far, and the alignments map each text to its slot.

Pages can be nested arbitrarily deep, so this module avoids recursion: a merge is a generator that
yields the pairs of child terms that must be merged before it resumes.
"""

import json
from collections import defaultdict
from collections.abc import Hashable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np

from cohortlake.llm.html.alignment import find_best_alignment
from cohortlake.llm.html.markup import HEADINGS, TEXT, Element

# Prose elements, which can repeat and appear in any order.
PROSE = HEADINGS | {
    TEXT,
    *"blockquote dd dl dt figcaption figure li ol p pre ul".split(),
}

_LABEL_KEYED_TAGS = frozenset("div p table td ul".split())
_MIN_SIMILARITY = 0.5
_MIN_PLAIN_RUN = 4
# Alignment weights for matching outlines and matching labels.
_OUTLINE_WEIGHT = 1 << 20
_LABEL_WEIGHT = 1 << 18


@dataclass(eq=False)
class Term:
    """A node in a wrapper expression: either a text slot or a tag enclosing child terms.

    ``matches`` holds the source elements or terms that were merged into this one. ``label`` is kept
    only if all of them share it. ``loops_to`` holds the keys of earlier siblings that may recur
    after this term; the terms from such a sibling through this one form a repeated group.
    """

    tag: str
    names: tuple[str, ...] = ()
    label: str = ""
    matches: list[Hashable] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    loops_to: frozenset = frozenset()
    children: list["Term"] = field(default_factory=list)

    @classmethod
    def of(cls, element: Element) -> "Term":
        """Build the expression for an element, collapsing unambiguous repetitions."""
        terms: dict[Element, Term] = {}
        for node in reversed(list(element.walk())):
            term = terms[node] = cls(node.tag, node.names, node.label, [node])
            term.children = [terms.pop(child) for child in node.children]
            for earlier, repeat in (
                _collapse_repeats(term) if len(term.children) > 1 else ()
            ):
                earlier.absorb(repeat)
        return terms[element]

    def dumps(self) -> str:
        """Serialize to JSON, excluding ``matches``. Equal expressions produce identical output."""
        rows = []
        for term in self.walk():
            quantifiers = int(term.optional), int(term.repeated), sorted(term.loops_to)
            rows.append(
                [term.tag, term.names, term.label, *quantifiers, len(term.children)]
            )
        return json.dumps(rows, separators=(",", ":"))

    @classmethod
    def loads(cls, text: str, origin: Hashable = None) -> "Term":
        """Deserialize :meth:`dumps` output, recording ``(origin, index)`` as each term's match."""
        stack: list[Term] = []
        for index, row in reversed(list(enumerate(json.loads(text)))):
            tag, names, label, optional, repeated, loops, child_count = row
            loop_keys = frozenset(
                (loop_tag, tuple(loop_names)) for loop_tag, loop_names in loops
            )
            children = [stack.pop() for _ in range(child_count)]
            flags = bool(optional), bool(repeated)
            stack.append(
                cls(
                    tag,
                    tuple(names),
                    label,
                    [(origin, index)],
                    *flags,
                    loop_keys,
                    children,
                )
            )
        return stack[0]

    def size(self) -> int:
        """Return the number of terms in this subtree."""
        return sum(1 for _ in self.walk())

    def numbers(self) -> dict[Hashable, int]:
        """Map each match to the index of its term in :meth:`walk` order."""
        return {
            match: index
            for index, term in enumerate(self.walk())
            for match in term.matches
        }

    @property
    def key(self) -> tuple:
        """The ``(tag, names)`` pair that two terms must share to match."""
        return self.tag, self.names

    def absorb(self, other: "Term") -> None:
        """Merge ``other`` into this expression so that it also matches whatever ``other`` does."""
        stack = [_merge(self, other)]
        while stack:
            if pair := next(stack[-1], None):
                stack.append(_merge(*pair))
            else:
                stack.pop()

    def walk(self) -> Iterator["Term"]:
        """Yield this term and its descendants in pre-order."""
        stack = [self]
        while stack:
            yield (term := stack.pop())
            stack += term.children[::-1]

    def outline(self) -> frozenset[tuple]:
        """Return the set of child keys and (child, grandchild) key pairs."""
        key_pairs = {
            (child.key, grandchild.key)
            for child in self.children
            for grandchild in child.children
        }
        return frozenset(key_pairs | {child.key for child in self.children})

    def expression(self) -> str:
        """Render the term as a regular expression over ``<tag>``, ``</tag>`` and ``#text``."""
        rendered: dict[Term, str] = {}
        for term in reversed(list(self.walk())):
            parts = []
            for group in _group_terms(term.children):
                group_expr = "".join(
                    _apply_quantifier(t, rendered.pop(t), len(group) > 1) for t in group
                )
                parts.append(f"({group_expr})+" if len(group) > 1 else group_expr)
            element_expr = f"<{term.tag}>{''.join(parts)}</{term.tag}>"
            rendered[term] = TEXT if term.tag == TEXT else element_expr
        return rendered[self]


def _apply_quantifier(term: Term, expression: str, in_group: bool) -> str:
    optional = term.optional or in_group
    quantifier = (
        ("*" if optional else "+") if term.repeated else ("?" if optional else "")
    )
    return f"({expression}){quantifier}" if quantifier else expression


def _group_terms(terms: list[Term]) -> list[list[Term]]:
    groups: list[list[Term]] = []
    for term in terms:
        targets = (
            i
            for i, group in enumerate(groups)
            if term.loops_to & {t.key for t in group}
        )
        start = next(targets, len(groups))
        groups[start:] = [
            [earlier for group in groups[start:] for earlier in group] + [term]
        ]
    return groups


def _outline_similarity(tag: str, left: frozenset, right: frozenset) -> float:
    """Return the smoothed Jaccard similarity of the outlines of two terms with the same key.

    Prose tags score at least ``_MIN_SIMILARITY``.
    """
    similarity = (len(left & right) + 0.1) / (len(left | right) + 0.1)
    return max(similarity, _MIN_SIMILARITY) if tag in PROSE else similarity


def _merge(term: Term, other: Term) -> Iterator[tuple[Term, Term]]:
    if term.children or other.children:
        yield from _align(term, other.children)
    term.matches += other.matches
    term.label = term.label if term.label == other.label else ""
    term.optional |= other.optional
    term.repeated |= other.repeated
    term.loops_to |= other.loops_to


def _align(parent: Term, right: list[Term]) -> Iterator[tuple[Term, Term]]:
    """Align and merge ``right`` into the parent's children, then resolve the mismatches."""
    left = parent.children
    if len(left) == len(right) and all(a.key == b.key for a, b in zip(left, right)):
        yield from zip(left, right)
        return
    merged, i, j = [], 0, 0
    for next_i, next_j in [*_find_best_alignment(left, right), (len(left), len(right))]:
        for mismatch in left[i:next_i] + right[j:next_j]:
            mismatch.optional = True
            merged.append(mismatch)
        if next_i < len(left):
            yield left[next_i], right[next_j]
            merged.append(left[next_i])
        i, j = next_i + 1, next_j + 1
    parent.children = merged
    yield from _collapse_repeats(parent)


def _find_best_alignment(left: list[Term], right: list[Term]) -> list[tuple[int, int]]:
    """Return the order-preserving index pairs with the highest total similarity."""
    # Terms with the same key and outline share a signature, which is scored only once.
    signatures = {}
    labels = {}
    by_key = defaultdict(list)
    signature_ids = np.array(
        [signatures.setdefault((t.key, t.outline()), len(signatures)) for t in right],
        int,
    )
    label_ids = np.array(
        [labels.setdefault(term.label, len(labels)) for term in right], int
    )
    for (key, outline), signature_id in signatures.items():
        by_key[key].append((signature_id, outline))
    outlines = [term.outline() for term in left]

    def compute_weights(row: int, columns: slice) -> np.ndarray:
        term = left[row]
        signature_weights = np.zeros(len(signatures), np.int64)
        for signature_id, outline in by_key.get(term.key, ()):
            signature_weights[signature_id] = 1 + _OUTLINE_WEIGHT * _outline_similarity(
                term.tag, outlines[row], outline
            )
        weights = signature_weights[signature_ids[columns]]
        return weights + _LABEL_WEIGHT * (
            (weights > 0) & (label_ids[columns] == labels.get(term.label))
        )

    return find_best_alignment(len(left), len(right), compute_weights)


def _collapse_repeats(parent: Term) -> Iterator[tuple[Term, Term]]:
    """Merge each child that repeats an earlier sibling into it, forming a repeated group."""
    terms = parent.children
    runs = (list(run) for _, run in groupby(terms, lambda term: term.key))
    in_long_run = {term for run in runs if len(run) >= _MIN_PLAIN_RUN for term in run}
    collapsed: list[Term] = []
    latest_by_key: dict[tuple, Term] = {}
    for term in terms:
        # Fall back to the label to distinguish elements that have no names.
        use_label = term.tag in _LABEL_KEYED_TAGS and not term.names
        earlier = latest_by_key.get(key := (term.key, term.label if use_label else ""))
        if earlier and _is_repeat(
            term, earlier, earlier is collapsed[-1], term in in_long_run
        ):
            is_optional = earlier.optional and term.optional
            yield earlier, term
            earlier.optional, earlier.repeated = is_optional, True
            if earlier is not collapsed[-1]:
                collapsed[-1].loops_to |= {earlier.key}
        else:
            collapsed.append(term)
            latest_by_key[key] = term
    parent.children = collapsed


def _is_repeat(term: Term, earlier: Term, is_adjacent: bool, in_long_run: bool) -> bool:
    """Return whether ``term`` is a repetition of ``earlier``.

    Unnamed containers may be similar by chance, so they must also be adjacent, and either be part
    of a long run or include an optional term (an alignment mismatch).
    """
    if term.tag in PROSE:
        return True
    is_plain = term.tag in ("div", "table", "td", "tr") and not term.names
    if is_plain and not (
        is_adjacent and (in_long_run or term.optional or earlier.optional)
    ):
        return False
    return (
        _outline_similarity(term.tag, term.outline(), earlier.outline())
        >= _MIN_SIMILARITY
    )
