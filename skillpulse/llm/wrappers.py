"""Infer a site's page template as a union-free regular expression.

The first page is the initial wrapper. Each subsequent page is aligned with it, and every mismatch generalises it:
differing text becomes a data field, tokens that repeat the preceding ones become a repeated group, and other tokens
become optional. See Crescenzi, Mecca and Merialdo, "RoadRunner" (2001).
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from skillpulse.llm.page_tokens import TEXT, Node

# Longer repeats are still accepted, as a sequence of optional terms.
_MAX_GROUP_LENGTH = 4


@dataclass(eq=False)
class Term:
    """A text node, an element containing `parts`, or a repeated group of `parts`.

    `members` are the page nodes aligned with this term. `fixed` is their shared content, or None if they differ.
    """

    label: str
    parts: list
    members: list
    fixed: object = None
    is_optional: bool = False
    is_repeated: bool = False

    def __str__(self) -> str:
        inner = "".join(map(str, self.parts))
        if self.is_repeated:
            return f"({inner}){'*' if self.is_optional else '+'}"
        pattern = (
            (self.fixed or TEXT) if self.label == TEXT else f"<{self.label}>{inner}</>"
        )
        return f"({pattern})?" if self.is_optional else pattern

    @property
    def is_landmark(self) -> bool:
        """Whether the content is constant across multiple nodes. Landmarks are not collapsed into groups."""
        return self.fixed is not None and len(self.members) > 1


def infer_wrapper(pages: Iterable[Node]) -> Term:
    """Infer an expression that matches all pages, assigning each page node to exactly one term."""
    return reduce(_unify, map(_literal_term, pages))


def _literal_term(node: Node) -> Term:
    parts = [_literal_term(child) for child in node.children]
    return Term(
        node.label,
        parts,
        [node],
        node.text or (node.label, *(part.fixed for part in parts)),
    )


def _unify(ours: Term, theirs: Term) -> Term:
    ours.members += theirs.members
    ours.is_optional |= theirs.is_optional
    if ours.fixed != theirs.fixed:
        ours.fixed = None
    if ours.parts or theirs.parts:
        ours.parts = _align(ours.parts, theirs.parts)
    return ours


class _Cursor:
    """A cursor over the remaining terms on one side of an alignment."""

    def __init__(self, terms: list[Term]):
        self._terms = terms
        self._at = 0
        self._places = None

    def __bool__(self) -> bool:
        return self._at < len(self._terms)

    @property
    def head(self) -> Term:
        return self._terms[self._at]

    def take(self) -> Term:
        self._at += 1
        return self._terms[self._at - 1]

    def repeats(self, parts: list[Term]) -> bool:
        """Return whether the next terms are a repetition of `parts`."""
        if not self or self.head.label != parts[0].label:
            return False
        lookahead = (
            self.head.parts
            if self.head.is_repeated
            else self._terms[self._at : self._at + len(parts)]
        )
        return [term.label for term in lookahead] == [
            part.label for part in parts
        ] and (
            self.head.is_repeated
            or not any(term.is_repeated or term.is_landmark for term in lookahead)
        )

    def feed(self, group: Term) -> bool:
        """Merge the next terms into `group` if they are a repetition of it. Return whether they were consumed."""
        if not group.is_repeated or not self.repeats(group.parts):
            return False
        group.is_optional |= self.head.is_repeated and self.head.is_optional
        repetition = (
            self.take().parts
            if self.head.is_repeated
            else [self.take() for _ in group.parts]
        )
        group.parts = list(map(_unify, group.parts, repetition))
        return True

    def distance(self, label: str) -> float:
        """Return the number of terms before the next one with `label`, or infinity if there is none."""
        if self._places is None:
            self._places = defaultdict(list)
            for position, term in enumerate(self._terms):
                self._places[term.label].append(position)
        positions = self._places[label]
        next_index = bisect_left(positions, self._at)
        return (
            positions[next_index] - self._at
            if next_index < len(positions)
            else float("inf")
        )


def _align(our_terms: list[Term], their_terms: list[Term]) -> list[Term]:
    common_suffix = []
    while (
        our_terms
        and their_terms
        and our_terms[-1].fixed
        and our_terms[-1].fixed == their_terms[-1].fixed
    ):
        common_suffix.append(_unify(our_terms.pop(), their_terms.pop()))

    aligned = []
    ours = _Cursor(our_terms)
    theirs = _Cursor(their_terms)
    while ours or theirs:
        if aligned and (theirs.feed(aligned[-1]) or ours.feed(aligned[-1])):
            continue
        if ours and theirs and ours.head.label == theirs.head.label:
            aligned.append(_match(ours, theirs))
        elif not (
            _fold_tandem_repeat(aligned, theirs) or _fold_tandem_repeat(aligned, ours)
        ):
            skip_ours = not theirs or (
                ours
                and ours.distance(theirs.head.label) <= theirs.distance(ours.head.label)
            )
            aligned.append((ours if skip_ours else theirs).take())
            aligned[-1].is_optional = True
    return aligned + common_suffix[::-1]


def _match(ours: _Cursor, theirs: _Cursor) -> Term:
    if not ours.head.is_repeated and not theirs.head.is_repeated:
        return _unify(ours.take(), theirs.take())
    group, other = (
        (ours.take(), theirs) if ours.head.is_repeated else (theirs.take(), ours)
    )
    if not other.feed(group):
        group.is_optional = True
    return group


def _fold_tandem_repeat(aligned: list[Term], cursor: _Cursor) -> bool:
    """If the terms at `cursor` repeat the last aligned terms, collapse all repetitions into one group."""
    for size in range(1, min(_MAX_GROUP_LENGTH, len(aligned)) + 1):
        if aligned[-size].is_repeated or aligned[-size].is_landmark:
            break
        if cursor.repeats(aligned[-size:]):
            group = Term(aligned[-size].label, aligned[-size:], [], is_repeated=True)
            del aligned[-size:]
            while (
                len(aligned) >= size
                and not aligned[-size].is_repeated
                and _Cursor(aligned[-size:]).feed(group)
            ):
                del aligned[-size:]
            aligned.append(group)
            return cursor.feed(group)
    return False
