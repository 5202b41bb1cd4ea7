"""Wrapper induction: infer union-free regular expressions that describe a site's pages.

A wrapper starts from a single page and is generalised by alignment with other wrappers: text
becomes a slot, unmatched terms become optional, and recurring terms become a repeated group.
See Crescenzi, Mecca and Merialdo, "RoadRunner: Towards Automatic Data Extraction from Large Web
Sites" (2001).
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

from xxhash import xxh3_64_intdigest

from tillhouse.llm.markup import END, LINKS, PROSE_TAGS, TEXT, Tag

ROOT = Tag("#page")

# With at least this many siblings, similar unlabelled terms are repeats without further evidence.
LONG_ROW = 12

# With at least this many siblings, a shared tag name is enough, which limits wrapper growth.
CROWDED_ROW = 48


def digest(text: str) -> int:
    """Return a hash of ``text`` that fits a ``bigint`` and is wide enough for distinct counts."""
    return xxh3_64_intdigest(text.encode()) >> 1


@dataclass
class Filling:
    """Content statistics for the wrapper slot identified by ``number``.

    ``constants`` holds the blocks that appear in this slot on every page. ``texts`` and
    ``articles`` are distinct counts. Articles are identified by their longest block, so duplicate
    pages don't inflate the count.
    """

    number: int
    chars: int
    constants: set[int]
    texts: int = 1
    articles: int = 1

    def add(self, other: "Filling") -> None:
        """Merge statistics from other pages. Distinct counts are not additive and are set later."""
        self.chars += other.chars
        self.constants &= other.constants

    def to_list(self) -> list:
        """Serialise the statistics to a JSON-compatible list."""
        return [
            self.number,
            self.chars,
            sorted(self.constants),
            self.texts,
            self.articles,
        ]

    @classmethod
    def from_list(
        cls, number: int, chars: int, constants: list[int], *counts: int
    ) -> "Filling":
        """Deserialise the values returned by ``to_list``."""
        return cls(number, chars, set(constants), *counts)


@dataclass(eq=False)
class Term:
    """A node in a wrapper tree: either an element with child terms or a text slot.

    ``continues`` marks a repeated term as part of its previous sibling's group. ``visits`` counts
    occurrences across pages, and ``blocks`` holds text block indices for the current page.
    """

    tag: Tag
    children: list["Term"] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    continues: bool = False
    visits: int = 1
    filling: Filling | None = None
    blocks: list[int] = field(default_factory=list)

    def walk(self) -> Iterator["Term"]:
        """Yield this term and its descendants in document order."""
        yield self
        for child in self.children:
            yield from child.walk()

    def slots(self) -> list["Term"]:
        """Return the populated slots in this subtree, in document order."""
        return [term for term in self.walk() if term.filling]

    def outline(self, depth: int = 3) -> set[tuple]:
        """Return the tag paths to descendants up to ``depth`` levels below this term."""
        paths = {(child.tag,) for child in self.children}
        if depth > 1:
            paths.update(
                (c.tag, *path) for c in self.children for path in c.outline(depth - 1)
            )
        return paths

    def fill(self, stats: Filling | None) -> None:
        """Merge content statistics from additional pages into this slot."""
        if self.filling and stats:
            self.filling.add(stats)
        else:
            self.filling = self.filling or stats

    def expression(self) -> str:
        """The content as a regular expression, such as ``<h1>#text</h1>(<p>#text</p>)+``."""
        parts = []
        for term, next_term in zip(self.children, [*self.children[1:], None]):
            name, label, _ = term.tag
            start_tag = f"<{name} {label}>" if label else f"<{name}>"
            part = (
                name
                if term.tag in (TEXT, LINKS)
                else f"{start_tag}{term.expression()}</{name}>"
            )
            part = f"({part})?" if term.optional else part
            opens_group = term.repeated and not term.continues
            closes_group = term.repeated and not (next_term and next_term.continues)
            parts.append("(" * opens_group + part + ")+" * closes_group)
        return "".join(parts)

    def to_json(self) -> str:
        """Serialise the wrapper to JSON."""

        def encode_term(term: Term) -> list:
            stats = term.filling and term.filling.to_list()
            children = [encode_term(child) for child in term.children]
            attributes = term.optional, term.repeated, term.continues, term.visits
            return [term.tag, children, *attributes, stats]

        return json.dumps(encode_term(self), separators=(",", ":"))

    @classmethod
    def from_json(cls, text: str) -> "Term":
        """Deserialise a wrapper from the output of ``to_json``."""

        def decode_term(tag: list, children: list, *rest: object) -> Term:
            *attributes, raw_stats = rest
            stats = raw_stats and Filling.from_list(*raw_stats)
            return cls(
                Tag(*tag),
                [decode_term(*child) for child in children],
                *attributes,
                stats,
            )

        return decode_term(*json.loads(text))


def _jaccard_similarity(items: set, other: set) -> float:
    return len(items & other) / len(items | other) if items or other else 1.0


def _term_similarity(term: Term, other: Term) -> float:
    """Score the similarity of two terms, or return 0 if they can't be the same template node."""
    if (term.tag.name, term.tag.furniture) != (other.tag.name, other.tag.furniture):
        return 0
    label_score = _jaccard_similarity(
        set(term.tag.label.split()), set(other.tag.label.split())
    )
    if label_score < 0.5:
        return 0
    path_score = _jaccard_similarity(term.outline(), other.outline())
    is_generic_tag = not term.tag.label and term.tag.name in ("div", "td")
    return (
        0
        if is_generic_tag and term.children and other.children and not path_score
        else label_score + path_score
    )


def are_similar(term: Term, other: Term) -> bool:
    """Return whether two terms could be occurrences of the same repeated element."""
    return term.tag == other.tag and (
        term.tag.name in PROSE_TAGS - {"table", "tr"}
        or _jaccard_similarity(term.outline(), other.outline()) >= 0.75
    )


def _align_rows(terms: Sequence[Term], other: Sequence[Term]) -> dict[Term, Term]:
    """Map ``other`` to ``terms`` by the order-preserving alignment of highest total similarity."""
    if len(terms) == len(other) == 1 and terms[0].tag == other[0].tag:
        return {other[0]: terms[0]}
    best = [[0.0] * (len(other) + 1) for _ in range(len(terms) + 1)]
    similarity = [[_term_similarity(left, right) for right in other] for left in terms]
    for i in reversed(range(len(terms))):
        for j in reversed(range(len(other))):
            best[i][j] = max(
                best[i + 1][j], best[i][j + 1], similarity[i][j] + best[i + 1][j + 1]
            )
    matches, i, j = {}, 0, 0
    while i < len(terms) and j < len(other):
        if similarity[i][j] and best[i][j] == similarity[i][j] + best[i + 1][j + 1]:
            matches[other[j]] = terms[i]
            i, j = i + 1, j + 1
        elif best[i][j] == best[i + 1][j]:
            i += 1
        else:
            j += 1
    return matches


def _merge_repeated_term(
    siblings: list[Term], position: int, term: Term, unnamed_too: bool
) -> bool:
    """Merge ``term`` into the matching sibling nearest ``position``; return whether one was found.

    Any terms between the two become optional members of the repeated group.
    """
    is_at_limit = len(siblings) >= CROWDED_ROW
    is_generic_tag = not term.tag.label and term.tag.name in (
        "div",
        "td",
        "tr",
        "table",
    )
    if is_generic_tag and not unnamed_too and len(siblings) < LONG_ROW:
        return False
    # Many layouts consist entirely of unlabelled containers, so only adjacent ones are repeats.
    adjacent = range(max(position - 1, 0), min(position + 1, len(siblings)))
    candidates = (
        adjacent
        if is_generic_tag and len(siblings) < LONG_ROW
        else range(len(siblings))
    )
    matches = [i for i in candidates if are_similar(siblings[i], term)]
    if is_at_limit and not matches:
        matches = [i for i in candidates if siblings[i].tag[::2] == term.tag[::2]]
    if not matches:
        return False
    nearest = min(matches, key=lambda i: abs(i + 0.5 - position))
    generalise(siblings[nearest], term)
    group = siblings[min(nearest, position) : max(nearest + 1, position)]
    for member in group:
        member.repeated = True
        member.optional |= len(group) > 1
        member.continues |= member is not group[0]
    return True


def generalise(wrapper: Term, other: Term) -> Term:
    """Extend ``wrapper`` in place to also match ``other``, which must not be reused afterwards."""
    wrapper.optional |= other.optional
    wrapper.repeated |= other.repeated
    wrapper.visits += other.visits
    wrapper.blocks += other.blocks
    wrapper.fill(other.filling)
    if not wrapper.children and not other.children:
        return wrapper

    siblings = wrapper.children
    matches = _align_rows(wrapper.children, other.children)
    for term in set(siblings).difference(matches.values()):
        term.optional = True
    position = 0
    for term in other.children:
        previous_position = position
        continues = term.continues
        if term in matches:
            position = siblings.index(generalise(matches[term], term)) + 1
        elif not _merge_repeated_term(siblings, position, term, unnamed_too=True):
            term.optional, term.continues = (
                True,
                position < len(siblings) and siblings[position].continues,
            )
            term.repeated |= term.continues
            siblings.insert(position, term)
            position += 1
        if continues:
            for member in siblings[max(previous_position, 1) : position]:
                member.repeated = member.continues = True
    return wrapper


def induce_page_wrapper(tokens: Iterable[Tag | None]) -> Term:
    """Build the wrapper for a single page, collapsing simple repetitions into groups."""
    stack, block_index = [Term(ROOT)], 0
    for token in tokens:
        if token in (TEXT, LINKS):
            term = Term(token, blocks=[block_index])
            block_index = block_index + 1
        elif token is END:
            term = stack.pop()
        else:
            stack.append(Term(token))
            continue
        siblings = stack[-1].children
        if not _merge_repeated_term(siblings, len(siblings), term, unnamed_too=False):
            siblings.append(term)
    return stack[0]
