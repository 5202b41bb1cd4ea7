"""Main content detection: identify which slots of a site's wrapper contain the article."""

from collections.abc import Iterator
from itertools import dropwhile

from tillhouse.llm.markup import LINKS, PROSE_TAGS, TEXT
from tillhouse.llm.wrappers import Term, are_similar

LIST_TAGS = ("ul", "ol", "dl")

# A slot is part of the template if it has at least this many distinct articles per distinct text.
ARTICLES_PER_TEMPLATE_TEXT = 3

# Minimum number of articles before a block that appears in its slot in all of them is treated as
# part of the template.
ARTICLES_PER_CONSTANT = 5

# Weights relative to prose: the first for links and template text, the second for lists.
DISCOUNT, LIST_DISCOUNT = 0.1, 0.3

# Score multipliers for a container inside an ``<article>`` and for the one a headline introduces.
ARTICLE_BONUS, HEADLINE_BONUS = 10, 4

# Minimum fraction of the page's highest prose score that a container needs for the headline bonus.
MIN_CONTENT_RATIO = 0.15

# Text with a shorter average length is treated as a metadata field rather than a paragraph.
FIELD_CHARS = 60


def _is_template(slot: Term) -> bool:
    return ARTICLES_PER_TEMPLATE_TEXT * slot.filling.texts <= slot.filling.articles


def get_template_block_digests(slot: Term) -> set[int]:
    """Return the digests of a slot's blocks that come from the template, not the article."""
    return (
        slot.filling.constants
        if slot.filling.articles >= ARTICLES_PER_CONSTANT
        else set()
    )


def _weight(slot: Term) -> float:
    return slot.filling.chars * (
        DISCOUNT if slot.tag == LINKS or _is_template(slot) else 1
    )


def _is_prose(term: Term) -> bool:
    """Return whether a term is prose. A repeated text-only container counts as a paragraph."""
    is_paragraph = term.repeated and all(child.filling for child in term.children)
    return bool(term.filling) or term.tag.name in PROSE_TAGS or is_paragraph


def _iter_direct_slots(term: Term) -> Iterator[Term]:
    """Yield a container's own slots, excluding those of nested containers."""
    for child in term.children:
        if child.filling:
            yield child
        elif _is_prose(child) and not child.tag.furniture:
            yield from _iter_direct_slots(child)


def _iter_container_paths(
    path: list[Term], page_terms: set[Term]
) -> Iterator[list[Term]]:
    """Yield the path to each non-boilerplate container on the current page."""
    if not _is_prose(path[-1]):
        yield path
    for child in path[-1].children:
        if child in page_terms and not child.tag.furniture:
            yield from _iter_container_paths([*path, child], page_terms)


def _has_headline(term: Term) -> bool:
    parents = [
        term,
        *[child for child in term.children if child.tag.name in ("header", "hgroup")],
    ]
    headings = [
        child
        for parent in parents
        for child in parent.children
        if child.tag.name == "h1"
    ]
    return any(
        not _is_template(slot) for heading in headings for slot in heading.slots()
    )


def _prose_per_visit(container: Term) -> float:
    list_slots = {
        slot
        for child in container.children
        if child.tag.name in LIST_TAGS
        for slot in child.slots()
    }
    weights = [
        _weight(slot) * (LIST_DISCOUNT if slot in list_slots else 1)
        for slot in _iter_direct_slots(container)
    ]
    return sum(weights) / container.visits


def _is_split_content(container: Term, other: Term) -> bool:
    """Return whether two containers hold parts of the same text, e.g. split by an advert."""
    return (
        container.tag == other.tag
        if container.tag.label
        else are_similar(container, other)
    )


def _find_article_body(paths: list[list[Term]]) -> list[Term]:
    """Return the path to the article body, given a page's container paths in document order."""
    max_prose = max(_prose_per_visit(path[-1]) for path in paths)
    from_headline = dropwhile(
        lambda path: len(path) == 1 or not _has_headline(path[-1]), paths
    )
    headline_body = next(
        (
            p
            for p in from_headline
            if _prose_per_visit(p[-1]) >= MIN_CONTENT_RATIO * max_prose
        ),
        None,
    )

    def score_path(path: list[Term]) -> float:
        in_article = any(
            term.tag.name == "article" and not term.repeated for term in path
        )
        bonus = (ARTICLE_BONUS if in_article else 1) * (
            HEADLINE_BONUS if path is headline_body else 1
        )
        return bonus * _prose_per_visit(path[-1])

    return max(paths, key=score_path)


def _expand_to_article(path: list[Term]) -> Term:
    """Walk up from the last container in ``path`` to the term that spans the whole article."""
    articles = [term for term in path if term.tag.name == "article"]
    if articles:
        return articles[-1]
    path = list(path)
    while len(path) > 1 and not _has_headline(path[-1]):
        parent, container = path[-2:]
        previous_siblings = parent.children[: parent.children.index(container)]
        near_headline = any(map(_has_headline, [parent, *previous_siblings[-1:]]))
        has_similar_sibling = (
            len(path) > 2
            and sum(_is_split_content(container, other) for other in parent.children)
            > 1
        )
        if not (
            container.repeated
            or has_similar_sibling
            or near_headline
            or len(parent.children) == 1
        ):
            break
        path.pop()
    return path[-1]


def _has_metadata_field(term: Term) -> bool:
    """Return whether a container always has a short field beside its text, e.g. author or date."""
    fields = [
        c for c in term.children if not c.optional and c.tag.name not in ("h2", "h3")
    ]
    lengths = [
        sum(slot.filling.chars for slot in field.slots()) / field.visits
        for field in fields
    ]
    return len(term.children) > 1 and any(
        0 < length < FIELD_CHARS for length in lengths
    )


def _is_aside(term: Term) -> bool:
    """Return whether a term within the article is a menu or a list of records such as comments."""
    slots = term.slots()
    link_chars = sum(slot.filling.chars for slot in slots if slot.tag == LINKS)
    prose_chars = sum(
        slot.filling.chars
        for slot in slots
        if slot.tag == TEXT and not _is_template(slot)
    )
    is_container = term.tag.name in ("div", "article")
    is_menu = link_chars > 2 * prose_chars and (
        is_container or term.tag.name in (*LIST_TAGS, "section")
    )
    return (
        is_menu
        or is_container
        and term.repeated
        and _has_metadata_field(term)
        and not _is_prose(term)
    )


def _select_article_children(term: Term, path: list[Term]) -> list[Term]:
    """Return the children of ``term`` that belong to the article whose body is at ``path``.

    For an ancestor of the body, these are the children from the headline through the body, plus
    any that continue its text.
    """
    body_child = next((child for child in term.children if child in path), None)
    if body_child is None:
        return [child for child in term.children if not _is_aside(child)]
    body_idx = term.children.index(body_child)
    headline_indices = [
        i
        for i, c in enumerate(term.children[:body_idx])
        if c.tag.name == "h1" or _has_headline(c)
    ]
    start = 0 if term.tag.name == "article" else max(headline_indices, default=body_idx)

    def is_continuation(child: Term) -> bool:
        if term.tag.name != "article":
            return (
                _is_split_content(child, body_child)
                or term is not path[0]
                and child.tag.name in PROSE_TAGS
            )
        return (
            child.tag.name == "section"
            or _is_prose(child)
            or any(_iter_direct_slots(child))
        )

    return [
        child
        for i, child in enumerate(term.children)
        if child is body_child
        or (start <= i < body_idx or is_continuation(child))
        and not _is_aside(child)
    ]


def find_article_slots(wrapper: Term, page_terms: set[Term]) -> list[Term]:
    """Return the article slots for a page that contains ``page_terms``.

    The article body is the container with the most prose that varies between pages. Only the
    page's own containers are considered, since a site may have several layouts.
    """
    path = _find_article_body(list(_iter_container_paths([wrapper], page_terms)))
    body_slot = max(_iter_direct_slots(path[-1]), key=_weight, default=None)

    def iter_slots(term: Term) -> Iterator[Term]:
        if term.filling:
            yield term
        elif term.tag.furniture:
            for heading in term.walk():
                yield from heading.slots() if heading.tag.name == "h1" else ()
        else:
            for child in _select_article_children(term, path):
                yield from (
                    () if term is wrapper and child.tag.furniture else iter_slots(child)
                )

    return [
        slot
        for slot in iter_slots(_expand_to_article(path))
        if slot is body_slot or not _is_template(slot)
    ]
