"""Extract the main text of web pages using a wrapper (page template) inferred for each host."""

from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count_distinct,
    inline,
    isnotnull,
    isnull,
    length,
    lower,
    regexp_extract,
    struct,
    transform,
)
from xxhash import xxh3_64_intdigest

from tillhouse.llm.articles import find_article_slots, get_template_block_digests
from tillhouse.llm.corpus import read_table, text_bytes, text_or_empty
from tillhouse.llm.markup import Page, parse_page
from tillhouse.llm.tasks import make_column_udf, map_groups, map_rows, evaluate_once
from tillhouse.llm.wrappers import (
    Filling,
    Term,
    digest,
    generalise,
    induce_page_wrapper,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.scratch import materialize

# Maximum number of layouts cached per task.
LAYOUT_CACHE_SIZE = 1000

# Number of groups per host at each level of the tree merge that aligns its layouts.
MERGE_GROUPS = (1024, 32, 1)

# A row holds either a layout's wrapper, or a page's article digest and per-slot text digests.
PARSED_PAGES_SCHEMA = (
    "host string, layout bigint, wrapper string, article bigint, texts array<bigint>"
)

# A row holds either a group's wrapper, or the mapping from a layout's slots to that wrapper's.
ALIGNMENTS_SCHEMA = "host string, layout bigint, wrapper string, slots array<int>"


def _extract_host() -> Column:
    host_pattern = r"^\s*(?:(?:[a-zA-Z][\w+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
    return lower(regexp_extract(text_or_empty("url"), host_pattern, 1)).alias("host")


def _fingerprint_layout(tokens: tuple) -> tuple[int, list[Term]]:
    """Return a layout hash that ignores text and repeat counts, along with the page's terms."""
    terms = list(induce_page_wrapper(tokens).walk())
    signature = [
        (*t.tag, len(t.children), t.optional, t.repeated, t.continues) for t in terms
    ]
    return xxh3_64_intdigest(ascii(signature).encode()) >> 1, terms


def _fill_slots(
    wrapper_terms: list[Term], page_terms: list[Term], page: Page
) -> list[int]:
    """Record a page's texts in a wrapper of the same layout, and return one digest per slot."""
    slot_digests = []
    for slot, page_term in zip(wrapper_terms, page_terms):
        if texts := [page.blocks[block] for block in page_term.blocks]:
            digests = set(map(digest, texts))
            slot.fill(Filling(len(slot_digests), sum(map(len, texts)), digests))
            slot_digests.append(sum(digests) % 2**63)
    return slot_digests


def _parse_pages(rows: Iterator[tuple]) -> Iterator[tuple]:
    get_layout = lru_cache(LAYOUT_CACHE_SIZE)(_fingerprint_layout)
    wrappers = {}
    for host, html in rows:
        page = parse_page(html.decode(errors="replace"))
        layout, terms = get_layout(page.tokens)
        if cached_terms := wrappers.get((host, layout)):
            for term, page_term in zip(cached_terms, terms):
                term.visits += page_term.visits
        else:
            cached_terms = wrappers[host, layout] = list(
                Term.from_json(terms[0].to_json()).walk()
            )
        article_digest = digest(max(page.blocks, key=len, default=""))
        yield host, layout, None, article_digest, _fill_slots(cached_terms, terms, page)
        if len(wrappers) > LAYOUT_CACHE_SIZE:
            oldest_key = next(iter(wrappers))
            yield *oldest_key, wrappers.pop(oldest_key)[0].to_json(), None, None
    yield from (
        (*key, terms[0].to_json(), None, None) for key, terms in wrappers.items()
    )


def _align_layouts(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Merge wrappers per layout, then across layouts; yield slot mappings and the final wrapper."""
    host, wrapper, slot_ids = key[0], None, {}
    for layout, layout_rows in groupby(rows, itemgetter(0)):
        merged = reduce(
            generalise, (Term.from_json(payload) for _, payload in layout_rows)
        )
        # Alignment moves a slot's blocks to the slot it merges into, so use them to track slot IDs.
        for slot in merged.slots():
            slot.blocks = [slot.filling.number]
        wrapper, slot_mapping = generalise(wrapper, merged) if wrapper else merged, {}
        for slot in wrapper.slots():
            slot.filling.number = slot_ids.setdefault(slot, len(slot_ids))
            while slot.blocks:
                slot_mapping[slot.blocks.pop()] = slot.filling.number
        yield host, layout, None, [
            slot_mapping[slot_id] for slot_id in range(len(slot_mapping))
        ]
    yield *key, wrapper.to_json(), None


def _resolve_slot_mappings(alignments: list[DataFrame]) -> DataFrame:
    """Return each ``host`` and ``layout`` with the IDs of its ``slots`` in the host's wrapper."""
    *levels, resolved_df = [
        df.filter(isnull("wrapper")).drop("wrapper") for df in alignments
    ]
    remapped = transform("slots", lambda slot: col("onward")[slot]).alias("slots")
    for mapping_df, num_groups in reversed(list(zip(levels, MERGE_GROUPS))):
        grouped_df = mapping_df.withColumn("group", col("layout") % num_groups)
        parent_df = resolved_df.withColumnsRenamed(
            {"layout": "group", "slots": "onward"}
        )
        resolved_df = lookup_join(grouped_df, parent_df, ["host", "group"]).select(
            "host", "layout", remapped
        )
    return resolved_df


def _count_slot_values(parsed_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Return each ``host`` with the ``counts`` of distinct texts and articles per slot."""
    distinct_counts = [
        count_distinct(name).alias(f"{name}s") for name in ("text", "article")
    ]
    return (
        lookup_join(parsed_df.filter(isnull("wrapper")), mapping_df, ["host", "layout"])
        .select(
            "host",
            "article",
            inline(arrays_zip("slots", "texts")).alias("slot", "text"),
        )
        .groupBy("host", "slot")
        .agg(*distinct_counts)
        .groupBy("host")
        .agg(collect_list(struct("slot", "texts", "articles")).alias("counts"))
    )


def _attach_slot_counts(rows: Iterator[tuple]) -> Iterator[tuple]:
    for host, payload, counts in rows:
        wrapper = Term.from_json(payload)
        by_slot = {entry["slot"]: entry for entry in counts or ()}
        for slot in wrapper.slots():
            stats = by_slot[slot.filling.number]
            slot.filling.texts, slot.filling.articles = (
                stats["texts"],
                stats["articles"],
            )
        yield host, wrapper.to_json()


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one JSON ``wrapper`` per ``host`` from the pages' ``url`` and ``html`` columns.

    Pages are pre-aggregated by layout before the shuffle, and each host's layouts are aligned with
    a tree merge. Distinct texts and articles per slot are counted over all pages, partitioned by
    digest, so no single task processes all of a large host. Intermediate results are materialized
    in the shared scratch directory. The result does not depend on row order.
    Use ``Term.from_json(wrapper).expression()`` to inspect a wrapper.
    """
    html_df = pages.select(_extract_host(), text_bytes("html").alias("html"))
    parsed_df = materialize(map_rows(html_df, _parse_pages, PARSED_PAGES_SCHEMA))
    alignments = []
    wrappers_df = parsed_df.filter(isnotnull("wrapper")).drop("article", "texts")
    for num_groups in MERGE_GROUPS:
        grouped_df = wrappers_df.withColumn("group", col("layout") % num_groups)
        aligned_df = map_groups(
            grouped_df, ["host", "group"], ["layout"], _align_layouts, ALIGNMENTS_SCHEMA
        )
        alignments.append(materialize(aligned_df))
        wrappers_df = alignments[-1].filter(isnotnull("wrapper")).drop("slots")
    counts_df = _count_slot_values(parsed_df, _resolve_slot_mappings(alignments))
    joined_df = wrappers_df.join(counts_df, "host", "left").select(
        "host", "wrapper", "counts"
    )
    return map_rows(joined_df, _attach_slot_counts, "host string, wrapper string")


def _find_article_terms(
    wrapper_json: str | None, page: Page
) -> tuple[dict[int, set[int]], bool]:
    """Map the index of each of the page's article terms to the block digests to exclude.

    Also return whether the result depends only on the wrapper, and so can be cached per layout.
    """
    page_wrapper = induce_page_wrapper(page.tokens)
    term_indices = {
        term.blocks[0]: i for i, term in enumerate(page_wrapper.walk()) if term.blocks
    }
    wrapper = Term.from_json(wrapper_json) if wrapper_json else None
    prior_visits = {term: term.visits for term in wrapper.walk()} if wrapper else {}
    wrapper = generalise(wrapper, page_wrapper) if wrapper else page_wrapper
    unmatched_terms = [
        term for term in wrapper.walk() if term.blocks and not term.filling
    ]
    _fill_slots(unmatched_terms, unmatched_terms, page)
    visited_terms = {
        term for term in wrapper.walk() if term.visits > prior_visits.get(term, 0)
    }
    for term, visits in prior_visits.items():
        term.visits = visits
    article_terms = {
        term_indices[block]: get_template_block_digests(slot)
        for slot in find_article_slots(wrapper, visited_terms)
        for block in slot.blocks
        if block in term_indices
    }
    return article_terms, not unmatched_terms


def _drop_template_blocks(
    page: Page, slot: Term, template_digests: set[int]
) -> list[int]:
    """Return a slot's blocks, excluding template blocks.

    If three or more template blocks make up at least half of the slot's text, the pages are
    treated as near-duplicates and all blocks are kept.
    """
    if not template_digests:
        return slot.blocks
    content = [
        block
        for block in slot.blocks
        if digest(page.blocks[block]) not in template_digests
    ]
    content_len, total_len = (
        sum(len(page.blocks[i]) for i in ids) for ids in (content, slot.blocks)
    )
    return (
        content
        if 2 * content_len > total_len or len(slot.blocks) - len(content) < 3
        else slot.blocks
    )


def _iter_main_texts(rows: Iterator[tuple]) -> Iterator[str]:
    get_layout = lru_cache(LAYOUT_CACHE_SIZE)(_fingerprint_layout)
    article_cache = {}
    for host, wrapper_json, html in rows:
        page = parse_page(html.decode(errors="replace"))
        layout, terms = get_layout(page.tokens)
        if (article_terms := article_cache.get((host, layout))) is None:
            article_terms, is_cacheable = _find_article_terms(wrapper_json, page)
            if len(article_cache) >= LAYOUT_CACHE_SIZE:
                article_cache.clear()
            if is_cacheable:
                article_cache[host, layout] = article_terms
        blocks = [
            block
            for i in article_terms
            for block in _drop_template_blocks(page, terms[i], article_terms[i])
        ]
        yield " ".join(page.blocks[block] for block in sorted(blocks))


def extract_main_text(pages: DataFrame, wrappers_df: DataFrame) -> DataFrame:
    """Add or replace ``text`` with each page's article blocks, headline included, in page order.

    Null or empty ``html`` and pages without an article yield an empty string. If a host has no
    wrapper, each of its pages is processed on its own. Pages without a ``url`` count as one host.
    Duplicate pages never cause an article to be classified as template. All rows and all other
    columns are preserved.
    """
    keyed_df = pages.select(_extract_host(), struct("*").alias("row"))
    text = make_column_udf(_iter_main_texts, "string")(
        "host", "wrapper", text_bytes("row.html")
    )
    return (
        lookup_join(keyed_df, wrappers_df, "host")
        .select("row", evaluate_once(text).alias("text"))
        .select(col("row").withField("text", col("text")).alias("row"))
        .select("row.*")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article from each row of ``pages``, using wrappers inferred from that table."""
    pages = read_table(spark, data_dir, "pages")
    extracted_df = extract_main_text(pages, materialize(infer_wrappers(pages)))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars)
