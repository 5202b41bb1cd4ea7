"""Resolve not-modified revisit records in a web archive to their original content.

A crawler stores no body for a "304 Not Modified" response. The page is reconstructed from the
latest preceding full response with updated headers, provided that the validators match. This
follows the HTTP caching rules in RFC 9111, sections 3.2 and 4.3.4.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    exists,
    expr,
    get,
    isnotnull,
    lit,
    lower,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.urls import canonical_url
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.running import with_previous
from tillhouse.scratch import materialized

# Connection-specific headers, which are dropped from both responses.
HOP_BY_HOP_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-connection",
    "te",
    "trailer",
    "upgrade",
)

# These headers describe the stored payload, so a revisit must not override them.
PAYLOAD_HEADERS = (
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "transfer-encoding",
)


def _get_header_name(line: Column) -> Column:
    return substring_index(line, ":", 1)


def header(headers: Column, name: str) -> Column:
    """Return the value of the first header matching the lowercase ``name``, or null if absent."""
    line = get(F.filter(headers, lambda entry: entry.startswith(f"{name}: ")), 0)
    return substr(line, lit(len(name) + 3))


def _drop_hop_by_hop_headers(headers: Column) -> Column:
    """Drop hop-by-hop headers, including any listed in the ``Connection`` header."""
    connection_options = split(
        lower(coalesce(header(headers, "connection"), lit(""))), r"\s*,\s*"
    )
    return transform(
        array(concat(connection_options, lit(list(HOP_BY_HOP_HEADERS)))),
        lambda names: F.filter(
            headers, lambda line: ~array_contains(names, _get_header_name(line))
        ),
    )[0]


def merge_headers(stored_headers: Column, revisit_headers: Column) -> Column:
    """Upsert the revisit's headers into the stored headers by name, preserving payload headers."""
    updates = F.filter(
        _drop_hop_by_hop_headers(revisit_headers),
        lambda line: ~_get_header_name(line).isin(*PAYLOAD_HEADERS),
    )

    def apply_updates(new_lines: Column) -> Column:
        def is_retained(old: Column) -> Column:
            return ~exists(
                new_lines, lambda new: _get_header_name(new) == _get_header_name(old)
            )

        return concat(
            F.filter(_drop_hop_by_hop_headers(stored_headers), is_retained), new_lines
        )

    return transform(array(updates), apply_updates)[0]


def _validation_outcome(revisit: Column, original: Column) -> Column:
    """Validate a revisit against its original. ETag takes precedence over Last-Modified."""
    # A weak ETag validates a strong one with the same value, but not vice versa.
    etag_matches = revisit["etag"].isin(
        original["etag"], concat(lit("W/"), original["etag"])
    )
    is_match = coalesce(
        etag_matches, revisit["last_modified"] == original["last_modified"]
    )
    validators = [
        record[name]
        for record in (revisit, original)
        for name in ("etag", "last_modified")
    ]
    return (
        when(original.isNull(), "no_original")
        .when(is_match | coalesce(*validators).isNull(), "resolved")
        .when(~is_match, "validator_mismatch")
        .otherwise("unverifiable")
    )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in ``records_df``, the output of ``parse_warc``.

    A revisit's original is the latest complete status 200 response fetched strictly earlier from
    the same canonical URL, with ties broken by the highest record id. The ``outcome`` is
    ``resolved``, ``validator_mismatch``, ``no_original``, or ``unverifiable`` if validators exist
    but none is present on both records. Only resolved rows have the merged ``headers`` and the
    original's ``payload``.

    The as-of join runs on narrow rows in evenly sized slices, so it tolerates any URL skew. Each
    payload is shuffled once unless there are duplicate responses. ``records_df`` is scanned twice.

    A revisit without a valid URL or timestamp has no original. Null headers are treated as empty.
    Duplicate revisits each produce a row, responses are deduplicated, and other columns are
    ignored.
    """
    headers = coalesce("headers", array())
    is_full = expr(
        "record_type = 'response' AND status = 200 AND NOT truncated <=> true"
    )
    is_revisit = expr(
        "record_type = 'revisit'"
        " AND coalesce(endswith(profile, '/server-not-modified'), status = 304)"
    )
    # Record ids should be unique, but can collide in merged archives.
    checksum = xxhash64("url", "fetched_at", headers, "payload").alias("checksum")
    identity = struct("record_id", checksum).alias("identity")
    captures_df = records_df.filter(
        is_full & isnotnull("fetched_at") | is_revisit
    ).select(
        canonical_url(col("url")).alias("canonical_url"),
        "fetched_at",
        (col("record_type") == "response").alias("is_full"),
        struct(
            identity,
            "fetched_at",
            header(headers, "etag").alias("etag"),
            header(headers, "last-modified").alias("last_modified"),
        ).alias("own"),
        when(is_revisit, struct("url", headers.alias("headers"))).alias("revisit"),
    )
    with materialized(captures_df) as materialized_df:
        original = when(col("is_full") & isnotnull("canonical_url"), col("own"))
        order_by = ["fetched_at", "is_full", "own"]
        matched_df = with_previous(
            materialized_df, ["canonical_url"], order_by, original=original
        )
        response_counts_df = (
            materialized_df.filter("is_full").groupBy("own.identity").count()
        )
        has_duplicates = not response_counts_df.filter("count > 1").isEmpty()

    is_resolved = col("outcome") == "resolved"
    # Unresolved revisits join on their own identity, which matches nothing, to avoid null-key skew.
    join_key = when(is_resolved, col("original.identity")).otherwise(
        col("own.identity")
    )
    revisits_df = (
        matched_df.filter(~col("is_full"))
        .withColumn("outcome", _validation_outcome(col("own"), col("original")))
        .withColumn("identity", join_key)
    )
    responses_df = records_df.filter(is_full).select(
        identity, headers.alias("stored_headers"), "payload"
    )
    if has_duplicates:
        responses_df = responses_df.dropDuplicates(["identity"])
    merged_headers = merge_headers(col("stored_headers"), col("revisit.headers"))
    return lookup_join(revisits_df, responses_df, "identity").select(
        "own.identity.record_id",
        "revisit.url",
        "canonical_url",
        "fetched_at",
        "outcome",
        col("original.identity.record_id").alias("original_id"),
        col("original.fetched_at").alias("original_fetched_at"),
        when(is_resolved, merged_headers).alias("headers"),
        "payload",
    )
