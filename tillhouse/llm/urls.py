"""Normalize equivalent URLs to a canonical form."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    concat_ws,
    left,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    substr,
    transform,
    trim,
    unhex,
    upper,
    when,
)

# Captures the scheme, host with port, path and query, excluding the userinfo and fragment.
URL_PATTERN = (
    r"^\s*([a-zA-Z][a-zA-Z\d+.-]*)://(?:[^/?#]*@)?([^/?#\s]*)([^?#]*)\??([^#]*)"
)

# Query parameters used only for visitor tracking.
TRACKING_PARAM_PATTERN = r"(?i)^(?:utm_[a-z]+|gclid|fbclid|msclkid)(?:=|$)"

# Hex codes of unreserved characters (letters, digits, "-._~"), which never need percent-encoding.
UNRESERVED_ESCAPE_PATTERN = r"^(?:2[DE]|3\d|[46][1-9A-F]|[57][\dA]|5F|7E)"


def _normalize_percent_encoding(text: Column) -> Column:
    def normalize_escape(part: Column, index: Column) -> Column:
        hex_code = upper(left(part, lit(2)))
        rest = substr(part, lit(3))
        return (
            when(index == 0, part)
            .when(
                hex_code.rlike(UNRESERVED_ESCAPE_PATTERN),
                concat(unhex(hex_code).cast("string"), rest),
            )
            .when(hex_code.rlike(r"[\dA-F]{2}"), concat(lit("%"), hex_code, rest))
            .otherwise(concat(lit("%"), part))
        )

    return array_join(transform(split(text, "%"), normalize_escape), "")


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == "..", regexp_replace(acc, "/[^/]*$", ""))
            .when(segment == ".", acc)
            .otherwise(concat(acc, lit("/"), segment))
        )

    segments = split(substr(regexp_replace(path, r"(/\.\.?)$", "$1/"), lit(2)), "/")
    resolved_path = aggregate(segments, lit(""), apply_segment)
    return when(path.contains("/.") | (path == ""), resolved_path).otherwise(path)


def canonical_url(url: Column) -> Column:
    """Normalize a URL per RFC 3986, removing the userinfo, fragment and tracking parameters.

    The remaining parameters are sorted. The scheme, ``www.`` and any trailing slash are preserved
    because they may distinguish resources. Returns null if the input is not an absolute URL.
    """
    scheme, host, path, query = (
        regexp_extract(trim(url), URL_PATTERN, group) for group in range(1, 5)
    )
    origin = lower(concat(scheme, lit("://"), host))
    origin = regexp_replace(
        origin, r"^(http://.*):(?:80)?$|^(https://.*):(?:443)?$", "$1$2"
    )
    query_params = F.filter(
        split(_normalize_percent_encoding(query), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAM_PATTERN),
    )
    base_url = concat(
        rtrim(origin, lit(".")), _normalize_percent_encoding(_remove_dot_segments(path))
    )
    full_url = concat_ws("?", base_url, array_join(sort_array(query_params), "&"))
    return when(host != "", rtrim(full_url, lit("?")))
