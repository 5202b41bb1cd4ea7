"""Text normalisation and mapping of variant spellings to canonical values."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    map_from_arrays,
    regexp_replace,
    trim,
    try_element_at,
)


def normalise_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, r"\s+", " "))


def normal_form(text: Column | str) -> Column:
    """Normalise whitespace and lowercase the text for comparison."""
    return lower(normalise_whitespace(text))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return coalesce(trim(text), lit("")) == ""


def fully_matches(text: Column, pattern: str) -> Column:
    """Check whether the whole text matches the regex. Unlike ``$``, rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


@dataclass(frozen=True)
class Vocabulary:
    """A column's canonical values and their aliases. Alias keys must already be normalised."""

    values: tuple[str, ...]
    aliases: Mapping[str, str] = field(default_factory=dict)

    @property
    def spellings(self) -> dict[str, str]:
        """The mapping from each known normalised spelling to its canonical value."""
        return {value.lower(): value for value in self.values} | dict(self.aliases)

    def conform(self, text: Column | str) -> Column:
        """Map text to its canonical value. Unmapped variants become null so tests catch them."""
        keys, values = zip(*self.spellings.items())
        lookup_map = map_from_arrays(lit(list(keys)), lit(list(values)))
        return try_element_at(lookup_map, normal_form(text))
