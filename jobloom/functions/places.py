"""Mapping of free-text locations to canonical place names."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    contains,
    levenshtein,
    lit,
    lower,
    regexp_extract,
    struct,
    transform,
    try_element_at,
    when,
)

from jobloom.functions.text import (
    build_alternation_pattern,
    nested_literal,
    normalize_whitespace,
)
from jobloom.vocabulary import Rule

COUNTRY = "Cambodia"

# Phrases that override other location matches regardless of their position in the text, in order of precedence.
COUNTRYWIDE_LOCATIONS = {
    "remote": f"Remote, {COUNTRY}",
    "multiple provinces": f"Multiple provinces, {COUNTRY}",
}


def normalize_location_text(location: Column | str) -> Column:
    """Normalize whitespace and lowercase a location, as the other functions in this module expect."""
    return lower(normalize_whitespace(location))


def match_location(text: Column, rules: Sequence[Rule]) -> Column:
    """Return the first location mentioned in the text, or null if none matches.

    A regex returns the leftmost match and prefers earlier alternatives, which is exactly the precedence of
    the rules.
    """
    location_lookup = nested_literal(
        {rule.term: rule.maps_to for rule in reversed(rules)}, "map<string,string>"
    )
    first_match = regexp_extract(
        text, build_alternation_pattern(rule.term for rule in rules), 0
    )
    countrywide = (
        when(contains(text, lit(phrase)), place)
        for phrase, place in COUNTRYWIDE_LOCATIONS.items()
    )
    return coalesce(*countrywide, try_element_at(location_lookup, first_match))


def standardize_location(text: Column, rules: Sequence[Rule]) -> Column:
    """Return the result of `match_location`, falling back to the country."""
    return coalesce(match_location(text, rules), lit(COUNTRY))


def fuzzy_match_location(text: Column, rules: Sequence[Rule], max_edits: int) -> Column:
    """Return a struct with the `edit_distance` and `place` of the term closest to the whole text, or null."""
    terms = nested_literal(
        [{"term": r.term, "place": r.maps_to} for r in rules],
        "array<struct<term:string,place:string>>",
    )
    candidates = transform(
        terms,
        lambda rule, position: struct(
            levenshtein(text, rule["term"], max_edits).alias("edit_distance"),
            position.alias("position"),
            rule["place"].alias("place"),
        ),
    )
    return array_min(
        F.filter(candidates, lambda candidate: candidate["edit_distance"] >= 0)
    )
