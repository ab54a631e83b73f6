"""Text normalization and matching helpers."""

import json
import re
import sys
import unicodedata
from collections.abc import Iterable, Sequence
from functools import cache, reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    contains,
    from_json,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    rlike,
    translate,
    trim,
    when,
)

from jobloom.vocabulary import Rule

NOT_SPECIFIED = "Not specified"

# Java regex character classes. A plain \s would miss no-break and ideographic spaces, and \b treats Khmer
# combining vowel signs as part of a word.
SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
WORD_CHAR = r"[\p{L}\p{N}_]"
NON_WORD_CHAR = r"[^\p{L}\p{N}_]"


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to a single space and trim."""
    # A single ASCII space is not matched, so already normalized strings are not rebuilt.
    return trim(regexp_replace(text, f"{SPACE}(?:{SPACE}+|(?<! ))", " "))


def normalize_long_text_whitespace(column: str) -> Column:
    """Like `normalize_whitespace`, for long texts. A fast path for single-spaced printable ASCII halves the cost."""
    text = col(column)
    is_plain_ascii = text.rlike(r"\A(?>[ -~]*)\z") & ~text.contains("  ")
    return when(is_plain_ascii, trim(text)).otherwise(normalize_whitespace(text))


def clean_text(text: Column | str, default: str | None = None) -> Column:
    """Normalize whitespace and replace null or blank text with `default`."""
    return default_if_empty(normalize_whitespace(text), default)


def default_if_empty(text: Column | str, default: str | None = None) -> Column:
    """Replace null or empty text with `default`."""
    non_empty = nullif(text, lit(""))
    return non_empty if default is None else coalesce(non_empty, lit(default))


def empty_if_null(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def strip_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing whitespace, preserving internal whitespace."""
    return regexp_replace(
        text, rf"\A{SPACE}++|{SPACE}(?<!{SPACE}{SPACE}){SPACE}*+\z", ""
    )


def strip_separators(text: Column | str) -> Column:
    """Remove the spaces, hyphens and pipes that job boards put around names."""
    return btrim(text, lit(" -|"))


def is_not_blank(text: Column | str) -> Column:
    """Check whether the text contains a non-whitespace character; never null."""
    return ~rlike(empty_if_null(text), lit(rf"\A{SPACE}*+\z"))


def build_alternation_pattern(terms: Iterable[str]) -> str:
    """Build a regex that matches any of the literal terms, preferring earlier ones. Matches nothing without terms."""
    return "|".join(re.escape(term) for term in terms) or "(?!)"


def contains_any(text: Column | str, terms: Iterable[str]) -> Column:
    """Check whether a short text contains any of the lowercase terms, ignoring case."""
    return rlike(lower(text), lit(build_alternation_pattern(terms)))


def has_substring(text: Column, terms: Iterable[str]) -> Column:
    """Check for any of the terms, case-sensitively. On long texts, separate searches are faster than one regex."""
    return reduce(or_, (contains(text, lit(term)) for term in terms))


def first_matching_label(
    lower_text: Column, rules: Sequence[Rule], default: str
) -> Column:
    """Return the label of the first rule whose term occurs in `lower_text`, or `default` if none does.

    `lower_text` is evaluated once per rule tried, so pass a projected column rather than an expression.
    """
    rule_groups = groupby(rules, key=lambda rule: rule.maps_to)
    matches = (
        when(has_substring(lower_text, (rule.term for rule in group)), label)
        for label, group in rule_groups
    )
    return coalesce(*matches, lit(default))


def to_ascii_digits(text: Column) -> Column:
    """Convert decimal digits from any script, such as Khmer, to ASCII 0-9."""
    return when(octet_length(text) == length(text), text).otherwise(
        translate(text, *_build_digit_translation())
    )


def nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal, such as a lookup map, sent to Spark as one JSON string instead of element by element."""
    return from_json(lit(json.dumps(value)), data_type)


@cache
def _build_digit_translation() -> tuple[str, str]:
    non_ascii_digits = "".join(
        filter(str.isdecimal, map(chr, range(128, sys.maxunicode + 1)))
    )
    return non_ascii_digits, "".join(
        str(unicodedata.decimal(digit)) for digit in non_ascii_digits
    )
