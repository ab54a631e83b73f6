"""Posting ids and deduplication keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_replace,
    sha1,
    substring,
    transform,
    trim,
    when,
)

from jobloom.functions.text import empty_if_null, strip_whitespace

# The visible attributes that identify a listing, in the order in which they are hashed.
LISTING_COLUMNS = ("source_name", "job_title", "company_name", "location", "source_url")

KHMER_BLOCK = r"\u1780-\u17FF"


def build_posting_id(*attributes: Column | str) -> Column:
    """Build a deterministic id: `JOB-` plus 12 hex digits of a hash that ignores case and surrounding whitespace."""
    normalized = transform(
        array(*attributes),
        lambda value: when(value != "", lower(strip_whitespace(value))),
    )
    return concat(lit("JOB-"), substring(sha1(concat_ws("|", normalized)), 1, 12))


def normalize_for_matching(text: Column | str) -> Column:
    """Lowercase the text and collapse everything except Latin letters, digits and Khmer to spaces; never null."""
    return trim(
        regexp_replace(
            lower(empty_if_null(text)), rf"[^\p{{Alnum}}{KHMER_BLOCK}]+", " "
        )
    )


def duplicate_key(
    title: Column | str, company: Column | str, location: Column | str
) -> Column:
    """Build the key used to deduplicate postings across job boards."""
    return concat_ws(
        "|",
        normalize_for_matching(title),
        normalize_for_matching(company),
        normalize_for_matching(location),
    )
