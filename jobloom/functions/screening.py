"""Validation rules that separate real local postings from navigation links, foreign listings and index pages."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import length, when

from jobloom.functions.identity import KHMER_BLOCK
from jobloom.functions.text import (
    NOT_SPECIFIED,
    SPACE,
    build_alternation_pattern,
    contains_any,
    is_not_blank,
    empty_if_null,
)
from jobloom.vocabulary import Vocabulary

ACCEPTED = "accepted"
TITLE_LENGTH_RANGE = (4, 120)

# Phrases that mark a title as part of a site's navigation.
NAVIGATION_PHRASES = (
    "login",
    "register",
    "privacy policy",
    "terms",
    "contact us",
    "download",
    "follow",
    "job seeker",
    "employer",
    "search",
    "home",
    "about us",
    "useful information",
)

# URL substrings and suffixes that identify an index page rather than a single posting.
INDEX_LINK_SUBSTRINGS = ("c-jobs-",)
INDEX_LINK_SUFFIXES = ("/default.aspx", "/a/job", "/a/jobwanted", "/a/adviser")


def verdict(
    title: Column, location: Column, strict: Column, vocabulary: Vocabulary
) -> Column:
    """Validate a posting's cleaned title and location, returning `accepted` or the first rejection reason.

    `strict` is true for global job boards, whose postings must match the location allowlist.
    """
    is_denied = contains_any(location, (rule.term for rule in vocabulary.location_deny))
    is_allowed = contains_any(
        location, (rule.term for rule in vocabulary.location_allow)
    )
    return (
        when(~length(empty_if_null(title)).between(*TITLE_LENGTH_RANGE), "title_length")
        .when(contains_any(title, NAVIGATION_PHRASES), "title_navigation")
        .when(~title.rlike(f"[A-Za-z{KHMER_BLOCK}]"), "title_script")
        .when(is_denied, "location_denied")
        .when(strict & ~is_allowed, "location_unlisted")
        .otherwise(ACCEPTED)
    )


def has_company_or_salary(company: Column, salary: Column) -> Column:
    """Check whether a posting specifies a company or a salary; never null."""
    return is_not_blank(salary) | (is_not_blank(company) & (company != NOT_SPECIFIED))


def is_detail_link(url: Column) -> Column:
    """Check that a URL does not match a known index page pattern; never null."""
    return ~empty_if_null(url).rlike(
        rf"{build_alternation_pattern(INDEX_LINK_SUBSTRINGS)}|(?:{build_alternation_pattern(INDEX_LINK_SUFFIXES)}){SPACE}*\z"
    )


@dataclass(frozen=True)
class QualityGate:
    """Minimum data quality thresholds a fetch must meet for its rows to be accepted. All thresholds are inclusive."""

    min_rows: int = 5
    min_informative_percent: int = 35
    min_detail_percent: int = 50

    def passes(
        self, row_count: Column, informative_count: Column, detail_count: Column
    ) -> Column:
        """Check the counts against the thresholds. Integer arithmetic keeps the comparisons exact."""
        return (
            (row_count >= self.min_rows)
            & (informative_count * 100 >= row_count * self.min_informative_percent)
            & (detail_count * 100 >= row_count * self.min_detail_percent)
        )
