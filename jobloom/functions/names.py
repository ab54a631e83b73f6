"""Standardization of job titles, company names, source names and descriptions."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, initcap, lit, regexp_replace, replace

from jobloom.functions.text import (
    NOT_SPECIFIED,
    WORD_CHAR,
    default_if_empty,
    normalize_long_text_whitespace,
    strip_separators,
    clean_text,
)

UNKNOWN_SOURCE = "Unknown"
NO_DESCRIPTION = "No description available"

# Two- or three-letter acronyms that stay uppercase in a title.
ACRONYMS = ("HR", "IT", "UI", "UX", "SEO", "CFO", "CEO")

_BEFORE_CASED_RUN = r"\P{LC}(?<! )(?=\p{LC})"
_ACRONYM_LETTERS = rf"(\P{{L}})(?<![\p{{N}}_])(?=(?i:{'|'.join(ACRONYMS)})(?!{WORD_CHAR}))(.)(.)(\p{{L}}?)"

# `initcap` only capitalizes after a space. This sentinel inserts a space that can be distinguished from real ones,
# because whitespace-normalized text has no line breaks.
_CAPITAL_MARK = "\n "


def standardize_title(title: Column | str) -> Column:
    """Strip surrounding separators and apply title case: `- ui/ux designer (b2b)` becomes `UI/UX Designer (B2B)`."""
    text = concat(
        lit(_CAPITAL_MARK), strip_separators(clean_text(title, NOT_SPECIFIED))
    )
    acronyms_marked = regexp_replace(
        text, _ACRONYM_LETTERS, f"$1$2{_CAPITAL_MARK}$3{_CAPITAL_MARK}$4"
    )
    words_marked = regexp_replace(
        acronyms_marked, _BEFORE_CASED_RUN, f"$0{_CAPITAL_MARK}"
    )
    return default_if_empty(
        replace(initcap(words_marked), lit(_CAPITAL_MARK)), NOT_SPECIFIED
    )


def standardize_company(company: Column | str) -> Column:
    """Strip a `Company:` or `Employer:` prefix and surrounding separators; null if nothing remains."""
    without_prefix = regexp_replace(
        clean_text(company, NOT_SPECIFIED), r"(?i)\A(?:company|employer) ?: ?", ""
    )
    return default_if_empty(strip_separators(without_prefix))


def standardize_source(source: Column | str) -> Column:
    """Clean the job board name, defaulting to `Unknown` if it is missing."""
    return clean_text(source, UNKNOWN_SOURCE)


def standardize_description(description: str) -> Column:
    """Collapse the description to a single line, using a placeholder if it is missing."""
    return default_if_empty(normalize_long_text_whitespace(description), NO_DESCRIPTION)
