"""Salary extraction from posting text and conversion to monthly USD."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    contains,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    transform,
    when,
)

from jobloom.functions.text import build_alternation_pattern, to_ascii_digits

RIEL_PER_USD = 4100

# Smaller numbers in a salary text are assumed to be years of experience, working days and the like.
MIN_SALARY_AMOUNT = 50

# Lowercase substrings that identify the currency and the pay period.
USD_MARKERS = ("$", "usd")
RIEL_MARKERS = ("khr", "riel", "៛")
YEARLY_MARKERS = ("year", "annual", "annum")

# Salary patterns for whitespace-normalized text, keyed by leading currency marker, in order of precedence.
_AMOUNT = r"\p{Nd}[\p{Nd},]*"
PHRASE_PATTERNS = {
    "$": rf"\$ ?{_AMOUNT}(?: ?[-+] ?\$? ?{_AMOUNT})?(?i: ?(?:per month|/month|monthly))?",
    "usd": rf"(?i:USD) ?{_AMOUNT}(?: ?[-+] ?{_AMOUNT})?",
    "khr": rf"(?i:KHR) ?{_AMOUNT}(?: ?[-+] ?{_AMOUNT})?",
}


def extract_salary_phrase(tidied: Column) -> Column:
    """Extract a currency marker and its amount or range from whitespace-normalized text; null if there is none."""
    # Most texts have no marker, and a substring check rules them out much faster than a regex.
    phrases = (
        when(contains(lower(tidied), lit(marker)), regexp_substr(tidied, lit(pattern)))
        for marker, pattern in PHRASE_PATTERNS.items()
    )
    return coalesce(*phrases)


def detect_currency(lower_text: Column) -> Column:
    """Return `KHR` if the text mentions riel but not dollars, `Unknown` if it is null, and `USD` otherwise."""
    is_riel = lower_text.rlike(
        build_alternation_pattern(RIEL_MARKERS)
    ) & ~lower_text.rlike(build_alternation_pattern(USD_MARKERS))
    return when(lower_text.isNull(), "Unknown").when(is_riel, "KHR").otherwise("USD")


def extract_amounts(lower_text: Column) -> Column:
    """Extract all plausible salary amounts from whitespace-normalized, lowercase text, treating `k` as thousands."""
    normalized = replace(to_ascii_digits(lower_text), lit(","))
    matches = regexp_extract_all(normalized, lit(r"\d+(?:\.\d+)?(?: *k)?"), 0)
    amounts = transform(
        matches, lambda match: regexp_replace(match, " *k", "e3").cast("double")
    )
    return F.filter(amounts, lambda amount: amount >= MIN_SALARY_AMOUNT)


def is_yearly(lower_text: Column) -> Column:
    """Check whether the text indicates an annual pay period."""
    return lower_text.rlike(build_alternation_pattern(YEARLY_MARKERS))


def to_monthly_usd(
    amount: Column,
    currency_code: Column,
    yearly: Column,
    riel_per_usd: float = RIEL_PER_USD,
) -> Column:
    """Convert an amount to monthly USD, rounded half up to cents."""
    converted = (
        amount
        / when(currency_code == "KHR", riel_per_usd).otherwise(1)
        / when(yearly, 12).otherwise(1)
    )
    # The inner round removes floating-point error, which would otherwise decide how exact half cents are rounded.
    return F.round(F.round(converted, 9), 2)
