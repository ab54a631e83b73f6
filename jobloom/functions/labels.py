"""Keyword rules for seniority and employment type, and precedence between source and inferred labels."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif

from jobloom.functions.text import NOT_SPECIFIED, first_matching_label, clean_text
from jobloom.vocabulary import build_substring_rules

ENTRY_LEVEL = "Entry level"
SENIOR_LEVEL = "Senior level"
OTHER_CATEGORY = "Other"

# Labels and their keyword substrings, in order of precedence. The collection stage only sees a short listing card,
# so it uses fewer keywords than the cleaning stage and leaves ambiguous postings unlabelled.
PROVISIONAL_TYPE_RULES = build_substring_rules(
    {
        "Internship": ("intern",),
        "Part-time": ("part-time", "part time"),
        "Contract": ("contract", "consultant", "consultancy"),
        "Freelance": ("freelance",),
    }
)
PROVISIONAL_LEVEL_RULES = build_substring_rules(
    {
        "Internship": ("intern",),
        ENTRY_LEVEL: ("fresh graduate", "entry level", "junior"),
        SENIOR_LEVEL: ("senior", "manager", "head of"),
    }
)
EMPLOYMENT_TYPE_RULES = build_substring_rules(
    {
        "Internship": ("intern",),
        "Contract": ("contract", "consultant", "consultancy"),
        "Part-time": ("part-time", "part time"),
        "Freelance": ("freelance",),
    }
)
EXPERIENCE_LEVEL_RULES = build_substring_rules(
    {
        "Internship": ("intern",),
        ENTRY_LEVEL: ("junior", "entry level", "fresh graduate", "assistant"),
        SENIOR_LEVEL: ("senior", "lead", "manager", "head of", "supervisor"),
    }
)


def clean_source_label(label: Column | str) -> Column:
    """Clean the job board's label, returning null if it is missing, blank or `Not specified`."""
    return nullif(clean_text(label), lit(NOT_SPECIFIED))


def infer_provisional_labels(lower_text: Column) -> dict[str, Column]:
    """Infer `employment_type` and `experience_level` from a posting's visible text during collection."""
    return {
        "employment_type": first_matching_label(
            lower_text, PROVISIONAL_TYPE_RULES, NOT_SPECIFIED
        ),
        "experience_level": first_matching_label(
            lower_text, PROVISIONAL_LEVEL_RULES, NOT_SPECIFIED
        ),
    }


def employment_type(source_label: Column | str, lower_description: Column) -> Column:
    """Use the source label if present; otherwise infer it from the description, defaulting to full-time."""
    return coalesce(
        clean_source_label(source_label),
        first_matching_label(lower_description, EMPLOYMENT_TYPE_RULES, "Full-time"),
    )


def experience_level(source_label: Column | str, lower_text: Column) -> Column:
    """Use the source label if present; otherwise infer it from the title and description, defaulting to mid level."""
    return coalesce(
        clean_source_label(source_label),
        first_matching_label(lower_text, EXPERIENCE_LEVEL_RULES, "Mid level"),
    )
