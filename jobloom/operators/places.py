"""Find gaps in the location mapping rules so they can be kept up to date with source data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from jobloom.functions.places import (
    COUNTRY,
    match_location,
    normalize_location_text,
    fuzzy_match_location,
)
from jobloom.vocabulary import Rule


def find_unmapped_locations(
    raw: DataFrame, rules: Sequence[Rule], max_edits: int = 2
) -> DataFrame:
    """Return the location strings that match no rule, with their row counts and closest fuzzy match.

    Rows are aggregated first, so each distinct string is compared with the rule terms only once.
    """
    location_text = col("location_text")
    is_unmapped = (
        ~location_text.isin("", COUNTRY.lower())
        & match_location(location_text, rules).isNull()
    )
    return (
        raw.groupBy(normalize_location_text("location").alias("location_text"))
        .agg(count("*").alias("row_count"))
        # Reference the count to prevent predicate pushdown, which would evaluate the filter on every raw row.
        .filter(when(is_unmapped, col("row_count")).isNotNull())
        .withColumn("nearest", fuzzy_match_location(location_text, rules, max_edits))
        .select(
            location_text,
            "row_count",
            col("nearest.place").alias("suggested_place"),
            "nearest.edit_distance",
        )
    )
