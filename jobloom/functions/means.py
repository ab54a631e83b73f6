"""Deterministic salary means that are unrounded and independent of summation order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when
from pyspark.sql.types import DecimalType

_EXACT_DECIMAL_TYPE = DecimalType(28, 6)
_MAX_EXACT_VALUE = 1e21


def exact_mean(
    df: DataFrame, column: str = "salary_avg", where: Column | None = None
) -> Column:
    """Return an aggregate expression for the mean of a decimal or double column of `df`; null if it has no values.

    `avg` would round decimals to six places, and its last digits for doubles would vary between runs.
    """
    value = col(column) if where is None else when(where, col(column))
    if isinstance(df.schema[column].dataType, DecimalType):
        return safe_mean(F.sum(value), F.count(value))
    # A misparsed salary can overflow any decimal type, but must still be included in the mean.
    fits_decimal = F.abs(value) < _MAX_EXACT_VALUE
    exact_sum = coalesce(
        F.sum(when(fits_decimal, value).cast(_EXACT_DECIMAL_TYPE)).cast("double"),
        lit(0.0),
    )
    return safe_mean(
        exact_sum + F.sum(when(fits_decimal, 0.0).otherwise(value)), F.count(value)
    )


def safe_mean(total: Column, count: Column) -> Column:
    """Compute a mean from a sum and a count; null if the count is 0."""
    return try_divide(total.cast("double"), count)
