"""Co-occurrence over small, fixed domains such as skills and job boards."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, posexplode, size


def aggregate_cooccurrences(
    distinct_sets: DataFrame, items_col: str, weight_col: str, *sum_cols: str
) -> DataFrame:
    """Sum `weight_col` and `sum_cols` for each pair of items `a` < `b` that occur in the same set.

    Each item's total weight is returned as `<weight_col>_a` and `<weight_col>_b`. `distinct_sets` must have one row
    per distinct sorted array in `items_col`, weighted by the number of source rows with that array. Pairs are
    generated once per distinct set rather than once per source row.
    """
    remaining_items = F.slice(items_col, col("position") + 1, size(items_col))
    pair_totals = (
        distinct_sets.select("*", posexplode(items_col).alias("position", "a"))
        .select("a", explode(remaining_items).alias("b"), weight_col, *sum_cols)
        .groupBy("a", "b")
        .agg(*(F.sum(name).alias(name) for name in (weight_col, *sum_cols)))
    )
    # Each item is also paired with itself. That self-pair holds the item's total, so it has the maximum weight.
    item_totals = {
        f"{weight_col}_{side}": F.max(weight_col).over(Window.partitionBy(side))
        for side in "ab"
    }
    return pair_totals.withColumns(item_totals).filter(col("a") != col("b"))
