"""Exact pairwise overlap between the member sets of items such as topics or communities."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    when,
)

from hubbub.operators.skew import repartition_for_explode

TILE_SIZE = 256


def count_shared_members(
    memberships: DataFrame, member_col: str, item_col: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return ``(a, b, shared, size_a, size_b)`` for each item pair ``a < b`` with at least one shared member.

    Computes the sparse product of the membership matrix and its transpose without a self-join.
    Members with identical item sets collapse into one weighted row. Each row's outer product is split
    into bounded-size tiles and repartitioned, so a member with many items does not cause a straggler
    task. Tiles are aggregated map-side, so the aggregation only shuffles matrix cells.
    """
    item_sets = (
        memberships.groupBy(member_col)
        .agg(sort_array(collect_set(item_col)).alias("items"))
        .groupBy("items")
        .agg(count("*").alias("weight"))
    )
    step = lit(tile_size)
    num_items = size("items")
    tiles = (
        item_sets.filter(num_items > 0)
        .withColumn("row", explode(sequence(lit(1), num_items, step)))
        .withColumn("column", explode(sequence("row", num_items, step)))
        .withColumns(
            {
                "rows": F.slice("items", "row", step),
                "columns": F.slice("items", "column", step),
            }
        )
        .select("rows", "columns", "weight")
    )
    pair_counts = (
        repartition_for_explode(tiles)
        .select(explode("rows").alias("a"), "columns", "weight")
        .select("a", explode("columns").alias("b"), "weight")
        .filter(col("a") <= col("b"))
        .groupBy("a", "b")
        .agg(F.sum("weight").alias("shared"))
    )
    member_count = F.max(when(col("a") == col("b"), col("shared")))
    size_cols = {
        f"size_{side}": member_count.over(Window.partitionBy(side)) for side in "ab"
    }
    return pair_counts.withColumns(size_cols).filter(col("a") < col("b"))
