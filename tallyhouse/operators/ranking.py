"""Rankings and running totals that avoid sorting a whole table in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.session import materialize

Order = Sequence[Column | str]


def global_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all of `df` as a scalar subquery."""
    return df.agg(aggregate).scalar()


def top_ranked(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top `k` rows with a leading 1-based `rank` column.

    The limit is applied before ranking, so each task keeps only `k` rows.
    """
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )


def top_per_group(df: DataFrame, group_col: str, order_by: Order, k: int) -> DataFrame:
    """Return the top `k` rows per group with their `rank`. Spark applies the group limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def running_totals(df: DataFrame, order_by: Order, **measures: Column) -> DataFrame:
    """Add an inclusive running total (`<name>`) and a grand total (`all_<name>`) for each measure.

    `order_by` must define a total order. Rows are range-partitioned, then each partition is summed
    independently and offset by the total of the preceding ones. The partitions are materialized first
    because their boundaries are sampled and would differ between the two passes. Only one row per
    partition is broadcast.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    full_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy("_range")
        .agg(*[F.sum(column).alias(name) for name, column in measures.items()])
        .select(
            "_range",
            *[
                F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                    f"_before_{name}"
                )
                for name in measures
            ],
            *[F.sum(name).over(full_window).alias(f"all_{name}") for name in measures],
        )
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.col(f"_before_{name}") + F.sum(column).over(running_window)
        for name, column in measures.items()
    }
    with_totals = partitioned.join(F.broadcast(offsets), "_range").withColumns(totals)
    return with_totals.drop("_range", *[f"_before_{name}" for name in measures])


def count_smaller_values(df: DataFrame) -> DataFrame:
    """For each distinct value in each column, count the rows with a smaller value.

    The columns must be numeric and non-null. Returns `measure` (the column name), `value`, `ahead`
    (the count) and `population` (the total row count). Equal values are pre-aggregated before the shuffle.
    """
    measures = sorted(df.columns)
    histogram = (
        df.unpivot([], measures, "measure", "value").groupBy("measure", "value").count()
    )
    cumulative = running_totals(histogram, ["measure", "value"], seen=F.col("count"))
    row_count = F.expr(f"all_seen div {len(measures)}")
    # Every measure has one value per row, so each preceding measure adds exactly `row_count` to the running total.
    smaller_count = (F.col("seen") - F.col("count")) % row_count
    return cumulative.select(
        "measure", "value", smaller_count.alias("ahead"), row_count.alias("population")
    )
