"""Skew-resistant prefix sums, group minima and filters that stay distributed regardless of group size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.llm.tables import materialize_table

MAX_BROADCAST_ROWS = 1_000_000


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, used as a proxy for cluster size."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_exclusive_prefix_sums(
    rows: DataFrame,
    order: Sequence[str],
    group_cols: Sequence[str] = (),
    **sum_exprs: str,
) -> DataFrame:
    """Add one column per keyword argument, summing its SQL expression over the preceding rows in the group.

    A window over an entire group would run in a single task. Instead, rows are range-partitioned, each partition is
    summed independently, and only the partition totals are combined. ``group_cols`` must not contain nulls. ``rows``
    is scanned twice, once to sample the range boundaries, so it should be cheap to read.
    """
    partitioned = rows.repartitionByRange(*group_cols, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    preceding_rows = (
        Window.partitionBy("_range", *group_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_sums = {
        name: F.coalesce(F.sum(F.expr(expr)).over(preceding_rows), F.lit(0))
        for name, expr in sum_exprs.items()
    }
    # Materialize to pin the range boundaries, which would be resampled on re-evaluation.
    partitioned = materialize_table(partitioned.withColumns(local_sums), "ranges")

    preceding_ranges = (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = partitioned.groupBy("_range", *group_cols).agg(
        *(F.sum(F.expr(expr)).alias(name) for name, expr in sum_exprs.items())
    )
    preceding_totals = F.struct(
        *(F.sum(name).over(preceding_ranges).alias(name) for name in sum_exprs)
    )
    # Only a partition's first group can start in an earlier one, so at most one row per partition is broadcast.
    offsets = (
        totals.select(
            "_range",
            *group_cols,
            preceding_totals.alias("_carried"),
            F.count("*").over(preceding_ranges).alias("_before"),
        )
        .filter("_before > 0")
        .drop("_before")
    )
    global_sums = {
        name: F.col(name) + F.coalesce(F.col("_carried")[name], F.lit(0))
        for name in sum_exprs
    }
    return (
        partitioned.join(F.broadcast(offsets), ["_range", *group_cols], "left")
        .withColumns(global_sums)
        .drop("_range", "_carried")
    )


def with_group_leader(rows: DataFrame, key: str, member: str) -> DataFrame:
    """Add ``leader`` (the minimum ``member``) and ``group_rows`` (the row count) for each non-null ``key``.

    Groups are salted by member, with as many salts as shuffle partitions. Only the per-salt aggregates are combined.
    """
    salted = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(member), F.lit(get_shuffle_partitions(rows)))
    )
    partial_stats = salted.groupBy(key, "_salt").agg(
        F.min(member).alias("leader"), F.count("*").alias("group_rows")
    )
    window = Window.partitionBy(key)
    group_stats = partial_stats.withColumns(
        {
            "leader": F.min("leader").over(window),
            "group_rows": F.sum("group_rows").over(window),
        }
    )
    return salted.join(group_stats.hint("merge"), [key, "_salt"]).drop("_salt")


def materialize_for_join(rows: DataFrame, name: str) -> DataFrame:
    """Materialize a narrow DataFrame and hint a broadcast join if it has few rows, or a sort-merge join otherwise.

    Materializing also lets adaptive query execution split skewed partitions on the other side of the join.
    """
    materialized = materialize_table(rows, name)
    return (
        F.broadcast(materialized)
        if materialized.count() <= MAX_BROADCAST_ROWS
        else materialized.hint("merge")
    )


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is non-null and not in ``rejected``, preserving all columns."""
    rejected_ids = materialize_for_join(rejected.select("doc_id"), "rejected")
    return docs.filter("doc_id IS NOT NULL").join(
        rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )
