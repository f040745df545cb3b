"""Stateful streaming aggregations that keep the top-ranked record per key and emit only what a micro-batch changes.

Spark's update mode emits every key that a batch touches, even for duplicate or stale records. To detect real changes,
each stored record includes the timestamp of its micro-batch, which Spark preserves when it replays the batch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickerloom.functions.sql import with_columns, to_aliased_columns

# Negate the batch timestamp so that max() breaks ties in favour of the earlier batch.
_ARRIVAL_TIEBREAKER = "-unix_micros(current_timestamp())"


def ranked_struct_sql(
    rank_exprs: Sequence[str], payload_columns: Sequence[str] = ()
) -> str:
    """Build SQL for a struct that ``max`` orders by ``rank_exprs``, then earliest batch, then ``payload_columns``."""
    return f"struct({', '.join([*rank_exprs, f'{_ARRIVAL_TIEBREAKER} AS seniority', *payload_columns])})"


def is_from_current_batch(struct_column: str) -> str:
    """Build a SQL predicate that checks whether a ``ranked_struct_sql`` struct came from the current micro-batch."""
    return f"{struct_column}.seniority = {_ARRIVAL_TIEBREAKER}"


def stream_top_record_updates(
    stream_df: DataFrame, key_columns: Sequence[str], rank_exprs: Sequence[str]
) -> DataFrame:
    """Emit the full record ranked highest by ``rank_exprs`` for each key, whenever that record changes."""
    payload_columns = [
        column
        for column in stream_df.columns
        if column not in (*key_columns, *rank_exprs)
    ]
    top_records_df = (
        with_columns(stream_df, row=ranked_struct_sql(rank_exprs, payload_columns))
        .groupBy(*key_columns)
        .agg(*to_aliased_columns(winner="max(row)"))
    )
    return (
        top_records_df.filter(is_from_current_batch("winner"))
        .select(*key_columns, "winner.*")
        .select(stream_df.columns)
    )


def stream_adjacent_day_updates(
    stream_df: DataFrame,
    series_column: str,
    day_index_expr: str,
    num_days: int,
    recency_exprs: Sequence[str],
) -> DataFrame:
    """Emit the latest records for each day (``later``) and the nearest prior day (``earlier``) when either changes.

    ``day_index_expr`` is SQL for an integer in ``[0, num_days)``. ``earlier`` is null on the first day of a series.

    Days are the leaves of a binary tree. Each node stores the last record of its left subtree and the first of its
    right subtree, so every adjacent pair appears at exactly one node. Each input record therefore updates one small
    state row per level, regardless of gaps between days, and no state key ever holds an entire series.
    """
    tree_depth = (num_days - 1).bit_length()
    payload_columns = [
        column
        for column in stream_df.columns
        if column not in (series_column, *recency_exprs)
    ]
    # The leading bit adds a sentinel root (node 0) whose right subtree contains all days.
    leaves_df = with_columns(stream_df, leaf=f"{2**tree_depth} + {day_index_expr}")
    ancestor_path_sql = ", ".join(
        f"shiftright(leaf, {level})" for level in range(tree_depth + 1)
    )
    candidates_df = leaves_df.selectExpr(
        "*", f"explode(array({ancestor_path_sql})) AS half"
    ).selectExpr(
        series_column,
        "shiftright(half, 1) AS node",
        f"IF(half % 2 = 0, {ranked_struct_sql(['leaf', *recency_exprs], payload_columns)}, NULL) AS earlier",
        f"IF(half % 2 = 1, {ranked_struct_sql(['-leaf AS leaf', *recency_exprs], payload_columns)}, NULL) AS later",
    )
    nodes_df = candidates_df.groupBy(series_column, "node").agg(
        *to_aliased_columns(earlier="max(earlier)", later="max(later)")
    )
    adjacent_pairs_df = nodes_df.filter(
        "later IS NOT NULL AND (earlier IS NOT NULL OR node = 0)"
    )
    return adjacent_pairs_df.filter(
        f"{is_from_current_batch('earlier')} OR {is_from_current_batch('later')}"
    ).drop("node")
