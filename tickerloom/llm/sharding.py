"""Partition an ordered corpus into contiguous shards, minimizing the largest shard, using only DataFrame operations.

Groups of identical texts get consecutive byte ranges, and a split point may fall only on a group boundary. A capacity
is feasible if greedy packing fits the corpus into the given number of shards; binary search finds the smallest one.

There are too many boundaries for one task, so the search summarizes them as *spans*: it keeps only the first and last
boundary of each span and allows a split anywhere between. This relaxation gives a lower bound on the capacity, so if
all split points fall on real boundaries, they are optimal. Otherwise the spans are refined around those split points
and the search is repeated. Spans widen with distance from a split point, so their number is logarithmic in corpus size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.sql import with_columns, to_aliased_columns
from tickerloom.llm.folds import binary_search_first, let
from tickerloom.llm.spread import with_group_leader, with_exclusive_prefix_sums
from tickerloom.llm.tables import materialize_table

# Spans per factor of e in distance from a split point, shared across all split points. Does not affect the capacity.
_DEFAULT_RESOLUTION = 2048


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    order: str | DataFrame = "doc_id",
    detail: int = _DEFAULT_RESOLUTION,
) -> DataFrame:
    """Assign each document to one of ``num_shards`` contiguous shards, minimizing the size of the largest.

    A document's size is the UTF-8 byte length of its text plus 1. Identical texts, including duplicate rows, form a
    group that stays in one shard, at the position of its first document; null and empty texts are one group. Among the
    optimal partitionings, each split point is as close as the capacity allows to an even split of the remaining bytes.
    With fewer groups than shards, the trailing shards stay empty. Texts are never truncated, other columns are ignored,
    and empty input returns no rows.

    Args:
        docs: Rows with ``doc_id`` and ``text``.
        num_shards: The number of shards.
        order: SQL expression for the sort key, or a DataFrame of distinct ``doc_id`` with their ``order``, which is
            joined after the text is dropped. Nulls sort first, and ties are broken by ``doc_id`` and then by text hash.
        detail: Resolution of the boundary summary. Higher values need fewer passes but more memory.

    Returns:
        One row per input row: ``doc_id``, ``size``, ``text_crc32`` (0 for null or empty text), ``shard``, ``slot``
        (the consecutive zero-based position within the shard) and ``capacity`` (the size of the largest shard).
    """
    if num_shards < 1:
        raise ValueError(f"there must be at least one shard, got {num_shards}")
    content_expr = "binary(coalesce(text, ''))"
    doc_stats_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        *([f"{order} AS order"] if isinstance(order, str) else []),
        f"bigint(length({content_expr})) + 1 AS size",
        f"crc32({content_expr}) AS text_crc32",
        f"xxhash64({content_expr}) AS text_hash",
    )
    keyed_df = (
        doc_stats_df
        if isinstance(order, str)
        else doc_stats_df.join(order, "doc_id", "left")
    )
    sizes_df = materialize_table(
        with_columns(keyed_df, place="struct(order, doc_id)").drop("order", "doc_id"),
        "sizes",
    )
    grouped_df = materialize_table(
        with_group_leader(sizes_df, "text_hash", "place").drop("group_rows"), "groups"
    )
    offsets_df = with_exclusive_prefix_sums(
        grouped_df, ["leader", "text_hash", "place"], start="size", position="1"
    )

    (total_bytes,) = grouped_df.selectExpr("coalesce(sum(size), 0)").first()
    boundaries_df = (
        offsets_df.filter("place <=> leader")
        .groupBy("text_hash")
        .agg(*to_aliased_columns(at="min(start)", row="min(position)"))
    )
    boundaries_df = materialize_table(boundaries_df.drop("text_hash"), "borders")
    capacity, splits = _find_optimal_boundaries(
        boundaries_df, total_bytes, num_shards, max(1, detail // num_shards)
    )

    first_rows_df = boundaries_df.filter(F.col("at").isin(splits)).select(
        _shard_at(F.col("at"), splits).alias("shard"), "row"
    )
    sharded_df = offsets_df.withColumn("shard", _shard_at(F.col("start"), splits)).join(
        F.broadcast(first_rows_df), "shard"
    )
    result_df = with_columns(
        sharded_df,
        doc_id="place.doc_id",
        slot="position - row",
        capacity=f"{capacity}L",
    )
    return result_df.select("doc_id", "size", "text_crc32", "shard", "slot", "capacity")


def _find_optimal_boundaries(
    boundaries: DataFrame, total_bytes: int, num_shards: int, detail: int
) -> tuple[int, list[int]]:
    """Return the minimum capacity and the split points: each shard's starting byte offset, then ``total_bytes``."""
    all_boundaries_df = boundaries.select("at").union(
        boundaries.sparkSession.sql(f"SELECT {total_bytes}L")
    )
    splits = [total_bytes * shard // num_shards for shard in range(num_shards + 1)]
    span_id = F.lit(0)
    is_exact = False
    while not is_exact:
        # Each term is non-decreasing in the offset, so the sum preserves the span boundaries of every earlier pass.
        span_id = span_id + _span_number(F.col("at"), splits, detail)
        spans_df = all_boundaries_df.groupBy(span_id.alias("span")).agg(
            *to_aliased_columns(first="min(at)", last="max(at)")
        )
        span_array_df = spans_df.agg(
            *to_aliased_columns(spans="sort_array(collect_list(struct(first, last)))")
        )
        capacity, splits, is_exact = span_array_df.select(
            _SpanSearch(F.col("spans"), total_bytes, num_shards).result()
        ).first()[0]
    return capacity, splits


def _bigint_array_literal(values: list[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")


def _shard_at(offset: Column, splits: list[int]) -> Column:
    return binary_search_first(
        F.lit(len(splits) - 2),
        lambda shard: _bigint_array_literal(splits)[shard + 1] > offset,
    ).cast("int")


def _span_number(offset: Column, splits: list[int], detail: int) -> Column:
    """Return a span id that increases with ``offset``: at every split point, and more often the closer it is to one."""

    def compute_span_id(shard: Column) -> Column:
        bytes_from_start = offset - _bigint_array_literal(splits)[shard]
        bytes_to_end = _bigint_array_literal(splits)[shard + 1] - offset
        log_bucket = F.floor(detail * F.log1p(bytes_from_start)) - F.floor(
            detail * F.log1p(bytes_to_end)
        )
        return F.shiftleft(shard.cast("bigint"), 32) + log_bucket

    return let(_shard_at(offset, splits), compute_span_id)


class _SpanSearch:
    """Column expressions that search one row's sorted array of spans, which runs from 0 to ``total_bytes``."""

    def __init__(self, spans: Column, total_bytes: int, num_shards: int):
        self.spans, self.shards = spans, num_shards
        self.start = F.lit(0).cast("bigint")
        self.total = F.lit(total_bytes).cast("bigint")
        self.shards_left = F.sequence(F.lit(num_shards), F.lit(1), F.lit(-1))

    def result(self) -> Column:
        """Return a struct of the minimum capacity, the split points, and whether all are known group boundaries."""

        def build_result(capacity: Column) -> Column:
            return let(
                self.cuts(capacity),
                lambda splits: F.struct(
                    capacity, splits, F.forall(splits, self.is_border)
                ),
            )

        return let(binary_search_first(self.total, self.is_feasible), build_result)

    def is_feasible(self, capacity: Column) -> Column:
        return (
            F.aggregate(
                self.shards_left,
                self.start,
                lambda offset, _: self.cut_up_to(offset + capacity),
            )
            == self.total
        )

    def cuts(self, capacity: Column) -> Column:
        """Return split points that respect ``capacity``. A greedy backward pass gives a lower bound for each."""

        def step_backward(splits: Column, _: Column) -> Column:
            return F.array_append(
                splits, self.cut_from(F.element_at(splits, -1) - capacity)
            )

        def run_forward_pass(lower_bounds: Column) -> Column:
            def step_forward(splits: Column, remaining_shards: Column) -> Column:
                offset = F.element_at(splits, -1)
                even_split = let(
                    offset
                    + F.call_function("div", self.total - offset, remaining_shards),
                    self.cut_nearest,
                )
                target_split = F.greatest(
                    even_split,
                    self.cut_from(F.least(offset + 1, self.total)),
                    lower_bounds[remaining_shards - 1],
                )
                return F.array_append(
                    splits, F.least(target_split, self.cut_up_to(offset + capacity))
                )

            return F.aggregate(self.shards_left, F.array(self.start), step_forward)

        return let(
            F.aggregate(self.shards_left, F.array(self.total), step_backward),
            run_forward_pass,
        )

    def span_reaching(self, offset: Column) -> Column:
        return self.spans[
            binary_search_first(
                F.size(self.spans) - 1, lambda idx: self.spans[idx]["last"] >= offset
            )
        ]

    def is_border(self, offset: Column) -> Column:
        return let(
            self.span_reaching(offset),
            lambda span: (span["first"] == offset) | (span["last"] == offset),
        )

    def cut_from(self, offset: Column) -> Column:
        return F.greatest(offset, self.span_reaching(offset)["first"])

    def cut_up_to(self, offset: Column) -> Column:
        next_span_idx = binary_search_first(
            F.size(self.spans), lambda idx: self.spans[idx]["first"] > offset
        )
        return F.least(offset, self.spans[next_span_idx - 1]["last"])

    def cut_nearest(self, offset: Column) -> Column:
        lower = self.cut_up_to(offset)
        upper = self.cut_from(offset)
        return F.when(offset - lower <= upper - offset, lower).otherwise(upper)
