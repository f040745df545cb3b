"""Convert panels to dense model input tensors (day x ticker x feature), stored as one row per universe and day."""

from pyspark.sql import DataFrame

from tickerloom.columns import FEATURES, MEMBER_KEYS
from tickerloom.functions.sql import with_columns, to_aliased_columns, struct
from tickerloom.operators.calendars import Sessions
from tickerloom.operators.panels import lookup_panel_cells
from tickerloom.operators.skew import repartition_for_parallelism

MEMBERS_PER_SHARD = 500_000
NUMBERS_PER_TASK = 10_000_000

_ALL_FEATURES = f"array({', '.join(FEATURES)})"


def build_member_tensors(
    members: DataFrame,
    series: DataFrame,
    sessions: Sessions,
    features: str = _ALL_FEATURES,
    lookback: int = 1,
) -> DataFrame:
    """Apply ``pack_tensors`` to the members' rows of a ticker-session table, without shuffling a copy per universe.

    Universes are hashed into shards (the ``shelf`` column) of about ``MEMBERS_PER_SHARD`` members, and each task packs
    whole days of a shard. A ticker's features, which span ``lookback`` sessions, are shuffled once per shard and only
    then replicated to its universes.
    """
    member_count = members.count()
    sharded = with_columns(
        members,
        shelf=f"pmod(xxhash64(universe_id), {1 + member_count // MEMBERS_PER_SHARD})",
    )
    repartitioned = repartition_for_parallelism(
        sharded, *MEMBER_KEYS, growth=len(sessions)
    )
    slot = struct(
        universe_id="universe_id", axis_position="axis_position", members="members"
    )
    slots = repartitioned.selectExpr(
        "shelf",
        "ticker",
        f"explode({sessions.numbers()}) AS day_pos",
        f"{slot} AS place",
    )
    member_series = series.join(
        sharded.select("ticker", "shelf").distinct().hint("shuffle_hash"), "ticker"
    )
    values = member_series.filter(sessions.includes()).selectExpr(
        "shelf",
        "ticker",
        f"{sessions.number_of('date')} AS day_pos",
        f"{struct(x=features, label='label')} AS value",
    )
    partitions_by_size = (
        member_count * len(sessions) * lookback * len(FEATURES) // NUMBERS_PER_TASK
    )
    num_partitions = max(
        members.sparkSession.sparkContext.defaultParallelism, partitions_by_size
    )
    # Use a union: a join would shuffle on all its keys, including ticker, and split each universe across partitions.
    combined = values.unionByName(slots, allowMissingColumns=True).repartition(
        num_partitions, "shelf", "day_pos"
    )
    replicated = with_columns(
        combined, found="collect_list(value) OVER (PARTITION BY shelf, day_pos, ticker)"
    )
    cells = replicated.filter("place IS NOT NULL").selectExpr(
        "shelf", "ticker", "day_pos", "place.*", "inline(found)"
    )
    return pack_tensors(
        with_columns(cells, date=sessions.date_of("day_pos")), "x", "shelf"
    )


def pack_tensors(
    panel: DataFrame, features: str = _ALL_FEATURES, *partition_columns: str
) -> DataFrame:
    """Pack the output of ``join_member_series`` into ``tickers``, features ``x`` and labels ``y``, all in axis order.

    Models match array elements to tickers by position only, so this fails unless the panel is balanced: every member
    must appear exactly once on each of its universe's dates. ``partition_columns`` are columns that are determined by
    the universe and that the input is already partitioned by.
    """
    cell = struct(axis_position="axis_position", ticker="ticker", x=features, y="label")
    daily_cells = panel.groupBy(
        *partition_columns, "day_pos", "date", "universe_id", "members"
    ).agg(*to_aliased_columns(cells=f"sort_array(collect_list({cell}))"))
    error_message = (
        "concat('the panel of list ', universe_id, ' is not balanced on ', date)"
    )
    validated = daily_cells.filter(
        f"assert_true(cells.axis_position = sequence(0, int(members) - 1), {error_message}) IS NULL"
    )
    return validated.selectExpr(
        "universe_id",
        "date",
        "day_pos",
        "cells.ticker AS tickers",
        "cells.x",
        "cells.y",
    )


def slice_labels(
    members: DataFrame,
    labelled: DataFrame,
    sessions: Sessions,
    day_pos: int,
    axis_position: int,
) -> DataFrame:
    """Return one row and one column of each universe's label matrix, clamping ``axis_position`` to the last column.

    Only the requested cells are looked up, so the full matrices are never materialized.
    """
    if day_pos < 0 or axis_position < 0:
        raise ValueError(
            f"positions count from 0, got day {day_pos} and ticker {axis_position}"
        )
    day_cell = struct(slice_kind="'day'", day_pos=str(int(day_pos)))
    column_cell = struct(slice_kind="'ticker'", day_pos="day")
    in_column = f"axis_position = least({int(axis_position)}, members - 1)"
    column_cells = f"IF({in_column}, transform({sessions.numbers()}, day -> {column_cell}), array())"
    cells = repartition_for_parallelism(members, *MEMBER_KEYS).selectExpr(
        "*", f"inline(array_append({column_cells}, {day_cell}))"
    )
    labelled_cells = lookup_panel_cells(cells, labelled, sessions)
    return labelled_cells.select(
        "universe_id",
        "slice_kind",
        "day_pos",
        "axis_position",
        "date",
        "ticker",
        "label",
    )
