"""Interleave sources at target weights with proportionate-fair (Pfair) scheduling, using only DataFrame operations.

Block ``k`` of a source with weight ``w`` is released at slot ``floor(k / w)`` and is due before slot
``ceil((k + 1) / w)``. Each slot is assigned to the released block with the earliest deadline. After any ``t`` slots,
each source's block count differs from ``w * t`` by less than one.

Weights are represented as integer quotas of a period, after which the schedule repeats. Exact weights can make the
period as long as the corpus, so it is split into segments. The backlog at the start of a segment can be derived from
release counts, so all segments are scheduled in parallel. No step processes an entire source sequentially.

Sources with the same quota share releases and deadlines, so they are grouped as *members* of one *quota group*. A
group's *turn* represents one block from each member. Distinct quotas sum to at most the period, so there are fewer
than ``sqrt(2 * period)`` groups regardless of the number of sources, and a task holds only a few turns per group.
"""

from collections.abc import Mapping
from fractions import Fraction
from math import isfinite, lcm

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.sql import with_columns, literal, to_aliased_columns, struct
from tickerloom.llm.spread import (
    materialize_for_join,
    get_shuffle_partitions,
    with_exclusive_prefix_sums,
)
from tickerloom.llm.tables import materialize_table

Weights = Mapping[str | None, float]

_MIN_STRETCH = 256
_STRETCHES_PER_ROW = 1024
# Finer shares exceed double precision.
_FLOAT_SCALE = 2**53
_EMPTY_BIGINT_ARRAY = "CAST(array() AS array<bigint>)"


def mix_sources(
    docs: DataFrame,
    weights: Weights | None = None,
    *,
    max_share: float = 0.15,
    size: str = "1",
    block_size: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Assign each document a slot in a stream that interleaves the ``source`` values at their target weights.

    Each source's documents are ordered by a seeded hash and packed consecutively; a document belongs to the block
    containing its start offset. The mixture ends at the first slot whose source is exhausted. Later documents keep
    their slots but are not ``in_mix``, because a longer stream cannot satisfy the weights. Text length only affects
    the result through ``size``. Other columns are ignored, and empty input produces no rows.

    Args:
        docs: Rows with ``doc_id`` and ``source``. A null source is treated as its own source. Rows with null or
            duplicate ids are scheduled normally. Deadline ties are broken by higher weight, then by source sort
            order.
        weights: Relative weights by source. A source without a weight gets null slots, and a weight without
            documents is ignored. Defaults to the sources' sizes in blocks; see ``max_share``. Cost scales with the
            number of slots up to the last document, capped at one period. Beyond a few hundred distinct weights, it
            also scales with their count.
        max_share: For default weights, caps each source's size at this fraction of the corpus.
        size: SQL expression for the quantity being weighted, such as ``octet_length(text)``. Clamped to at least 1.
        block_size: Units of ``size`` per block. By default, a block is one document.
        seed: Seed for the document order within each source.

    Returns:
        One row per input row: ``doc_id``, ``source``, the effective ``weight``, the ``offset`` and ``block`` within
        the source, the block's ``release``, ``deadline`` and ``slot``, and ``in_mix``. Sort by ``slot``, then
        ``offset``, to get the stream order.
    """
    if block_size < 1 or not 0 < max_share <= 1:
        raise ValueError(
            "block_size must be at least 1, and max_share above 0 and at most 1"
        )
    sized_docs = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "source", f"greatest(bigint({size}), 1) AS size"
    )
    hashed_docs = materialize_table(
        with_columns(sized_docs, draw=_seeded_hash(seed)), "documents"
    )
    source_sizes = hashed_docs.groupBy("source").agg(
        *to_aliased_columns(size="sum(size)")
    )
    quotas = (
        _capped_quotas(source_sizes, max_share, block_size)
        if weights is None
        else _weighted_quotas(source_sizes, weights)
    )
    source_quotas = materialize_table(
        quotas.select(
            "source", "quota", *to_aliased_columns(blocks=_ceil_div("size", block_size))
        ),
        "quotas",
    )
    sources = materialize_for_join(
        with_exclusive_prefix_sums(source_quotas, ["source"], ["quota"], member="1"),
        "sources",
    )

    quota_groups = (
        source_quotas.filter("quota > 0")
        .groupBy("quota")
        .agg(*to_aliased_columns(members="count(*)", blocks="max(blocks)"))
    )
    period, num_groups = quota_groups.selectExpr(
        "coalesce(sum(quota * members), 1)", "count(*)"
    ).first()
    turns = materialize_for_join(
        _schedule_period(quota_groups, period, max(_MIN_STRETCH, num_groups)), "period"
    )

    docs_with_quotas = hashed_docs.join(
        sources.withColumnRenamed("source", "owner"), F.expr("source <=> owner")
    ).drop("owner", "blocks")
    docs_with_offsets = with_exclusive_prefix_sums(
        docs_with_quotas, ["draw", "doc_id", "size"], ["quota", "member"], offset="size"
    )
    blocks = _with_slots(
        with_columns(docs_with_offsets, block=f"offset DIV {block_size}"), turns, period
    )
    (end_slot,) = (
        _with_slots(with_columns(sources, block="blocks"), turns, period)
        .selectExpr("coalesce(min(slot), 0)")
        .first()
    )
    return blocks.selectExpr(
        "doc_id",
        "source",
        f"coalesce(quota / {period}, 0) AS weight",
        "offset",
        "block",
        f"{_release_slot('block', period)} AS release",
        f"{_deadline_slot('block', period)} AS deadline",
        "slot",
        f"coalesce(slot < {end_slot}, false) AS in_mix",
    )


def filter_to_mixture(
    docs: DataFrame, weights: Weights | None = None, *, seed: int = 0, **options
) -> DataFrame:
    """Return the documents that ``mix_sources`` includes in the mixture, with all their columns.

    Each source is filtered by a cutoff on its seeded hash, so duplicate ids within a source are kept or dropped
    together. Only the cutoffs are joined to the documents, which avoids a join on document ids.
    """
    schedule_by_source = mix_sources(docs, weights, seed=seed, **options).groupBy(
        F.col("source").alias("_source")
    )
    source_bounds = schedule_by_source.agg(
        *to_aliased_columns(
            _last=f"max({_seeded_hash(seed)}) FILTER (WHERE in_mix)",
            _whole="every(in_mix)",
        )
    )
    cutoffs = materialize_for_join(source_bounds.filter("NOT _whole"), "cuts")
    exceeds_cutoff = cutoffs["_last"].isNull() | (
        F.expr(_seeded_hash(seed)) > cutoffs["_last"]
    )
    return docs.join(
        cutoffs,
        docs["source"].eqNullSafe(cutoffs["_source"]) & exceeds_cutoff,
        "left_anti",
    )


def _seeded_hash(seed: int) -> str:
    return f"xxhash64(bigint(doc_id), {seed})"


def _weighted_quotas(source_sizes: DataFrame, weights: Weights) -> DataFrame:
    """Add each source's ``quota`` from explicit weights. Sources without a weight get 0."""
    if not all(
        isfinite(weight) and weight >= 0 for weight in weights.values()
    ) or not any(weights.values()):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )
    rational_weights = {
        source: Fraction(weight).limit_denominator(10**12)
        for source, weight in weights.items()
        if weight
    }
    total = sum(rational_weights.values())
    period = min(
        lcm(*((weight / total).denominator for weight in rational_weights.values())),
        _FLOAT_SCALE,
    )
    rows = (
        f"({literal(source)}, {max(1, round(weight / total * period))}L)"
        for source, weight in rational_weights.items()
    )
    quotas = source_sizes.sparkSession.sql(
        f"VALUES {', '.join(rows)} AS (weighted, quota)"
    )
    return source_sizes.join(quotas, F.expr("source <=> weighted"), "left").fillna(
        0, "quota"
    )


def _capped_quotas(
    source_sizes: DataFrame, max_share: float, block_size: int
) -> DataFrame:
    """Add each source's ``quota`` as its capped size in blocks, so no source is exhausted within a period."""
    (corpus_size,) = source_sizes.selectExpr("coalesce(sum(size), 0)").first()
    return with_columns(
        source_sizes,
        quota=_ceil_div(
            f"least(size, {max(1, int(max_share * corpus_size))})", block_size
        ),
    )


def _wide_multiply(number: str, factor: str | int) -> str:
    """Build SQL for a product that may exceed 64 bits."""
    return f"CAST({number} AS decimal(19)) * {factor}"


def _ceil_div(number: str, divisor: str | int) -> str:
    return f"({number} + {divisor} - 1) DIV {divisor}"


def _release_slot(block: str, period: int) -> str:
    return f"{_wide_multiply(block, period)} DIV quota"


def _deadline_slot(block: str, period: int) -> str:
    return _ceil_div(_wide_multiply(f"{block} + 1", period), "quota")


def _schedule_period(
    quota_groups: DataFrame, period: int, segment_size: int
) -> DataFrame:
    """Return each slot's ``phase`` in the period, with the ``quota``, ``turn`` and ``member`` of its assigned block.

    Each segment's queue is initialized with its backlog. As later turns are released, their blocks are merged by
    priority into the unserved part of the queue. At most ``segment_size`` blocks of a turn fit in one segment.
    """
    (num_slots,) = quota_groups.selectExpr(
        f"coalesce(max({_deadline_slot('least(blocks, quota - 1)', period)}), 1)"
    ).first()
    turns = _with_max_backlog(
        _find_candidate_turns(quota_groups, period, segment_size, num_slots)
    ).repartition(get_shuffle_partitions(quota_groups), "start")
    turns_by_priority = "sort_array(collect_list(struct(deadline, -quota, quota, turn, release, members, room)))"
    segments = with_columns(
        turns.groupBy("start").agg(*to_aliased_columns(turns=turns_by_priority)),
        pending=_pending_blocks_sql(),
    )

    arrival_sql = struct(
        at="int(greatest(it.turns.release - start, 0))",
        first=f"rank * {segment_size}L",
        n=f"least(it.pending, {segment_size})",
    )
    queue_sql = f"""aggregate(
        sort_array(filter(transform(arrays_zip(turns, pending), (it, rank) -> {arrival_sql}), it -> it.n > 0)),
        {_EMPTY_BIGINT_ARRAY},
        (queue, it) -> slice(
            concat(
                slice(queue, 1, it.at),
                sort_array(concat(slice(queue, it.at + 1, {segment_size}), sequence(it.first, it.first + it.n - 1)))),
            1, {segment_size}))"""
    scheduled_slots = with_columns(segments, queue=queue_sql).selectExpr(
        "*", "posexplode(queue) AS (place, code)"
    )
    decoded_slots = with_columns(
        scheduled_slots,
        it=f"turns[int(code DIV {segment_size})]",
        waited=f"pending[int(code DIV {segment_size})]",
    )
    member_sql = f"it.members - waited + code % {segment_size} AS member"
    return decoded_slots.selectExpr(
        "start + place AS phase", "it.quota", "it.turn", member_sql
    )


def _pending_blocks_sql() -> str:
    """Build SQL that counts, for each entry in ``turns``, the blocks not scheduled before ``start``.

    Earliest-deadline-first scheduling leaves the lowest-priority blocks pending, up to the backlog capacity (``room``).
    Capacity is therefore allocated in reverse priority order, and each allocation is deducted from all turns that
    share that capacity.
    """
    allocated = "least(it.members, state.rooms[0])"
    remaining_capacity = f"room -> greatest(room - {allocated}, least(room, state.rooms[0] - {allocated}))"
    unreleased_state = struct(
        rooms="state.rooms", counts="concat(array(it.members), state.counts)"
    )
    released_state = struct(
        rooms=f"transform(slice(state.rooms, 2, size(state.rooms)), {remaining_capacity})",
        counts=f"concat(array({allocated}), state.counts)",
    )
    initial_state = struct(
        rooms="reverse(filter(turns, it -> it.release < start).room)",
        counts=_EMPTY_BIGINT_ARRAY,
    )
    return f"aggregate(reverse(turns), {initial_state}, (state, it) -> IF(it.release < start, {released_state}, {unreleased_state})).counts"


def _find_candidate_turns(
    quota_groups: DataFrame, period: int, segment_size: int, num_slots: int
) -> DataFrame:
    """Return the candidate turns for each segment ``start``, with the number of blocks ``due`` before it."""
    slots_per_row = segment_size * _STRETCHES_PER_ROW
    coarse_ranges = quota_groups.selectExpr(
        "quota",
        "members",
        f"explode(sequence(0L, {num_slots - 1}L, {slots_per_row}L)) AS base",
    )
    starts_sql = f"explode(sequence(base, least(base + {slots_per_row}L, {num_slots}L) - 1, {segment_size}L)) AS start"
    turn_ranges = with_columns(
        coarse_ranges.repartition(
            get_shuffle_partitions(quota_groups), "base", "quota"
        ).selectExpr("quota", "members", starts_sql),
        first_turn=f"{_wide_multiply('start', 'quota')} DIV {period}",
        end_turn=_ceil_div(
            _wide_multiply(f"least(start + {segment_size}, {period})", "quota"), period
        ),
    )
    ranges_by_start = turn_ranges.repartition(
        get_shuffle_partitions(quota_groups), "start"
    )
    turns = with_columns(
        ranges_by_start, due="sum(first_turn * members) OVER (PARTITION BY start)"
    ).selectExpr(
        "start",
        "due",
        "quota",
        "members",
        "explode(sequence(first_turn, end_turn - 1)) AS turn",
    )
    return with_columns(
        turns,
        release=_release_slot("turn", period),
        deadline=_deadline_slot("turn", period),
    )


def _with_max_backlog(turns: DataFrame) -> DataFrame:
    """Add ``room``: the maximum number of blocks from a turn and earlier releases still pending at the segment start.

    No slot is idle, so the backlog equals released blocks minus elapsed slots, and ``room`` is the minimum backlog
    since the turn's release.
    """
    released_before = (
        "sum(members) OVER (PARTITION BY start ORDER BY release, quota) - members"
    )
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    backlogs = with_columns(
        turns,
        backlog=f"if(release >= start, due + {released_before} - release, NULL)",
        at_start="due + sum(IF(release < start, members, 0)) OVER (PARTITION BY start) - start",
    )
    min_backlogs = with_columns(
        backlogs,
        low=f"min(backlog) OVER (PARTITION BY start ORDER BY -release, -quota {preceding_frame})",
    )
    return with_columns(
        min_backlogs,
        room=f"least(at_start, min(low) OVER (PARTITION BY quota, turn ORDER BY start {preceding_frame}))",
    )


def _with_slots(blocks: DataFrame, turns: DataFrame, period: int) -> DataFrame:
    """Add ``slot`` to rows with ``quota``, ``member`` and ``block``. A quota of 0 yields a null quota and slot."""
    blocks_with_turns = with_columns(
        blocks, quota="nullif(quota, 0)", turn="coalesce(try_mod(block, quota), block)"
    )
    return with_columns(
        blocks_with_turns.join(turns, ["quota", "member", "turn"], "left"),
        slot=f"(block DIV quota) * {period} + phase",
    )
