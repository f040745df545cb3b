"""Skew handling and repartitioning for cases where Spark's size estimates distribute work poorly."""

from pyspark.sql import DataFrame

from tickerloom.functions.sql import with_columns, to_aliased_columns

SALT_BUCKETS = 16
HOT_KEY_SALT_BUCKETS = 1024
INPUT_BYTES_PER_TASK = 32 * 2**20


def salted_left_join(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left-join a narrow lookup table, unique on ``key``, to a DataFrame in which every key is frequent.

    Each key's rows are hashed on ``salt_by`` into ``SALT_BUCKETS`` buckets, and its lookup row is replicated to each.
    """
    lookup_with_salts = with_columns(lookup, salts=f"sequence(0, {SALT_BUCKETS - 1})")
    return _join_copies(
        with_columns(rows, salt=f"pmod(hash({salt_by}), {SALT_BUCKETS})"),
        lookup_with_salts,
        key,
    )


def hot_key_left_join(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left-join with salting when only a few keys are hot. ``rows`` is evaluated twice, so it should be cheap.

    Each lookup row is replicated only for the salts its key uses: once for a key with a single row, and up to
    ``HOT_KEY_SALT_BUCKETS`` times for the hottest keys.
    """
    salted = with_columns(rows, salt=f"pmod(hash({salt_by}), {HOT_KEY_SALT_BUCKETS})")
    salts_by_key = salted.groupBy(key).agg(
        *to_aliased_columns(salts="collect_set(salt)")
    )
    return _join_copies(salted, lookup.join(salts_by_key.hint("merge"), key), key)


def _join_copies(salted: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    # Force a sort-merge join: Spark estimates the exploded lookup at its original size and would broadcast it.
    replicated = (
        lookup.selectExpr("*", "explode(salts) AS salt").drop("salts").hint("merge")
    )
    return salted.join(replicated, [key, "salt"], "left").drop("salt")


def repartition_for_parallelism(
    rows: DataFrame, *keys: str, growth: float = 1
) -> DataFrame:
    """Repartition by ``keys`` before a stage that is expensive relative to its input size.

    Adaptive query execution sizes tasks by input bytes and would coalesce a small input into one partition. This uses
    at least one partition per core, and scales up from there with the size of the source files.
    ``growth`` is the ratio of the stage's output size to the size of those files.
    """
    partitions_by_size = int(input_bytes(rows) * growth) // INPUT_BYTES_PER_TASK
    return rows.repartition(
        max(rows.sparkSession.sparkContext.defaultParallelism, partitions_by_size),
        *keys,
    )


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of the files a plan scans, taken from Spark's existing file listing."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        scan.relation().sizeInBytes()
        for scan in scans
        if scan.nodeName() == "LogicalRelation"
    )
