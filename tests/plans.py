"""Helpers for inspecting Spark physical plans and execution metrics."""

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan with expression IDs removed."""
    return re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())


def get_shuffle_keys(df: DataFrame) -> list[str]:
    """Return the partitioning keys of each hash shuffle."""
    return sorted(
        re.findall(r"Exchange hashpartitioning\((.*), \d+\)", get_physical_plan(df))
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of rows output by its Parquet scans."""

    def find_scans(node) -> Iterator:
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from find_scans(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from find_scans(node.plan())
        elif node.nodeName().startswith("Scan parquet"):
            yield node
        for index in range(node.children().size()):
            yield from find_scans(node.children().apply(index))

    df.collect()
    executed_plan = df._jdf.queryExecution().executedPlan()
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in find_scans(executed_plan)
    )
