"""Helpers for Spark session setup, size estimation and running independent jobs concurrently."""

import contextvars
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Most aggregations are keyed by word, which immediately overflows the small first-level hash map.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # A job has more stages than the default codegen cache holds, and evicted code must be recompiled.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Java's built-in case mappings are sufficient, and loading ICU's takes seconds per JVM.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording the Python call site of every expression quadruples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    name: str = "platewise", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or reuse a session with the recommended settings. Results do not depend on them."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks that can run in parallel."""
    return spark.sparkContext.defaultParallelism


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_task_count(spark: SparkSession, n_items: int) -> int:
    """Use one task per work item, capped at the larger of the task slot and shuffle partition counts."""
    return min(n_items, max(task_slots(spark), shuffle_partitions(spark)))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``: measured for stored tables, pessimistic after joins."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def input_bytes(df: DataFrame) -> int:
    """Return the size of the largest file source of ``df``, or 0. Unlike an estimate, it is not inflated by joins."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    tables = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    )
    sizes = (table.relation().sizeInBytes() for table in tables)
    return max(
        (size for size in sizes if size < df.sparkSession._jconf.defaultSizeInBytes()),
        default=0,
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``df`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list:
    """Run independent functions in separate threads, so that one can use the task slots another leaves idle."""
    with ThreadPoolExecutor(len(funcs)) as pool:
        targets = [inheritable_thread_target(spark)(func) for func in funcs]
        futures = [
            pool.submit(contextvars.copy_context().run, target) for target in targets
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable[[Any], Any], items: Iterable
) -> list:
    """Apply ``func`` to a small number of items using ``run_concurrently``."""
    return run_concurrently(spark, *(partial(func, item) for item in items))
