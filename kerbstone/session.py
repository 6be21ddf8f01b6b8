"""SparkSession configuration and concurrent execution of independent Spark actions."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

HASH_JOIN_SETTING = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"

# 64 MB of shuffled IDs can expand to a hash table of almost 1 GB, and a hash join cannot spill.
_HASH_JOIN_THRESHOLD = "64m"
_HASH_JOIN_HEAP_MB = 1792

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Reports share most of their generated code; these three settings avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # IDs compress so well that the 1 MB default would coalesce 100,000 rows into a single task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Capturing the call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("kerbstone").config(
        map={**_STARTUP_CONFIG, **(config or {})}
    )
    if master:
        builder = builder.master(master)
    return tune_session(builder.getOrCreate())


def tune_session(spark: SparkSession) -> SparkSession:
    """Enable shuffled hash joins unless already configured or the heap per task is too small.

    IDs share long prefixes, which makes a sort-merge join take twice as long. AQE switches to a
    hash join only after measuring that every partition on one side is small. Results are unchanged.
    """
    is_unset = spark.conf.get(HASH_JOIN_SETTING, None) is None
    if is_unset and _heap_mb_per_task(spark) >= _HASH_JOIN_HEAP_MB:
        spark.conf.set(HASH_JOIN_SETTING, _HASH_JOIN_THRESHOLD)
    return spark


def _heap_mb_per_task(spark: SparkSession) -> float:
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        return (
            spark._jvm.Runtime.getRuntime().maxMemory() / 2**20 / sc.defaultParallelism
        )
    conf = spark._jsc.getConf()
    cores = conf.getInt("spark.executor.cores", 0)
    # If spark.executor.cores is unset, an executor may use every core on its worker.
    return conf.getSizeAsMb("spark.executor.memory", "1g") / cores if cores else 0


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` on the items concurrently, so small jobs use task slots large ones leave idle.

    Results are returned in input order. The first error is raised after all actions have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
