"""Size estimates used to choose between execution plans for small and large inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

# Spark reports sizes of this magnitude for inputs without statistics, such as JDBC tables.
_UNKNOWN_BYTES = 1 << 62
_MAX_TASKS = 1 << 19
# Hash table performance degrades above this size.
_MAX_TASK_MEMORY = 512 << 20


def _get_sql_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().conf()


def _plan_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def input_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of the input tables of ``rows``, without triggering a Spark job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(_plan_bytes(leaves.apply(index)) for index in range(leaves.size()))


def is_scan(rows: DataFrame) -> bool:
    """Return whether ``rows`` is a simple scan of tables of known size, and therefore cheap to recompute."""

    def is_simple_plan(plan) -> bool:
        children = [
            plan.children().apply(index) for index in range(plan.children().size())
        ]
        return not children or (
            plan.nodeName() in ("Project", "Filter", "Union")
            and all(map(is_simple_plan, children))
        )

    return input_bytes(rows) < _UNKNOWN_BYTES and is_simple_plan(
        rows._jdf.queryExecution().optimizedPlan()
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether ``rows`` is within the session's broadcast threshold.

    Spark estimates a join's size by multiplying its two sides, so a total input size within the
    threshold also qualifies. Materialize the DataFrame first if it can be much larger than its inputs.
    """
    threshold = _get_sql_conf(rows.sparkSession).autoBroadcastJoinThreshold()
    if threshold < 0:
        return False
    return (
        input_bytes(rows) <= threshold
        or _plan_bytes(rows._jdf.queryExecution().optimizedPlan()) <= threshold
    )


def is_broadcast_enabled(spark: SparkSession) -> bool:
    return _get_sql_conf(spark).autoBroadcastJoinThreshold() >= 0


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return _get_sql_conf(spark).numShufflePartitions()


def task_count(
    rows: DataFrame, growth: float, bytes_per_task: int | None = None
) -> int:
    """Estimate the number of tasks needed to process ``growth`` times the input size of ``rows``.

    Adaptive query execution sizes tasks by their input, which yields far too few ahead of a fan-out.
    ``bytes_per_task`` defaults to the per-task memory budget. The count is rounded to a multiple of
    the core count so that no core is idle in the last wave.
    """
    spark = rows.sparkSession
    size_bytes = input_bytes(rows)
    num_tasks = (
        shuffle_partition_count(spark)
        if size_bytes >= _UNKNOWN_BYTES
        else size_bytes * growth / (bytes_per_task or _task_memory(spark))
    )
    return _round_to_core_multiple(spark, num_tasks)


def task_count_for_bytes(spark: SparkSession, size_bytes: int) -> int:
    """Estimate the number of tasks for a known in-memory size. See :func:`task_count`."""
    return _round_to_core_multiple(spark, size_bytes / _task_memory(spark))


def _round_to_core_multiple(spark: SparkSession, num_tasks: float) -> int:
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, round(min(num_tasks, _MAX_TASKS) / cores))


def _task_memory(spark: SparkSession) -> int:
    """Return the bytes a task can use without spilling: a third of the heap per core, up to ``_MAX_TASK_MEMORY``."""
    sc = spark.sparkContext
    if sc._jsc.isLocal():
        heap_per_core = (
            spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
            // sc.defaultParallelism
        )
    else:
        heap_per_core = (sc._jsc.sc().executorMemory() << 20) // int(
            sc.getConf().get("spark.executor.cores", "1")
        )
    return min(heap_per_core // 3, _MAX_TASK_MEMORY)


def repartition_if_small(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repartition by ``columns`` if the input is too small to use every core. Call before expensive per-row work."""
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if input_bytes(rows) >= cores * _get_sql_conf(spark).filesMaxPartitionBytes():
        return rows
    # Hash the columns, as Spark would optimize away a repartition on the same keys as a preceding aggregation.
    return rows.repartition(cores, xxhash64(*columns))
