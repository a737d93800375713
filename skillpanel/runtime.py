"""Helpers for materializing intermediate results, sizing partitions and running jobs.

Intermediate results are stored under ``spark.checkpoint.dir``, so they survive executor loss.
"""

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skillpanel.sources import files

# Below this size Spark scans a table in at most four tasks, regardless of its row count.
SMALL_INPUT_BYTES = 16 * 2**20
# Sorting and grouping this many narrow rows uses a few hundred MB per task.
ROWS_PER_TASK = 500_000
# Approximate size of a narrow row in compressed shuffle data.
_SHUFFLED_ROW_BYTES = 16

_SCAN_TASKS = "spark.sql.files.minPartitionNum"
_SHUFFLE_TASKS = "spark.sql.shuffle.partitions"
_ADAPTIVE_TASKS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_MERGED_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_DEFAULT_SHUFFLE_TASKS = 200

_SCRATCH_NAME = f"skillpanel-scratch-{uuid.uuid4().hex}"
_owned_checkpoints: list[str] = []
_step_scratch_tables: ContextVar[list[str]] = ContextVar("tables_of_step")
# Per session with active sized_for contexts: the original config and each context's task count.
_session_overrides: dict[SparkSession, tuple[dict[str, str | None], list[int]]] = {}
_session_overrides_lock = threading.Lock()


def shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skillpanel-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, chosen: str | None) -> str:
    """Return ``chosen`` if set, otherwise a unique path under the shared directory."""
    return chosen or files.join(
        shared_dir(spark), f"skillpanel-output-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back.

    This truncates the lineage and lets Spark plan later joins from the table's actual size.
    """
    spark = rows.sparkSession
    path = files.join(shared_dir(spark), _SCRATCH_NAME, uuid.uuid4().hex)
    _step_scratch_tables.get([]).append(path)
    rows.write.parquet(path, partitionBy=list(partition_by))
    return spark.read.schema(rows.schema).parquet(path)


def materialize_step(step: Callable[..., DataFrame], *args: Any) -> DataFrame:
    """Materialize the result of a step, then delete the step's intermediate scratch tables."""
    scratch_paths: list[str] = []
    token = _step_scratch_tables.set(scratch_paths)
    try:
        result_df = step(*args)
    finally:
        _step_scratch_tables.reset(token)
    materialized_df = materialize(result_df)
    for path in scratch_paths:
        files.delete(materialized_df.sparkSession, path)
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also compute the named SQL aggregates in the same pass."""
    observation = Observation()
    metric_exprs = [F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
    materialized_df = materialize(rows.observe(observation, *metric_exprs))
    return materialized_df, observation.get


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to the shared directory, preserving partitioning and row order."""
    spark = rows.sparkSession
    checkpoint_dir = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    checkpointed_df = rows.checkpoint()
    _owned_checkpoints.append(
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    return checkpointed_df


def clear_scratch(spark: SparkSession) -> None:
    """Delete the scratch tables and checkpoints created by this process. Call this last."""
    files.delete(spark, files.join(shared_dir(spark), _SCRATCH_NAME))
    while _owned_checkpoints:
        files.delete(spark, _owned_checkpoints.pop())


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of the context. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on the source file sizes."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_small(rows: DataFrame) -> bool:
    """Return whether this is a batch input small enough for fixed overhead to dominate."""
    return not rows.isStreaming and estimate_size_bytes(rows) < SMALL_INPUT_BYTES


def repartition_if_small(rows: DataFrame, key: str) -> DataFrame:
    """Repartition an input of a few small files across cores. Large inputs are not shuffled."""
    if not is_small(rows):
        return rows
    num_partitions = min(
        estimate_size_bytes(rows) // 2**18,
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        rows.repartition(num_partitions, key)
        if 0 < len(rows.inputFiles()) < num_partitions
        else rows
    )


def repartition_by_row_count(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition by the keys, scaling the partition count with the estimated ``n_rows``.

    Adaptive query execution (AQE) sizes partitions by compressed bytes, which can put millions of
    repetitive rows in one task, and it never exceeds ``spark.sql.shuffle.partitions``.
    """
    if n_rows <= ROWS_PER_TASK:
        return rows.repartition(*keys)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(num_tasks_for_rows(n_rows), num_cores), *keys)


def num_tasks_for_rows(n_rows: int) -> int:
    """Return the task count needed to average at most :data:`ROWS_PER_TASK` rows per task."""
    return math.ceil(n_rows / ROWS_PER_TASK)


@contextmanager
def sized_for(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Temporarily scale scan and shuffle parallelism for about ``n_rows`` rows.

    Scans and partial aggregations take their task count only from the session config, so
    :func:`repartition_by_row_count` does not affect them. This context raises those settings and
    stops AQE from coalescing the partitions again. When contexts overlap, the largest task count
    applies, and the last context to exit restores the original config.
    """
    if n_rows <= ROWS_PER_TASK:
        yield
        return
    num_tasks = max(num_tasks_for_rows(n_rows), spark.sparkContext.defaultParallelism)
    with _session_overrides_lock:
        conf_keys = (_SCAN_TASKS, _SHUFFLE_TASKS, _ADAPTIVE_TASKS, _MERGED_BYTES)
        current_conf = {key: spark.conf.get(key, None) for key in conf_keys}
        original_conf, task_counts = _session_overrides.setdefault(
            spark, (current_conf, [])
        )
        task_counts.append(num_tasks)
        _apply_session_overrides(spark, original_conf, task_counts)
    try:
        yield
    finally:
        with _session_overrides_lock:
            task_counts.remove(num_tasks)
            if not task_counts:
                del _session_overrides[spark]
            _apply_session_overrides(spark, original_conf, task_counts)


def _apply_session_overrides(
    spark: SparkSession, own: dict[str, str | None], blocks: list[int]
) -> None:
    """Apply the task counts in ``blocks``, or restore the original config ``own`` if it is empty."""
    conf: dict[str, str | int | None] = dict(own)
    if blocks:
        shuffle_partitions = (
            own[_ADAPTIVE_TASKS] or own[_SHUFFLE_TASKS] or _DEFAULT_SHUFFLE_TASKS
        )
        conf[_SHUFFLE_TASKS] = conf[_ADAPTIVE_TASKS] = max(
            *blocks, int(shuffle_partitions)
        )
        conf[_SCAN_TASKS] = max(*blocks, int(own[_SCAN_TASKS] or 0))
        conf[_MERGED_BYTES] = ROWS_PER_TASK * _SHUFFLED_ROW_BYTES
    for key, value in conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def num_cpu_bound_partitions(rows: DataFrame, n_bytes: int | None = None) -> int:
    """Return the partition count for a CPU-bound stage: one per MiB, and at least one per core.

    AQE would coalesce such partitions because it only considers their size in bytes.
    ``n_bytes`` overrides the size estimate when the rows only reference the data.
    """
    spark = rows.sparkSession
    max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = (
        max_partitions
        if rows.isStreaming
        else min((n_bytes or estimate_size_bytes(rows)) // 2**20, max_partitions)
    )
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently, so that short ones do not leave cores idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
