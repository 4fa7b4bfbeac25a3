"""Spark session utilities: checkpointing to shared storage, bounded collects and concurrent actions."""

import logging
import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from threading import Lock
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

from holdfast.sources.folders import temporary_folder

_log = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_temp_results_dir: ContextVar[str | None] = ContextVar(
    "temporary_results", default=None
)

# Per-session stack of previous config values, with one entry per active shuffle cleanup context.
_shuffle_cleanup_stacks: dict[SparkSession, list[str]] = {}
_shuffle_cleanup_lock = Lock()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Configure and return the checkpoint directory, which must be accessible to every executor.

    Clusters must set ``spark.checkpoint.dir``. Only local sessions fall back to a temporary directory.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or current_dir
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="holdfast-")
    if (
        current_dir is None
        or urlparse(checkpoint_dir).path.rstrip("/") not in current_dir
    ):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage, for jobs called without an output path."""
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    _log.info("Writing %s to %s", prefix, path)
    return path


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back, so that downstream steps do not recompute it."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Truncate the lineage of ``df`` by materializing it in shared storage, where it survives executor loss."""
    if temp_dir := _temp_results_dir.get():
        return write_table(df, f"{temp_dir}/{uuid.uuid4().hex}")
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup. The config is session-wide, so the last concurrent context to exit restores it."""
    with _shuffle_cleanup_lock:
        _shuffle_cleanup_stacks.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_KEY)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, _shuffle_cleanup_stacks[spark].pop())
            if not _shuffle_cleanup_stacks[spark]:
                del _shuffle_cleanup_stacks[spark]


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files after each action, and :func:`truncate_lineage` output when the context exits.

    Results needed afterwards must be written inside the context or passed to :func:`materialize_durable`.
    """
    with (
        temporary_folder(spark, ensure_checkpoint_dir(spark)) as temp_dir,
        _enable_shuffle_cleanup(spark),
    ):
        token = _temp_results_dir.set(temp_dir)
        try:
            yield
        finally:
            _temp_results_dir.reset(token)


def materialize_durable(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` as a table in shared storage that outlives :func:`temporary_results`."""
    return write_table(df, new_scratch_path(df.sparkSession, prefix))


def materialize_result(
    spark: SparkSession, prefix: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize ``compute()`` with the lifetime of :func:`truncate_lineage` output and delete its intermediates."""
    outer_dir = _temp_results_dir.get()
    with temporary_results(spark):
        return write_table(
            compute(),
            (
                f"{outer_dir}/{uuid.uuid4().hex}"
                if outer_dir
                else new_scratch_path(spark, prefix)
            ),
        )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a table of settings or fitted parameters, raising ``ValueError`` if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}")
    return rows


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_task_count(spark: SparkSession, row_count: int, rows_per_task: int) -> int:
    """Return the number of tasks needed to stay within ``rows_per_task`` and use every core."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / rows_per_task)
    )


def run_concurrently[T, R](
    spark: SparkSession,
    func: Callable[[T], R],
    items: Iterable[T],
    parallelism: int = 8,
) -> list[R]:
    """Apply ``func`` to each item in a thread pool, so that independent Spark jobs share the cluster."""
    ensure_checkpoint_dir(spark)
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
