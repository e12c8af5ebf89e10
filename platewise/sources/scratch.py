"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

Writing a result that is used twice cuts its lineage, outlives any executor, and tells the
optimizer its true size. Only folders created here are ever removed.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from platewise.sources.filesystem import resolve_hadoop_path
from platewise.sources.tables import write_table

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per session: the number of active ``freeing_shuffles`` blocks, and the setting to restore when the last one exits.
_shuffle_cleanup_state: dict[SparkSession, tuple[int, str]] = {}
_shuffle_cleanup_lock = threading.Lock()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local sessions fall back to the system temp directory."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def _unique_path(parent: str, name: str) -> str:
    return f"{parent}/platewise-{name}-{uuid.uuid4().hex}"


class _TemporaryFolder:
    """A uniquely named folder that is safe to delete because nothing else uses its path."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = _unique_path(parent, "scope")
        self._system, self._location = resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)


def current_scope() -> str | None:
    """Return the path of the active scratch scope, if any. New tables are deleted along with it."""
    return _scope.get()


def scratch_folder(spark: SparkSession, name: str) -> str:
    """Create an empty folder that is deleted when the enclosing scope or the application exits."""
    scope = _scope.get()
    folder = _unique_path(scope or get_checkpoint_folder(spark), name)
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    if scope is None:
        fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit, so that long-running streams don't accumulate them."""
    folder = _TemporaryFolder(spark, get_checkpoint_folder(spark))
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


@contextmanager
def rolling_scratch(spark: SparkSession) -> Iterator[Callable[[], None]]:
    """Yield a function to call as each iteration starts. Only the current and previous iterations' tables are kept."""
    parent = scratch_folder(spark, "loop")
    folders = []

    def start_iteration() -> None:
        folders.append(_TemporaryFolder(spark, parent))
        _scope.set(folders[-1].path)
        if len(folders) > 2:
            folders.pop(0).remove()

    token = _scope.set(parent)
    try:
        yield start_iteration
    finally:
        _scope.reset(token)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a job ends, not at garbage collection. Reentrant and thread-safe."""
    with _shuffle_cleanup_lock:
        ref_count, original_value = _shuffle_cleanup_state.get(spark) or (
            0,
            spark.conf.get(SHUFFLE_CLEANUP),
        )
        _shuffle_cleanup_state[spark] = ref_count + 1, original_value
        spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            ref_count, original_value = _shuffle_cleanup_state.pop(spark)
            if ref_count > 1:
                _shuffle_cleanup_state[spark] = ref_count - 1, original_value
            else:
                spark.conf.set(SHUFFLE_CLEANUP, original_value)


def materialize(
    df: DataFrame, spark: SparkSession | None = None, by: str | None = None
) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, using ``spark`` if given.

    Its shuffle files are deleted, so that they don't accumulate on disk across a job's steps.
    If ``by`` is given, the table is partitioned by that column to enable partition pruning.
    """
    spark = spark or df.sparkSession
    path = f"{scratch_folder(spark, 'step')}/rows"
    with freeing_shuffles(df.sparkSession):
        df.write.parquet(path, partitionBy=by)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate tables it created."""
    path = f"{scratch_folder(spark, 'outcome')}/rows"
    with scratch_scope(spark), freeing_shuffles(spark):
        return write_table(build(), path)


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like ``materialize``, but also return numeric aggregates observed during the write (0 for empty input)."""
    observation = Observation()
    stored = materialize(
        df.observe(
            observation, *(value.alias(name) for name, value in aggregates.items())
        )
    )
    return stored, {name: value or 0 for name, value in observation.get.items()}
