"""Materialize intermediate tables in the cluster's shared storage.

A DataFrame that is read more than once, or that ends an iteration, is written as Parquet under
``spark.checkpoint.dir``. This truncates its lineage, survives executor loss, and gives Spark accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketweave import settings
from basketweave.sources.folders import ScratchFolder

_scoped_folders: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="basketweave-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for use when the caller provides no output path."""
    return f"{get_shared_folder(spark)}/basketweave/{prefix}-{uuid.uuid4().hex}"


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognises as empty."""
    return spark.createDataFrame([], schema).limit(0)


def can_broadcast(frame: DataFrame, row_count: int, values_per_row: int) -> bool:
    """Return whether ``row_count`` rows of numeric values fit the broadcast thresholds of ``frame``'s session."""
    within_row_limit = row_count <= settings.BROADCAST_ROWS.of(frame)
    return (
        within_row_limit
        and 8 * row_count * values_per_row <= settings.BROADCAST_BYTES.of(frame)
    )


def broadcast_if_small(frame: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if ``frame``, known to have at most ``max_rows`` numeric rows, is small enough."""
    return (
        F.broadcast(frame)
        if can_broadcast(frame, max_rows, len(frame.columns))
        else frame
    )


@dataclass(frozen=True)
class Snapshot:
    """A materialized intermediate table and the metrics observed while writing it."""

    frame: DataFrame
    rows: int
    measures: dict[str, Any]
    folder: ScratchFolder

    def is_small(self) -> bool:
        """Return whether the row count, column count and size on disk all allow a broadcast."""
        within_limits = can_broadcast(self.frame, self.rows, len(self.frame.columns))
        return (
            within_limits
            and self.folder.size_in_bytes() <= settings.BROADCAST_BYTES.of(self.frame)
        )

    def lookup(self) -> DataFrame:
        """Return the table for use in a join, with a broadcast hint if it is small enough."""
        return F.broadcast(self.frame) if self.is_small() else self.frame

    def select(self, *columns: Column | str) -> "Snapshot":
        """Rename or reshape the table's columns. The projection must be no larger than the stored data."""
        return replace(self, frame=self.frame.select(*columns))

    def distinct(self, *columns: str) -> "Snapshot":
        """Select the distinct values of ``columns``, keeping the original row count and size as upper bounds."""
        return replace(self, frame=self.frame.select(*columns).distinct())

    def release(self) -> None:
        """Delete the table immediately. No pending computation may depend on it."""
        self.folder.remove()

    def replaced_by(self, frame: DataFrame, **metrics: Column) -> "Snapshot":
        """Materialize ``frame``, which may depend on this snapshot, then release this snapshot."""
        new_snapshot = snapshot(frame, **metrics)
        self.release()
        return new_snapshot


def snapshot(frame: DataFrame, **metrics: Column) -> Snapshot:
    """Materialize ``frame``, collecting its row count and the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    folder = _write(
        frame.observe(observation, F.count("*").alias("_rows"), *aggregates)
    )
    observed_metrics = dict(observation.get)
    materialized_df = frame.sparkSession.read.schema(frame.schema).parquet(folder.path)
    return Snapshot(
        materialized_df, observed_metrics.pop("_rows"), observed_metrics, folder
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a scratch folder and read it back."""
    return frame.sparkSession.read.schema(frame.schema).parquet(_write(frame).path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete intermediate tables created in this context on exit, rather than at application shutdown."""
    folders: list[ScratchFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def create_scratch_folder(spark: SparkSession) -> ScratchFolder:
    """Create a folder in shared storage that lasts until the current scope ends, or the application if unscoped."""
    folder = ScratchFolder(spark, make_unique_path(spark, "scratch"))
    if (scope := _scoped_folders.get()) is not None:
        scope.append(folder)
    return folder


def _write(frame: DataFrame) -> ScratchFolder:
    folder = create_scratch_folder(frame.sparkSession)
    frame.write.mode("append").parquet(folder.path)
    return folder
