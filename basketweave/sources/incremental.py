"""Parquet tables updated incrementally in numbered steps, such as loads or micro-batches.

Writes are idempotent: retrying a step never duplicates rows, which gives jobs exactly-once semantics.
"""

import math
from collections.abc import Callable, Sequence
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.operators.groups import prefilter_by_keys
from basketweave.sources.folders import Folder
from basketweave.sources.results import write_parquet
from basketweave.sources.workspace import Snapshot, empty_table, snapshot

_STEP_MARKER = "_STEP_"

# Number of key hash buckets used to sort rows within the files of an IncrementalTable.
_BUCKETS = 4096


class VersionedTable:
    """A table that is fully rewritten from its previous version at each step.

    Writes alternate between two directories, so the version being read is never overwritten and a failure
    always leaves the last committed version intact. A marker file records each directory's step.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.schema = schema
        self._slots = [Folder(spark, folder).child(name) for name in ("a", "b")]

    def last_step(self) -> int | None:
        return max(self._versions(), default=None)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version, optionally prior to step ``before``. The result is empty if there is none."""
        versions = {
            step: slot
            for step, slot in self._versions().items()
            if before is None or step < before
        }
        if not versions:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(versions[max(versions)].path)

    def commit(self, step: int, df: DataFrame) -> DataFrame:
        """Commit ``df`` as version ``step`` unless that or a later version exists, and return the latest version."""
        versions = self._versions()
        last_step = max(versions, default=None)
        if last_step is None or last_step < step:
            inactive_slot = next(
                slot for slot in self._slots if slot is not versions.get(last_step)
            )
            write_parquet(df, inactive_slot.path)
            inactive_slot.mark(f"{_STEP_MARKER}{step}")
        return self.read()

    def _versions(self) -> dict[int, Folder]:
        markers = [
            (path, slot)
            for slot in self._slots
            for path in slot.glob(f"{_STEP_MARKER}*")
        ]
        return {int(path.rpartition(_STEP_MARKER)[2]): slot for path, slot in markers}


class IncrementalTable:
    """A merge-on-read table where each step adds only its changes. ``merge`` combines rows with the same ``keys``.

    Compaction follows a binary counter: directory ``level-i`` holds the changes of 2**i steps, and a step that fills
    a level merges the lower levels into it. Both rewrites per row and directories per read therefore grow
    logarithmically with the number of steps. Writes never target an active level.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.spark = spark
        self.folder = Folder(spark, folder)
        self.schema = schema
        self.keys = keys
        self.merge = merge

    def last_step(self) -> int | None:
        return max(self._steps().values(), default=None)

    def add(self, step: int, changes: DataFrame, *, merged: bool = True) -> None:
        """Commit the ``changes`` for ``step``, unless that step or a later one is already committed.

        If ``merged`` is false, the changes are merged on write, in the same pass as any compaction.
        """
        steps = self._steps()
        if steps and max(steps.values()) >= step:
            return
        step_count = max(steps, default=0) + 1
        level = (step_count & -step_count).bit_length() - 1
        existing = self._levels(2**level - 1).drop("_bucket")
        df = (
            self.merge(existing.unionByName(changes))
            if level or not merged
            else changes
        )
        bucketed = df.select(
            *existing.columns, self._bucket().alias("_bucket")
        ).sortWithinPartitions(self._file_order())
        level_dir = self.folder.child(f"level-{level}")
        write_parquet(bucketed, level_dir.path)
        level_dir.mark(f"{_STEP_MARKER}{step}_{step_count}")

    def read(self, before: int | None = None) -> DataFrame:
        """Read the merged rows of all steps, or only of those prior to step ``before``."""
        return self.merge(self._stored(before).drop("_bucket"))

    def touching(self, df: DataFrame, **metrics: Column) -> Snapshot:
        """Snapshot ``df``, which must have the table's key columns, and collect its buckets for :meth:`around`."""
        return snapshot(df, buckets=F.collect_set(self._bucket()), **metrics)

    def around(self, affected: Snapshot, before: int | None = None) -> DataFrame:
        """Like :meth:`read`, but prefiltered to the ``affected`` keys before any shuffle. May include extra keys."""
        in_buckets = F.expr(
            f"_bucket IN ({', '.join(map(str, affected.measures['buckets'])) or 'NULL'})"
        )
        return self.merge(
            prefilter_by_keys(
                self._stored(before).where(in_buckets).drop("_bucket"),
                affected.frame,
                *self.keys,
            )
        )

    def _stored(self, before: int | None) -> DataFrame:
        step_counts = [
            count
            for count, step in self._steps().items()
            if before is None or step < before
        ]
        return self._levels(max(step_counts, default=0))

    def _levels(self, count: int) -> DataFrame:
        """Read the levels that are active after ``count`` steps."""
        paths = [
            self.folder.child(f"level-{level}").path
            for level in range(count.bit_length())
            if count >> level & 1
        ]
        schema = f"{self.schema}, _bucket bigint"
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_table(self.spark, schema)
        )

    def _steps(self) -> dict[int, int]:
        """Return the step that wrote each level, keyed by the cumulative step count at that commit."""
        names = [
            PurePosixPath(path).name
            for path in self.folder.glob(f"level-*/{_STEP_MARKER}*")
        ]
        return {
            int(count): int(step)
            for step, count in (
                name.removeprefix(_STEP_MARKER).split("_") for name in names
            )
        }

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(_BUCKETS))

    def _file_order(self) -> Column:
        return F.col("_bucket")


class IncrementalCounts(IncrementalTable):
    """An :class:`IncrementalTable` that sums a positive ``cnt`` column per key.

    Rows are clustered by count magnitude within each file, so filters on high counts can skip other Parquet pages.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, folder, schema, keys, make_merge_fn(F.sum, *keys))

    def keys_reaching(self, min_count: int) -> DataFrame:
        """Return a superset of the keys whose total count is at least ``min_count``, possibly with duplicates.

        Such a key must reach ``min_count`` / (number of active levels) in some level, so no aggregation is needed.
        """
        step_count = max(self._steps(), default=0)
        level_threshold = math.ceil(min_count / max(step_count.bit_count(), 1))
        return (
            self._levels(step_count)
            .where(F.col("cnt") >= level_threshold)
            .select(*self.keys)
        )

    def _file_order(self) -> Column:
        return F.floor(F.log2("cnt")) * _BUCKETS + F.col("_bucket")


def make_merge_fn(
    agg_fn: Callable[[str], Column], *keys: str
) -> Callable[[DataFrame], DataFrame]:
    """Build a merge function for :class:`IncrementalTable` that applies ``agg_fn`` to every non-key column."""
    return lambda df: df.groupBy(*keys).agg(
        *[agg_fn(name).alias(name) for name in df.drop(*keys).columns]
    )


class AppendOnlyTable:
    """A table where each step writes its rows to a separate ``step=<number>`` partition."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = Folder(spark, folder)
        self.schema = f"{schema}, step bigint"

    def record(self, step: int, df: DataFrame) -> DataFrame:
        """Overwrite the partition for ``step`` with ``df`` and read it back."""
        return write_parquet(df, self.folder.child(f"step={step}").path)

    def read(self, max_step: int | None) -> DataFrame:
        """Read all steps through ``max_step``, with the ``step`` column. The result is empty before the first step."""
        if max_step is None or not self.folder.exists():
            return empty_table(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.folder.path)
            .where(F.col("step") <= max_step)
        )


class FinalizingTable:
    """A table whose rows are mutable until they are finalized.

    Finalized rows are written once, under ``settled``. Only pending rows, under ``open``,
    are rewritten at each step.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self._settled = AppendOnlyTable(spark, f"{folder}/settled", schema)
        self._open = VersionedTable(spark, f"{folder}/open", schema)

    def last_step(self) -> int | None:
        return self._open.last_step()

    def commit(self, step: int, newly_finalized: DataFrame, pending: DataFrame) -> None:
        if self.last_step() != step:
            self._settled.record(step, newly_finalized)
            self._open.commit(step, pending)

    def read(self) -> DataFrame:
        """Read all finalized and pending rows as of the last committed step, each exactly once."""
        return (
            self._settled.read(self.last_step())
            .drop("step")
            .unionByName(self._open.read())
        )
