"""A partitioned result table that is written incrementally and tracks completed partitions."""

from collections.abc import Callable, Iterable, Sequence
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from basketweave.sources.folders import Folder
from basketweave.sources.results import FORMATS, get_overwrite_writer
from basketweave.sources.workspace import empty_table

_FINISHED = "_FINISHED"


class PartitionedTable:
    """A table partitioned by an integer or date column into ``<column>=<value>`` directories.

    A marker file is created after a partition's data is committed and is deleted when the partition is
    overwritten. A partition without a marker is incomplete: it is skipped on read and must be rewritten. The same
    applies if the marker does not match the current ``version`` for that partition value.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        column: str,
        file_format: str = "parquet",
        version: Callable[[str], str] = lambda value: "",
    ):
        self.spark = spark
        self.folder = Folder(spark, folder)
        self.schema = schema
        self.column = column
        self.source = FORMATS[file_format]
        self.version = version

    def unfinished[T](self, values: Iterable[T]) -> list[T]:
        finished = self._finished()
        return [value for value in values if self._name(value) not in finished]

    def replace(
        self, values: Sequence[object], df: DataFrame, sort_by: Sequence[str] = ()
    ) -> None:
        """Overwrite the partitions for ``values`` with ``df``, leaving other partitions unchanged."""
        observation = Observation()
        observed = df.observe(
            observation,
            F.collect_set(F.col(self.column).cast("string")).alias("values"),
        )
        writer = observed.sortWithinPartitions(self.column, *sort_by).write.partitionBy(
            self.column
        )
        writer.option("partitionOverwriteMode", "dynamic").save(
            self.folder.path, self.source, "overwrite"
        )

        written_values = observation.get["values"]
        empty_df = empty_table(self.spark, self.schema).drop(self.column)
        for value in values:
            partition = self.folder.child(self._name(value))
            if str(value) not in written_values and partition.exists():
                get_overwrite_writer(empty_df, partition.path).format(
                    self.source
                ).save()
            partition.mark(_FINISHED + self.version(str(value)))

    def read(self, values: Iterable[object] | None = None) -> DataFrame:
        """Read all completed partitions, optionally restricted to the partition ``values``."""
        partition_names = (
            self._finished()
            if values is None
            else self._finished() & set(map(self._name, values))
        )
        empty_df = empty_table(self.spark, self.schema)
        if not partition_names:
            return empty_df
        paths = [f"{self.folder.path}/{name}" for name in sorted(partition_names)]
        return self.spark.read.load(
            paths, self.source, self.schema, basePath=self.folder.path
        ).select(empty_df.columns)

    def _name(self, value: object) -> str:
        return f"{self.column}={value}"

    def _finished(self) -> set[str]:
        markers = [
            PurePosixPath(path).parts[-2:]
            for path in self.folder.glob(f"{self._name('*')}/{_FINISHED}*")
        ]
        return {
            name
            for name, marker in markers
            if marker == _FINISHED + self.version(name.partition("=")[2])
        }
