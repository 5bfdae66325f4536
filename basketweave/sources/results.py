"""Result tables, stored as directories of uncompressed files and fully overwritten on each run."""

import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from basketweave.sources.folders import Folder
from basketweave.sources.tables import input_folders
from basketweave.sources.workspace import empty_table, make_unique_path

log = logging.getLogger(__name__)

# Format setting -> Spark data source. Text is CSV without a header. Avro is referenced by its class
# name, because Spark ships the class even without the module that registers the short name.
FORMATS = {
    "text": "csv",
    "textfile": "csv",
    "parquet": "parquet",
    "orc": "orc",
    "json": "json",
    "avro": "org.apache.spark.sql.avro.AvroFileFormat",
}

# Hadoop SequenceFile with one text line as each record's value. Spark has no data source for this format.
SEQUENCE_FILE = "sequencefile"

# Matches the files and directories created by a completed or interrupted Spark write.
_SPARK_OUTPUT_PATTERN = re.compile(r"part-.*|_.*|\..*\.crc|\.spark-staging-.*|\w+=.*")
_TABLE_NAME_PATTERN = re.compile(r"\w+(\.\w+){0,2}")


def get_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites the previous result at ``path``.

    Raises ``FileExistsError`` if the path overlaps an input table read so far or contains anything but Spark output.
    Output from another Spark job is indistinguishable from a previous result and will be overwritten.
    """
    output_dir = Folder(df.sparkSession, path)
    if output_dir.overlaps(*input_folders):
        raise FileExistsError(f"{path} overlaps an input table")
    unexpected_entries = [
        name for name in output_dir.names() if not _SPARK_OUTPUT_PATTERN.fullmatch(name)
    ]
    if unexpected_entries:
        raise FileExistsError(
            f"{path} holds {unexpected_entries[0]!r}, which is no part of an earlier result"
        )
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("path", output_dir.qualified_path())
    )


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    get_overwrite_writer(df, path).format("parquet").save()
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_report(
    spark: SparkSession, metrics: Mapping[str, float | None], path: str
) -> None:
    """Log ``metrics`` and write them to ``path`` as a single line of JSON."""
    log.info("%s: %s", path, dict(metrics))
    report = spark.range(1, numPartitions=1).select(
        *[F.lit(value).alias(name) for name, value in metrics.items()]
    )
    get_overwrite_writer(report, path).format("json").option(
        "ignoreNullFields", False
    ).save()


@dataclass(frozen=True)
class ResultTable:
    """An external catalog table. Its name and format are validated before anything is written.

    SequenceFile output is registered as a session-scoped temporary view instead.
    """

    name: str
    folder: str
    file_format: str = "text"

    def __post_init__(self) -> None:
        if self.file_format.lower() not in (
            supported_formats := [*FORMATS, SEQUENCE_FILE]
        ):
            raise ValueError(
                f"unknown result format {self.file_format!r}; choose from {', '.join(supported_formats)}"
            )
        if not _TABLE_NAME_PATTERN.fullmatch(self.name):
            raise ValueError(f"{self.name!r} is not a table name")

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        name: str,
        folder: str | None,
        file_format: str = "text",
    ) -> "ResultTable":
        """Return a result table located at ``folder``, defaulting to a unique path in the shared directory."""
        return cls(name, folder or make_unique_path(spark, name), file_format)

    def publish(self, df: DataFrame, sort_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table and its files with ``df``, sorting each file by ``sort_by``, and return the table."""
        output_df = df.sortWithinPartitions(*sort_by) if sort_by else df
        spark = df.sparkSession
        file_format = self.file_format.lower()
        if file_format == SEQUENCE_FILE:
            _write_sequence_files(output_df, self.folder).createOrReplaceTempView(
                self.name
            )
        else:
            writer = get_overwrite_writer(output_df, self.folder).format(
                FORMATS[file_format]
            )
            spark.catalog.dropTempView(self.name)
            writer.option("compression", "uncompressed").saveAsTable(self.name)
        return spark.table(self.name)

    def copy_of(self, source_df: DataFrame) -> DataFrame:
        """Publish ``source_df`` and raise ``RuntimeError`` if the rows read back do not match it exactly."""
        published_df = self.publish(source_df)
        signed_df = source_df.withColumn("_sign", F.lit(1)).unionByName(
            published_df.withColumn("_sign", F.lit(-1))
        )
        if (
            mismatch_count := signed_df.groupBy(*source_df.columns)
            .sum("_sign")
            .where(F.col("sum(_sign)") != 0)
            .count()
        ):
            raise RuntimeError(
                f"{mismatch_count} rows of {self.folder} differ from their source"
            )
        return published_df


def _write_sequence_files(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the result at ``path`` with SequenceFiles and read them back.

    Hadoop's writer fails if the output directory exists, so the files are written to a subdirectory.
    """
    spark = df.sparkSession
    # An empty partitioned write clears the previous result without creating a data file.
    get_overwrite_writer(empty_table(spark, "line string, part int"), path).partitionBy(
        "part"
    ).save(format="text")
    hadoop_conf = {
        "mapreduce.job.outputformat.class": "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat",
        "mapreduce.job.output.key.class": "org.apache.hadoop.io.NullWritable",
        "mapreduce.job.output.value.class": "org.apache.hadoop.io.Text",
        "mapreduce.output.fileoutputformat.compress": "false",
        "mapreduce.output.fileoutputformat.outputdir": f"{path}/part-records",
    }
    df.select(F.lit(None), F.to_csv(F.struct(*df.columns))).rdd.map(
        tuple
    ).saveAsNewAPIHadoopDataset(hadoop_conf)
    lines = spark.sparkContext.sequenceFile(f"{path}/part-records").values()
    return spark.read.schema(df.schema).csv(lines, mode="FAILFAST")
