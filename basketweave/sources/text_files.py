"""Read and write text files as DataFrames that preserve line order.

A large file is read by many tasks, one ``block`` each, and ``place`` increases within a block. Together
they order a file's lines without an extra counting pass. ``place`` is only valid within one scan, so it must be
compared or materialized in the plan that reads it, and never used as a join key across scans.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketweave import settings
from basketweave.functions.text import TAB
from basketweave.sources.results import get_overwrite_writer

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from the UTF-8 files at ``path``, with the :func:`with_file_metadata` columns and ``place``.

    ``file_id`` comes from ``file_id=<number>`` partition directories and is null for other files.
    """
    text_df = spark.read.text(str(path))
    file_id = F.col("file_id") if "file_id" in text_df.columns else F.lit(None)
    return with_read_position(
        with_file_metadata(text_df, file_id.cast("bigint").alias("file_id"))
    )


def with_file_metadata(text_df: DataFrame, *columns: Column) -> DataFrame:
    """Select each ``raw_line`` of a batch or streaming text source with its ``file_path`` and ``block``.

    ``file_key`` is a hash of the path, which identifies the file without shuffling the full path in every row.
    """
    return text_df.select(
        F.col("value").alias("raw_line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.xxhash64("_metadata.file_path").alias("file_key"),
        F.col("_metadata.file_block_start").alias("block"),
        *columns,
    )


def with_read_position(lines: DataFrame) -> DataFrame:
    """Add the ``place`` ordering column. The lines must not have been shuffled since they were read."""
    return lines.withColumn("place", F.monotonically_increasing_id())


def with_line_position(lines: DataFrame) -> DataFrame:
    """Derive ``block`` and ``place`` from ``line_no`` for lines read from a table."""
    block = F.call_function(
        "div", F.col("line_no"), F.lit(settings.BLOCK_ROWS.of(lines))
    )
    return lines.withColumns({"block": block, "place": F.col("line_no")})


def find_lines(lines: DataFrame, condition: Column) -> DataFrame:
    """Return ``file_id``, ``file_path``, ``line_no`` and ``raw_line`` for the ``lines`` matching ``condition``.

    The lines must already be materialized. Line numbers are derived from per-block row counts.
    """
    block_keys = ["file_key", "block"]
    lines_before = F.sum("lines").over(
        Window.partitionBy("file_key").orderBy("block")
    ) - F.col("lines")
    offsets = (
        lines.groupBy(*block_keys)
        .agg(F.min("place").alias("first"), F.count("*").alias("lines"))
        .select(*block_keys, (lines_before + 1 - F.col("first")).alias("shift"))
    )
    line_no = (F.col("place") + F.col("shift")).alias("line_no")
    return (
        lines.where(condition)
        .join(offsets, block_keys)
        .select("file_id", "file_path", line_no, "raw_line")
    )


def write_line_files(lines: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with one text file per ``file_id``, each in a ``file_id=<number>`` partition directory.

    Readers strip a leading byte order mark, so an extra one is prepended if the first line starts with one.
    """
    line = F.col("raw_line")
    is_first = (
        F.row_number().over(Window.partitionBy("file_id").orderBy("line_no")) == 1
    )
    bom_escaped = F.when(
        is_first & line.startswith(_BYTE_ORDER_MARK),
        F.concat(F.lit(_BYTE_ORDER_MARK), line),
    )
    sorted_df = (
        lines.repartition(settings.SHUFFLE_PARTITIONS.of(lines), "file_id")
        .withColumn("raw_line", bom_escaped.otherwise(line))
        .sortWithinPartitions("file_id", "line_no")
        .select("file_id", "raw_line")
    )
    get_overwrite_writer(sorted_df, folder).partitionBy("file_id").save(
        format="text", compression="none", maxRecordsPerFile=0
    )


def write_tab_separated(df: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with one tab-separated text file per partition of ``df``."""
    lines = df.select(F.concat_ws(TAB, *df.columns))
    get_overwrite_writer(lines, folder).save(
        format="text", compression="none", maxRecordsPerFile=0
    )
