"""Parse, validate and export the tab-separated key-value lines used as reducer input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.functions import text
from basketweave.functions.caps import OverflowPolicy, PairCap
from basketweave.functions.ordering import order_pair_as_text
from basketweave.operators.capping import capped_baskets
from basketweave.operators.keyed_text import parse_lenient, parse_numbered
from basketweave.operators.runs import collect_runs
from basketweave.operators.sequencing import repeat_in_place, with_positions
from basketweave.sources.results import write_parquet
from basketweave.sources.tables import read_page_views, read_table
from basketweave.sources.text_files import (
    with_line_position,
    read_lines,
    write_tab_separated,
)
from basketweave.sources.workspace import make_unique_path


def parse_keyed_text(
    spark: SparkSession, data_dir: str | None, *, output: str | None = None
) -> DataFrame:
    """Parse raw lines into the ``records`` table and write lines without a tab to ``quarantine``.

    Returns the records: ``file_id``, ``line_no``, ``rec_key``, ``rec_value``, the value's ``first_field``
    and the line's ``field_count``.
    """
    output_dir = output or make_unique_path(spark, "keyed_records")
    lines = parse_lenient(read_table(spark, data_dir, "keyed_lines"))
    write_parquet(
        lines.where(~F.col("is_record")).select("file_id", "line_no", "raw_line"),
        f"{output_dir}/quarantine",
    )
    records = lines.where("is_record").select(
        "file_id",
        "line_no",
        "rec_key",
        "rec_value",
        text.first_field(F.col("rec_value")).alias("first_field"),
        (text.field_count(F.col("rec_value")) + 1).alias("field_count"),
    )
    return write_parquet(records, f"{output_dir}/records")


def keyed_text_audit(spark: SparkSession, data_dir: str | None) -> DataFrame:
    """Audit each input file for malformed lines, extra fields and non-contiguous keys before processing.

    Returns ``file_id``, ``line_count``, ``skipped``, ``extra_fields``, ``key_count``, ``run_count``,
    ``split_keys`` and ``longest_run``.
    """
    lines = parse_lenient(
        with_line_position(read_table(spark, data_dir, "keyed_lines"))
    )
    line_stats = lines.groupBy("file_id").agg(
        F.count("*").alias("line_count"),
        F.count_if(~F.col("is_record")).alias("skipped"),
        F.count_if(F.col("rec_value").contains(text.TAB)).alias("extra_fields"),
    )
    clustering_stats = (
        collect_runs(lines.where("is_record"), ["file_id"])
        .groupBy("file_id", "rec_key")
        .agg(F.count("*").alias("runs"), F.max("lines").alias("longest"))
        .groupBy("file_id")
        .agg(
            F.count("*").alias("key_count"),
            F.sum("runs").alias("run_count"),
            F.count_if(F.col("runs") > 1).alias("split_keys"),
            F.max("longest").alias("longest_run"),
        )
    )
    return line_stats.join(clustering_stats, "file_id", "left").fillna(0)


def typed_text_pair_counts(
    spark: SparkSession,
    data_dir: str | None,
    *,
    item_set_max: int = 45,
    count_greater: int = 1,
) -> DataFrame:
    """Count pairs of values that share a key, cast to product IDs. Non-numeric values become null without error.

    Each pair is ordered lexicographically before casting. Pairs whose first value is non-numeric are
    dropped. Returns ``pid1``, ``pid2`` and ``cnt``.
    """
    records = _records(read_table(spark, data_dir, "keyed_lines")).withColumnRenamed(
        "rec_value", "item"
    )
    pairs = capped_baskets(
        records, ["rec_key"], PairCap(item_set_max, OverflowPolicy.OMIT)
    ).pairs()
    return (
        order_pair_as_text(pairs, "x", "y")
        .groupBy(
            text.parse_bigint(F.col("x")).alias("pid1"),
            text.parse_bigint(F.col("y")).alias("pid2"),
        )
        .agg(F.sum("weight").alias("cnt"))
        .where(F.col("pid1").isNotNull() & (F.col("cnt") > count_greater))
    )


def highest_key_basket(spark: SparkSession, data_dir: str | None) -> DataFrame:
    """Select the records with the maximum integer key, to check the progress of an export.

    Returns ``file_id``, ``line_no``, ``basket_key`` and ``rec_value``.
    """
    records = parse_numbered(read_table(spark, data_dir, "keyed_lines")).where(
        "is_record"
    )
    max_key_records = records.where(
        F.col("rec_key") == records.agg(F.max("rec_key")).scalar()
    )
    return max_key_records.select(
        "file_id", "line_no", F.col("rec_key").alias("basket_key"), "rec_value"
    )


def repeat_value_marks(spark: SparkSession, data_dir: str | None) -> DataFrame:
    """Flag every occurrence of a key-value pair after the first as a duplicate, leaving the value unchanged.

    Returns ``file_id``, ``line_no``, ``rec_key``, ``rec_value``, ``occurrence`` and ``is_repeat``.
    """
    records = _records(read_table(spark, data_dir, "keyed_lines"))
    return with_positions(
        records, ["rec_key", "rec_value"], ["file_id", "line_no"]
    ).select(
        *records.columns,
        F.col("position").alias("occurrence"),
        (F.col("position") > 1).alias("is_repeat"),
    )


def write_clustered(
    df: DataFrame, key_col: str, value_col: str, output_dir: str
) -> None:
    """Overwrite ``output_dir`` with tab-separated key-value files, each sorted by ascending key.

    All rows for a key must be written to the same file. To reduce shuffle volume for hot keys, duplicate
    rows are pre-aggregated into counts and expanded again after the shuffle.
    """
    counts = df.groupBy(key_col, value_col).agg(F.count("*").alias("_copies"))
    clustered = counts.repartition(key_col).sortWithinPartitions(key_col, value_col)
    write_tab_separated(
        repeat_in_place(clustered, F.col("_copies")).select(key_col, value_col),
        output_dir,
    )


def export_clustered_baskets(
    spark: SparkSession, data_dir: str | None, *, output: str | None = None
) -> DataFrame:
    """Export product views as reducer input files clustered by user, and verify the output.

    Returns statistics computed from the written files: ``cid``, ``line_count``, ``item_count``, ``file_count``,
    ``run_count`` and ``file_name``.
    """
    output_dir = output or make_unique_path(spark, "clustered_views")
    write_clustered(
        read_page_views(spark, data_dir, "viewer", "item"), "viewer", "item", output_dir
    )

    lines = parse_lenient(read_lines(spark, output_dir)).withColumns(
        {
            "rec_key": F.col("rec_key").cast("bigint"),
            "file_name": F.substring_index("file_path", "/", -1),
        }
    )
    item_counts = lines.groupBy("rec_key").agg(
        F.count_distinct(F.col("rec_value").cast("bigint")).alias("item_count")
    )
    clustering_stats = (
        collect_runs(lines, ["file_key", "file_name"])
        .groupBy("rec_key")
        .agg(
            F.sum("lines").alias("line_count"),
            F.count_distinct("file_key").alias("file_count"),
            F.count("*").alias("run_count"),
            F.min("file_name").alias("file_name"),
        )
    )
    return clustering_stats.join(item_counts, "rec_key").select(
        F.col("rec_key").alias("cid"),
        "line_count",
        "item_count",
        "file_count",
        "run_count",
        "file_name",
    )


def _records(lines: DataFrame) -> DataFrame:
    return (
        parse_lenient(lines)
        .where("is_record")
        .select("file_id", "line_no", "rec_key", "rec_value")
    )
