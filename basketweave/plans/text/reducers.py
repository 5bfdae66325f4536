"""Basket reducers that convert tab-separated key-value files into files of value pairs.

Each reducer scans its input once, writes pairs as ``x<TAB>y`` lines to ``<output>/pairs`` and returns them
with their source file or basket key. Rejected input is recorded in the Parquet table ``<output>/rejected``.
"""

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.functions.caps import DEFAULT_ITEM_SET_MAX, OverflowPolicy, PairCap
from basketweave.functions.ordering import order_pair_as_text
from basketweave.functions.text import TAB, after_first_field, first_field
from basketweave.operators.baskets import Baskets
from basketweave.operators.capping import capped_baskets
from basketweave.operators.keyed_text import parse_lenient, parse_numbered, parse_strict
from basketweave.operators.runs import (
    baskets_from_runs,
    collect_runs,
    build_run_baskets,
)
from basketweave.operators.sequencing import repeat_rows
from basketweave.sources.results import write_parquet
from basketweave.sources.tables import read_table
from basketweave.sources.text_files import (
    find_lines,
    read_lines,
    write_line_files,
    write_tab_separated,
)
from basketweave.sources.workspace import (
    broadcast_if_small,
    make_unique_path,
    materialize,
    create_scratch_folder,
    snapshot,
)

log = logging.getLogger(__name__)

_FILE = ("file_key", "file_id")


def reduce_files(
    spark: SparkSession,
    source: str,
    output: str,
    item_set_max: int = DEFAULT_ITEM_SET_MAX,
) -> DataFrame:
    """Generate value pairs per run of consecutive equal keys, skipping malformed lines and wrapping on overflow.

    Returns ``file_id``, ``x`` and ``y``.
    """
    cap = PairCap(item_set_max, OverflowPolicy.WRAP)
    records = parse_lenient(read_lines(spark, source)).where("is_record")
    return _write_pairs(build_run_baskets(records, _FILE, cap), "file_id", output)


def reduce_files_strictly(
    spark: SparkSession,
    source: str,
    output: str,
    item_set_max: int = DEFAULT_ITEM_SET_MAX,
) -> DataFrame:
    """Generate value pairs per run of consecutive equal keys, rejecting any file that has a malformed line.

    A basket may exceed the cap by one line; larger baskets are omitted. Each rejected file is reported
    with its first malformed line. Returns ``file_id``, ``x`` and ``y``.
    """
    cap = PairCap(item_set_max, OverflowPolicy.OMIT_PLUS_ONE)
    lines = parse_strict(read_lines(spark, source))
    # Valid keys never contain a tab, so a malformed line can be encoded as a run keyed by its path and raw text.
    run_key = F.when(F.col("is_record"), F.col("rec_key")).otherwise(
        F.concat_ws(TAB, "file_path", "raw_line")
    )
    runs = collect_runs(lines.withColumn("rec_key", run_key), _FILE, cap.largest_basket)
    position = F.struct("block", "place")
    malformed = runs.where(F.col("rec_key").contains(TAB))
    errors = snapshot(
        malformed.groupBy("file_key").agg(
            F.min(F.struct(position.alias("at"), "rec_key")).alias("bad")
        )
    )

    line_no = (
        F.sum(F.when(position < F.col("bad.at"), F.col("lines")).otherwise(0)) + 1
    ).alias("line_no")
    path = first_field(F.col("bad.rec_key"))
    raw_line = after_first_field(F.col("bad.rec_key"))
    error_lines = (
        runs.join(errors.lookup(), "file_key").groupBy("file_id", "bad").agg(line_no)
    )
    rejected_files = error_lines.select(
        "file_id", path.alias("file_path"), "line_no", raw_line.alias("raw_line")
    )
    write_parquet(rejected_files, f"{output}/rejected")
    if errors.rows:
        log.warning(
            "%d files were refused; their first bad lines are in %s/rejected",
            errors.rows,
            output,
        )
    valid_runs = runs.join(errors.lookup(), "file_key", "left_anti")
    return _write_pairs(baskets_from_runs(valid_runs, _FILE, cap), "file_id", output)


def reduce_files_by_number(
    spark: SparkSession,
    source: str,
    output: str,
    item_set_max: int = DEFAULT_ITEM_SET_MAX,
) -> DataFrame:
    """Generate value pairs per integer key across all files. The input does not need to be clustered.

    Overflow wraps in line order, with files sorted by ``file_id`` and then by path.
    Returns ``basket_key``, ``x`` and ``y``.
    """
    cap = PairCap(item_set_max, OverflowPolicy.WRAP)
    parsed = parse_numbered(read_lines(spark, source))
    parsed = parsed.withColumn(
        "raw_line", F.when(~F.col("is_record"), F.col("raw_line"))
    )
    # Safe to collect: this is no larger than the file listing Spark already built for the scan.
    file_keys = F.sort_array(
        F.collect_set(F.struct("file_id", "file_path", "file_key"))
    )["file_key"]
    lines = snapshot(parsed, rejected=F.count("raw_line"), files=file_keys)
    write_parquet(find_lines(lines.frame, ~F.col("is_record")), f"{output}/rejected")
    if lines.measures["rejected"]:
        log.warning(
            "%d lines were not accepted; they are in %s/rejected",
            lines.measures["rejected"],
            output,
        )

    sorted_file_keys = F.from_json(
        F.lit(json.dumps(lines.measures["files"])), "array<bigint>"
    )
    ranks = spark.range(1, numPartitions=1).select(
        F.posexplode(sorted_file_keys).alias("file_rank", "file_key")
    )
    records = lines.frame.where("is_record").join(
        broadcast_if_small(ranks, len(lines.measures["files"])), "file_key"
    )
    records = records.withColumnsRenamed({"rec_key": "basket_key", "rec_value": "item"})
    baskets = capped_baskets(
        records, ["basket_key"], cap, arrival=["file_rank", "block", "place"]
    )
    return _write_pairs(baskets, "basket_key", output)


def reduce_keyed_text(
    spark: SparkSession,
    data_dir: str | None,
    *,
    item_set_max: int = 45,
    output: str | None = None,
) -> DataFrame:
    """Restore the files archived in ``keyed_lines`` and generate value pairs per run of consecutive equal keys.

    See :func:`reduce_files`.
    """
    return reduce_files(
        spark,
        _restore_files(spark, data_dir),
        output or make_unique_path(spark, "pairs"),
        item_set_max,
    )


def reduce_keyed_text_strict(
    spark: SparkSession,
    data_dir: str | None,
    *,
    item_set_max: int = 45,
    output: str | None = None,
) -> DataFrame:
    """Restore the files archived in ``keyed_lines`` and reduce those with no malformed lines.

    See :func:`reduce_files_strictly`.
    """
    source = _restore_files(spark, data_dir)
    return reduce_files_strictly(
        spark, source, output or make_unique_path(spark, "pairs"), item_set_max
    )


def reduce_keyed_text_by_number(
    spark: SparkSession,
    data_dir: str | None,
    *,
    item_set_max: int = 45,
    output: str | None = None,
) -> DataFrame:
    """Restore the files archived in ``keyed_lines`` and generate value pairs per integer key across all files.

    See :func:`reduce_files_by_number`.
    """
    source = _restore_files(spark, data_dir)
    return reduce_files_by_number(
        spark, source, output or make_unique_path(spark, "pairs"), item_set_max
    )


def _restore_files(spark: SparkSession, data_dir: str | None) -> str:
    scratch_dir = create_scratch_folder(spark).path
    write_line_files(read_table(spark, data_dir, "keyed_lines"), scratch_dir)
    return scratch_dir


def _write_pairs(baskets: Baskets, source_col: str, output: str) -> DataFrame:
    pairs = baskets.pairs()
    if baskets.wide is not None:
        pairs = repeat_rows(pairs, F.col("weight"))
    pairs = materialize(
        order_pair_as_text(pairs.select(source_col, "low", "high"), "x", "y")
    )
    write_tab_separated(pairs.select("x", "y"), f"{output}/pairs")
    return pairs
