"""Group consecutive records that have the same key within a file into runs.

Records have ``rec_key`` and ``rec_value``, and are ordered by ``block`` and ``place`` within their file.
Blocks are processed independently in one shuffle, so large files and long runs are spread across tasks.
Only the first and last partial run of each block are reprocessed, to merge runs that cross block boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketweave import settings
from basketweave.functions.caps import PairCap
from basketweave.operators.baskets import Baskets, baskets_from_arrays
from basketweave.operators.groups import join_groups
from basketweave.sources.workspace import snapshot


def collect_runs(
    records: DataFrame, file_keys: Sequence[str], max_values: int = 0
) -> DataFrame:
    """Return one row per run with its ``rec_key``, record count (``lines``) and ``values``.

    ``values`` holds the last ``max_values`` values, latest first. The ``file_keys`` columns identify a file.
    Together with the ``block`` and ``place`` of the run's last record, they identify the run.
    """
    block_runs = snapshot(
        _collect_block_runs(records, file_keys, max_values),
        one_block=F.min("block").eqNullSafe(F.max("block")),
    )
    if block_runs.measures["one_block"]:
        return block_runs.frame.drop("_at_edge")
    interior_runs = block_runs.frame.where(~F.col("_at_edge")).drop("_at_edge")
    return interior_runs.unionByName(
        _merge_boundary_runs(block_runs.frame.where("_at_edge"), file_keys, max_values)
    )


def build_run_baskets(
    records: DataFrame, file_keys: Sequence[str], cap: PairCap
) -> Baskets:
    """Build one basket of values per run, limited by ``cap``."""
    if cap.largest_basket is None:
        raise ValueError("runs need an overflow rule that limits their size")
    return baskets_from_runs(
        collect_runs(records, file_keys, cap.largest_basket), file_keys, cap
    )


def baskets_from_runs(
    runs: DataFrame, file_keys: Sequence[str], cap: PairCap
) -> Baskets:
    """Like :func:`build_run_baskets`, for runs already collected with as many values as ``cap`` can retain."""
    retained_count = cap.rows_kept(F.col("lines")).cast("int")
    keys = [*file_keys, "block", "place"]
    item_arrays = runs.where(retained_count > 0).select(
        *keys, F.slice("values", 1, retained_count).alias("items")
    )
    return baskets_from_arrays(item_arrays, keys, cap.largest_basket)


def _collect_block_runs(
    records: DataFrame, file_keys: Sequence[str], max_values: int
) -> DataFrame:
    """Collect the runs within each block, flagging those that touch a block boundary as ``_at_edge``."""
    desc_window = Window.partitionBy(*file_keys, "block").orderBy(F.desc("place"))
    next_key = F.lag("rec_key").over(desc_window)
    previous_key = F.lead("rec_key").over(desc_window)
    marker_columns = {
        "_step": F.row_number().over(desc_window),
        "_ends_run": ~F.col("rec_key").eqNullSafe(next_key),
        "_at_edge": next_key.isNull() | previous_key.isNull(),
    }
    cumulative_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    value = F.when(
        F.col("_step") - F.col("_run") < max_values, F.struct("_step", "rec_value")
    )
    values = (
        F.sort_array(F.collect_list(value))["rec_value"]
        if max_values
        else F.array().cast("array<string>")
    )
    # Use a fixed partition count: sorted lines compress well, so AQE would coalesce far too many blocks.
    return (
        records.repartition(
            settings.SHUFFLE_PARTITIONS.of(records), *file_keys, "block"
        )
        .withColumns(marker_columns)
        .withColumn(
            "_run",
            F.max(F.when(F.col("_ends_run"), F.col("_step"))).over(cumulative_window),
        )
        .groupBy("_run", *file_keys, "block", "rec_key")
        .agg(
            F.max("place").alias("place"),
            F.count("*").alias("lines"),
            values.alias("values"),
            F.bool_or("_at_edge").alias("_at_edge"),
        )
        .drop("_run")
    )


def _merge_boundary_runs(
    boundary_runs: DataFrame, file_keys: Sequence[str], max_values: int
) -> DataFrame:
    """Merge partial runs across block boundaries. The per-file window reads at most two narrow rows per block."""
    desc_window = Window.partitionBy(*file_keys).orderBy(
        F.desc("block"), F.desc("place")
    )
    same_key = F.col("rec_key").eqNullSafe(F.lag("rec_key").over(desc_window))
    continues_run = same_key & (F.col("block") != F.lag("block").over(desc_window))
    later_lines = F.sum("lines").over(
        Window.partitionBy(*file_keys, "_run").orderBy(F.desc("block"))
    ) - F.col("lines")
    join_keys = [*file_keys, "block", "place"]
    run_assignments = (
        boundary_runs.withColumn("_ends_run", ~continues_run)
        .withColumn("_run", F.count_if("_ends_run").over(desc_window))
        .select(*join_keys, "_run", (later_lines < max_values).alias("_stays"))
    )
    retained_parts = F.sort_array(
        F.collect_list(F.when(F.col("_stays"), F.struct("block", "values"))), asc=False
    )
    return (
        join_groups(boundary_runs, run_assignments, join_keys)
        .groupBy(*file_keys, "_run", "rec_key")
        .agg(
            F.max("block").alias("block"),
            F.max_by("place", "block").alias("place"),
            F.sum("lines").alias("lines"),
            F.slice(F.flatten(retained_parts["values"]), 1, max_values).alias("values"),
        )
        .drop("_run")
    )
