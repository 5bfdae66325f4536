"""Aggregate large numbers of pairs in tasks of bounded size.

Spark sizes tasks by input bytes. Baskets are far smaller than the pairs they generate, most of which are distinct,
so a plain aggregation ends up with a large fraction of all pairs in each task's hash table.
"""

import math
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave import settings
from basketweave.functions.arrays import find_run_starts

_TASK_COLUMN = "_task"

# Use Spark's default partitioning when the pairs fit in this many tasks or fewer.
_FEW_TASKS = 4


def choose_task_count(spark: SparkSession, num_pairs: int) -> int | None:
    """Return the number of tasks for ``num_pairs`` pairs, or None if there are too few to need repartitioning."""
    num_tasks = math.ceil(num_pairs / settings.TASK_PAIRS.of(spark))
    return (
        max(num_tasks, spark.sparkContext.defaultParallelism)
        if num_tasks > _FEW_TASKS
        else None
    )


def sum_in_tasks(
    df: DataFrame,
    keys: Sequence[str],
    amounts: Mapping[str, Column],
    num_tasks: int | None,
) -> DataFrame:
    """Sum ``amounts`` by ``keys``, hash-partitioning the keys across ``num_tasks`` tasks if given.

    Rows are pre-aggregated in bounded batches before the shuffle, so a hot key cannot overload a task.
    """
    keys, amount_names, batch_size = (
        list(keys),
        list(amounts),
        settings.TASK_PAIRS.of(df),
    )
    totals = df.groupBy(*keys).agg(
        *[F.sum(amount).alias(name) for name, amount in amounts.items()]
    )
    if num_tasks is None:
        return totals

    def pack_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch(batches, batch_size):
            yield from _pack_by_task(
                _sum_by_keys(table, [_TASK_COLUMN, *keys])
            ).to_batches()

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if buffer := list(batches):
            packed_table = pa.Table.from_batches(buffer)
            table = pa.table(
                {
                    name: pc.list_flatten(packed_table[name])
                    for name in (*keys, *amount_names)
                }
            )
            yield from _sum_by_keys(table, keys).to_batches()

    task_id = (
        F.pmod(F.xxhash64(*keys), F.lit(num_tasks)).cast("int").alias(_TASK_COLUMN)
    )
    typed_df = df.select(
        task_id,
        *keys,
        *[
            amounts[name].cast(totals.schema[name].dataType).alias(name)
            for name in amount_names
        ],
    )
    packed_schema = typed_df.select(
        _TASK_COLUMN, *[F.array(name).alias(name) for name in totals.columns]
    ).schema
    return (
        typed_df.mapInArrow(pack_partial_sums, packed_schema)
        .repartitionById(num_tasks, _TASK_COLUMN)
        .mapInArrow(merge_partial_sums, totals.schema)
    )


def _rebatch(batches: Iterator[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Combine record batches into tables of roughly ``batch_size`` rows."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= batch_size:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _sum_by_keys(table: pa.Table, keys: list[str]) -> pa.Table:
    """Group by ``keys``, which must be the leading columns, and sum the remaining columns."""
    amount_names = table.column_names[len(keys) :]
    sums = table.group_by(keys, use_threads=False).aggregate(
        [(name, "sum") for name in amount_names]
    )
    reordered = sums.select([*keys, *[f"{name}_sum" for name in amount_names]])
    return reordered.rename_columns(table.column_names).cast(table.schema)


def _pack_by_task(table: pa.Table) -> pa.Table:
    """Pack the table into one row of list columns per target task, which shuffles far faster than individual rows."""
    table = table.sort_by(_TASK_COLUMN)
    starts = find_run_starts(table[_TASK_COLUMN].to_numpy())
    offsets = pa.array([*starts, len(table)], pa.int32())
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, table[name].combine_chunks())
        for name in table.column_names[1:]
    }
    return pa.table({_TASK_COLUMN: table[_TASK_COLUMN].take(starts), **list_columns})
