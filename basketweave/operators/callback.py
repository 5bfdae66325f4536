"""Apply a user-defined Python callback to each basket."""

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BasketCallback = Callable[[Any, Iterator[Any]], Iterable[tuple]]

_OUTPUT_BATCH_ROWS = 10_000


def for_each_basket(
    rows: DataFrame,
    key: str,
    callback: BasketCallback,
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Call ``callback(key, items)`` once per basket and return the tuples it yields, typed by ``schema``.

    ``items`` iterates over all of the basket's items, including duplicates, sorted ascending by the ``order``
    columns (nulls last) and then by item. Items are streamed in batches, so no basket has to fit in memory, and
    the callback decides when to stop reading. Duplicate rows are shuffled as a single row with a count.
    An exception in the callback fails the job with its message.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for record in zip(*batch.to_pydict().values(), strict=True)
        )

        def iter_results() -> Iterator[tuple]:
            for basket_key, group in itertools.groupby(
                records, key=lambda record: record[0]
            ):
                yield from callback(
                    basket_key,
                    (item for _, item, copies in group for _ in range(copies)),
                )

        for chunk in itertools.batched(iter_results(), _OUTPUT_BATCH_ROWS):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk, strict=True)],
                schema=arrow_schema,
            )

    sort_columns = list(dict.fromkeys([*order, "item"]))
    counts = (
        rows.where(F.col("item").isNotNull())
        .groupBy(key, *sort_columns)
        .agg(F.count("*").alias("_copies"))
    )
    sorted_counts = counts.repartition(key).sortWithinPartitions(
        key, *map(F.asc_nulls_last, sort_columns)
    )
    return sorted_counts.select(key, "item", "_copies").mapInArrow(
        process_partition, output_schema
    )
