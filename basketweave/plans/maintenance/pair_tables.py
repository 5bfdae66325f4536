"""Incrementally maintained pair count tables. Both jobs resume after an interrupted run."""

import itertools
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.functions.caps import max_rows_for_cap
from basketweave.functions.clock import epoch_micros, from_epoch_micros, start_of_month
from basketweave.functions.ordering import order_pair_as_text
from basketweave.operators.baskets import row_baskets
from basketweave.operators.growing_baskets import collect_additions, changed_baskets
from basketweave.operators.pair_counts import count_pairs
from basketweave.sources.incremental import IncrementalTable
from basketweave.sources.partitioned import PartitionedTable
from basketweave.sources.tables import read_sale_lines
from basketweave.sources.workspace import make_unique_path, materialize, snapshot

# ``step`` identifies a batch by its latest load timestamp, in epoch microseconds.
_TICKET_SCHEMA = "ticket bigint, items array<bigint>, step bigint"
_COUNT_SCHEMA = "pid1 bigint, pid2 bigint, cnt bigint, last_changed date"


def monthly_pair_backfill(
    spark: SparkSession,
    data_dir: str | None,
    *,
    output: str | None = None,
    count_greater: int = 1,
    redo: Collection[date] = (),
    months_per_step: int = 4,
) -> DataFrame:
    """Backfill pair counts for the full sales history into a table partitioned by sale month.

    Completed partitions are skipped unless ``redo`` contains a date in that month. The rest are committed
    in batches of ``months_per_step``. Returns ``sold_month``, ``pid1``, ``pid2`` and ``cnt``.
    """
    schema = "sold_month date, pid1 bigint, pid2 bigint, cnt bigint"
    table = PartitionedTable(
        spark, output or make_unique_path(spark, "monthly_pairs"), schema, "sold_month"
    )
    lines = read_sale_lines(spark, data_dir, "ticket", "item", "sold_ts").withColumn(
        "sold_month", start_of_month("sold_ts")
    )
    pending_months = sorted(
        {
            *table.unfinished(_collect_distinct_months(lines, "sold_month")),
            *(day.replace(day=1) for day in redo),
        }
    )
    if pending_months:
        baskets = row_baskets(
            lines.where(_is_sold_in_months(pending_months)), ["sold_month", "ticket"]
        ).stored()
        for batch in itertools.batched(pending_months, months_per_step):
            counts = count_pairs(
                baskets.where(_is_sold_in_months(batch)),
                count_greater + 1,
                ["sold_month"],
            )
            table.replace(batch, order_pair_as_text(counts))
    return table.read()


class PairCountTable:
    """Cumulative pair counts, merged incrementally in batches by load month.

    Tickets that exceed the pair cap are omitted, so a late-arriving line can retract previously counted
    pairs. ``tickets`` records the items each batch added to each ticket, and only affected tickets are
    recomputed. ``counts`` stores each batch's deltas, so the cost of a merge scales with the batch size.
    """

    def __init__(self, spark: SparkSession, folder: str, item_set_max: int):
        self.max_rows = max_rows_for_cap(item_set_max)
        self.tickets = IncrementalTable(
            spark, f"{folder}/tickets", _TICKET_SCHEMA, ["ticket"]
        )
        self.counts = IncrementalTable(
            spark,
            f"{folder}/counts",
            _COUNT_SCHEMA,
            ["pid1", "pid2"],
            _sum_changes_by_month,
        )

    def merge(self, lines: DataFrame) -> None:
        """Merge the ``lines`` loaded after the last merged batch, oldest first.

        A month may be split across several merges. Deltas for all pending batches are computed in one pass,
        and each batch is then committed separately.
        """
        self._note(lines)
        last_merged_step = self.counts.last_step()
        pending = self.tickets.read().where(
            F.lit(True)
            if last_merged_step is None
            else F.col("step") > last_merged_step
        )
        affected_tickets = self.tickets.touching(
            pending.select("ticket", "step"), steps=F.collect_set("step")
        )
        if not (steps := sorted(affected_tickets.measures["steps"])):
            return
        pairs = changed_baskets(
            self.tickets.around(affected_tickets), "ticket", steps[0], self.max_rows
        ).pairs()
        deltas = pairs.groupBy("step", "low", "high").agg(
            F.sum(F.col("sign") * F.col("weight")).alias("cnt")
        )
        deltas = materialize(
            order_pair_as_text(deltas.where(F.col("cnt") != 0)).sortWithinPartitions(
                "step"
            )
        )
        dated_deltas = deltas.withColumn(
            "last_changed", start_of_month(from_epoch_micros(F.col("step")))
        )
        for step in steps:
            self.counts.add(
                step, dated_deltas.where(F.col("step") == step).drop("step")
            )

    def read(self) -> DataFrame:
        """Return the pairs with a positive total count."""
        aggregations = [
            F.sum("cnt").alias("cnt"),
            F.max("last_changed").alias("last_changed"),
        ]
        return (
            self.counts.read()
            .groupBy("pid1", "pid2")
            .agg(*aggregations)
            .where(F.col("cnt") > 0)
        )

    def _note(self, lines: DataFrame) -> None:
        if (watermark := self.tickets.last_step()) is not None:
            lines = lines.where(
                F.col("loaded_ts") > from_epoch_micros(F.lit(watermark))
            )
        lines = lines.withColumn("month", start_of_month("loaded_ts"))
        monthly_steps = lines.groupBy("month").agg(
            epoch_micros(F.max("loaded_ts")).alias("step")
        )
        batches = snapshot(monthly_steps, last=F.max("step"))
        if batches.rows:
            additions = collect_additions(
                lines.join(batches.lookup(), "month"), ["ticket", "step"], self.max_rows
            )
            self.tickets.add(batches.measures["last"], additions)


def pair_counts_upsert(
    spark: SparkSession,
    data_dir: str | None,
    *,
    output: str | None = None,
    item_set_max: int = 45,
) -> DataFrame:
    """Upsert pair counts from newly loaded sales into a stored table, one load month at a time.

    Returns ``pid1``, ``pid2``, ``cnt`` and ``last_changed`` (the load month of the count's latest change).
    """
    table = PairCountTable(
        spark, output or make_unique_path(spark, "pair_counts"), item_set_max
    )
    table.merge(read_sale_lines(spark, data_dir, "ticket", "item"))
    return table.read()


def _sum_changes_by_month(changes: DataFrame) -> DataFrame:
    """Sum deltas per pair, keeping months separate because a later batch may cancel an earlier one in its month."""
    net_changes = changes.groupBy("pid1", "pid2", "last_changed").agg(
        F.sum("cnt").alias("cnt")
    )
    return net_changes.where(F.col("cnt") != 0)


def _is_sold_in_months(months: Collection[date]) -> Column:
    """Build a ``sold_month`` filter from ISO strings, as dates before year 1000 don't serialize correctly to the JVM."""
    return F.col("sold_month").isin(
        [F.lit(month.isoformat()).cast("date") for month in months]
    )


def _collect_distinct_months(lines: DataFrame, month_col: str) -> list:
    """Return the sorted distinct values of ``month_col``. Months have low cardinality, so collecting them is safe."""
    return sorted(
        row[month_col] for row in lines.select(month_col).distinct().collect()
    )
