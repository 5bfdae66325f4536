"""Batched greedy matching and maximum coverage, with the same results as the sequential algorithms."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketweave import settings
from basketweave.operators.groups import broadcast_or_salted_join, subtract
from basketweave.sources.workspace import Snapshot, snapshot

# Candidate items evaluated per iteration. Their coverage bitmasks aggregate to at most 2**16 rows.
_MAX_CANDIDATES = 16


def greedy_matching(pairs: DataFrame) -> DataFrame:
    """Greedily select pairs (``pid1``, ``pid2``) by descending ``cnt``, using each item at most once.

    Ties are broken by ascending ``pid1``, then ``pid2``. Each iteration selects every pair that ranks first for
    both of its items, which resolves most of the graph at once. It also scans one block of the top pairs
    sequentially, so that a long chain doesn't need one iteration per edge.
    """

    def match_sequentially(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matched_items = set()
        for batch in batches:
            keep_mask = []
            for pair in zip(
                batch["pid1"].to_pylist(), batch["pid2"].to_pylist(), strict=True
            ):
                keep_mask.append(matched_items.isdisjoint(pair))
                matched_items.update(pair if keep_mask[-1] else ())
            yield batch.filter(keep_mask)

    rank = F.struct(-F.col("cnt"), "pid1", "pid2", "cnt")
    endpoints = F.explode(F.array("pid1", "pid2"))
    remaining = snapshot(pairs.select("pid1", "pid2", "cnt"))
    columns, matched = remaining.frame.columns, None
    while remaining.rows:
        best = (
            remaining.frame.select(endpoints.alias("item"), rank.alias("rank"))
            .groupBy("item")
            .agg(F.min("rank"))
        )
        mutual = (
            best.toDF("item", "best")
            .groupBy("best")
            .count()
            .where("count = 2")
            .select("best.*")
            .select(columns)
        )
        top_pairs = remaining.frame.orderBy(F.desc("cnt"), "pid1", "pid2").limit(
            settings.BLOCK_ROWS.of(pairs)
        )
        new_matches = mutual.union(
            top_pairs.mapInArrow(match_sequentially, top_pairs.schema)
        ).distinct()
        matched = (
            snapshot(new_matches)
            if matched is None
            else matched.replaced_by(matched.frame.union(new_matches))
        )
        unmatched = remaining.frame
        for side, other in (("pid1", "pid2"), ("pid2", "pid1")):
            unmatched = broadcast_or_salted_join(
                unmatched,
                matched.select(endpoints.alias(side)),
                [side],
                [other],
                "left_anti",
            )
        remaining = remaining.replaced_by(unmatched)
    return (matched or remaining).frame


def greedy_cover(coverage: DataFrame, limit: int) -> DataFrame:
    """Select up to ``limit`` items, each time taking the one that covers the most people not yet covered.

    ``coverage`` has non-null ``person`` and ``item`` columns. Ties go to the smaller item. Returns ``rnk``, ``item``
    and its total (``people``), marginal (``new_people``) and cumulative (``reached``) coverage.

    An item's marginal gain never increases. Each iteration therefore computes the overlap among the top
    candidates and keeps selecting from them while the selection beats the best non-candidate's last known gain.
    """
    uncovered, selected = snapshot(coverage.select("person", "item").distinct()), []
    item_coverage = gains = snapshot(
        uncovered.frame.groupBy("item").agg(F.count("*").alias("people"))
    ).frame
    while uncovered.rows and len(selected) < limit:
        top_items = (
            gains.orderBy(F.desc("people"), "item").limit(_MAX_CANDIDATES + 1).collect()
        )
        batch = _select_guaranteed_items(
            uncovered, [(row.item, row.people) for row in top_items]
        )
        selected += batch
        if len(selected) < limit:
            covered = uncovered.frame.where(
                F.col("item").isin([item for item, _ in batch])
            )
            uncovered = uncovered.replaced_by(
                subtract(uncovered.frame, covered, ["person"])
            )
            gains = uncovered.frame.groupBy("item").agg(F.count("*").alias("people"))
    uncovered.release()

    totals = np.cumsum([gain for _, gain in selected]).tolist()
    rows = [
        (rank, *entry, total)
        for rank, (entry, total) in enumerate(
            zip(selected, totals, strict=True), start=1
        )
    ]
    schema = "rnk int, item bigint, new_people bigint, reached bigint"
    ranking = coverage.sparkSession.createDataFrame(rows[:limit], schema)
    return item_coverage.join(F.broadcast(ranking), "item").select(
        "rnk", "item", "people", "new_people", "reached"
    )


def _select_guaranteed_items(
    uncovered: Snapshot, top_items: list[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Return the next greedy ``(item, gain)`` selections that can be determined from ``top_items`` alone."""
    candidates = [item for item, _ in top_items[:_MAX_CANDIDATES]]
    cutoffs = [(-gain, item) for item, gain in top_items[_MAX_CANDIDATES:]]
    bit = F.coalesce(
        *[
            F.when(F.col("item") == item, 1 << index)
            for index, item in enumerate(candidates)
        ]
    )
    masks = (
        uncovered.frame.where(F.col("item").isin(candidates))
        .groupBy("person")
        .agg(F.bit_or(bit).alias("mask"))
    )
    masks, counts = (
        column.to_numpy() for column in masks.groupBy("mask").count().toArrow().columns
    )

    selected = []
    while len(masks):
        neg_gain, item = min(
            (-int(counts[masks >> index & 1 == 1].sum()), item)
            for index, item in enumerate(candidates)
        )
        if any(cutoff < (neg_gain, item) for cutoff in cutoffs):
            break
        selected.append((item, -neg_gain))
        is_uncovered = masks >> candidates.index(item) & 1 == 0
        masks, counts = masks[is_uncovered], counts[is_uncovered]
    return selected
