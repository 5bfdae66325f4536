"""Item pairs for baskets too wide to collect into an array, such as a crawler's views of the whole catalogue.

A wide basket is stored as *cells* of a sparse basket-item matrix: one row per distinct ``item``, with its
count in ``copies``. The number of pairs is quadratic, so they are looked up with joins wherever possible.
Pairs are enumerated only when they can affect the result, in small tiles distributed across the cluster.
"""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketweave import settings
from basketweave.functions.caps import num_pairs
from basketweave.operators.groups import GROUP_ROWS, join_groups
from basketweave.operators.sequencing import top_k
from basketweave.sources.workspace import Snapshot, can_broadcast, materialize, snapshot

# Upper bounds are scaled by this factor so that floating-point error never makes them too low.
_TOLERANCE_FACTOR = 1 + 1e-9

# Maximum number of item masses (squared L2 norms) to broadcast when the full table is too large.
_MAX_HEAVY_ITEMS = 100_000


class WideBaskets:
    """Sparse representation of wide baskets, with pairs counted separately for each ``per`` group.

    ``cells`` has the ``keys`` columns, ``group_rows``, ``item``, ``copies`` and optionally ``detail``.
    ``per`` is a subset of ``keys``.
    """

    def __init__(self, cells: DataFrame, keys: Sequence[str], per: Sequence[str] = ()):
        self.cells = cells
        self.keys = list(keys)
        self.per = list(per)
        self._fields = [
            name for name in ("item", "copies", "detail") if name in cells.columns
        ]

    def pairs(self, with_self: bool = False) -> DataFrame:
        """Return all item pairs in each basket; see :meth:`Baskets.pairs` for the schema."""
        cell = F.struct(*self._fields)
        self_pair_cells = (
            self.cells if with_self else self.cells.where(F.col("copies") > 1)
        )
        cross_pairs = self._tiled_pairs(self.cells.withColumn("_pull", F.lit(1.0)))
        return self._as_pairs(
            cross_pairs.unionByName(
                self_pair_cells.select(
                    *self.keys, cell.alias("_one"), cell.alias("_two")
                )
            )
        )

    def with_leaders(
        self, k: int, order_by: Sequence[str], *group_exprs: Column
    ) -> "WideBaskets":
        """Return the same baskets with :meth:`possible_pairs` restricted to pairs that contain a leader.

        Items with identical counts in the same wide baskets get the same pair counts from those baskets. The
        leaders are the first ``k`` of each such group by the tie-breaker ``order_by``; the rest can only outrank
        them if other baskets add to their counts. Items that differ in ``group_exprs`` are grouped separately.
        """
        cell_json = F.to_json(F.struct(*self.keys, "copies"))
        signature = F.struct(
            *[F.bit_xor(F.xxhash64(F.lit(seed), cell_json)) for seed in (0, 1)],
            *group_exprs,
        )
        items = self.cells.groupBy(*self.per, *order_by).agg(
            signature.alias("_company")
        )
        leaders = top_k(items, [*self.per, "_company"], order_by, k).select(
            *self.per, "item", "rnk"
        )
        flagged = join_groups(
            self.cells, leaders, [*self.per, "item"], "left"
        ).withColumn("_trails", F.isnull("rnk"))
        return WideBaskets(materialize(flagged.drop("rnk")), self.keys, self.per)

    def holding(self, candidates: DataFrame) -> DataFrame:
        """Return one row for each row of ``candidates`` and each basket that contains its pair.

        The item with the lower mass in wide baskets is joined first, so pairs that include a
        very frequent item don't fan out to every basket.
        """
        low_first = F.col("_low_mass") <= F.col("_high_mass")
        probes = self._with_masses(candidates, "inner").select(
            *candidates.columns,
            F.when(low_first, F.col("low")).otherwise(F.col("high")).alias("_start"),
            F.when(low_first, F.col("high")).otherwise(F.col("low")).alias("_other"),
        )
        first_matches = join_groups(
            probes,
            self._cells_as("_start", "_one"),
            [*self.per, "_start"],
            never_null=["_start"],
        )
        pair_matches = join_groups(
            first_matches, self._cells_as("_other", "_two"), [*self.keys, "_other"]
        )
        return self._as_pairs(pair_matches.drop("_start", "_other")).where(
            F.col("weight") > 0
        )

    def within_reach(self, counts: DataFrame, threshold: Column) -> DataFrame:
        """Filter ``counts`` to rows whose ``cnt`` could reach ``threshold`` once wide baskets are included.

        Wide baskets add at most the geometric mean of the items' masses (the Cauchy-Schwarz inequality), and at
        most either item's mass times the other's maximum count in a basket. If the mass table is too large to
        broadcast, pairs are pruned using upper bounds on the masses before the join.
        """
        low_mass = F.col("_low_mass")
        high_mass = F.col("_high_mass")
        max_added = F.least(
            F.sqrt(low_mass * high_mass),
            low_mass * F.col("_high_peak"),
            high_mass * F.col("_low_peak"),
        )
        can_meet_threshold = (
            F.col("cnt") + F.zeroifnull(max_added)
        ) * _TOLERANCE_FACTOR >= threshold
        if not self._masses.is_small():
            counts = (
                self._with_mass_bounds(counts)
                .where(can_meet_threshold)
                .select(*counts.columns)
            )
        return (
            self._with_masses(counts, "left")
            .where(can_meet_threshold)
            .select(*counts.columns)
        )

    def possible_pairs(self, threshold: Column) -> DataFrame:
        """Return a superset, with duplicates, of the pairs that reach ``threshold`` in wide baskets alone.

        Uses prefix filtering with L2 norms (Anastasiu and Karypis, 2014). Baskets are bucketed by
        size, and a cell's *cumulative mass* is its item's mass in that bucket and all wider ones. A
        pair's count is at most the geometric mean of the two cumulative masses in the narrowest basket
        that contains both items, so it only needs to be found there. Cumulative masses are smallest in the
        widest baskets, which therefore generate few or no pairs. If ``threshold`` varies by item, a pair's
        threshold is the geometric mean of its items' thresholds.
        """
        repeated = self.cells.where(F.col("copies") > 1)
        self_pairs = repeated.select(
            *self.per, F.col("item").alias("low"), F.col("item").alias("high")
        )
        bucket_keys = [*self.per, "item", "_class"]
        bucketed = self.cells.withColumn("_class", F.floor(F.log2(GROUP_ROWS)))
        cumulative_mass = F.sum("_mass").over(
            Window.partitionBy(*self.per, "item").orderBy(F.desc("_class"))
        )
        scores = snapshot(
            bucketed.groupBy(*bucket_keys)
            .agg(_mass().alias("_mass"), F.max(threshold).alias("_needed"))
            .select(
                *bucket_keys,
                (cumulative_mass * _TOLERANCE_FACTOR / F.col("_needed")).alias("_pull"),
            ),
            enough=F.max("_pull") >= 1,
        )
        if not scores.measures["enough"]:
            return self_pairs
        cross_pairs = self._as_pairs(
            self._tiled_pairs(
                materialize(join_groups(bucketed, scores.lookup(), bucket_keys))
            )
        )
        return self_pairs.unionByName(cross_pairs.select(*self.per, "low", "high"))

    def pairs_with_smallest(self, k: int, where: Column) -> DataFrame:
        """Pair the ``k`` smallest items of each basket matching ``where`` with its other items, keeping duplicates."""
        cells = self.cells.where(where).select(*self.keys, "item")
        smallest = top_k(cells, self.keys, ["item"], k).select(
            *self.keys, F.col("item").alias("low")
        )
        paired = join_groups(
            cells.withColumnRenamed("item", "high"),
            snapshot(smallest).lookup(),
            self.keys,
        )
        return paired.where(F.col("low") < F.col("high")).select(
            *self.per, "low", "high"
        )

    def partners_of(self, item_ids: Column) -> DataFrame:
        """See :meth:`Baskets.partners_of`."""
        targets = self.cells.where(F.array_contains(item_ids, F.col("item"))).select(
            *self.keys, "item", "copies"
        )
        partners = self.cells.select(
            *self.keys, F.col("item").alias("partner"), F.col("copies").alias("_other")
        )
        weight = _pair_weight(
            F.col("item") == F.col("partner"), F.col("copies"), F.col("_other")
        )
        paired = join_groups(partners, snapshot(targets).lookup(), self.keys)
        return paired.select(
            *self.keys, "item", "partner", weight.alias("weight")
        ).where(F.col("weight") > 0)

    @cached_property
    def _masses(self) -> Snapshot:
        by_item = self.cells.groupBy(*self.per, "item")
        item_stats = by_item.agg(
            _mass().alias("_mass"),
            F.max("copies").alias("_peak"),
            F.count("*").alias("_cells"),
        )
        return snapshot(item_stats, cells=F.zeroifnull(F.sum("_cells"))).select(
            *self.per, "item", "_mass", "_peak"
        )

    def _with_masses(self, pairs: DataFrame, how: str) -> DataFrame:
        masses = self._masses.frame
        return self._join_masses(
            pairs,
            (
                F.broadcast(masses)
                if self._masses.is_small()
                else _prevent_broadcast(masses)
            ),
            how,
        )

    def _with_mass_bounds(self, pairs: DataFrame) -> DataFrame:
        """Add upper bounds without a shuffle: broadcast the largest masses and use their minimum for other items."""
        masses = self._masses.frame
        max_rows_by_size = settings.BROADCAST_BYTES.of(masses) // (
            8 * len(masses.columns)
        )
        limit = max(
            min(_MAX_HEAVY_ITEMS, settings.BROADCAST_ROWS.of(masses), max_rows_by_size),
            1,
        )
        heavy_items = snapshot(
            masses.orderBy(F.desc("_mass")).limit(limit),
            lightest=F.zeroifnull(F.min("_mass")),
        )
        mass_bound = heavy_items.measures["lightest"]
        bounded = self._join_masses(pairs, F.broadcast(heavy_items.frame), "left")
        bounded = bounded.fillna(mass_bound, ["_low_mass", "_high_mass"])
        return bounded.fillna(
            math.ceil(math.sqrt(mass_bound)), ["_low_peak", "_high_peak"]
        )

    def _join_masses(self, pairs: DataFrame, masses: DataFrame, how: str) -> DataFrame:
        for side in ("low", "high"):
            renamed = masses.withColumnsRenamed(
                {"item": side, "_mass": f"_{side}_mass", "_peak": f"_{side}_peak"}
            )
            pairs = join_groups(
                pairs, renamed, [*self.per, side], how, never_null=[side]
            )
        return pairs

    def _cells_as(self, item_alias: str, cell_alias: str) -> DataFrame:
        """Return the cells aliased as one side of a join in :meth:`holding`.

        Without a shuffle, one task holds the cells twice and the masses twice, so all four share one broadcast limit.
        """
        cells = self.cells.select(
            *self.keys,
            F.col("item").alias(item_alias),
            F.struct(*self._fields).alias(cell_alias),
        )
        broadcast_rows = 2 * (self._masses.measures["cells"] + self._masses.rows)
        return (
            cells
            if can_broadcast(cells, broadcast_rows, len(self.cells.columns))
            else _prevent_broadcast(cells)
        )

    def _as_pairs(self, df: DataFrame) -> DataFrame:
        """Convert the unordered cell structs ``_one`` and ``_two`` into ordered pair columns."""
        left, right = F.col("_one"), F.col("_two")
        is_ordered = left["item"] <= right["item"]
        columns = {
            "low": F.least(left["item"], right["item"]),
            "high": F.greatest(left["item"], right["item"]),
            "weight": _pair_weight(
                left["item"] == right["item"], left["copies"], right["copies"]
            ),
        }
        if "detail" in self._fields:
            columns["low_detail"] = F.when(is_ordered, left["detail"]).otherwise(
                right["detail"]
            )
            columns["high_detail"] = F.when(is_ordered, right["detail"]).otherwise(
                left["detail"]
            )
        return df.withColumns(columns).drop("_one", "_two")

    def _tiled_pairs(self, cells: DataFrame) -> DataFrame:
        """Return each unordered pair of distinct cells in a basket whose ``_pull`` scores multiply to at least 1.

        Cells are grouped into bands by score, and each band is hashed into chunks of about ``TILE_ITEMS`` cells.
        A tile pairs two chunks of one basket and is skipped if its bands' maximum scores multiply to less than 1.
        Non-leader cells go in odd-numbered bands, and tiles between two such bands are skipped too.
        """
        band_keys = [*self.keys, "_band"]
        non_leader_flag = (
            F.col("_trails").cast("int") if "_trails" in cells.columns else F.lit(0)
        )
        banded = cells.withColumn(
            "_band", 2 * F.floor(F.log2("_pull")) + non_leader_flag
        )
        chunk_count = F.ceil(F.count("*") / settings.TILE_ITEMS.of(cells))
        bands = snapshot(
            banded.groupBy(*band_keys).agg(
                chunk_count.alias("_chunks"), F.max("_pull").alias("_top")
            )
        )
        chunks = (
            join_groups(banded, bands.lookup(), band_keys)
            .groupBy(
                *band_keys,
                "_top",
                F.pmod(F.xxhash64("item"), F.col("_chunks")).alias("_chunk"),
            )
            .agg(
                F.collect_list(
                    F.struct(F.struct(*self._fields).alias("cell"), "_pull")
                ).alias("_cells")
            )
        )

        same_band = F.col("_band") == F.col("_far_band")
        right_chunk_ids = F.sequence(
            F.when(same_band, F.col("_chunk")).otherwise(0), F.col("_far_chunks") - 1
        )
        chunk_pairs = (
            join_groups(chunks, self._far_side(bands.lookup()), self.keys)
            .where(
                (F.col("_band") <= F.col("_far_band"))
                & (F.col("_top") * F.col("_far_top") >= 1)
            )
            .where(F.col("_band") * F.col("_far_band") % 2 == 0)
            .select(
                *band_keys,
                "_chunk",
                "_cells",
                "_far_band",
                F.explode(right_chunk_ids).alias("_far_chunk"),
            )
        )
        right_chunk_keys = [*self.keys, "_far_band", "_far_chunk"]
        tiles = join_groups(chunk_pairs, self._far_side(chunks), right_chunk_keys)

        # Use a fixed partition count: the data is small before the explode, so AQE would coalesce the partitions.
        repartitioned = tiles.repartition(
            settings.SHUFFLE_PARTITIONS.of(cells), *right_chunk_keys, "_band", "_chunk"
        )
        left, right = F.col("_near"), F.col("_far")
        on_diagonal = same_band & (F.col("_chunk") == F.col("_far_chunk"))
        return (
            repartitioned.withColumn("_near", F.explode("_cells"))
            .withColumn("_far", F.explode("_far_cells"))
            .where(left["_pull"] * right["_pull"] >= 1)
            .where(~on_diagonal | (left["cell"]["item"] < right["cell"]["item"]))
            .select(*self.keys, left["cell"].alias("_one"), right["cell"].alias("_two"))
        )

    def _far_side(self, df: DataFrame) -> DataFrame:
        return df.toDF(
            *[name if name in self.keys else f"_far{name}" for name in df.columns]
        )


def _prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, as Spark decides to broadcast by on-disk size, a small fraction of in-memory size."""
    return df.hint("merge")


def _mass() -> Column:
    """Return an item's mass: the squared L2 norm of its per-basket counts. For item sets, this is its basket count."""
    return F.sum(F.col("copies").cast("double") * F.col("copies"))


def _pair_weight(
    is_self_pair: Column, left_count: Column, right_count: Column
) -> Column:
    return F.when(is_self_pair, num_pairs(left_count)).otherwise(
        left_count * right_count
    )
