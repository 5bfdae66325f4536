"""Compute item embeddings by smoothing a random projection over the baskets (based on Chen et al., 2019)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketweave.operators.baskets import Baskets
from basketweave.operators.blocks import BLOCK, with_blocks
from basketweave.operators.pair_counts import count_items
from basketweave.sources.workspace import materialize, snapshot


def embed_items(
    baskets: Baskets, dimensions: int, num_iterations: int, seed: int = 0
) -> DataFrame:
    """Return each ``item`` in the item sets with its ``support`` and an L2-normalized ``embedding``.

    Embeddings are initialized randomly. Each iteration averages the item vectors per basket, then sums the
    basket vectors per item, so co-occurring items become more similar. Items are weighted by
    ``1 / sqrt(support)``, which keeps popular items from collapsing all embeddings to one point.
    """
    dims = F.sequence(F.lit(1), F.lit(dimensions))
    random_vector = F.transform(
        dims, lambda dim: F.xxhash64(F.lit(seed), dim, "item") / 2.0**63
    )
    sums = F.array(
        *[
            F.expr(f"sum(double(pooled[{dim}]) + coalesce(rest[{dim}], 0D))")
            for dim in range(dimensions)
        ]
    )
    baskets = baskets.stored()
    vectors = snapshot(
        _with_unit_embedding(count_items(baskets), random_vector),
        entries=F.zeroifnull(F.sum("support")),
    )
    blocks = with_blocks(
        baskets.narrow, baskets.keys, vectors.measures["entries"]
    ).select(BLOCK, "items")
    block_items = materialize(
        blocks.select(BLOCK, F.explode("items").alias("item")).distinct()
    )
    for _ in range(num_iterations):
        weighted = vectors.frame.select(
            "item", "embedding", (1 / F.sqrt("support")).alias("weight")
        )
        cogrouped = blocks.groupBy(BLOCK).cogroup(
            block_items.join(weighted.hint("merge"), "item").groupBy(BLOCK)
        )
        partial_sums = cogrouped.applyInArrow(
            _pool_block,
            weighted.selectExpr("item", "embedding pooled", "embedding rest").schema,
        )
        if baskets.wide is not None:
            partial_sums = partial_sums.unionByName(
                _pool_wide(baskets, weighted, dimensions)
            )
        # Each item has one row per block, so map-side aggregation would only widen floats to doubles.
        summed = (
            partial_sums.repartition("item").groupBy("item").agg(sums.alias("pooled"))
        )
        with_support = summed.join(vectors.frame.select("item", "support"), "item")
        vectors = vectors.replaced_by(
            _with_unit_embedding(with_support, F.col("pooled"))
        )
    return vectors.frame


def _pool_block(baskets: pa.Table, vectors: pa.Table) -> pa.Table:
    """Sum the mean vectors of the baskets that contain each ``item`` within one block.

    The sum is split into the float32 ``pooled`` and its rounding residual ``rest``, so results don't depend on
    block assignment. In a large table most items occur in only one basket per block, in which case ``rest`` is null.
    """
    item_arrays = baskets["items"].combine_chunks()
    items = vectors["item"].combine_chunks()
    basket_index = pc.list_parent_indices(item_arrays).to_numpy()
    item_index = pc.index_in(item_arrays.flatten(), items).to_numpy()
    weights = (
        vectors["weight"].to_numpy()[item_index]
        / item_arrays.value_lengths().to_numpy()[basket_index]
    )
    embeddings = (
        pc.list_flatten(vectors["embedding"]).to_numpy().reshape(len(items), -1)
    )
    pooled = np.empty(embeddings.shape)
    for dim, values in enumerate(embeddings.T):
        means = np.bincount(
            basket_index, np.ascontiguousarray(values)[item_index] * weights
        ).astype(np.float32)
        pooled[:, dim] = np.bincount(item_index, means[basket_index])
    offsets = pa.array(np.arange(len(items) + 1) * pooled.shape[1], pa.int32())
    rounded = pooled.astype(np.float32)
    errors = np.subtract(pooled, rounded, out=pooled).astype(np.float32)
    residuals = pc.if_else(
        errors.any(axis=1), pa.ListArray.from_arrays(offsets, errors.ravel()), None
    )
    return pa.table(
        {
            "item": items,
            "pooled": pa.ListArray.from_arrays(offsets, rounded.ravel()),
            "rest": residuals,
        }
    )


def _pool_wide(baskets: Baskets, vectors: DataFrame, dimensions: int) -> DataFrame:
    """Compute the equivalent of :func:`_pool_block` for wide baskets, keeping them distributed across the cluster."""
    keys, dims = list(baskets.keys), range(dimensions)
    mean = F.array(
        *[
            F.avg(F.col("embedding")[dim] * F.col("weight")).cast("float")
            for dim in dims
        ]
    )
    means = snapshot(
        baskets.wide.join(vectors, "item").groupBy(*keys).agg(mean.alias("mean"))
    )
    total = F.array(*[F.sum(F.col("mean")[dim]) for dim in dims])
    totals = (
        baskets.wide.join(means.lookup(), keys)
        .groupBy("item")
        .agg(total.alias("total"))
    )
    residuals = F.transform("total", lambda x: (x - x.cast("float")).cast("float"))
    return totals.select(
        "item",
        F.col("total").cast("array<float>").alias("pooled"),
        residuals.alias("rest"),
    )


def _with_unit_embedding(items: DataFrame, vector: Column) -> DataFrame:
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x))
    unit_vector = F.transform("vector", lambda x: (x / F.col("length")).cast("float"))
    with_norm = items.withColumn("vector", vector).withColumn("length", norm)
    return with_norm.select("item", "support", unit_vector.alias("embedding"))
