"""Temperature mixing: sample a token budget from several sources with flattened weights.

A source's weight is its share of all tokens raised to an exponent, then normalised. An exponent of 1 keeps the natural
mix and 0 weights all sources equally; bisection finds the exponent for a given target entropy and epoch limit.
Each source is hash-partitioned into blocks. The blocks are permuted every epoch and consumed in that
order until the source's quota is reached. Only block totals are ever sorted across a whole source.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketweave.llm.steps import DOCUMENT_KEY, identity, document_join_condition, store
from basketweave.llm.words import extract_words
from basketweave.operators.groups import join_groups, broadcast_or_salted_join
from basketweave.operators.sequencing import with_running_total
from basketweave.sources.workspace import Snapshot

_BISECTION_STEPS = 50


@dataclass(frozen=True)
class Mixture:
    """A sampled mixture of sources.

    ``sources`` lists each ``source`` with its ``source_tokens``, ``weight`` and token ``quota``. ``draws``
    has one row per sampled document and ``epoch``, with its ``source``, ``n_tokens`` and ``position``. Positions
    lie between 0 and 1. Sorted by position, any contiguous range of draws approximates the target weights.
    """

    exponent: float
    sources: DataFrame
    draws: Snapshot

    def apply(self, docs: DataFrame, *extra_cols: str) -> DataFrame:
        """Return the rows of ``docs`` once per draw. ``extra_cols`` from the draws replace columns of the same name."""
        draws = self.draws.lookup()
        sampled = docs.join(
            draws,
            document_join_condition(docs, draws)
            & docs["source"].eqNullSafe(draws["source"]),
        )
        cols_to_drop = [draws[name] for name in draws.columns if name not in extra_cols]
        return sampled.drop(
            *cols_to_drop, *[docs[name] for name in extra_cols if name in docs.columns]
        )


def mix_sources(
    docs: DataFrame,
    *,
    budget_share: float = 1.0,
    target_entropy: float = 0.98,
    max_epochs: float = 4.0,
    tokens: Column | None = None,
    block_tokens: int = 16_384,
    seed: int = 0,
) -> Mixture:
    """Sample ``budget_share`` times the total tokens in ``docs``, weighted by ``source``.

    The weights are flattened until their entropy is ``target_entropy`` times that of uniform weights, or until
    the smallest source would be repeated more than ``max_epochs`` times. Each source is within half a document of
    its quota. ``tokens`` is the document length, by default the word count plus one end token. The sample depends on
    ``seed`` but not on input order or partitioning.

    A null source is treated as a separate source, and a null text as empty. A length that is null or below 1 counts
    as 1. Rows with the same id, text and source are sampled together. Empty input produces no draws.
    """
    if not 0 < budget_share <= max_epochs or not 0 <= target_entropy <= 1:
        raise ValueError(
            "the budget must be positive and within max_epochs, and the entropy from 0 to 1"
        )
    n_tokens = (
        F.size(extract_words(F.col("text"))) + 1
        if tokens is None
        else F.greatest(tokens.cast("long"), F.lit(1))
    )
    row_sizes = docs.select(*identity(), "source", n_tokens.alias("n_tokens"))
    doc_sizes = store(
        row_sizes.groupBy(*DOCUMENT_KEY, "source").agg(
            F.sum("n_tokens").alias("n_tokens")
        )
    )
    source_totals = doc_sizes.frame.groupBy("source").agg(
        F.sum("n_tokens").alias("source_tokens")
    )

    # Safe to collect for any number of sources: N tokens allow fewer than sqrt(2 N) distinct totals.
    histogram = (
        source_totals.groupBy("source_tokens")
        .count()
        .toArrow()
        .sort_by("source_tokens")
    )
    sizes, counts = (column.to_numpy().astype(float) for column in histogram.columns)
    exponent = choose_exponent(sizes, counts, budget_share, target_entropy, max_epochs)
    weight = F.pow("source_tokens", exponent) / float(counts @ sizes**exponent or 1)
    target_tokens = F.round(weight * float(budget_share * (counts @ sizes)))
    quota = F.least(target_tokens, F.col("source_tokens") * float(max_epochs)).cast(
        "long"
    )
    sources = store(
        source_totals.select("*", weight.alias("weight"), quota.alias("quota"))
    )
    draws = store(_sample_documents(doc_sizes, sources, block_tokens, seed))
    doc_sizes.release()
    return Mixture(exponent, sources.frame, draws)


def choose_exponent(
    sizes: np.ndarray,
    counts: np.ndarray,
    budget_share: float,
    target_entropy: float,
    max_epochs: float,
) -> float:
    """Find the exponent for ``counts[i]`` sources of ``sizes[i]`` tokens. Raising it lowers entropy and repetition."""
    if len(sizes) < 2:
        return 1.0

    def get_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (counts @ sizes**exponent)

    def within_target_entropy(exponent: float) -> bool:
        return -counts @ (
            get_weights(exponent) * np.log(get_weights(exponent))
        ) <= target_entropy * math.log(counts.sum())

    def within_max_epochs(exponent: float) -> bool:
        return (
            budget_share * (counts @ sizes) * get_weights(exponent) / sizes
        ).max() <= max_epochs

    return max(
        _find_min_exponent(within_target_entropy), _find_min_exponent(within_max_epochs)
    )


def _find_min_exponent(predicate: Callable[[float], bool]) -> float:
    """Bisect for the smallest exponent that satisfies a monotonic ``predicate``. Return 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def _sample_documents(
    doc_sizes: Snapshot, sources: Snapshot, block_tokens: int, seed: int
) -> DataFrame:
    doc_hash = F.xxhash64(F.lit(seed), *DOCUMENT_KEY)
    block = F.pmod(doc_hash, F.ceil(F.col("source_tokens") / block_tokens))
    bucketed = (
        broadcast_or_salted_join(doc_sizes.frame, sources, ["source"], DOCUMENT_KEY)
        .where(F.col("quota") > 0)
        .withColumn("block", block)
    )

    blocks = bucketed.groupBy("source", "block", "source_tokens", "quota").agg(
        F.sum("n_tokens").alias("size")
    )
    epochs = F.sequence(
        F.lit(0), F.ceil(F.col("quota") / F.col("source_tokens")).cast("int") - 1
    )
    block_epochs = store(blocks.withColumn("epoch", F.explode(epochs)))
    permutation = [
        "epoch",
        F.xxhash64(F.lit(seed), "source", "epoch", "block"),
        "block",
    ]
    ordered = with_running_total(
        block_epochs.frame,
        ["source"],
        permutation,
        F.col("size"),
        at_most=block_epochs.rows,
    )
    block_offset = (F.col("running_total") - F.col("size")).alias("spent")
    schedule = ordered.where(block_offset < F.col("quota")).select(
        "source", "block", "epoch", block_offset
    )

    block_window = Window.partitionBy("source", "block").orderBy(
        doc_hash, *DOCUMENT_KEY
    )
    with_midpoints = bucketed.withColumn(
        "middle", F.sum("n_tokens").over(block_window) - F.col("n_tokens") / 2
    )
    position = ((F.col("spent") + F.col("middle")) / F.col("quota")).alias("position")
    sampled = join_groups(with_midpoints, schedule, ["source", "block"]).where(
        position < 1
    )
    return sampled.select(
        *DOCUMENT_KEY, "source", "n_tokens", "weight", "epoch", position
    )
