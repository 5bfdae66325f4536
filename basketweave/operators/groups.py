"""Operations on keyed groups of rows: skew-aware joins, anti joins and detection of oversized groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from basketweave import settings
from basketweave.functions.caps import num_pairs
from basketweave.sources.workspace import Snapshot, materialize, snapshot

GROUP_ROWS = "group_rows"


def join_groups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    never_null: Sequence[str] = (),
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, so null keys match as they do in ``groupBy``.

    Keys in ``never_null`` use plain equality, which lets Spark build a smaller hash table for a single numeric key.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        (
            F.col(key) == F.col(alias)
            if key in never_null
            else F.col(key).eqNullSafe(F.col(alias))
        )
        for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run a salted :func:`join_groups`, distributing each key's rows across tasks by a hash of ``salt_cols``.

    Each ``lookup`` row is replicated only for the salts that occur with its key, so no skew statistics are needed.
    """
    salted = df.withColumn(
        "_salt",
        F.pmod(F.xxhash64(*salt_cols), F.lit(settings.SHUFFLE_PARTITIONS.of(df))),
    )
    replicated = join_groups(salted.select(*on, "_salt").distinct(), lookup, on)
    return join_groups(salted, replicated, [*on, "_salt"], how).drop("_salt")


def broadcast_or_salted_join(
    df: DataFrame,
    lookup: Snapshot,
    on: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    *,
    costly: bool = False,
) -> DataFrame:
    """Run :func:`join_groups` as a broadcast join if ``lookup`` is small, or as a salted join otherwise.

    A salted join reads ``df`` twice. Set ``costly`` to materialize it first if it is expensive to recompute.
    """
    if lookup.is_small():
        return join_groups(df, F.broadcast(lookup.frame), on, how)
    return join_salted(
        materialize(df) if costly else df, lookup.frame, on, salt_cols, how
    )


def split_by_size(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into the rows of groups with at most ``max_rows`` rows and the rows of oversized groups.

    Runs one pre-aggregated count over the key columns. The second DataFrame includes the group size
    as ``group_rows``. It is None if there are no oversized groups, so the caller can skip that
    branch of its plan.
    """
    return _split_oversized(df, keys, _find_oversized_groups(df, keys, max_rows))


def split_and_count_pairs(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None, int]:
    """Split like :func:`split_by_size` and, in the same pass, count the row pairs within the smaller groups."""
    size = F.col(GROUP_ROWS)
    observation = Observation()
    pair_count = F.sum(F.when(size <= max_rows, num_pairs(size))).alias("pairs")
    sizes = df.groupBy(*keys).agg(F.count("*").alias(GROUP_ROWS))
    # Spark drops an observation if its plan turns out to be empty. A sentinel row with a null size prevents that.
    with_sentinel = sizes.unionByName(
        df.sparkSession.range(0, 1, 1, 1).select(), allowMissingColumns=True
    )
    oversized = snapshot(
        with_sentinel.observe(observation, pair_count).where(size > max_rows)
    )
    return *_split_oversized(df, keys, oversized), observation.get["pairs"] or 0


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    reread: bool = False,
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` table with at most one row per key. Null keys never match.

    The lookup table is counted, and broadcast if it is small. Otherwise only its hot-key rows are broadcast,
    so skewed keys are joined without a shuffle and only evenly distributed keys are shuffled. In that case,
    ``reread`` materializes the result so that later reads don't repeat the shuffle.
    """
    on, lookup_snapshot = list(on), snapshot(lookup)
    if lookup_snapshot.is_small():
        return facts.join(lookup_snapshot.lookup(), on, how)
    hot_keys = _find_oversized_groups(facts, on, settings.BLOCK_ROWS.of(facts)).lookup()
    hot_lookup = snapshot(
        lookup_snapshot.frame.join(hot_keys, on, "left_semi")
    ).lookup()
    hot_joined = join_groups(facts, hot_keys, on, "left_semi").join(hot_lookup, on, how)
    joined = (
        join_groups(facts, hot_keys, on, "left_anti")
        .join(lookup_snapshot.frame, on, how)
        .unionByName(hot_joined)
    )
    return materialize(joined) if reread else joined


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Drop most groups of ``df`` whose ``keys`` are not in ``keys_df``, without shuffling ``df``.

    Uses a Bloom filter, so every matching group is kept in full, possibly along with a few false positives.
    The bitmap has a fixed number of words, which bounds the broadcast size regardless of the number of keys.
    """
    word_index = F.pmod(
        F.shiftright(F.xxhash64(*keys), 6),
        F.lit(max(settings.BROADCAST_ROWS.of(df), 1)),
    )
    bit = F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        F.xxhash64(*keys).bitwiseAND(63).cast("int"),
    )
    cast_keys = keys_df.select(
        *[F.col(key).cast(df.schema[key].dataType) for key in keys]
    )
    bitmap = cast_keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(bit) != 0)
    return df.join(F.broadcast(bitmap), is_set, "left_semi")


def subtract(df: DataFrame, exclusions: DataFrame, on: Sequence[str]) -> DataFrame:
    """Anti join ``df`` against ``exclusions`` using the columns in ``on``.

    Join on the key to remove whole groups, or on key and value to remove records. Unlike
    ``DataFrame.subtract`` it preserves duplicates, and unlike ``exceptAll`` one match removes every
    copy. Nulls never match.
    """
    return join_lookup(df, exclusions.select(*on).distinct(), on, "left_anti").select(
        *df.columns
    )


def _split_oversized(
    df: DataFrame, keys: Sequence[str], oversized: Snapshot
) -> tuple[DataFrame, DataFrame | None]:
    if not oversized.rows:
        return df, None
    lookup = oversized.lookup()
    return join_groups(df, lookup, keys, "left_anti"), join_groups(df, lookup, keys)


def _find_oversized_groups(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> Snapshot:
    return snapshot(
        df.groupBy(*keys)
        .agg(F.count("*").alias(GROUP_ROWS))
        .where(F.col(GROUP_ROWS) > max_rows)
    )
