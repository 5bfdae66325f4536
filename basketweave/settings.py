"""Size thresholds for selecting query plans. They affect performance and memory usage, never results.

Each is a standard Spark configuration property and can be set with ``--conf`` or ``spark.conf.set``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer Spark configuration property with a default value."""

    key: str
    default: int

    def of(self, df_or_session: DataFrame | SparkSession) -> int:
        """Return the configured value for a SparkSession or a DataFrame's session."""
        spark = (
            df_or_session.sparkSession
            if isinstance(df_or_session, DataFrame)
            else df_or_session
        )
        return int(spark.conf.get(self.key, str(self.default)))


# Baskets above this row count stay distributed and are never collected into an array.
WIDE_BASKET_ROWS = Setting("spark.basketweave.wideBasketRows", 1024)

# Number of items per side of a tile, the unit of pair generation for wide baskets.
TILE_ITEMS = Setting("spark.basketweave.tileItems", 256)

# Maximum rows per window partition. Larger groups are split into blocks of this size.
BLOCK_ROWS = Setting("spark.basketweave.blockRows", 50_000)

# Approximate entries per block when processing baskets that need a large value for each item.
BLOCK_ENTRIES = Setting("spark.basketweave.blockEntries", 2_000_000)

# Target number of pairs aggregated per task, applied when the total is several times larger.
TASK_PAIRS = Setting("spark.basketweave.taskPairs", 2_000_000)

# A table of known size is broadcast only if it is within both limits; otherwise it is shuffled.
BROADCAST_ROWS = Setting("spark.basketweave.broadcastRows", 1_000_000)
BROADCAST_BYTES = Setting("spark.basketweave.broadcastBytes", 32 * 1024 * 1024)

# Approximate maximum number of bytes read from a feed per micro-batch.
BATCH_BYTES = Setting("spark.basketweave.batchBytes", 8 * 1024**3)

# Built-in Spark settings and their defaults.
SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)
WINDOW_LIMIT_ROWS = Setting("spark.sql.optimizer.windowGroupLimitThreshold", 1000)
