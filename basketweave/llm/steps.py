"""Helpers for materializing pipeline steps and joining their results back to the documents."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.sources.workspace import Snapshot, snapshot

# Composite key that identifies documents even when ids are null or duplicated.
DOCUMENT_KEY = ["doc_id", "text_hash"]

# Text-processing steps handle large rows, so keep batches small and clean up shuffle files on completion.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 * 1024 * 1024),
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
}


@contextmanager
def step_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the Spark config for text-processing steps, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in _STEP_SETTINGS}
    try:
        for key, value in _STEP_SETTINGS.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def store(df: DataFrame, **metrics: Column) -> Snapshot:
    """Materialize ``df`` to shared storage so that it survives executor loss."""
    with step_settings(df.sparkSession):
        return snapshot(df, **metrics)


def identity() -> list[Column]:
    """Return the column expressions that make up ``DOCUMENT_KEY``."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def document_join_condition(docs: DataFrame, lookup_df: DataFrame) -> Column:
    """Build the condition for joining ``docs`` to a table keyed by ``DOCUMENT_KEY``, ignoring other columns."""
    return docs["doc_id"].eqNullSafe(lookup_df["doc_id"]) & (
        F.xxhash64(docs["text"]) == lookup_df["text_hash"]
    )


def exclude_documents(docs: DataFrame, exclusions: Snapshot) -> DataFrame:
    """Anti-join ``docs`` to ``exclusions`` on ``DOCUMENT_KEY``. Texts are shuffled only if ``exclusions`` is large."""
    lookup_df = exclusions.lookup()
    return docs.join(lookup_df, document_join_condition(docs, lookup_df), "left_anti")
