"""Sales excluding returns, for analyzing the purchases that customers kept."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.operators.groups import subtract
from basketweave.sources.tables import read_returned_lines, read_sale_lines


def tickets_without_returns(spark: SparkSession, data_dir: str | None) -> DataFrame:
    """Select the line items of tickets that have no returns.

    Returns ``ticket``, ``pid``, ``line_number`` and ``net_paid``.
    """
    return _exclude_returned_sales(spark, data_dir, ["ticket"])


def lines_not_returned(spark: SparkSession, data_dir: str | None) -> DataFrame:
    """Exclude line items that match a return on ticket and product, keeping the rest of each ticket.

    Returns ``ticket``, ``pid``, ``line_number`` and ``net_paid``.
    """
    return _exclude_returned_sales(spark, data_dir, ["ticket", "item"])


def _exclude_returned_sales(
    spark: SparkSession, data_dir: str | None, join_keys: Sequence[str]
) -> DataFrame:
    unreturned = subtract(
        read_sale_lines(spark, data_dir),
        read_returned_lines(spark, data_dir, *join_keys),
        join_keys,
    )
    return unreturned.select(
        "ticket", F.col("item").alias("pid"), "line_number", "net_paid"
    )
