"""Mining of frequent itemsets, association rules and view sequences of any length."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.functions.measures import lift
from basketweave.operators.patterns import frequent_sequences, frequent_sets
from basketweave.operators.visits import sessionize_views
from basketweave.plans.inputs import load_ticket_item_sets, load_timed_views
from basketweave.sources.workspace import materialize


def frequent_itemsets(
    spark: SparkSession, data_dir: str | None, *, min_baskets: int = 50
) -> DataFrame:
    """Find itemsets of any size that occur in at least ``min_baskets`` tickets.

    Returns ``item_list``, ``item_count``, ``baskets`` and ``is_maximal`` (true if there is no frequent superset).
    """
    itemsets = materialize(
        frequent_sets(load_ticket_item_sets(spark, data_dir).stored(), min_baskets)
    )
    non_maximal = (
        _leave_one_out(itemsets, min_size=2)
        .select(F.col("rest").alias("items"))
        .distinct()
    )
    return itemsets.join(
        non_maximal.withColumn("contained", F.lit(True)), "items", "left"
    ).select(
        _format_item_list("items").alias("item_list"),
        F.size("items").alias("item_count"),
        F.col("cnt").alias("baskets"),
        F.col("contained").isNull().alias("is_maximal"),
    )


def itemset_rules(
    spark: SparkSession,
    data_dir: str | None,
    *,
    min_baskets: int = 50,
    min_confidence: float = 0.5
) -> DataFrame:
    """Mine association rules with two or more products in the antecedent and one in the consequent.

    Returns ``antecedent``, ``consequent``, ``baskets``, ``confidence`` and ``lift``.
    """
    baskets = load_ticket_item_sets(spark, data_dir).stored()
    itemsets = materialize(frequent_sets(baskets, min_baskets))
    item_counts = itemsets.where(F.size("items") == 1).select(F.col("items")[0], "cnt")
    joint_count = F.col("cnt")
    antecedent_count = F.col("given")
    consequent_count = F.col("wanted")
    return (
        _leave_one_out(itemsets, min_size=3)
        .join(itemsets.toDF("rest", "given"), "rest")
        .where(joint_count / antecedent_count >= min_confidence)
        .join(item_counts.toDF("removed", "wanted"), "removed")
        .select(
            _format_item_list("rest").alias("antecedent"),
            F.col("removed").alias("consequent"),
            joint_count.alias("baskets"),
            (joint_count / antecedent_count).alias("confidence"),
            lift(
                joint_count,
                antecedent_count,
                consequent_count,
                F.lit(baskets.sizes().count()),
            ).alias("lift"),
        )
    )


def frequent_view_sequences(
    spark: SparkSession,
    data_dir: str | None,
    *,
    gap_minutes: int = 30,
    min_sessions: int = 20
) -> DataFrame:
    """Find frequent product sequences, ordering products by their first view within each session.

    Returns ``item_list``, ``item_count`` and ``sessions``.
    """
    views = materialize(
        sessionize_views(
            load_timed_views(spark, data_dir), timedelta(minutes=gap_minutes)
        )
    )
    return frequent_sequences(
        views, ["viewer", "visit_start"], "click_ts", min_sessions
    ).select(
        _format_item_list("items").alias("item_list"),
        F.size("items").alias("item_count"),
        F.col("cnt").alias("sessions"),
    )


def _leave_one_out(itemsets: DataFrame, min_size: int) -> DataFrame:
    """Explode itemsets of at least ``min_size`` items into one row per ``removed`` item, with the others in ``rest``."""
    exploded = itemsets.where(F.size("items") >= min_size).withColumn(
        "removed", F.explode("items")
    )
    return exploded.select(
        "removed", F.array_remove("items", F.col("removed")).alias("rest"), "cnt"
    )


def _format_item_list(items_col: str) -> Column:
    return F.array_join(F.col(items_col).cast("array<string>"), ",")
