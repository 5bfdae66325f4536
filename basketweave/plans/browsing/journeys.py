"""Session and sequence analysis of product page views and purchases."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.functions.ordering import order_pair_as_text
from basketweave.operators.baskets import item_sets
from basketweave.operators.follow_ups import count_follow_ups
from basketweave.operators.groups import broadcast_or_salted_join
from basketweave.operators.pair_counts import aggregate_frequent_pairs
from basketweave.operators.sequencing import with_previous
from basketweave.operators.visits import sessionize_views
from basketweave.plans.inputs import load_timed_views
from basketweave.sources.tables import read_sale_lines
from basketweave.sources.workspace import materialize, snapshot


def session_view_pairs(
    spark: SparkSession,
    data_dir: str | None,
    *,
    gap_minutes: int = 30,
    min_sessions: int = 20
) -> DataFrame:
    """Count product pairs co-viewed within a session rather than over a user's whole history.

    Returns ``pid1``, ``pid2``, the number of ``sessions`` that contain both, and their distinct ``users``.
    """
    views = sessionize_views(
        load_timed_views(spark, data_dir), timedelta(minutes=gap_minutes)
    )
    sessions = (
        item_sets(materialize(views.drop("click_ts")), ["viewer", "visit_start"])
        .without_singles()
        .stored()
    )
    counts = aggregate_frequent_pairs(
        sessions, min_sessions, users=F.count_distinct("viewer")
    )
    return order_pair_as_text(counts.withColumnRenamed("cnt", "sessions"))


def next_view_transitions(
    spark: SparkSession, data_dir: str | None, *, gap_minutes: int = 30
) -> DataFrame:
    """Count transitions between consecutively viewed products within a session.

    Returns ``from_pid``, ``to_pid``, ``cnt`` and the transition ``probability`` given ``from_pid``.
    """
    # No need to deduplicate: duplicate views are adjacent and have the same item, so they produce no transition.
    transitions = (
        with_previous(
            load_timed_views(spark, data_dir), ["viewer"], ["click_ts", "item"]
        )
        .where(F.col("item") != F.col("previous.item"))
        .where(
            F.col("click_ts") - F.col("previous.click_ts")
            <= F.lit(timedelta(minutes=gap_minutes))
        )
        .select(F.col("previous.item").alias("from_pid"), F.col("item").alias("to_pid"))
    )
    counts = materialize(
        transitions.groupBy("from_pid", "to_pid").agg(F.count("*").alias("cnt"))
    )
    outgoing_totals = snapshot(
        counts.groupBy("from_pid").agg(F.sum("cnt").alias("leaving"))
    )
    return broadcast_or_salted_join(
        counts, outgoing_totals, ["from_pid"], ["to_pid"]
    ).select(
        "from_pid",
        "to_pid",
        "cnt",
        (F.col("cnt") / F.col("leaving")).alias("probability"),
    )


def viewed_then_bought(
    spark: SparkSession,
    data_dir: str | None,
    *,
    within_hours: int = 168,
    min_customers: int = 3
) -> DataFrame:
    """Pair online views with the same customer's store purchases in the next ``within_hours`` hours.

    Returns ``viewed_pid``, ``bought_pid`` and the number of distinct ``customers`` who did both.
    """
    views = load_timed_views(spark, data_dir).toDF("person", "item", "time")
    sale_columns = ("customer", "item", "sold_ts")
    sales = (
        read_sale_lines(spark, data_dir, *sale_columns)
        .select(*sale_columns)
        .toDF("person", "item", "time")
    )
    counts = count_follow_ups(
        views, sales, timedelta(hours=within_hours), min_customers
    )
    return counts.toDF("viewed_pid", "bought_pid", "customers")


def bought_then_bought(
    spark: SparkSession,
    data_dir: str | None,
    *,
    within_days: int = 14,
    min_customers: int = 5
) -> DataFrame:
    """Pair purchases with the same customer's follow-up purchases on the next ``within_days`` days.

    Captures refills and accessories that never share a ticket with the original purchase. Returns ``first_pid``,
    ``later_pid`` (which may be the same product) and the number of distinct ``customers``.
    """
    lines = read_sale_lines(spark, data_dir, "customer", "item", "sold_ts")
    day = F.to_date("sold_ts").cast("timestamp_ntz")
    purchases = lines.select(
        F.col("customer").alias("person"), "item", day.alias("time")
    )
    counts = count_follow_ups(
        purchases, purchases, timedelta(days=within_days), min_customers
    )
    return counts.toDF("first_pid", "later_pid", "customers")
