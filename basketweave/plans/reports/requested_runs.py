"""Report runs driven by the ``run_settings`` table, where each row configures one run.

Up to ``runs_per_step`` runs share one scan of the fact table. Each run writes its own partition,
``results/run_id=<id>``; rerunning a job on the same output processes only the runs that are still
missing or whose settings changed. Invalid requests are written to ``rejected``.
"""

import hashlib
import itertools
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from basketweave.functions.caps import OverflowPolicy, max_rows_for_cap
from basketweave.functions.ordering import order_pair_as_text
from basketweave.operators.capping import BASKET_ROWS, trimmed_baskets
from basketweave.operators.groups import join_lookup
from basketweave.operators.pair_counts import count_pairs
from basketweave.operators.sequencing import top_k
from basketweave.plans.inputs import id_array
from basketweave.plans.reports.web import (
    REPORT_ORDER,
    count_pairs_by_first_item,
    prefilter_views,
)
from basketweave.sources.partitioned import PartitionedTable
from basketweave.sources.results import write_parquet
from basketweave.sources.tables import (
    read_page_views,
    read_products,
    read_table,
    read_sale_lines,
)
from basketweave.sources.workspace import make_unique_path, materialize

log = logging.getLogger(__name__)

RESULT_SCHEMA = "run_id bigint, pid1 bigint, pid2 bigint, cnt bigint"


def store_pairs_per_run(
    spark: SparkSession,
    data_dir: str | None,
    *,
    output: str | None = None,
    runs_per_step: int = 16,
) -> DataFrame:
    """Run every requested store report, each with its own categories, stores, pair cap and threshold.

    Returns ``run_id``, ``pid1``, ``pid2`` and ``cnt``.
    """

    def build_report(runs: Sequence[Row]) -> DataFrame:
        return store_runs(
            read_sale_lines(spark, data_dir, "item"),
            read_products(spark, data_dir),
            runs,
        )

    requests = read_table(spark, data_dir, "run_settings").where(
        F.col("job") == "store"
    )
    return _run_valid_requests(
        requests,
        "count_greater",
        build_report,
        output or make_unique_path(spark, "store_runs"),
        runs_per_step,
    )


def web_pairs_per_run(
    spark: SparkSession,
    data_dir: str | None,
    *,
    output: str | None = None,
    runs_per_step: int = 16,
) -> DataFrame:
    """Run every requested web report, each with its own target products, pair cap and limit.

    Returns ``run_id``, ``pid1``, ``pid2`` and ``cnt``.
    """

    def build_report(runs: Sequence[Row]) -> DataFrame:
        return web_runs(read_page_views(spark, data_dir, "viewer", "item"), runs)

    requests = read_table(spark, data_dir, "run_settings").where(F.col("job") == "web")
    return _run_valid_requests(
        requests,
        "row_limit",
        build_report,
        output or make_unique_path(spark, "web_runs"),
        runs_per_step,
    )


def store_runs(lines: DataFrame, products: DataFrame, runs: Sequence[Row]) -> DataFrame:
    """Compute several store reports in one plan by fanning out each line to the runs whose filters it matches."""
    item_categories = products.where(
        F.col("category").isin(_ids(runs, "category_ids"))
    ).select("item", "category")
    store_lines = lines.where(F.col("store").isin(_ids(runs, "store_sks")))
    filtered_lines = join_lookup(
        store_lines.select("ticket", "item", "store", "line_number"),
        item_categories,
        ["item"],
        reread=True,
    )

    def get_run_id_if_matched(run: Row) -> Column:
        in_store = F.col("store").isin(_ids([run], "store_sks"))
        return F.when(
            in_store & F.col("category").isin(_ids([run], "category_ids")), run.run_id
        ).cast("bigint")

    run_lines = filtered_lines.withColumn(
        "run_id", F.explode(F.array(*map(get_run_id_if_matched, runs)))
    )
    max_rows = {run.run_id: max_rows_for_cap(run.item_set_max) for run in runs}
    baskets = trimmed_baskets(
        run_lines.where(F.col("run_id").isNotNull()),
        ["ticket", "run_id"],
        OverflowPolicy.WRAP.rows_kept(
            F.col(BASKET_ROWS), _lookup_run_value("run_id", max_rows)
        ),
        at_most=max(max_rows.values()),
        arrival=["line_number"],
    )
    thresholds = {run.run_id: run.count_greater for run in runs}
    counts = count_pairs(baskets, min(thresholds.values()) + 1, per=["run_id"])
    return order_pair_as_text(
        counts.where(F.col("cnt") > _lookup_run_value("run_id", thresholds))
    )


def web_runs(views: DataFrame, runs: Sequence[Row]) -> DataFrame:
    """Compute several web reports in one plan by grouping each user's views once and applying each run's cap."""
    max_rows = {run.run_id: max_rows_for_cap(run.item_set_max) for run in runs}
    baskets = trimmed_baskets(
        prefilter_views(views, _ids(runs, "item_sks")),
        ["viewer"],
        OverflowPolicy.WRAP.rows_kept(
            F.col(BASKET_ROWS), _lookup_run_value("variant", max_rows)
        ),
        at_most=max(max_rows.values()),
        arrival=["click_ts"],
        variants=id_array(list(max_rows)),
    )
    target_items = _lookup_run_value(
        "variant", {run.run_id: id_array(_ids([run], "item_sks")) for run in runs}
    )
    counts = materialize(
        count_pairs_by_first_item(
            baskets, target_items, per=["variant"]
        ).withColumnRenamed("variant", "run_id")
    )
    limits = {run.run_id: run.row_limit for run in runs}
    ranked = top_k(counts, ["run_id"], REPORT_ORDER, max(limits.values()))
    return ranked.where(F.col("rnk") <= _lookup_run_value("run_id", limits)).drop("rnk")


def _run_valid_requests(
    requests: DataFrame,
    cutoff_col: str,
    build_report: Callable[[Sequence[Row]], DataFrame],
    output_dir: str,
    runs_per_step: int,
) -> DataFrame:
    """Run ``build_report`` for the requests whose pair cap and ``cutoff_col`` are both non-null and non-negative."""
    checked_requests = requests.withColumn(
        "problem",
        F.coalesce(_validation_error("item_set_max"), _validation_error(cutoff_col)),
    )
    write_parquet(
        checked_requests.where(F.col("problem").isNotNull()), f"{output_dir}/rejected"
    )

    # Safe to collect: requests are manually entered job parameters and don't grow with the fact tables.
    valid_runs = {}
    for run in checked_requests.collect():
        if run.problem:
            log.warning("run %s is not served: %s", run.run_id, run.problem)
        else:
            valid_runs[run.run_id] = run

    def hash_run_settings(run_id: str) -> str:
        return (
            "_"
            + hashlib.sha256(repr(valid_runs.get(int(run_id))).encode()).hexdigest()[
                :16
            ]
        )

    results = PartitionedTable(
        requests.sparkSession,
        f"{output_dir}/results",
        RESULT_SCHEMA,
        "run_id",
        "text",
        hash_run_settings,
    )
    for batch in itertools.batched(
        results.unfinished(sorted(valid_runs)), runs_per_step
    ):
        results.replace(
            batch,
            build_report([valid_runs[run_id] for run_id in batch]),
            sort_by=REPORT_ORDER,
        )
    return results.read(list(valid_runs))


def _validation_error(column: str) -> Column:
    return F.when(F.col(column).isNull(), f"{column} is missing").when(
        F.col(column) < 0, f"{column} is negative"
    )


def _ids(runs: Sequence[Row], column: str) -> list[int]:
    """Return the sorted distinct IDs in ``column`` across ``runs``, ignoring null arrays and elements."""
    return sorted(
        {entry for run in runs for entry in run[column] or () if entry is not None}
    )


def _lookup_run_value(run_id_col: str, values: dict[int, int | Column]) -> Column:
    """Map the run ID in ``run_id_col`` to its entry in ``values``."""
    return F.coalesce(
        *[
            F.when(F.col(run_id_col) == run_id, value)
            for run_id, value in values.items()
        ]
    )
