"""Check that resumed batch jobs produce the same results as uninterrupted runs."""

from datetime import date, datetime

import pytest

from basketweave.catalog import load_reference_sql
from basketweave.plans.maintenance.pair_tables import (
    monthly_pair_backfill,
    pair_counts_upsert,
)
from basketweave.plans.reports.requested_runs import (
    store_pairs_per_run,
    web_pairs_per_run,
)
from basketweave.sources.folders import Folder
from tests.support.faults import stopped_at
from tests.support.tables import (
    run_duckdb_query,
    assert_same_rows,
    bag,
    sale,
    to_tuples,
    write_tables,
)

JANUARY, FEBRUARY, MARCH = (datetime(2024, month, 15) for month in (1, 2, 3))


def data_files(base_dir, pattern="*") -> set:
    return {
        (path, path.stat().st_mtime_ns)
        for path in base_dir.glob(f"**/{pattern}/part-*")
    }


@pytest.mark.parametrize(
    ("job", "served", "rejected"),
    [
        (store_pairs_per_run, [-3, 1, 2, 4, 5], [6, 7]),
        (web_pairs_per_run, [8, 10, 11, 2**40], [12]),
    ],
)
def test_requested_runs_resume_without_duplicating_rows(
    spark, shop_dir, tmp_path, job, served, rejected
):
    with stopped_at(Folder, "mark", call=2):
        job(spark, shop_dir, output=str(tmp_path), runs_per_step=2)
    committed_files = data_files(tmp_path, f"run_id={served[0]}")

    assert_same_rows(
        job(spark, shop_dir, output=str(tmp_path)).toArrow(),
        run_duckdb_query(shop_dir, load_reference_sql(job)),
    )
    assert committed_files and committed_files <= data_files(tmp_path)
    assert {path.name for path in tmp_path.glob("results/run_id=*")} == {
        f"run_id={run_id}" for run_id in served
    }
    assert (
        sorted(
            row.run_id
            for row in spark.read.parquet(str(tmp_path / "rejected")).collect()
        )
        == rejected
    )


def test_backfill_resumes_without_rewriting_completed_months(spark, shop_dir, tmp_path):
    with stopped_at(Folder, "mark", call=2):
        monthly_pair_backfill(spark, shop_dir, output=str(tmp_path), months_per_step=2)
    committed_files = data_files(tmp_path, "sold_month=2024-03-01")
    resumed_df = monthly_pair_backfill(spark, shop_dir, output=str(tmp_path))
    assert_same_rows(
        resumed_df.toArrow(),
        run_duckdb_query(shop_dir, load_reference_sql(monthly_pair_backfill)),
    )
    assert committed_files and committed_files <= data_files(tmp_path)


def test_reprocessing_overwrites_only_requested_months(spark, tmp_path):
    def run_backfill(items_by_month, **options):
        sales = [
            sale(1, item, sold=month)
            for month, items in items_by_month.items()
            for item in items
        ]
        data_dir = write_tables(tmp_path / "data", store_sales=sales)
        return sorted(
            to_tuples(
                monthly_pair_backfill(
                    spark, data_dir, output=str(tmp_path / "out"), **options
                )
            )
        )

    run_backfill({JANUARY: [1, 2, 2], FEBRUARY: [1, 2, 2], MARCH: [1, 2, 2]})
    actual = run_backfill(
        {JANUARY: [7, 7, 7], FEBRUARY: [7, 7, 7], MARCH: [7]},
        redo=[FEBRUARY.date(), MARCH.date()],
    )
    assert actual == [(date(2024, 1, 1), 1, 2, 2), (date(2024, 2, 1), 7, 7, 3)]


def test_backfill_handles_extreme_sale_timestamps(spark, tmp_path):
    timestamps = [datetime(1, 1, 1), datetime(1500, 3, 1), datetime(9999, 12, 1)]
    data_dir = write_tables(
        tmp_path,
        store_sales=[
            sale(1, 7, sold=sold_at, loaded=MARCH) for sold_at in timestamps * 3
        ],
    )
    assert sorted(to_tuples(monthly_pair_backfill(spark, data_dir))) == [
        (sold_at.date(), 7, 7, 3) for sold_at in timestamps
    ]


# March's late-arriving line puts ticket 1 over the three-line cap, retracting its pairs; ticket 3 restores one of them.
LOADS = [
    *[
        sale(ticket, item, loaded=JANUARY)
        for ticket, item in [(1, 9), (1, 10), (2, 5), (2, 9)]
    ],
    sale(1, 5, loaded=FEBRUARY),
    *[sale(ticket, item, loaded=MARCH) for ticket, item in [(1, 6), (3, 9), (3, 10)]],
]
EXPECTED_MERGED_COUNTS = {
    (10, 9, 1, date(2024, 1, 1)): 1,
    (5, 9, 1, date(2024, 3, 1)): 1,
}


def upsert(spark, base_dir, sales):
    data_dir = write_tables(base_dir / "data", store_sales=sales)
    return bag(
        pair_counts_upsert(
            spark, data_dir, output=str(base_dir / "out"), item_set_max=3
        )
    )


def test_upsert_inserts_updates_and_deletes_pairs_idempotently(spark, tmp_path):
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    assert set(upsert(spark, tmp_path, LOADS[:5])) == {
        (10, 9, 1, january),
        (10, 5, 1, february),
        (5, 9, 2, february),
    }
    assert upsert(spark, tmp_path, LOADS) == EXPECTED_MERGED_COUNTS
    files_before_rerun = data_files(tmp_path / "out")
    assert upsert(spark, tmp_path, LOADS) == EXPECTED_MERGED_COUNTS
    assert data_files(tmp_path / "out") == files_before_rerun


def test_mid_month_upsert_does_not_lose_rows(spark, tmp_path):
    load_times = [datetime(2024, 1, 5), datetime(2024, 1, 25), datetime(2024, 2, 2)]
    sales = [
        sale(ticket, item, loaded=loaded_at)
        for ticket, loaded_at in enumerate(load_times)
        for item in (1, 2)
    ]
    upsert(spark, tmp_path, sales[:2])
    assert upsert(spark, tmp_path, sales) == {(1, 2, 3, date(2024, 2, 1)): 1}


def test_change_reverted_within_same_month_is_not_recorded(spark, tmp_path):
    later_sales = [(*line[:-1], datetime(2024, 3, 20)) for line in LOADS[6:]]
    assert (10, 9) not in {row[:2] for row in upsert(spark, tmp_path, LOADS[:6])}
    assert upsert(spark, tmp_path, LOADS[:6] + later_sales) == EXPECTED_MERGED_COUNTS


def test_modified_request_is_reprocessed(spark, tmp_path):
    def run_requests(*thresholds):
        requests = [
            (run_id, "store", [1], [1], None, 45, threshold, None)
            for run_id, threshold in enumerate(thresholds)
        ]
        tables = {
            "store_sales": [sale(1, 7)] * 3,
            "item": [(7, 1, "", "", None)],
            "run_settings": requests,
        }
        return bag(
            store_pairs_per_run(
                spark,
                write_tables(tmp_path / "data", **tables),
                output=str(tmp_path / "out"),
            )
        )

    assert run_requests(0, 0, 3) == {(0, 7, 7, 3): 1, (1, 7, 7, 3): 1}
    files_before_rerun = data_files(tmp_path, "run_id=0")
    assert run_requests(0, 3, 0) == {(0, 7, 7, 3): 1, (2, 7, 7, 3): 1}
    assert files_before_rerun == data_files(tmp_path, "run_id=0")


@pytest.mark.parametrize("call", [1, 2, 3, 4])
def test_upsert_resumes_from_first_incomplete_load(spark, tmp_path, call):
    with stopped_at(Folder, "mark", call):
        upsert(spark, tmp_path, LOADS)
    assert upsert(spark, tmp_path, LOADS) == EXPECTED_MERGED_COUNTS
