from datetime import datetime, timedelta

import pytest

from basketweave import settings
from basketweave.catalog import load_reference_sql
from basketweave.sources.incremental import IncrementalTable, VersionedTable
from basketweave.streaming import attribution, clicks, sales, text
from tests.support.plans import get_pushed_filters, spy_on
from tests.support.tables import (
    NOON,
    run_duckdb_query,
    assert_same_rows,
    bag,
    sale,
    tickets,
    to_tuples,
    view,
    write_table,
)

REPLAYS = [
    clicks.stream_viewed_with_item,
    clicks.stream_session_baskets,
    clicks.stream_daily_top_pairs,
    clicks.stream_oversize_alerts,
    sales.stream_store_pair_counts,
    text.stream_keyed_text_pairs,
    attribution.stream_sales_attribution,
]


def at(**offset):
    return NOON + timedelta(**offset)


@pytest.fixture
def folders(tmp_path):
    return str(tmp_path / "feed"), str(tmp_path / "job")


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that writes one input file, runs the job and returns its sorted result."""

    def process_batch(job, rows, table="web_clickstreams"):
        write_table(
            tmp_path / "feed" / f"{len(list(tmp_path.glob('feed/*')))}.parquet",
            table,
            rows,
        )
        job.run()
        return sorted(to_tuples(job.result()))

    return process_batch


def test_late_view_merges_two_sessions(spark, folders, deliver):
    job = clicks.VisitStream(spark, *folders)
    assert len(deliver(job, [view(1, 5), view(1, 6, at(hours=1))])) == 2
    late_views = [
        view(1, 5, at(minutes=30), at(hours=24)),
        view(1, 5, NOON, at(hours=24)),
    ]
    assert deliver(job, late_views) == [(1, NOON, at(hours=1), 3, 2)]


def test_quarantines_invalid_event_times_and_out_of_order_rows(
    spark, folders, deliver, caplog
):
    job = clicks.VisitStream(spark, *folders)
    invalid_views = [
        view(2, 5, at(hours=-25), NOON),
        view(3, 5, at(seconds=1), NOON),
        view(4, 5, None),
    ]
    visits = deliver(job, [view(1, 5), *invalid_views, view(1, 5, at(days=3))])
    assert [visit[0] for visit in visits] == [1, 1]
    reasons_df = spark.read.parquet(f"{job.folder}/set_aside").select(
        "viewer", "reason"
    )
    assert dict(to_tuples(reasons_df)) == {2: "too_late", 3: "too_early", 4: "no_time"}

    assert deliver(job, [view(1, 6, at(minutes=1))]) == visits
    assert bag(
        spark.read.parquet(f"{job.folder}/out_of_order").select("viewer", "item")
    ) == {(1, 6): 1}
    assert "1 rows came after their time was settled" in caplog.text


def test_user_exceeding_cap_is_permanently_retracted(spark, folders, deliver):
    job = clicks.ViewedWithStream(spark, *folders, items=[10], item_set_max=3)
    assert deliver(job, [view(1, 10), view(1, 5), view(2, 10), view(2, 6)]) == [
        (10, 1, 5, 1),
        (10, 2, 6, 1),
    ]
    assert deliver(job, [view(1, 5), view(1, 7), view(2, 6)]) == [(10, 1, 6, 2)]
    assert deliver(job, [view(1, 10), view(1, 5)]) == [(10, 1, 6, 2)]


def test_ticket_lines_are_paired_and_deduplicated_across_batches(
    spark, folders, deliver
):
    job = sales.StorePairStream(spark, *folders, count_greater=0)
    assert deliver(job, [sale(1, 9)], "store_sales") == []
    second_batch = [
        sale(1, 9, loaded=at(days=7)),
        sale(1, 10, line=2, loaded=at(days=7)),
    ]
    assert deliver(job, second_batch, "store_sales") == [(10, 9, 1)]
    reused_ticket_lines = [sale(1, item, sold=at(days=30)) for item in (9, 10)]
    assert deliver(job, reused_ticket_lines, "store_sales") == [(10, 9, 2)]


def test_alert_is_emitted_immediately_and_updated_in_place(spark, folders, deliver):
    job = clicks.OversizeAlertStream(spark, *folders, item_set_max=1)
    window_starts = [at(minutes=minutes) for minutes in (-45, -30, -15, 0)]
    assert deliver(job, [view(1, 5)] * 3 + [view(2, 5)] * 2) == [
        (1, start, 3, 3) for start in window_starts
    ]
    expected = [(1, start, 3, 3) for start in window_starts[:3]] + [(1, NOON, 4, 6)]
    assert deliver(job, [view(1, 5, at(minutes=45), at(hours=24))]) == expected


def test_logs_views_arriving_after_window_closes(spark, folders, deliver, caplog):
    job = clicks.OversizeAlertStream(spark, *folders, item_set_max=1)
    assert (
        deliver(job, [view(1, 5, at(days=9))]) == []
        and "window was closed" not in caplog.text
    )
    assert deliver(job, [view(2, 5)] * 3) == []
    assert caplog.text.count("4 updates came after their window was closed") == 1


def test_alerts_are_emitted_for_pre_epoch_timestamps(spark, folders, deliver):
    job = clicks.OversizeAlertStream(spark, *folders, item_set_max=1)
    assert len(deliver(job, [view(1, 5, datetime(1969, 7, 1))] * 3)) == 4


def test_running_job_picks_up_new_files(spark, folders, tmp_path):
    (tmp_path / "feed").mkdir()
    job = text.KeyedTextStream(spark, *folders)
    [query] = job.start(every="200 milliseconds")
    try:
        for file_no in (1, 2):
            (tmp_path / "arriving").write_text("1\tb\n1\ta\nno tab\n2\ta\n2\tb\n")
            (tmp_path / "arriving").rename(tmp_path / "feed" / f"{file_no}.txt")
            query.processAllAvailable()
            query.processAllAvailable()
            assert to_tuples(job.result()) == [("a", "b", 2 * file_no, file_no)]
    finally:
        query.stop()


def test_batch_byte_limit_applies_to_live_feeds_and_replays(
    spark, shop_dir, folders, tmp_path
):
    def count_batches(folder):
        return len(list(folder.glob("checkpoints/main/commits/[0-9]*")))

    session = spark.newSession()
    session.conf.set(settings.BATCH_BYTES.key, 20_000)
    (tmp_path / "feed").mkdir()
    for file_no in range(3):
        (tmp_path / "feed" / f"{file_no}.txt").write_text("1\ta\n1\tb\n" + " " * 9000)
    job = text.KeyedTextStream(session, *folders)
    job.run()
    assert (
        to_tuples(job.result()) == [("a", "b", 3, 3)]
        and count_batches(tmp_path / "job") == 2
    )

    replay_df = clicks.stream_oversize_alerts(
        session, shop_dir, output=str(tmp_path / "replay"), deliveries=1
    )
    assert_same_rows(
        replay_df.toArrow(),
        run_duckdb_query(shop_dir, load_reference_sql(clicks.stream_oversize_alerts)),
    )
    assert count_batches(tmp_path / "replay") > 1


def test_single_row_batch_does_not_rewrite_stored_totals(
    spark, folders, deliver, tmp_path
):
    job = sales.StorePairStream(spark, *folders, count_greater=0)
    for month in (0, 1):
        deliver(
            job,
            [sale(month, item, sold=at(days=30 * month)) for item in range(40)],
            "store_sales",
        )
    mtimes = {
        path: path.stat().st_mtime_ns
        for path in tmp_path.glob("job/totals/level-1/part-*")
    }
    assert (
        len(deliver(job, [sale(1, 40, sold=at(days=30))], "store_sales"))
        == 41 * 40 // 2
    )
    assert mtimes and all(
        path.stat().st_mtime_ns == mtime for path, mtime in mtimes.items()
    )
    assert spark.read.parquet(f"{job.folder}/totals/level-0").isEmpty()


def test_infrequent_pairs_and_finalized_lines_are_not_reprocessed(
    spark, folders, deliver, capsys
):
    job = sales.StorePairStream(spark, *folders, count_greater=1)
    lines = (
        tickets([1], range(100))
        + tickets([2], [3, 4])
        + tickets([3], [1, 2], sold=at(days=30))
    )
    with spy_on(IncrementalTable, "around") as lookup_spy, spy_on(
        VersionedTable, "commit"
    ) as commit_spy:
        assert deliver(job, lines, "store_sales") == [(1, 2, 2), (3, 4, 2)]
    assert lookup_spy.call_args.args[1].rows == 2
    assert "GreaterThanOrEqual(day," in get_pushed_filters(
        commit_spy.call_args.args[2], capsys
    )

    assert deliver(job, [sale(4, 1, sold=at(days=60))], "store_sales") == [
        (1, 2, 2),
        (3, 4, 2),
    ]
    assert deliver(job, tickets([5], [3, 4], sold=at(days=60)), "store_sales") == [
        (1, 2, 2),
        (3, 4, 3),
    ]
    assert spark.read.parquet(f"{job.folder}/result/level-0").count() == 1


def test_pair_count_accumulates_across_batches_to_exceed_threshold(
    spark, folders, deliver
):
    job = sales.StorePairStream(spark, *folders, count_greater=2)
    for month, expected in enumerate([[], [], [(1, 2, 3)]]):
        finalized_lines = tickets([month], [1, 2], sold=at(days=30 * month))
        assert (
            deliver(
                job,
                [*finalized_lines, sale(9, 9, sold=at(days=30 * month + 20))],
                "store_sales",
            )
            == expected
        )


def test_lines_with_nulls_are_deduplicated_and_not_flagged_out_of_order(
    either_session, folders, deliver, tmp_path
):
    job = sales.StorePairStream(either_session, *folders, count_greater=0)
    assert (
        deliver(
            job, [sale(None, 1), sale(1, None), sale(1, 1, sold=None)], "store_sales"
        )
        == []
    )
    lines = [sale(1, 1, store=None, line=None), sale(1, 1, store=None), sale(1, 2)]
    expected = [(1, 1, 1), (1, 2, 2)]
    assert (
        deliver(job, [*lines * 3, sale(2, 5, sold=at(days=7, hours=1))], "store_sales")
        == expected
    )
    assert deliver(job, lines, "store_sales") == expected
    assert not (tmp_path / "job" / "out_of_order").exists()


def test_purchase_attribution_updates_when_lagging_click_feed_catches_up(
    spark, folders, tmp_path
):
    purchases = [sale(1, 5, customer=1), sale(2, 6, customer=1, sold=at(days=60))]
    write_table(
        tmp_path / "feed" / "store_sales" / "0.parquet", "store_sales", purchases
    )
    (tmp_path / "feed" / "web_clickstreams").mkdir()
    job = attribution.AttributionStream(spark, *folders)
    job.run()
    assert sorted(to_tuples(job.result())) == [
        (1, 5, NOON, 0, None),
        (1, 6, at(days=60), 0, None),
    ]

    times = [
        at(hours=-168, microseconds=-1),
        at(hours=-168),
        *[at(microseconds=-1)] * 2,
        NOON,
        at(days=9),
    ]
    views = [view(1, 5, time) for time in times]
    write_table(
        tmp_path / "feed" / "web_clickstreams" / "0.parquet", "web_clickstreams", views
    )
    job.run()
    assert sorted(to_tuples(job.result())) == [
        (1, 5, NOON, 2, at(microseconds=-1)),
        (1, 6, at(days=60), 0, None),
    ]
