"""Tests for the attribution stream: duplicate and incomplete rows, and filter pushdown when reading non-final rows."""

from datetime import timedelta

from basketweave.sources.incremental import VersionedTable
from basketweave.streaming.attribution import (
    AttributionStream,
    attribute_views_to_purchases,
)
from tests.support.plans import get_pushed_filters, spy_on
from tests.support.tables import NOON, sale, to_tuples, view, write_table

EARLIER = NOON - timedelta(hours=1)
LATER = NOON + timedelta(days=30)


def test_duplicate_events_are_counted_once(either_session):
    rows = [
        (True, 1, 5, NOON),
        (False, 1, 5, EARLIER),
        (False, 1, 5, NOON),
        (False, 2, 5, EARLIER),
    ]
    events = either_session.createDataFrame(
        rows * 3, "is_sale boolean, person bigint, item bigint, time timestamp_ntz"
    )
    assert to_tuples(attribute_views_to_purchases(events, timedelta(days=7))) == [
        (1, 5, NOON, 1, EARLIER)
    ]


def test_pushes_down_filters_and_retains_views_for_non_final_rows(
    spark, tmp_path, capsys
):
    def run_batch(filename, sales, views):
        write_table(
            tmp_path / "feed" / "store_sales" / filename, "store_sales", sales * 2
        )
        write_table(
            tmp_path / "feed" / "web_clickstreams" / filename,
            "web_clickstreams",
            views * 2,
        )
        job.run()
        return sorted(to_tuples(job.result()))

    job = AttributionStream(spark, str(tmp_path / "feed"), str(tmp_path / "job"))
    assert (
        run_batch(
            "0.parquet",
            [sale(1, 5), sale(1, None, customer=1)],
            [view(None, 5), view(1, 5, None)],
        )
        == []
    )

    watermark = LATER - timedelta(days=7)
    oldest_view_time = LATER - timedelta(days=14)
    sales = [sale(1, 5, customer=1), sale(2, 6, customer=1, sold=LATER)]
    expected = [(1, 5, NOON, 1, EARLIER), (1, 6, LATER, 0, None)]
    with spy_on(VersionedTable, "commit") as commit_spy:
        assert (
            run_batch(
                "1.parquet",
                sales,
                [view(1, 5, EARLIER), view(1, 7, oldest_view_time), view(2, 5, LATER)],
            )
            == expected
        )
    purchase_filters, state_filters = (
        get_pushed_filters(call.args[2], capsys) for call in commit_spy.call_args_list
    )
    assert "final" in purchase_filters and "GreaterThanOrEqual(day," in state_filters

    late_sales = [sales[1], sale(3, 7, customer=1, sold=watermark, loaded=LATER)]
    assert run_batch("2.parquet", late_sales, [view(1, 7, oldest_view_time)]) == [
        *expected,
        (1, 7, watermark, 1, oldest_view_time),
    ]
    assert not (tmp_path / "job" / "out_of_order").exists()
