"""Check the output files and catalog tables that reports publish."""

import json

import pyarrow.parquet as pq
import pytest

from basketweave.plans.reports.store import (
    result_table_conversion,
    store_pairs_sold_together,
)
from basketweave.plans.reports.web import web_pairs_viewed_together
from basketweave.sources.results import ResultTable
from tests.support.tables import bag, read_text_files, count_text_lines, to_tuples


@pytest.mark.parametrize(
    "report", [store_pairs_sold_together, web_pairs_viewed_together]
)
def test_report_registers_table_backed_by_sorted_csv_files(
    spark, shop_dir, tmp_path, report
):
    returned_rows = to_tuples(
        report(spark, shop_dir, table="weekly", output=str(tmp_path))
    )
    rows_per_file = [
        [tuple(map(int, line.split(","))) for line in lines]
        for lines in read_text_files(tmp_path)
    ]
    assert returned_rows
    assert (
        sorted(row for rows in rows_per_file for row in rows)
        == sorted(returned_rows)
        == sorted(to_tuples(spark.table("weekly")))
    )
    assert all(
        rows == sorted(rows, key=lambda row: (row[0], row[2], row[1]))
        for rows in rows_per_file
    )


@pytest.mark.parametrize("file_format", ["text", "parquet", "ORC", "avro", "json"])
def test_publish_overwrites_previous_result_and_removes_uncommitted_files(
    spark, tmp_path, file_format
):
    table = ResultTable("numbers", str(tmp_path), file_format)
    ResultTable("numbers", str(tmp_path), "parquet").publish(spark.range(50))
    stale_task_dir = tmp_path / "_temporary" / "0" / "task_0"
    stale_task_dir.mkdir(parents=True)
    (stale_task_dir / "part-00099.csv").write_text("99\n")
    assert bag(table.publish(spark.range(2).coalesce(1))) == {(0,): 1, (1,): 1}
    assert len(list(tmp_path.rglob("part-*"))) == 1


def test_publish_to_new_location_preserves_previous_directory(spark, tmp_path):
    ResultTable("moved", str(tmp_path / "old")).publish(spark.range(1).coalesce(1))
    assert bag(
        ResultTable("moved", str(tmp_path / "new")).publish(spark.range(5, 6))
    ) == {(5,): 1}
    assert read_text_files(tmp_path / "old") == [["0"]]


def test_parquet_results_are_not_compressed(spark, tmp_path):
    ResultTable("plain", str(tmp_path), "parquet").publish(spark.range(9).coalesce(1))
    assert (
        pq.read_metadata(next(tmp_path.glob("part-*")))
        .row_group(0)
        .column(0)
        .compression
        == "UNCOMPRESSED"
    )


@pytest.mark.parametrize(
    "report", [store_pairs_sold_together, web_pairs_viewed_together]
)
@pytest.mark.parametrize(
    "option", [{"item_set_max": -1}, {"file_format": "xml"}, {"table": "no name"}]
)
def test_rejects_invalid_option_before_modifying_previous_result(
    spark, shop_dir, tmp_path, report, option
):
    (tmp_path / "part-00000.csv").write_text("1,2,3\n")
    with pytest.raises(ValueError):
        report(spark, shop_dir, output=str(tmp_path), **option)
    assert read_text_files(tmp_path) == [["1,2,3"]]


def test_publish_refuses_to_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        ResultTable("misplaced", str(tmp_path)).publish(spark.range(1))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_report_reads_catalog_tables_with_only_required_columns(spark, shop_dir):
    session = spark.newSession()
    sales_df = session.read.parquet(f"{shop_dir}/store_sales.parquet")
    projected_df = sales_df.selectExpr(
        "ss_ticket_number",
        "ss_item_sk",
        "int(ss_store_sk) AS ss_store_sk",
        "ss_line_number",
    )
    projected_df.createTempView("store_sales")
    session.read.parquet(f"{shop_dir}/item.parquet").select(
        "i_item_sk", "i_category_id"
    ).createTempView("item")
    assert bag(store_pairs_sold_together(session, None)) == bag(
        store_pairs_sold_together(spark, shop_dir)
    )


def test_conversion_overwrites_output_with_uncompressed_files_in_each_format(
    spark, shop_dir, tmp_path
):
    result_table_conversion(spark, shop_dir, output=str(tmp_path), count_greater=0)
    converted_df = result_table_conversion(spark, shop_dir, output=str(tmp_path))
    lines = count_text_lines(tmp_path / "published")
    assert lines and set(bag(converted_df.select("fmt")).values()) == {len(lines)}
    assert {
        "{pid1},{pid2},{cnt}".format(**json.loads(line))
        for line in count_text_lines(tmp_path / "json")
    } == set(lines)
    avro_files, sequence_files = (
        [path.read_bytes() for path in tmp_path.glob(pattern)]
        for pattern in ("avro/part-*", "seq*/*/part-*")
    )
    assert avro_files and all(
        content.startswith(b"Obj\x01") and b"snappy" not in content
        for content in avro_files
    )
    assert all(content.startswith(b"SEQ") for content in sequence_files)
    assert all(line.encode() in b"".join(sequence_files) for line in lines)


def test_report_can_switch_to_and_from_sequence_file_format(spark, shop_dir, tmp_path):
    results = [
        bag(
            web_pairs_viewed_together(
                spark,
                shop_dir,
                table="switched",
                output=str(tmp_path),
                file_format=file_format,
            )
        )
        for file_format in ("text", "SequenceFile", "avro")
    ]
    assert results[0] == results[1] == results[2] and not list(
        tmp_path.glob("part-records")
    )


def test_conversion_fails_when_rows_differ_from_source(spark, tmp_path):
    with pytest.raises(RuntimeError, match="differ from their source"):
        ResultTable("trimmed", str(tmp_path), "text").copy_of(
            spark.sql("SELECT ' padded ' AS name")
        )
