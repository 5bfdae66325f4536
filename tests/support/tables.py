"""Helpers for writing small input tables and reading tables and results back for comparison."""

import math
from collections import Counter
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from basketweave.sources.tables import SCHEMAS

NOON = datetime(2024, 5, 6, 12)


def sale(
    ticket, item, *, store=1, customer=None, line=1, sold=NOON, loaded=None
) -> tuple:
    return (
        ticket,
        item,
        store,
        customer,
        line,
        1,
        Decimal("1.00"),
        sold,
        loaded or sold or NOON,
    )


def tickets(ticket_numbers, items, **sale_kwargs) -> list[tuple]:
    """Build sales rows with the same ``items``, in order, for each ticket number."""
    return [
        sale(ticket, item, line=line, **sale_kwargs)
        for ticket in ticket_numbers
        for line, item in enumerate(items)
    ]


def view(user, item, clicked=NOON, loaded=None) -> tuple:
    return user, item, "/", clicked, loaded or clicked or NOON


def frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(_as_arrow(rows, schema))


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    """Write ``rows`` as one Parquet file with the schema of the input table ``name``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_as_arrow(rows, SCHEMAS[name]), path)


def write_tables(folder: Path, **rows_by_table: list[tuple]) -> str:
    """Write all input tables to ``folder`` and return its path. Unspecified tables are empty."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(folder)


def run_duckdb_query(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.sql(query).to_arrow_table()


def get_items_by_ticket(
    data_dir: str, *extra_keys: str, where: str = "true"
) -> dict[tuple, set]:
    """Return the distinct items per ticket, keyed by a tuple of the ticket number and the ``extra_keys`` columns."""
    return _query_item_sets(
        data_dir,
        ["ss_ticket_number", *extra_keys, "ss_item_sk"],
        f"store_sales WHERE {where}",
    )


def get_items_by_viewer(data_dir: str, where: str = "true") -> dict[tuple, set]:
    return _query_item_sets(
        data_dir, ["wcs_user_sk", "wcs_item_sk"], f"web_clickstreams WHERE {where}"
    )


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def bag(table: DataFrame | pa.Table) -> Counter:
    """Return the rows as a multiset, mapping each row to its count."""
    return Counter(to_tuples(table))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names match in order and rows match in any order, comparing floats with a tolerance."""
    assert actual.column_names == expected.column_names
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    assert bag(actual.select(exact_columns)) == bag(expected.select(exact_columns))
    for name in float_columns:
        expected_by_key = dict(
            zip(
                to_tuples(expected.select(exact_columns)),
                expected[name].to_pylist(),
                strict=True,
            )
        )
        for key, value in zip(
            to_tuples(actual.select(exact_columns)),
            actual[name].to_pylist(),
            strict=True,
        ):
            assert value == expected_by_key[key] or math.isclose(
                value, expected_by_key[key], rel_tol=1e-9
            ), (name, key)


def read_text_files(folder: Path) -> list[list[str]]:
    """Return the lines of each part file under ``folder``."""
    return [
        path.read_bytes().decode().split("\n")[:-1]
        for path in sorted(folder.rglob("part-*"))
    ]


def count_text_lines(folder: Path) -> Counter:
    return Counter(line for lines in read_text_files(folder) for line in lines)


def _query_item_sets(
    data_dir: str, columns: list[str], source: str
) -> dict[tuple, set]:
    baskets: dict[tuple, set] = {}
    for row in to_tuples(
        run_duckdb_query(data_dir, f"SELECT {', '.join(columns)} FROM {source}")
    ):
        if None not in row:
            baskets.setdefault(row[:-1], set()).add(row[-1])
    return baskets


def _as_arrow(rows: list[tuple], schema: str) -> pa.Table:
    column_ddl = schema.replace("timestamp_ntz", "timestamp").replace(
        "array<bigint>", "bigint[]"
    )
    arrow_schema = (
        duckdb.connect()
        .execute(f"CREATE TABLE typed ({column_ddl})")
        .table("typed")
        .to_arrow_table()
        .schema
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
