"""Schemas, column aliases and readers for the retail input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketweave.sources.folders import Folder

SCHEMAS = {
    "store_sales": (
        "ss_ticket_number bigint, ss_item_sk bigint, ss_store_sk bigint, ss_customer_sk bigint, "
        "ss_line_number int, ss_quantity int, ss_net_paid decimal(9,2), "
        "ss_sold_ts timestamp_ntz, ss_loaded_ts timestamp_ntz"
    ),
    "web_clickstreams": (
        "wcs_user_sk bigint, wcs_item_sk bigint, wcs_referrer string, "
        "wcs_click_ts timestamp_ntz, wcs_loaded_ts timestamp_ntz"
    ),
    "item": (
        "i_item_sk bigint, i_category_id bigint, i_product_name string, i_item_desc string, "
        "i_current_price decimal(9,2)"
    ),
    "store_returns": (
        "sr_ticket_number bigint, sr_item_sk bigint, sr_return_quantity int, sr_returned_ts timestamp_ntz"
    ),
    "keyed_lines": "file_id bigint, line_no bigint, raw_line string",
    "run_settings": (
        "run_id bigint, job string, category_ids array<bigint>, store_sks array<bigint>, "
        "item_sks array<bigint>, item_set_max int, count_greater int, row_limit int"
    ),
}

SHORT_NAMES = {
    "ss_ticket_number": "ticket",
    "ss_item_sk": "item",
    "ss_store_sk": "store",
    "ss_customer_sk": "customer",
    "ss_line_number": "line_number",
    "ss_quantity": "quantity",
    "ss_net_paid": "net_paid",
    "ss_sold_ts": "sold_ts",
    "ss_loaded_ts": "loaded_ts",
    "wcs_user_sk": "viewer",
    "wcs_item_sk": "item",
    "wcs_referrer": "referrer",
    "wcs_click_ts": "click_ts",
    "wcs_loaded_ts": "loaded_ts",
    "i_item_sk": "item",
    "i_category_id": "category",
    "i_product_name": "name",
    "sr_ticket_number": "ticket",
    "sr_item_sk": "item",
}

# Qualified paths of the tables this process has read by path. Results must not overwrite them.
input_folders: set[str] = set()


def read_table(spark: SparkSession, data_dir: str | None, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema.

    If ``data_dir`` is None, read the table from the session catalog instead. Its columns
    are cast to the declared types, and declared columns missing from the table are omitted.
    """
    if data_dir is not None:
        input_folders.add(Folder(spark, f"{data_dir}/{name}.parquet").qualified_path())
        return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    df = spark.table(name)
    available_fields = [
        field for field in StructType.fromDDL(SCHEMAS[name]) if field.name in df.columns
    ]
    return df.select(
        *[F.col(field.name).cast(field.dataType) for field in available_fields]
    )


def with_short_names(df: DataFrame, *required_cols: str) -> DataFrame:
    """Rename columns to their short names and drop rows with a null in any of ``required_cols``."""
    renamed = df.toDF(*[SHORT_NAMES.get(column, column) for column in df.columns])
    for column in required_cols:
        renamed = renamed.where(F.col(column).isNotNull())
    return renamed


def read_sale_lines(
    spark: SparkSession, data_dir: str | None, *required_cols: str
) -> DataFrame:
    """Read sales line items, dropping rows with a null in any of ``required_cols``."""
    return with_short_names(read_table(spark, data_dir, "store_sales"), *required_cols)


def read_page_views(
    spark: SparkSession, data_dir: str | None, *required_cols: str
) -> DataFrame:
    """Read page views, dropping rows with a null in any of ``required_cols``."""
    return with_short_names(
        read_table(spark, data_dir, "web_clickstreams"), *required_cols
    )


def read_products(
    spark: SparkSession, data_dir: str | None, *required_cols: str
) -> DataFrame:
    """Read the product dimension: one row per product, including ``item``, ``category`` and ``name``."""
    return with_short_names(read_table(spark, data_dir, "item"), *required_cols)


def read_returned_lines(
    spark: SparkSession, data_dir: str | None, *required_cols: str
) -> DataFrame:
    """Read returned line items, dropping rows with a null in any of ``required_cols``."""
    return with_short_names(
        read_table(spark, data_dir, "store_returns"), *required_cols
    )
