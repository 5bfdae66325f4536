"""The store and web reports implemented in Spark SQL using the ``basket_pairs`` operator."""

from pyspark.sql import DataFrame, SparkSession

from basketweave.operators.sql_api import register_sql
from basketweave.sources.tables import read_table

REPORTS_SQL = """
CREATE OR REPLACE TEMPORARY VIEW report_lines AS
SELECT ss_ticket_number, ss_item_sk, ss_line_number FROM report_store_sales
WHERE ss_store_sk IN (1, 2, 3, 5, 8)
  AND ss_item_sk IN (SELECT i_item_sk FROM report_item WHERE i_category_id IN (1, 2, 3, 4));

SET VARIABLE pairing = basket_pairs(
  view => 'report_store_pairs', source => 'report_lines', key_column => 'ss_ticket_number',
  item_column => 'ss_item_sk', order_column => 'ss_line_number', overflow => 'wrap', item_set_max => 45);
EXECUTE IMMEDIATE pairing;

CREATE OR REPLACE TEMPORARY VIEW report_views AS
SELECT wcs_user_sk, wcs_item_sk, wcs_click_ts FROM report_web_clickstreams
WHERE wcs_user_sk IS NOT NULL AND wcs_item_sk IS NOT NULL;

SET VARIABLE pairing = basket_pairs(
  view => 'report_web_pairs', source => 'report_views', key_column => 'wcs_user_sk',
  item_column => 'wcs_item_sk', order_column => 'wcs_click_ts', overflow => 'wrap', item_set_max => 500);
EXECUTE IMMEDIATE pairing;

SELECT 'store' AS channel, pid1, pid2, count(*) AS cnt, count(DISTINCT struct(basket)) AS baskets
FROM report_store_pairs GROUP BY pid1, pid2 HAVING cnt > 49
UNION ALL
SELECT 'web', pid1, pid2, count(*), count(DISTINCT basket)
FROM report_web_pairs WHERE pid1 IN (9, 10, 20) GROUP BY pid1, pid2
"""


def reports_from_sql(spark: SparkSession, data_dir: str | None) -> DataFrame:
    """Run the store report and the web report (without its row limit) entirely from SQL.

    The script defines the input filters, pair filter, grouping and threshold. Returns ``channel``, ``pid1``,
    ``pid2``, ``cnt``, and the number of ``baskets`` containing the pair.
    """
    register_sql(spark)
    for table in ("store_sales", "item", "web_clickstreams"):
        read_table(spark, data_dir, table).createOrReplaceTempView(f"report_{table}")
    return [spark.sql(statement) for statement in REPORTS_SQL.split(";")][-1]
