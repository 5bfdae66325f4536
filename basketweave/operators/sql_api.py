"""SQL interface to the pairing operator. It is pure Spark SQL, so no Python runs per row.

The pair cap and overflow rule are constant-folded, so Spark prunes unused branches of the plan. The remaining
plan is safe for any cap. With a small cap and an omit rule, every basket is truncated before the shuffle. Otherwise
the largest baskets are sized by a pre-aggregated count and trimmed in salted partitions, and baskets that retain
more than one chunk of rows are paired in tiles distributed across the cluster.
"""

from pyspark.sql import SparkSession

from basketweave import settings
from basketweave.functions.caps import DEFAULT_ITEM_SET_MAX
from basketweave.operators.tallies import choose_task_count

# Broadcast the sizes of the N largest baskets. Any other basket holds less than 1/N of the rows.
_SIZED_BASKETS = 100_000

# Maximum basket size allowed by the item_set_max parameter.
_MAX_ROWS_SQL = "CAST((sqrt(8D * greatest(:item_set_max, 0) + 1) + 1) / 2 AS INT)"
_OMITS_OVERFLOW_SQL = ":overflow IN ('omit', 'omit_plus_one')"

_IS_ORDERED_SQL = "encode(string(one), 'UTF-16BE') <= encode(string(two), 'UTF-16BE')"
_ORDERED_PAIR_SQL = (
    f"if({_IS_ORDERED_SQL}, one, two) AS pid1, if({_IS_ORDERED_SQL}, two, one) AS pid2"
)


def register_sql(spark: SparkSession, expected_pairs: int = 0) -> None:
    """Register two pairing statements in the session for use from SQL.

    ``basket_pairs`` defines a view with one row per pair: its ``basket``, and ``pid1`` and ``pid2`` in lexicographic
    order. Rows with a null item are ignored, and those with a null key form one basket. ``order_column`` gives the
    arrival order for the ``wrap`` rule, with nulls last and ties broken by item. The last three arguments are optional::

        SET VARIABLE pairing = basket_pairs(view => 'pairs', source => 'lines', key_column => 'ticket',
          item_column => 'product', order_column => 'line_no', overflow => 'wrap', item_set_max => 45);
        EXECUTE IMMEDIATE pairing;
        SELECT pid1, pid2, count(*) FROM pairs GROUP BY ALL

    ``basket_pair_counts`` returns ``pid1``, ``pid2`` and ``cnt`` for pairs that occur more than ``count_greater``
    times. It also ignores rows with a null key, and drops baskets that exceed the pair cap entirely::

        EXECUTE IMMEDIATE basket_pair_counts USING
          'store_sales' AS source, 'ss_ticket_number' AS key_column, 'ss_item_sk' AS item_column,
          500 AS item_set_max, 49 AS count_greater

    For a large source, pass the estimated pair count as ``expected_pairs``. Baskets are then repartitioned
    across enough tasks to bound the number of pairs that each task generates and counts.
    """
    pair_ctes = _build_pair_ctes(spark, choose_task_count(spark, expected_pairs))
    counts_sql = pair_ctes.replace(":overflow", "'omit'").replace(
        ":order_column", ":item_column"
    )
    counts_sql += f"""
    , counts AS (
      SELECT least(one, two) AS one, greatest(one, two) AS two, count(*) AS cnt
      FROM pairs WHERE basket IS NOT NULL GROUP BY 1, 2 HAVING cnt > :count_greater
    )
    SELECT {_ORDERED_PAIR_SQL}, cnt FROM counts"""
    spark.sql(
        f"DECLARE OR REPLACE VARIABLE basket_pair_counts STRING DEFAULT {_quote_sql_string(counts_sql)}"
    )

    pairs_sql = f"{pair_ctes} SELECT basket, {_ORDERED_PAIR_SQL} FROM pairs"
    ddl_expr = _quote_sql_string(
        f"CREATE OR REPLACE TEMPORARY VIEW IDENTIFIER(:view) AS {pairs_sql}"
    )
    for name in (
        "view",
        "source",
        "key_column",
        "item_column",
        "order_column",
        "overflow",
    ):
        value = f"coalesce({name}, item_column)" if name == "order_column" else name
        ddl_expr = f"replace({ddl_expr}, ':{name}', quote({value}))"
    spark.sql("DECLARE OR REPLACE VARIABLE pairing STRING")
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION basket_pairs(
          view STRING, source STRING, key_column STRING, item_column STRING, order_column STRING DEFAULT NULL,
          overflow STRING DEFAULT 'wrap', item_set_max BIGINT DEFAULT {DEFAULT_ITEM_SET_MAX}
        ) RETURNS STRING RETURN replace({ddl_expr}, ':item_set_max', string(item_set_max))"""
    )


def _build_pair_ctes(spark: SparkSession, pairing_tasks: int | None) -> str:
    """Build the CTEs ending in ``pairs``, which has the ``basket`` key and the items ``one`` and ``two``."""
    hot_threshold = min(
        settings.WINDOW_LIMIT_ROWS.of(spark), settings.WIDE_BASKET_ROWS.of(spark)
    )
    num_partitions = settings.SHUFFLE_PARTITIONS.of(spark)
    tile_size = settings.TILE_ITEMS.of(spark)
    repartition_hint = (
        "" if pairing_tasks is None else f"/*+ REPARTITION({pairing_tasks}, basket) */"
    )
    latest_first = "arrival DESC NULLS FIRST, item DESC"
    return f"""
    WITH entries AS (
      SELECT IDENTIFIER(:key_column) AS basket, IDENTIFIER(:item_column) AS item, IDENTIFIER(:order_column) AS arrival
      FROM IDENTIFIER(:source)
      WHERE IDENTIFIER(:item_column) IS NOT NULL
        AND assert_true(:item_set_max >= 0, 'the pair cap must not be negative') IS NULL
        AND assert_true({_OMITS_OVERFLOW_SQL} OR :overflow IN ('wrap', 'none'), 'there is no such overflow rule') IS NULL
    ), largest AS (
      SELECT basket AS hot_basket, count(*) AS size FROM entries
      WHERE NOT ({_OMITS_OVERFLOW_SQL} AND {_MAX_ROWS_SQL} + 2 < {hot_threshold})
      GROUP BY basket HAVING size > {hot_threshold} ORDER BY size DESC, basket LIMIT {_SIZED_BASKETS}
    ), sized AS (
      SELECT /*+ BROADCAST(largest) */ basket, item, arrival, size
      FROM entries LEFT JOIN largest ON basket <=> hot_basket
    ), counted AS (
      SELECT basket, item, arrival, size, least(count(*), {_kept("size")}) AS copies
      FROM sized WHERE {_kept("size")} > 0 GROUP BY basket, item, arrival, size
    ), salted AS (
      SELECT basket, item, arrival, size, pmod(xxhash64(arrival, item), ceil(sqrt(size / {_kept("size")}))) AS salt
      FROM counted LATERAL VIEW explode(sequence(1, copies)) AS copy
    ), thinned AS (
      SELECT * FROM sized WHERE size IS NULL
      UNION ALL
      SELECT basket, item, arrival, size
      FROM (SELECT *, row_number() OVER (PARTITION BY basket, salt ORDER BY {latest_first}) AS place FROM salted)
      WHERE place <= {_kept("size")}
    ), placed AS (
      SELECT basket, item, place, coalesce(size, count(*) OVER (PARTITION BY basket)) AS size
      FROM (SELECT *, row_number() OVER (PARTITION BY basket ORDER BY {latest_first}) AS place FROM thinned)
      WHERE NOT {_OMITS_OVERFLOW_SQL} OR place <= {_MAX_ROWS_SQL} + 2
    ), chunks AS (
      SELECT basket, (place - 1) DIV {tile_size} AS chunk, (max({_kept("size")}) - 1) DIV {tile_size} AS last_chunk,
        collect_list(item) AS items
      FROM placed WHERE place <= {_kept("size")} GROUP BY 1, 2
    ), halves AS (
      SELECT /*+ REPARTITION({num_partitions}, basket, tile) */ basket, sort_array(array(chunk, other)) AS tile, items
      FROM chunks LATERAL VIEW explode(sequence(0, last_chunk)) AS other
      WHERE last_chunk > 0 AND (:overflow = 'none' OR {_MAX_ROWS_SQL} >= {tile_size})
    ), tiles AS (
      SELECT {repartition_hint} basket, array(items) AS sides FROM chunks WHERE last_chunk = 0
      UNION ALL
      SELECT basket, collect_list(items) FROM halves GROUP BY basket, tile
    ), pairs AS (
      SELECT basket, one, two FROM tiles
      LATERAL VIEW posexplode(sides[0]) AS index, one
      LATERAL VIEW explode(coalesce(get(sides, 1), slice(sides[0], index + 2, {tile_size}))) AS two
    )"""


def _kept(size: str) -> str:
    """Return a SQL expression for the number of rows the overflow rule retains from a basket of ``size`` rows."""
    return f"""CASE :overflow
        WHEN 'wrap' THEN {size} % ({_MAX_ROWS_SQL} + 1)
        WHEN 'omit' THEN if({size} <= {_MAX_ROWS_SQL}, {size}, 0)
        WHEN 'omit_plus_one' THEN if({size} <= {_MAX_ROWS_SQL} + 1, {size}, 0)
        ELSE {size} END"""


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("'", "\\'") + "'"
