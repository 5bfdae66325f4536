import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from basketweave.functions import clock, text
from basketweave.functions.caps import (
    DEFAULT_ITEM_SET_MAX,
    PairCap,
    num_pairs,
    max_rows_for_cap,
)
from basketweave.functions.ordering import symmetrize_pairs, order_pair_as_text
from basketweave.operators.keyed_text import parse_lenient, parse_numbered, parse_strict
from tests.support.tables import to_tuples


def test_cap_limits_pairs_not_rows():
    assert [max_rows_for_cap(cap) for cap in (0, 1, 2, 3, 6, 44, 45, 500, 4950)] == [
        1,
        2,
        2,
        3,
        4,
        9,
        10,
        32,
        100,
    ]
    assert max_rows_for_cap(DEFAULT_ITEM_SET_MAX) == 65_536
    assert all(
        math.comb(max_rows_for_cap(cap), 2)
        <= cap
        < math.comb(max_rows_for_cap(cap) + 1, 2)
        for cap in range(6000)
    )


@pytest.mark.parametrize("arguments", [(-1, "wrap"), (45, "truncate")])
def test_pair_cap_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        PairCap(*arguments)


def test_num_pairs_is_exact_beyond_double_precision(spark):
    assert spark.range(1).select(num_pairs(F.lit(2_000_000_003))).first()[
        0
    ] == math.comb(2_000_000_003, 2)


def test_pairs_are_ordered_lexicographically_with_associated_columns(spark):
    pairs = spark.sql(
        "FROM VALUES (9, 10, 'nine', 'ten'), (1, 2, 'one', 'two') AS t(low, high, low_name, high_name)"
    )
    assert order_pair_as_text(pairs).columns == ["pid1", "pid2", "name1", "name2"]
    assert to_tuples(order_pair_as_text(pairs)) == [
        (10, 9, "ten", "nine"),
        (1, 2, "one", "two"),
    ]
    assert to_tuples(symmetrize_pairs(pairs.limit(1))) == [
        (9, "nine", 10, "ten"),
        (10, "ten", 9, "nine"),
    ]


def test_text_ordering_uses_utf16_code_units(spark):
    pair = spark.range(1).select(
        F.lit("～").alias("low"), F.lit("\U0001f600").alias("high")
    )
    assert to_tuples(order_pair_as_text(pair)) == [("\U0001f600", "～")]


@pytest.mark.parametrize(
    ("line", "lenient", "strict", "numbered"),
    [
        # Synthetic input with deliberately malformed lines.
        ("1\ta", ("1", "a"), ("1", "a"), (1, "a")),
        ("  1\ta \x00", ("1", "a"), ("  1", "a \x00"), None),
        ("+007\ta\tb", ("+007", "a\tb"), None, (7, "a")),
        ("1\ta_\t\t", ("1", "a_"), ("1", "a_"), (1, "a_")),
        ("1\t\tb", ("1", "\tb"), None, None),
        ("1\t\xa0", ("1", "\xa0"), ("1", "\xa0"), (1, "\xa0")),
        ("1\t ", None, ("1", " "), (1, " ")),
        ("2147483648\ta", ("2147483648", "a"), ("2147483648", "a"), None),
        ("\ta", None, ("", "a"), None),
        ("1\t", None, None, None),
        ("1", None, None, None),
        ("", None, None, None),
    ],
)
def test_lenient_strict_and_numbered_parsers(spark, line, lenient, strict, numbered):
    lines = spark.sql("SELECT :line AS raw_line", args={"line": line})
    for parse, expected in [
        (parse_lenient, lenient),
        (parse_strict, strict),
        (parse_numbered, numbered),
    ]:
        row = parse(lines).first()
        assert row.is_record is (expected is not None)
        assert expected is None or (row.rec_key, row.rec_value) == expected


def test_parse_bigint_accepts_only_plain_integers(spark):
    valid_cases = {
        "-7": -7,
        "+07": 7,
        "0" * 30 + "1": 1,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    expected = valid_cases | dict.fromkeys(
        [str(2**63), " 7", "7 ", "7.0", "1e3", "7L", "+", "", "٣", "7\x85"]
    )
    df = spark.range(1).select(F.explode(F.lit(list(expected))).alias("value"))
    assert (
        dict(to_tuples(df.select("value", text.parse_bigint(F.col("value")))))
        == expected
    )


@pytest.mark.parametrize(
    "time",
    ["2024-03-10 02:30:00", "1969-12-31 23:59:59.999999", "9999-12-31 23:59:59.000001"],
)
def test_timestamp_arithmetic_ignores_session_time_zone(spark, time):
    timestamp = datetime.fromisoformat(time)
    timestamp_col = F.lit(time).cast("timestamp_ntz")
    micros = clock.epoch_micros(timestamp_col)
    hour = clock.period_number(timestamp_col, timedelta(hours=1))
    since_epoch = timestamp - datetime(1970, 1, 1)
    actual = (
        spark.range(1)
        .select(micros, clock.from_epoch_micros(micros), hour)
        .toDF("micros", "again", "hour")
    )
    assert to_tuples(actual) == [
        (
            since_epoch // timedelta(microseconds=1),
            timestamp,
            since_epoch // timedelta(hours=1),
        )
    ]
