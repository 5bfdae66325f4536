"""End-to-end tests for the text reducers and basket export, using files on disk."""

import gzip
import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from basketweave.plans.text.records import export_clustered_baskets, parse_keyed_text
from basketweave.plans.text.reducers import (
    reduce_files,
    reduce_files_by_number,
    reduce_files_strictly,
)
from basketweave.sources.text_files import find_lines, read_lines, write_line_files
from basketweave.sources.workspace import materialize
from tests.support import brute_force
from tests.support.tables import (
    run_duckdb_query,
    bag,
    frame,
    read_text_files,
    count_text_lines,
    to_tuples,
    write_tables,
)

_rng = random.Random(3)
RECORDS = [
    (
        str(key % 9),
        _rng.choice(["9", "10", "7_", "～", "\U0001f600", str(_rng.randrange(500))]),
    )
    for key in range(50)
    for _ in range(_rng.choice([1, 2, 3, 5, 10, 11, 12, 14, 95]))
]
LINES = ["\t".join(record) for record in RECORDS]
RUNS = [
    [value for _, value in run]
    for _, run in groupby(RECORDS, key=lambda record: record[0])
]


@pytest.fixture
def splitting(cramped):
    """Yield a session with input splits of about 30 lines, so key runs cross boundaries and span whole splits."""
    cramped.conf.set("spark.sql.files.maxPartitionBytes", 180)
    yield cramped
    cramped.conf.unset("spark.sql.files.maxPartitionBytes")


def write_files(folder, **files):
    folder.mkdir()
    for name, lines in files.items():
        (folder / name).write_bytes("\n".join(lines).encode())
    return str(folder)


def pair_lines(baskets, max_rows, cap_policy) -> Counter:
    capped = (brute_force.apply_cap(values, max_rows, cap_policy) for values in baskets)
    return Counter(
        "\t".join(pair)
        for pair in brute_force.pair_counts(capped, brute_force.as_text).elements()
    )


@pytest.mark.parametrize(
    ("item_set_max", "max_rows"),
    [(0, 1), (6, 4), (45, 10), (1770, 60), (2**31 - 1, 65_536)],
)
def test_key_runs_are_merged_across_input_splits(
    splitting, tmp_path, item_set_max, max_rows
):
    input_lines = [
        line
        for record in LINES
        for line in ([record, "no tab"] if "7_" in record else [record])
    ]
    reduce_files(
        splitting,
        write_files(tmp_path / "in", long=input_lines),
        str(tmp_path / "out"),
        item_set_max,
    )
    assert count_text_lines(tmp_path / "out" / "pairs") == pair_lines(
        RUNS, max_rows, "wrap"
    )


def test_round_trip_preserves_line_content_and_order(splitting, tmp_path):
    # Synthetic lines that exercise edge cases.
    edge_cases = [
        "\N{ZERO WIDTH NO-BREAK SPACE}1\ta",
        "",
        '"\\N,',
        "\x00\x85\N{LINE SEPARATOR}",
        "x" * 2000,
        "",
    ]
    files = {-4: edge_cases * 2, 7: [""], 2**40: LINES[:90]}
    rows = [
        (file_id, line_no, line)
        for file_id, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    write_line_files(
        frame(splitting, rows[::-1], "file_id bigint, line_no bigint, raw_line string"),
        str(tmp_path),
    )
    lines_df = materialize(read_lines(splitting, str(tmp_path)))
    assert (
        sorted(to_tuples(find_lines(lines_df, F.lit(True)).drop("file_path"))) == rows
    )


def test_file_boundary_or_key_change_starts_new_run(spark, tmp_path):
    source = write_files(
        tmp_path / "in", a=["1\tq", "1\tp", "2\tr", "1\ts"], b=["1\tt\r", "1\tu"], c=[]
    )
    (tmp_path / "in" / "d.gz").write_bytes(gzip.compress(b"1\tw\n1\tv\n"))
    reduce_files(spark, source, str(tmp_path / "out"))
    assert count_text_lines(tmp_path / "out" / "pairs") == {
        "p\tq": 1,
        "t\tu": 1,
        "v\tw": 1,
    }


def test_strict_mode_rejects_entire_file_and_reports_first_malformed_line(
    splitting, tmp_path
):
    # The second file is deliberately corrupted.
    source = write_files(
        tmp_path / "in",
        good=LINES,
        bad=[*LINES[:200], "1\t2\t3", *LINES[:50], "", *LINES],
    )
    reduce_files_strictly(splitting, source, str(tmp_path / "out"), 45)
    assert count_text_lines(tmp_path / "out" / "pairs") == pair_lines(
        RUNS, 10, "omit_plus_one"
    )
    [rejected] = splitting.read.parquet(str(tmp_path / "out" / "rejected")).collect()
    assert (
        rejected.file_path.rpartition("/")[2],
        rejected.line_no,
        rejected.raw_line,
    ) == ("bad", 201, "1\t2\t3")


@pytest.mark.parametrize(("item_set_max", "max_rows"), [(10, 5), (45, 10)])
def test_numeric_keys_are_grouped_across_files(
    splitting, tmp_path, item_set_max, max_rows
):
    # Synthetic input: zero-padded keys and two lines with invalid keys.
    second_file = ["-1\tx", *(f"00{line}" for line in LINES[300:]), "key\tvalue"]
    source = write_files(tmp_path / "in", a=LINES[:300], b=second_file)
    reduce_files_by_number(splitting, source, str(tmp_path / "out"), item_set_max)
    assert count_text_lines(tmp_path / "out" / "pairs") == pair_lines(
        brute_force.group_by_key(RECORDS).values(), max_rows, "wrap"
    )
    rejected_df = splitting.read.parquet(str(tmp_path / "out" / "rejected")).select(
        "line_no", "raw_line"
    )
    assert sorted(to_tuples(rejected_df)) == [
        (1, "-1\tx"),
        (len(second_file), "key\tvalue"),
    ]


def test_malformed_lines_are_quarantined_unchanged(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        keyed_lines=[(4, 1, " 1\ta"), (4, 2, " no tab\t"), (4, 3, "")],
    )
    parse_keyed_text(spark, data_dir, output=str(tmp_path / "out"))
    assert bag(spark.read.parquet(str(tmp_path / "out" / "records"))) == {
        (4, 1, "1", "a", "a", 2): 1
    }
    assert bag(spark.read.parquet(str(tmp_path / "out" / "quarantine"))) == {
        (4, 2, " no tab\t"): 1,
        (4, 3, ""): 1,
    }


def test_export_is_clustered_complete_and_overwrites_previous_output(
    either_session, sample_dir, shop_dir, tmp_path
):
    export_clustered_baskets(either_session, sample_dir, output=str(tmp_path))
    report = to_tuples(
        export_clustered_baskets(either_session, shop_dir, output=str(tmp_path))
    )

    views = to_tuples(
        run_duckdb_query(
            shop_dir, "SELECT wcs_user_sk, wcs_item_sk FROM web_clickstreams"
        )
    )
    views = [view for view in views if None not in view]
    assert count_text_lines(tmp_path) == Counter(
        f"{user}\t{item}" for user, item in views
    )
    users_by_file = [
        [int(line.split("\t")[0]) for line in lines]
        for lines in read_text_files(tmp_path)
    ]
    assert all(users == sorted(users) for users in users_by_file)
    assert sum(len(set(users)) for users in users_by_file) == len(report)
    expected = [
        (user, len(items), len(set(items)), 1, 1)
        for user, items in brute_force.group_by_key(views).items()
    ]
    assert sorted(row[:5] for row in report) == sorted(expected)
    assert all((tmp_path / row[5]).is_file() for row in report)
