from collections import Counter

from pyspark.sql import functions as F

from basketweave.sources.folders import Folder
from basketweave.sources.incremental import IncrementalTable, make_merge_fn
from tests.support.faults import stopped_at
from tests.support.tables import frame, to_tuples

SCHEMA = "key bigint, cnt bigint"


def test_steps_are_applied_exactly_once_across_retries_and_compacted(spark, tmp_path):
    table = IncrementalTable(
        spark, str(tmp_path), SCHEMA, ["key"], make_merge_fn(F.sum, "key")
    )
    expected_totals = Counter()
    for step in range(-20, 50, 10):
        changes = frame(spark, [(step, 1), (1, 5)], SCHEMA)
        with stopped_at(Folder, "mark", call=1):
            table.add(step, changes)
        table.add(step, changes)
        table.add(step, changes)
        assert dict(to_tuples(table.read(before=step))) == expected_totals
        expected_totals.update({step: 1, 1: 5})
    assert dict(to_tuples(table.read())) == expected_totals and table.last_step() == 40
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "level-0",
        "level-1",
        "level-2",
    ]
    assert dict(
        to_tuples(
            table.around(
                table.touching(frame(spark, [(1, 0), (10, 0), (7, 0)], SCHEMA))
            )
        )
    ) == {1: 35, 10: 1}
