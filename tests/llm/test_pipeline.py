import pytest

import corpus_pipeline
from basketweave.llm.token_shards import TokenShards
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_df_with_conflicting_columns,
    generate_prose,
)
from tests.support.tables import bag, frame, to_tuples

DOCS_SCHEMA = "doc_id bigint, text string, source string"
QUESTION = generate_prose(999, 25)
CLEAN_DOCS = [
    (n, generate_prose(n, 200), "web" if n % 4 else "books") for n in range(80)
]

# Rows that each filter stage is expected to drop.
BAD_DOCS_BY_STAGE = {
    "quality_rules": [
        (100, "buy now " * 90, "web"),
        *((*doc, None) for doc in EDGE_CASE_DOCS),
    ],
    "near_duplicates": [
        CLEAN_DOCS[0],
        (101, CLEAN_DOCS[1][1], "books"),
        (102, f"Again: {CLEAN_DOCS[2][1].upper()}", "web"),
    ],
    "decontamination": [
        (
            103,
            f"{generate_prose(103, 90)} {QUESTION} {generate_prose(104, 90)}",
            "books",
        )
    ],
}
ROWS = sum(BAD_DOCS_BY_STAGE.values(), CLEAN_DOCS)


def write_corpus(spark, data_dir, rows):
    make_df_with_conflicting_columns(spark, rows, DOCS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    frame(spark, [(1, QUESTION)], "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_stages_drop_expected_rows_and_pipeline_packs_remaining_rows(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, ROWS)
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        filtered_df = spark.read.parquet(f"{data_dir}/{name}")
        assert filtered_df.schema == docs_df.schema and not bag(filtered_df) - bag(
            docs_df
        )
        dropped_rows = [row[:3] for row in (bag(docs_df) - bag(filtered_df)).elements()]
        if name in BAD_DOCS_BY_STAGE:
            assert sorted(dropped_rows) == sorted(BAD_DOCS_BY_STAGE[name])
        else:
            assert [source for _, _, source in dropped_rows] == ["web"] * 16
        docs_df = filtered_df

    packed_df = corpus_pipeline.run(spark, data_dir, f"{data_dir}/shards").select(
        "doc_id", "n_tokens"
    )
    shards = TokenShards.open(f"{data_dir}/shards")
    assert dict(to_tuples(packed_df)) == {
        doc_id: len(shards.get(doc_id))
        for (doc_id,) in to_tuples(docs_df.select("doc_id"))
    }


def test_empty_corpus_returns_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("quality_rules", 0),
        ("near_duplicates", 3),
        ("decontamination", 4),
        ("source_mixing", 4),
        ("token_shards", 2),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, rows):
    docs_df = make_df_with_conflicting_columns(
        spark,
        [(None, None, None), (1, "", "a"), (2, "twice", "b"), (2, "twice", "b")],
        DOCS_SCHEMA,
    )
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, docs_df, write_corpus(spark, tmp_path, [])
        ).count()
        == rows
    )
