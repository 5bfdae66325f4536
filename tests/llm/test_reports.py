"""Validate the reports on the sample tables against reference SQL, the tokenizer and held-out labels."""

import os
import zlib

import duckdb
import pytest
from tokenizers import Tokenizer

from basketweave.catalog import load_reference_sql
from basketweave.llm import queries
from tests.support.tables import assert_same_rows, to_tuples


@pytest.fixture(scope="module")
def tables(sample_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "labels", "pages"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
    return connection


def assign_folds(doc_ids, num_folds):
    return doc_ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_folds)


@pytest.mark.parametrize(
    "report",
    [
        queries.benchmark_overlap,
        queries.repeated_passages,
        queries.archived_pages,
        queries.near_duplicate_groups,
    ],
)
def test_reports_match_reference_sql(spark, sample_dir, tables, report):
    assert_same_rows(
        report(spark, sample_dir).toArrow(),
        tables.sql(load_reference_sql(report)).to_arrow_table(),
    )


def test_token_offsets_match_tokenizer(spark, sample_dir, tables):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    expected = []
    offset = 0
    for doc_id, text in tables.sql(
        "SELECT doc_id, text FROM documents ORDER BY doc_id"
    ).fetchall():
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append(
            (
                doc_id,
                offset,
                len(token_ids),
                zlib.crc32(
                    b"".join(token.to_bytes(4, "little") for token in token_ids)
                ),
            )
        )
        offset += len(token_ids)
    assert sorted(to_tuples(queries.token_offsets(spark, sample_dir))) == expected


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_dir
):
    scores = queries.language_model_scores(spark, sample_dir).toPandas()
    assert scores.held_out.equals(assign_folds(scores.doc_id, 7) == 2)
    assert set(scores.train_tokens) == {scores[~scores.held_out].n_tokens.sum()}
    assert (
        scores[scores.held_out].score.sum() > scores[scores.held_out].base_score.sum()
    )


def test_classifier_has_high_per_class_recall_on_held_out_labels(
    spark, sample_dir, tables
):
    scores = queries.quality_scores(spark, sample_dir).toPandas()
    assert scores.held_out.equals(assign_folds(scores.doc_id, 4) == 2)
    labeled_scores = scores[scores.held_out].merge(tables.table("labels").df())
    assert (labeled_scores.predicted == labeled_scores.quality).groupby(
        labeled_scores.quality
    ).mean().min() >= 0.9


def test_quality_rules_keep_high_quality_and_filter_low_quality_documents(
    spark, sample_dir, tables
):
    labeled_profiles = (
        queries.quality_profile(spark, sample_dir)
        .toPandas()
        .merge(tables.table("labels").df())
    )
    retention_rates = (
        labeled_profiles[~labeled_profiles.base_failed].groupby("quality").kept.mean()
    )
    assert retention_rates[1] >= 0.99 and retention_rates[0] <= 0.7


def test_mixture_matches_token_budget(spark, sample_dir, tables):
    samples = queries.source_mixture(spark, sample_dir).toPandas()
    [(total_tokens,)] = tables.sql(
        r"SELECT sum(len(regexp_extract_all(text, '\S+')) + 1) FROM documents"
    ).fetchall()
    assert samples.n_tokens.sum() == pytest.approx(total_tokens, rel=0.02)
    assert samples.groupby("source").weight.first().sum() == pytest.approx(1)


def test_each_page_has_one_verdict_and_mined_rules_are_applied(
    spark, sample_dir, tables
):
    verdicts = queries.url_verdicts(spark, sample_dir).toPandas()
    assert sorted(verdicts.page_id) == sorted(tables.table("pages").df().page_id)
    assert (
        set(verdicts[verdicts.rule.isna()].verdict)
        == set(verdicts.verdict)
        == {"allow", "block"}
    )
