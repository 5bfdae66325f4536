import numpy as np
import pytest

from basketweave.llm.gated_attention import GatedAttention
from basketweave.llm.quality_classifier import fit_quality_model, score_quality
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_df_with_conflicting_columns,
    generate_prose,
)
from tests.support.tables import frame, to_tuples

LABELS_SCHEMA = "doc_id bigint, label int"

# Synthetic spam, exactly one passage long.
SPAM_TEXT = " ".join(f"WIN$$$ {i}!!" for i in range(32))


def make_document(doc_id):
    """Build a document of eight prose passages, replacing one with spam if ``doc_id`` is odd."""
    passages = [generate_prose(100 * doc_id + i, 64) for i in range(8)]
    if doc_id % 2:
        passages[doc_id // 2 % 8] = SPAM_TEXT
    return " ".join(passages)


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_df_with_conflicting_columns(
        spark,
        [
            *((n, make_document(n)) for n in range(200)),
            *EDGE_CASE_DOCS,
            (0, make_document(0)),
            (None, SPAM_TEXT),
        ],
    )
    labels = [
        *((n, 1 - n % 2) for n in range(200)),
        (-5, 0),
        (-4, None),
        (-3, 7),
        (None, 1),
        (999, 1),
        (0, 1),
    ]
    return fit_quality_model(docs_df, frame(spark, labels, LABELS_SCHEMA))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    instances = rng.normal(size=(9, 4))
    bounds = np.array([0, 1, 4, 9])
    labels = np.array([1.0, 0.0, 1.0])
    network = GatedAttention.fit(instances, bounds, labels, steps=20, seed=0)

    def compute_loss_at(weight, index, value):
        weight.flat[index] = value
        scores = network.forward(instances, bounds).scores
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    for name, gradient in network.gradients(instances, bounds, labels).items():
        weight = network.weights[name]
        for index in rng.integers(weight.size, size=5):
            value = weight.flat[index]
            loss_plus, loss_minus, _ = (
                compute_loss_at(weight, index, value + step)
                for step in (1e-5, -1e-5, 0)
            )
            assert gradient.flat[index] == pytest.approx(
                (loss_plus - loss_minus) / 2e-5, rel=1e-4, abs=1e-9
            )


def test_detects_single_spam_passage_in_held_out_documents(spark, model):
    rows = score_quality(
        make_df_with_conflicting_columns(
            spark, [(n, make_document(n)) for n in range(200, 300)]
        ),
        model,
    ).collect()
    assert (
        np.mean([(row.score >= 0.7) == (row.doc_id % 2 == 0) for row in rows]) >= 0.98
    )
    assert all(
        row.top_passage == row.doc_id // 2 % 8 and row.top_attention > 0.5
        for row in rows
        if row.doc_id % 2
    )


def test_edge_case_scores_depend_only_on_text(spark, model):
    docs = [
        *EDGE_CASE_DOCS,
        (None, SPAM_TEXT),
        (1, SPAM_TEXT),
        (1, SPAM_TEXT),
        (2, generate_prose(1, 64 * 6000) + f" {SPAM_TEXT}" * 50),
    ]
    rows = to_tuples(
        score_quality(make_df_with_conflicting_columns(spark, docs), model)
    )
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows) == len(docs) and all(0 <= row[1] <= 1 for row in rows)
    assert rows_by_id[None][1] == pytest.approx(rows_by_id[1][1]) and rows_by_id[-5][
        1:
    ] == pytest.approx(rows_by_id[-4][1:])
    assert rows_by_id[2][2] == 6050 and rows_by_id[2][3] >= 6000


def test_training_sample_is_bounded_and_independent_of_row_order(spark, monkeypatch):
    monkeypatch.setattr(
        GatedAttention, "fit", lambda instances, bounds, *_: (instances, bounds)
    )
    docs = [(n, make_document(n)) for n in range(60)]
    labels_df = frame(spark, [(n, n % 2) for n in range(60)], LABELS_SCHEMA)
    forward_sample, reversed_sample = (
        fit_quality_model(
            make_df_with_conflicting_columns(spark, rows), labels_df, sample_documents=9
        )
        for rows in (docs, docs[::-1])
    )
    assert len(forward_sample[1]) - 1 == 9 and np.array_equal(
        forward_sample[0], reversed_sample[0]
    )
    assert (
        len(
            fit_quality_model(
                make_df_with_conflicting_columns(spark, docs),
                labels_df,
                sample_bytes=7000,
            )[1]
        )
        - 1
        == 2
    )


@pytest.mark.parametrize("docs", [[], [(1, "unlabelled"), (2, None)]])
def test_scores_default_to_one_half_without_labels(spark, docs):
    untrained_model = fit_quality_model(
        make_df_with_conflicting_columns(spark, docs), frame(spark, [], LABELS_SCHEMA)
    )
    assert to_tuples(
        score_quality(
            make_df_with_conflicting_columns(spark, docs), untrained_model
        ).select("score")
    ) == [(0.5,)] * len(docs)
