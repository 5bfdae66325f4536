import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketweave.llm.mixing import choose_exponent, mix_sources
from tests.llm.corpus import EDGE_CASE_DOCS, make_df_with_conflicting_columns
from tests.support.tables import bag

DOCS_SCHEMA = "doc_id bigint, text string, source string"
SOURCES = ["web"] * 900 + ["books"] * 200 + ["code"] * 60 + [None] * 40
ROWS = [(n, "word " * (n % 19), source) for n, source in enumerate(SOURCES)]
SIZES = np.array([10.0, 100.0, 5000.0])
ONCE = np.ones(3)


def weights(exponent):
    return SIZES**exponent / (SIZES**exponent).sum()


def test_exponent_meets_target_entropy():
    source_weights = weights(choose_exponent(SIZES, ONCE, 1.0, 0.7, max_epochs=1000))
    assert -(source_weights * np.log(source_weights)).sum() == pytest.approx(
        0.7 * math.log(3)
    )


def test_max_epochs_caps_upsampling():
    source_weights = weights(choose_exponent(SIZES, ONCE, 2.0, 0.99, max_epochs=5))
    assert (2.0 * SIZES.sum() * source_weights / SIZES).max() == pytest.approx(5)


def test_mixture_meeting_target_entropy_is_unchanged():
    assert (
        choose_exponent(SIZES, ONCE, 1.0, 0.01, 4)
        == choose_exponent(SIZES[:1], ONCE[:1], 1.0, 0.99, 4)
        == 1
    )


def test_sources_fill_quotas_epoch_by_epoch_and_interleave(any_session):
    mixture = mix_sources(
        make_df_with_conflicting_columns(any_session, ROWS, DOCS_SCHEMA),
        target_entropy=0.95,
        max_epochs=3.5,
        block_tokens=100,
    )
    samples = mixture.draws.frame.toPandas().fillna({"source": "-"})
    sources = mixture.sources.fillna("-").collect()
    assert (
        0 < mixture.exponent < 1 and not samples.duplicated(["doc_id", "epoch"]).any()
    )
    assert sum(source.quota for source in sources) == pytest.approx(
        sum(n % 19 + 1 for n, _, _ in ROWS), abs=3
    )
    for source in sources:
        source_samples = samples[samples.source == source.source]
        epochs = source.quota / source.source_tokens
        assert (
            epochs <= 3.5
            and abs(source_samples.n_tokens.sum() - source.quota) <= 19 / 2
        )
        sample_counts = source_samples.doc_id.value_counts().reindex(
            [n for n, _, name in ROWS if (name or "-") == source.source]
        )
        assert set(sample_counts.fillna(0)) <= {math.floor(epochs), math.ceil(epochs)}
        assert (
            abs(
                source_samples[source_samples.position < 0.3].n_tokens.sum()
                - 0.3 * source.quota
            )
            <= 19 / 2
        )
    epoch_orders = [
        list(group.sort_values("position").doc_id)
        for _, group in samples[samples.source == "-"].groupby("epoch")
    ]
    assert epoch_orders[0] != epoch_orders[1] and sorted(epoch_orders[0]) == sorted(
        epoch_orders[1]
    )


def test_sampling_depends_on_seed_but_not_query_plan(spark, scattered):
    def collect_samples(session, rows, seed):
        mixture = mix_sources(
            make_df_with_conflicting_columns(session, rows, DOCS_SCHEMA),
            budget_share=0.5,
            block_tokens=100,
            seed=seed,
        )
        return bag(mixture.draws.frame)

    assert (
        collect_samples(spark, ROWS, 1)
        == collect_samples(scattered, ROWS[::-1], 1)
        != collect_samples(spark, ROWS, 2)
    )


def test_samples_edge_case_rows_and_preserves_columns(any_session):
    rows = [
        *((*doc, "odd") for doc in EDGE_CASE_DOCS),
        (None, None, None),
        (1, "a", "b"),
        (1, "a", "b"),
        (1, "a", "c"),
    ]
    docs_df = make_df_with_conflicting_columns(any_session, rows, DOCS_SCHEMA)
    mixture = mix_sources(
        docs_df, budget_share=2, max_epochs=2, tokens=F.length("text")
    )
    assert mixture.apply(docs_df).columns == docs_df.columns
    sampled_df = mixture.apply(docs_df, "epoch").select(
        "doc_id", "text", "source", "epoch", "position"
    )
    assert bag(sampled_df) == Counter(
        (*row, epoch, "mine") for row in rows for epoch in (0, 1)
    )


def test_empty_input_returns_no_samples(spark):
    docs_df = make_df_with_conflicting_columns(spark, [], DOCS_SCHEMA)
    assert mix_sources(docs_df).apply(docs_df).isEmpty()


def test_rejects_budget_exceeding_max_epochs(spark):
    with pytest.raises(ValueError, match="max_epochs"):
        mix_sources(
            make_df_with_conflicting_columns(spark, ROWS, DOCS_SCHEMA),
            budget_share=3,
            max_epochs=2,
        )
