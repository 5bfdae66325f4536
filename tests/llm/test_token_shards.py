import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from basketweave.llm import tokenizing
from basketweave.llm.files import create_file
from basketweave.llm.perfect_hash import compute_buckets, find_pilots, compute_slots
from basketweave.llm.token_shards import TokenShards, write_token_shards
from basketweave.llm.words import mix64
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_df_with_conflicting_columns,
    generate_prose,
)
from tests.support.tables import to_tuples

WORD_BPE, BYTE_BPE = (
    f"{os.environ['TOKENIZER_DIR']}/{name}.json"
    for name in ("word_bpe_49k", "byte_bpe_50k")
)


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(WORD_BPE)


@pytest.fixture(scope="module")
def word_encoder():
    return tokenizing.WordEncoder(Path(WORD_BPE).read_text())


@pytest.mark.parametrize("keys", [1, 2, 3, 10, 1000, 100_000])
def test_hash_is_minimal_and_perfect(keys):
    fingerprints = mix64(np.arange(keys) - 5)
    pilots = find_pilots(fingerprints)
    slots = compute_slots(
        fingerprints, pilots[compute_buckets(fingerprints, keys)], keys
    )
    assert np.array_equal(np.sort(slots), np.arange(keys))


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.text()
            | st.sampled_from([*" \t\n\x01\x85\u0301Σ'", "<|endoftext|>", "'ll"])
        ),
        min_size=1,
    )
)
def test_word_encoder_matches_tokenizer(tokenizer, word_encoder, fragments):
    texts = list(map("".join, fragments))
    token_ids, token_counts = word_encoder.encode(pa.array(texts))
    assert [
        doc_tokens.tolist()
        for doc_tokens in np.split(token_ids, np.cumsum(token_counts)[:-1])
    ] == [encode_text(tokenizer, text) for text in texts]


def test_cache_eviction_does_not_change_token_ids(tokenizer, word_encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 300)
    for seed in range(5):
        assert word_encoder.encode(pa.array([generate_prose(seed, 400)]))[
            0
        ].tolist() == encode_text(tokenizer, generate_prose(seed, 400))


@pytest.mark.parametrize(
    ("file", "by_word", "end_id"), [(WORD_BPE, True, 1), (BYTE_BPE, False, 2**32 - 1)]
)
def test_documents_round_trip_through_shards_and_index(
    spark, tmp_path, file, by_word, end_id
):
    docs = sorted(
        [
            *EDGE_CASE_DOCS,
            *((n * 7919, generate_prose(n, n * 3)) for n in range(60)),
            (5, generate_prose(0, 50_000)),
        ]
    )
    tokenizer = Tokenizer.from_file(file)
    output_dir = tmp_path / "a folder"
    tokens_by_id = {
        doc_id: [*encode_text(tokenizer, text), end_id] for doc_id, text in docs
    }
    docs_df = make_df_with_conflicting_columns(spark, docs)
    write_token_shards(
        docs_df,
        str(output_dir),
        file,
        end_id,
        by_word=by_word,
        shard_bytes=80_000,
        keys_per_index=20,
    )

    shards = TokenShards.open(str(output_dir))
    shard_files = sorted(output_dir.glob("*.bin"))
    assert len(shard_files) > 2 and len(shards.index_keys) > 2
    assert np.concatenate(
        [np.fromfile(path, shards.id_type) for path in shard_files]
    ).tolist() == sum(tokens_by_id.values(), [])
    assert {
        doc_id: shards.get(doc_id).tolist() for doc_id in tokens_by_id
    } == tokens_by_id
    assert all(shards.get(missing_id) is None for missing_id in range(6, 300))

    keys_df = (
        docs_df.select("doc_id").union(spark.range(300)).union(spark.sql("SELECT NULL"))
    )
    fetched_rows = sorted(
        to_tuples(shards.fetch(keys_df).select("doc_id", "start", "n_tokens", "ids"))
    )
    offsets = np.cumsum([0, *map(len, tokens_by_id.values())])
    assert fetched_rows == [
        (doc_id, offset, len(token_ids), np.array(token_ids, "<u4").tobytes())
        for (doc_id, token_ids), offset in zip(
            tokens_by_id.items(), offsets, strict=False
        )
    ]


def test_writes_null_and_duplicate_ids_and_indexes_each_non_null_id_once(
    spark, tokenizer, tmp_path
):
    docs_df = make_df_with_conflicting_columns(
        spark, [(2, "twice"), (None, "nameless"), (2, "twice")]
    )
    shards = write_token_shards(docs_df, str(tmp_path), WORD_BPE, 1)
    null_id_tokens, duplicate_tokens = (
        [*encode_text(tokenizer, text), 1] for text in ("nameless", "twice")
    )
    assert (
        np.fromfile(next(tmp_path.glob("*.bin")), "<u2").tolist()
        == null_id_tokens + duplicate_tokens + duplicate_tokens
    )
    assert to_tuples(shards.fetch(docs_df).select("doc_id", "start")) == [
        (2, len(null_id_tokens))
    ]


def test_empty_input_writes_empty_dataset(spark, tmp_path):
    shards = write_token_shards(
        make_df_with_conflicting_columns(spark, []), str(tmp_path), WORD_BPE, 1
    )
    assert (
        shards.get(0) is None and shards.fetch(spark.range(3).toDF("doc_id")).isEmpty()
    )
    assert not list(tmp_path.glob("*.bin"))


def test_rejects_incompatible_tokenizer_and_non_empty_output_dir(spark, tmp_path):
    with pytest.raises(ValueError, match="white space"):
        write_token_shards(
            make_df_with_conflicting_columns(spark, []),
            str(tmp_path),
            BYTE_BPE,
            1,
            by_word=True,
        )
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_token_shards(
            make_df_with_conflicting_columns(spark, []), str(tmp_path), WORD_BPE, 1
        )


def test_failed_write_leaves_no_file_and_retry_overwrites(tmp_path):
    path = tmp_path / "shard.bin"
    with pytest.raises(RuntimeError), create_file(str(path)) as stream:
        stream.write(b"half")
        raise RuntimeError
    assert not path.exists()
    for content in (b"first attempt", b"second"):
        with create_file(str(path)) as stream:
            stream.write(content)
    assert path.read_bytes() == b"second"
