"""Token ids in raw binary shards, with a minimal perfect hash index for access by ``doc_id``.

A dataset is a folder containing these files, with all numbers in little-endian order:

- ``shard-NNNNNN.bin``: raw token ids, sorted by ascending ``doc_id`` within and across shards.
- ``index-NNNNNN.mph``: one index partition, assigned by fingerprint modulo the partition count. It contains the
  pilots of a minimal perfect hash function, followed by one slot per key: fingerprint, offset, shard and length.
- ``manifest.json``, written last: the token dtype, the token count per shard and the key count per index file.

Fetching a document takes three reads regardless of dataset size. A fingerprint is a one-to-one function of
``doc_id``, so lookups never return false positives.
"""

import itertools
import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from basketweave.llm.files import create_file, create_output_folder, open_file
from basketweave.llm.perfect_hash import (
    PILOT_DTYPE,
    bucket_count,
    compute_buckets,
    find_pilots,
    compute_slots,
)
from basketweave.llm.steps import store
from basketweave.llm.tokenizing import TextEncoder, WordEncoder
from basketweave.llm.words import (
    CHUNK_BYTES,
    ROW_OVERHEAD_BYTES,
    sizes_to_offsets,
    pack,
    iter_chunks,
    mix64,
)

_SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<u4"), ("n_tokens", "<u4")]
)

_LOCATION_SCHEMA = "doc_id long, shard long, offset long, n_tokens long"


@dataclass(frozen=True)
class TokenShards:
    """Reader for a sharded token dataset. Offsets and lengths are in tokens, not bytes."""

    folder: str
    id_type: str
    shard_tokens: list[int]
    index_keys: list[int]

    @classmethod
    def open(cls, folder: str) -> "TokenShards":
        """Open the dataset at an absolute path or fully qualified URI."""
        with open_file(f"{folder}/manifest.json") as manifest:
            return cls(folder, **json.loads(manifest.read()))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if it is not found. Does not require a Spark session."""
        fingerprint = mix64(np.array([doc_id], np.int64))
        partition_id = int(fingerprint[0]) % len(self.index_keys)
        if not (num_keys := self.index_keys[partition_id]):
            return None
        with open_file(_index_path(self.folder, partition_id)) as index:
            pilot = _read_array(
                index, PILOT_DTYPE, compute_buckets(fingerprint, num_keys)[0], 1
            )
            [slot] = _read_array(
                index,
                _SLOT_DTYPE,
                compute_slots(fingerprint, pilot, num_keys)[0],
                1,
                _pilot_bytes(num_keys),
            )
        if slot["fingerprint"] != fingerprint[0]:
            return None
        with open_file(_shard_path(self.folder, slot["shard"])) as shard:
            return _read_array(
                shard, np.dtype(self.id_type), slot["offset"], slot["n_tokens"]
            )

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Look up each distinct ``doc_id`` of ``keys_df`` in the index and read the matches from the shards.

        Returns ``doc_id``, ``shard``, ``offset``, ``n_tokens``, ``start`` (the token offset within the whole dataset)
        and ``ids``, as little-endian unsigned 32-bit integers.
        """
        doc_ids_df = keys_df.select(F.col("doc_id").cast("long")).dropna().distinct()
        locations_df = _group_by_index_part(
            doc_ids_df, len(self.index_keys)
        ).applyInArrow(lambda rows: self._locate(rows), _LOCATION_SCHEMA)
        block_id = F.floor(F.col("offset") / CHUNK_BYTES).alias("stretch")
        shard_starts = sizes_to_offsets(np.array(self.shard_tokens, np.int64))
        # Location rows are small but trigger large reads, so their partitions must not be coalesced by size.
        num_partitions = int(
            keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        locations_by_block = (
            locations_df.select("*", block_id)
            .repartition(num_partitions, "shard", "stretch")
            .groupBy("shard", "stretch")
        )
        return locations_by_block.applyInArrow(
            lambda rows: self._load(rows, shard_starts),
            f"{_LOCATION_SCHEMA}, start long, ids binary",
        )

    def _locate(self, lookup_keys: pa.Table) -> pa.Table:
        partition_id = lookup_keys["part"][0].as_py()
        doc_ids = lookup_keys["doc_id"].to_numpy()
        if not (num_keys := self.index_keys[partition_id]):
            return _build_location_table(doc_ids[:0], np.empty(0, _SLOT_DTYPE))
        with open_file(_index_path(self.folder, partition_id)) as index:
            pilots = _read_array(index, PILOT_DTYPE, 0, bucket_count(num_keys))
            slots = _read_array(index, _SLOT_DTYPE, 0, num_keys, _pilot_bytes(num_keys))
        fingerprints = mix64(doc_ids)
        candidate_slots = slots[
            compute_slots(
                fingerprints, pilots[compute_buckets(fingerprints, num_keys)], num_keys
            )
        ]
        is_match = candidate_slots["fingerprint"] == fingerprints
        return _build_location_table(doc_ids[is_match], candidate_slots[is_match])

    def _load(self, locations: pa.Table, shard_starts: np.ndarray) -> pa.Table:
        """Load nearby documents from one shard with a single range read."""
        shard_id = locations["shard"][0].as_py()
        offsets = locations["offset"].to_numpy()
        sizes = locations["n_tokens"].to_numpy()
        starts = offsets - offsets.min()
        with open_file(_shard_path(self.folder, shard_id)) as shard:
            block = _read_array(
                shard, np.dtype(self.id_type), offsets.min(), (starts + sizes).max()
            )
        token_ids = np.concatenate(
            [block[span] for span in map(slice, starts, starts + sizes)], dtype="<u4"
        )
        locations_with_start = locations.drop_columns("stretch").append_column(
            "start", [shard_starts[shard_id] + offsets]
        )
        return locations_with_start.append_column(
            "ids", pack(token_ids, sizes_to_offsets(sizes))
        )


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_token_id: int,
    *,
    by_word: bool = False,
    shard_bytes: int = 128 * 1024 * 1024,
    keys_per_index: int = 100_000,
) -> TokenShards:
    """Tokenize each text, append ``eos_token_id``, and write the token ids and their index to a new ``folder``.

    ``tokenizer_file`` is read on the driver. If the tokenizer discards whitespace and encodes words independently,
    ``by_word`` produces the same ids several times faster. Each shard covers about ``shard_bytes`` of text,
    or less if cores would otherwise be idle. Token ids use two bytes if the vocabulary fits, otherwise four.

    Null text is treated as empty and produces only the EOS token. Every row is written, with null ids first, but
    the index excludes null ids and points to the first row for a duplicate id. Empty input produces a dataset
    without shard files. Other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder = TextEncoder(tokenizer_json)
    if by_word and not encoder.ignores_white_space():
        raise ValueError(
            "this tokenizer encodes white space, so it cannot be applied word by word"
        )
    if not 0 <= eos_token_id < 2**32:
        raise ValueError("the end id must be an unsigned 32-bit integer")
    id_type = "<u2" if max(encoder.highest_id(), eos_token_id) < 2**16 else "<u4"
    folder = create_output_folder(spark, folder)

    texts_df = docs.select(F.col("doc_id").cast("long"), "text")
    total_bytes = (
        texts_df.agg(
            F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 1
    )
    min_shards = min(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / CHUNK_BYTES)
    )
    num_shards = max(math.ceil(total_bytes / shard_bytes), min_shards)
    sort_keys = ["doc_id", F.xxhash64("text")]
    writer = _ShardWriter(
        folder,
        spark.sparkContext.broadcast(tokenizer_json),
        by_word,
        eos_token_id,
        id_type,
    )
    locations = store(
        texts_df.repartitionByRange(num_shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(writer, _LOCATION_SCHEMA)
    )

    num_partitions = max(math.ceil(locations.rows / keys_per_index), 1)
    first_location = F.min(F.struct("shard", "offset", "n_tokens")).alias("first")
    index_entries_df = (
        locations.frame.dropna()
        .groupBy("doc_id")
        .agg(first_location)
        .select("doc_id", "first.*")
    )
    key_counts_df = _group_by_index_part(index_entries_df, num_partitions).applyInArrow(
        lambda rows: _write_index(folder, rows), "part long, keys long"
    )
    manifest = {
        "id_type": id_type,
        "shard_tokens": _collect_dense_counts(
            locations.frame.groupBy("shard").sum("n_tokens")
        ),
        "index_keys": _collect_dense_counts(key_counts_df, at_least=num_partitions),
    }
    with create_file(f"{folder}/manifest.json") as stream:
        stream.write(json.dumps(manifest).encode())
    locations.release()
    return TokenShards(folder, **manifest)


@dataclass(frozen=True)
class _ShardWriter:
    """Writes one sorted partition as a shard and yields each document's location."""

    folder: str
    definition: Broadcast
    by_word: bool
    end_id: int
    id_type: str

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_chunks(batch["text"])
        )
        if (first_chunk := next(chunks, None)) is None:
            return
        encoder = (WordEncoder if self.by_word else TextEncoder)(self.definition.value)
        shard_id = TaskContext.get().partitionId()
        tokens_written = 0
        with create_file(_shard_path(self.folder, shard_id)) as stream:
            for docs in itertools.chain([first_chunk], chunks):
                token_ids, sizes = encoder.encode(docs["text"])
                stream.write(
                    np.insert(token_ids, np.cumsum(sizes), self.end_id)
                    .astype(self.id_type)
                    .tobytes()
                )
                offsets = tokens_written + sizes_to_offsets(sizes + 1)
                tokens_written = offsets[-1]
                columns = [
                    docs["doc_id"],
                    np.full(len(docs), shard_id),
                    offsets[:-1],
                    sizes + 1,
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", "shard", "offset", "n_tokens"]
                )


def _group_by_index_part(df: DataFrame, num_partitions: int) -> GroupedData:
    def compute_partition_ids(doc_ids: pa.Array) -> pa.Array:
        return pa.array(
            (mix64(doc_ids.to_numpy()) % np.uint64(num_partitions)).astype(np.int64)
        )

    return df.withColumn(
        "part", F.arrow_udf(compute_partition_ids, "long")("doc_id")
    ).groupBy("part")


def _write_index(folder: str, locations: pa.Table) -> pa.Table:
    partition_id = locations["part"][0].as_py()
    num_keys = len(locations)
    fingerprints = mix64(locations["doc_id"].to_numpy())
    pilots = find_pilots(fingerprints)
    slots = np.empty(num_keys, _SLOT_DTYPE)
    slot_indices = compute_slots(
        fingerprints, pilots[compute_buckets(fingerprints, num_keys)], num_keys
    )
    slots["fingerprint"][slot_indices] = fingerprints
    for field in ("shard", "offset", "n_tokens"):
        slots[field][slot_indices] = locations[field].to_numpy()
    with create_file(_index_path(folder, partition_id)) as stream:
        stream.write(pilots.tobytes() + slots.tobytes())
    return pa.table({"part": [partition_id], "keys": [num_keys]})


def _build_location_table(doc_ids: np.ndarray, slots: np.ndarray) -> pa.Table:
    fields = {
        field: slots[field].astype(np.int64)
        for field in ("shard", "offset", "n_tokens")
    }
    return pa.table({"doc_id": doc_ids, **fields})


def _collect_dense_counts(counts_df: DataFrame, at_least: int = 0) -> list[int]:
    """Collect (file id, count) rows, at most one per file, into a list indexed by file id with gaps set to 0."""
    counts = dict(counts_df.collect())
    return [
        counts.get(file_id, 0)
        for file_id in range(max(at_least, max(counts, default=-1) + 1))
    ]


def _read_array(
    file: pa.NativeFile, dtype: np.dtype, start: int, count: int, skip_bytes: int = 0
) -> np.ndarray:
    return np.frombuffer(
        file.read_at(
            int(count) * dtype.itemsize, skip_bytes + int(start) * dtype.itemsize
        ),
        dtype,
    )


def _pilot_bytes(num_keys: int) -> int:
    return bucket_count(num_keys) * PILOT_DTYPE.itemsize


def _shard_path(folder: str, shard_id: int) -> str:
    return f"{folder}/shard-{shard_id:06d}.bin"


def _index_path(folder: str, partition_id: int) -> str:
    return f"{folder}/index-{partition_id:06d}.mph"
