"""Corpus-wide totals for every n-gram of every document.

Joining one row per n-gram to its count would shuffle the corpus several times and skew frequent n-grams into
a single task. Documents are therefore stored in slabs (batches of a few megabytes) and aggregated in three steps:

1. Each slab pre-aggregates its n-grams and hash-partitions them into buckets, with one packed request row per bucket.
2. Spark groups the requests by bucket. Each bucket aggregates its n-grams and emits one response row per request.
3. Spark cogroups the responses with their slab, so its documents can be evaluated against the corpus-wide totals.

An n-gram is sent at most once per slab regardless of its frequency, and the number of buckets scales with the
corpus. One hash selects the bucket and an independent hash identifies the n-gram within it, so the collision
probability depends only on the bucket size: about 1 in 10**13 per n-gram.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketweave import settings
from basketweave.llm.steps import store
from basketweave.llm.words import (
    Fingerprints,
    group_sums,
    pack,
    iter_chunks,
    unpack,
    estimate_row_bytes,
)
from basketweave.sources.workspace import Snapshot

# Text bytes per slab. A task needs about 30x this much memory. Larger slabs produce fewer, larger shuffle rows.
SLAB_BYTES = settings.Setting("spark.basketweave.slabBytes", 4 * 1024 * 1024)

_REQUEST_SCHEMA = "slab long, bucket long, keys binary, amounts binary"
_RESPONSE_SCHEMA = "slab long, bucket long, changes binary, new_keys long, amount long"


@dataclass(frozen=True)
class Entries:
    """The distinct n-grams of one slab in order of appearance, each with a pre-aggregated value."""

    codes: np.ndarray  # entry index of each occurrence
    firsts: np.ndarray  # index of each entry's first occurrence
    keys: Fingerprints
    amounts: np.ndarray

    @classmethod
    def of(
        cls, occurrences: Fingerprints, values: np.ndarray, agg_func: np.ufunc = np.add
    ) -> "Entries":
        codes, is_first, totals = _reduce_by_key(
            occurrences.route, values.astype(np.int64), agg_func
        )
        return cls(codes, np.flatnonzero(is_first), occurrences.take(is_first), totals)

    def dealt(self, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the entry indices sorted by hash bucket, and the corresponding bucket ids."""
        bucket_ids = (self.keys.route % np.uint64(buckets)).astype(np.int64)
        sort_keys = np.sort(bucket_ids << 32 | np.arange(len(bucket_ids)))
        return sort_keys & 0xFFFFFFFF, sort_keys >> 32


@dataclass(frozen=True)
class SlabResponse:
    """Deltas between one slab's local aggregates and the corpus-wide aggregates."""

    changes: np.ndarray
    buckets: int

    def totals(self, entries: Entries) -> np.ndarray:
        """Return each entry's corpus-wide aggregate. ``entries`` must match those the slab was aggregated with."""
        totals = entries.amounts.copy()
        totals[entries.dealt(self.buckets)[0]] += self.changes
        return totals


class Slabs:
    """Documents with a ``text`` column, stored as one row per slab."""

    def __init__(self, docs: DataFrame):
        limit = SLAB_BYTES.of(docs)
        slabs_df = docs.mapInArrow(
            partial(_build_slabs, limit),
            f"docs array<{docs.schema.simpleString()}>, bytes long",
        )
        self._stored = store(
            slabs_df.withColumn("slab", F.monotonically_increasing_id()),
            bytes=F.sum("bytes"),
        )
        estimated_slabs = math.ceil((self._stored.measures["bytes"] or 0) / limit)
        self._buckets = max(estimated_slabs, settings.SHUFFLE_PARTITIONS.of(docs))

    def tally(
        self,
        entries_of: Callable[[pa.RecordBatch], Entries],
        agg_func: np.ufunc = np.add,
    ) -> Snapshot:
        """Aggregate values by n-gram across all slabs and materialize the responses.

        The snapshot's metrics are ``distinct`` (n-grams with a positive total) and ``total`` (the sum of all values).
        """
        requests_df = self._stored.frame.mapInArrow(
            partial(_build_requests, entries_of, self._buckets), _REQUEST_SCHEMA
        )
        responses_df = requests_df.groupBy("bucket").applyInArrow(
            lambda rows: _aggregate_requests(rows, agg_func), _RESPONSE_SCHEMA
        )
        return store(
            responses_df, distinct=F.sum("new_keys"), total=F.try_sum("amount")
        )

    def judge(
        self,
        aggregates: Sequence[Snapshot],
        evaluate: Callable[..., Sequence],
        schema: str,
    ) -> DataFrame:
        """Return the columns from ``evaluate(docs, *responses)`` for each slab, with one response per aggregate."""
        buckets = self._buckets
        agg_indices = range(len(aggregates))
        output_schema = to_arrow_schema(StructType.fromDDL(schema))

        def evaluate_slab(slab: pa.Table, rows: pa.Table) -> pa.Table:
            deltas = [
                rows.filter(pc.field("part") == i).sort_by("bucket")["changes"]
                for i in agg_indices
            ]
            responses = [
                SlabResponse(unpack(packed, np.int64)[0], buckets) for packed in deltas
            ]
            return pa.table(
                list(evaluate(_unpack_slab(slab["docs"][0]), *responses)),
                schema=output_schema,
            )

        tagged_dfs = [
            aggregates[i].frame.withColumn("part", F.lit(i)) for i in agg_indices
        ]
        responses_by_slab = (
            reduce(DataFrame.union, tagged_dfs)
            .select("slab", "part", "bucket", "changes")
            .groupBy("slab")
        )
        return (
            self._stored.frame.groupBy("slab")
            .cogroup(responses_by_slab)
            .applyInArrow(evaluate_slab, schema)
        )

    def release(self) -> None:
        self._stored.release()


def _build_slabs(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for row_slice in iter_chunks(batch["text"], max(limit // 8, 1)):
            buffer.append(batch[row_slice])
            buffered_bytes += int(estimate_row_bytes(buffer[-1]["text"]).sum())
            if buffered_bytes >= limit:
                yield _build_slab_row(buffer, buffered_bytes)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield _build_slab_row(buffer, buffered_bytes)


def _build_slab_row(chunks: list[pa.RecordBatch], num_bytes: int) -> pa.RecordBatch:
    docs = pa.concat_batches(chunks).to_struct_array()
    return pa.record_batch(
        {"docs": pa.ListArray.from_arrays([0, len(docs)], docs), "bytes": [num_bytes]}
    )


def _unpack_slab(slab: pa.ListScalar) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(slab.values)


def _build_requests(
    entries_of: Callable[[pa.RecordBatch], Entries],
    buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for slab_id, docs in zip(batch["slab"].to_pylist(), batch["docs"], strict=True):
            entries = entries_of(_unpack_slab(docs))
            order, bucket_ids = entries.dealt(buckets)
            offsets = np.append(
                np.flatnonzero(np.diff(bucket_ids, prepend=-1)), len(bucket_ids)
            )
            yield pa.record_batch(
                {
                    "slab": np.full(len(offsets) - 1, slab_id),
                    "bucket": bucket_ids[offsets[:-1]],
                    "keys": pack(entries.keys.check[order], offsets),
                    "amounts": pack(entries.amounts[order], offsets),
                }
            )


def _aggregate_requests(requests: pa.Table, agg_func: np.ufunc) -> pa.Table:
    keys, offsets = unpack(requests["keys"], np.uint64)
    values, _ = unpack(requests["amounts"], np.int64)
    codes, is_first, totals = _reduce_by_key(keys, values, agg_func)
    return pa.table(
        {
            "slab": requests["slab"],
            "bucket": requests["bucket"],
            "changes": pack(totals[codes] - values, offsets),
            "new_keys": group_sums(is_first & (totals[codes] > 0), offsets),
            "amount": group_sums(values, offsets),
        }
    )


def _reduce_by_key(
    keys: np.ndarray, values: np.ndarray, agg_func: np.ufunc
) -> tuple[np.ndarray, ...]:
    """Factorize keys in order of appearance, flag their first occurrences and aggregate the values per key."""
    codes, _ = pd.factorize(keys)
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    totals = values[is_first]
    agg_func.at(totals, codes[~is_first], values[~is_first])
    return codes, is_first, totals
