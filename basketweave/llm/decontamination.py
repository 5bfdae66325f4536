"""Benchmark contamination detection by winnowing, using only Spark SQL functions.

The fingerprint of a word window is its minimum k-gram hash. Equal windows have equal fingerprints, so no match
of the guarantee length is missed. Adjacent windows usually share a fingerprint, so a document has far fewer
fingerprints than words. Fingerprints that also occur in the benchmark (seeds) are extended to full windows and
compared word by word, which makes the result exact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketweave.llm.steps import DOCUMENT_KEY, identity, store, exclude_documents
from basketweave.llm.words import lower_ascii, extract_words
from basketweave.operators.groups import (
    join_groups,
    broadcast_or_salted_join,
    join_lookup,
)
from basketweave.sources.workspace import Snapshot, broadcast_if_small

# Words consist of digits, a-z and non-ASCII characters, so ASCII punctuation differences don't prevent a match.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Window start positions per chunk. Winnowing in chunks keeps rows small for long documents.
_CHUNK_SIZE = 128


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, kgram_size: int = 5
) -> DataFrame:
    """Find the words in ``docs`` that are covered by a matching window from a ``benchmark`` item.

    A window is ``window`` consecutive ASCII-lowercased words; a shorter item is a single window. ``kgram_size``
    is the number of words hashed together and affects only performance. Returns one row per document: ``doc_id``,
    ``text_hash``, ``n_words``, ``n_hit``, the maximal ``spans`` of matched words (0-based, end exclusive) and the
    sorted ``item_ids`` that matched.

    Null text has no words in either input. Rows with the same id and text are treated as one document, and null
    is a valid id. Items with a null id still match but are omitted from ``item_ids``. Other columns are ignored.
    """
    if window < 1 or kgram_size < 1:
        raise ValueError("windows and grams need at least one word")
    windows = _build_benchmark_windows(benchmark, window, kgram_size)
    seed_matches = _find_seed_matches(docs, windows, kgram_size)
    candidates = seed_matches.frame.where(F.size("seeds") > 0)
    matches = _extend_seed_matches(
        docs,
        broadcast_if_small(candidates, seed_matches.measures["seeds"] or 0),
        windows,
    )
    return join_groups(
        seed_matches.frame.drop("seeds"), matches, DOCUMENT_KEY, "left"
    ).select(
        *DOCUMENT_KEY,
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, kgram_size: int = 5
) -> DataFrame:
    """Return the rows of ``docs`` that contain no ``benchmark`` window, preserving all columns."""
    contamination = find_contamination(docs, benchmark, window, kgram_size)
    return exclude_documents(
        docs, store(contamination.where(F.col("n_hit") > 0).select(*DOCUMENT_KEY))
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window: int, kgram_size: int
) -> Snapshot:
    """Build and fingerprint the sliding windows of each benchmark item.

    A short item is fingerprinted on its longest power-of-two prefix, whose length is its ``guarantee``, so that
    documents only need to be winnowed for a few lengths.
    """
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)))
    window_words = F.explode(F.transform(starts, lambda start: _run(start, window)))
    exploded = benchmark.select("item_id", _tokenize_text()).select(
        "item_id", window_words.alias("words")
    )
    length = F.size("words")
    guarantees = [window, *(2**power for power in reversed(range(window.bit_length())))]

    def fingerprint_prefix(guarantee: int) -> Column:
        kgrams = _hash_kgrams(F.lit(0), guarantee, kgram_size)
        n_kgrams = F.lit(len(kgrams)).alias("reach")
        fingerprint = F.array_min(F.array(kgrams)).alias("fingerprint")
        return F.when(
            length >= guarantee,
            F.struct(F.lit(guarantee).alias("guarantee"), n_kgrams, fingerprint),
        )

    hashed = exploded.where(length > 0).select("*", _hash_words(F.col("words")))
    winnowed = F.coalesce(*map(fingerprint_prefix, guarantees)).alias("winnowed")
    windows = hashed.select(
        "item_id",
        length.alias("length"),
        F.array_join("words", " ").alias("window"),
        winnowed,
    )
    return store(
        windows.select("*", "winnowed.*").drop("winnowed").distinct(),
        guarantees=F.collect_set("guarantee"),
    )


def _find_seed_matches(docs: DataFrame, windows: Snapshot, kgram_size: int) -> Snapshot:
    """Return each document's ``n_words`` and ``seeds``, the positions that match a benchmark fingerprint."""
    benchmark_index = windows.frame.groupBy("fingerprint").agg(
        F.max("reach").alias("reach"),
        F.sort_array(F.collect_set("length")).alias("lengths"),
    )
    joined = join_lookup(
        _winnow_fingerprints(docs, sorted(windows.measures["guarantees"]), kgram_size),
        benchmark_index,
        ["fingerprint"],
        "left",
    )
    is_seed = F.col("reach").isNotNull()
    seeds = F.collect_set(F.when(is_seed, F.struct("start", "reach", "lengths"))).alias(
        "seeds"
    )
    seeds_by_doc = (
        joined.where(is_seed | (F.col("start") == 0))
        .groupBy(*DOCUMENT_KEY, "n_words")
        .agg(seeds)
    )
    return store(seeds_by_doc, seeds=F.sum(F.size("seeds")))


def _winnow_fingerprints(
    docs: DataFrame, guarantees: list[int], kgram_size: int
) -> DataFrame:
    """Winnow documents for each guarantee length, returning each ``fingerprint`` and its first window's ``start``.

    A window emits a new fingerprint when the minimum k-gram hash slides out, or an equal or smaller one slides in.
    Each fingerprint covers at most as many windows as there are k-grams per window. Every document gets a row
    with ``start`` 0, even if its fingerprint is null.
    """
    max_guarantee = max(guarantees, default=1)
    offset = F.col("nth")
    start = F.col("first") + F.col("nth")

    def build_chunk(chunk_start: Column) -> Column:
        return F.struct(
            chunk_start.alias("first"),
            F.slice("hashes", chunk_start + 1, _CHUNK_SIZE + max_guarantee).alias(
                "hashes"
            ),
        )

    chunks = F.inline(
        F.transform(
            F.sequence(F.lit(0), F.size("hashes"), F.lit(_CHUNK_SIZE)), build_chunk
        )
    )
    positions = (
        docs.select(*identity(), _hash_words(_tokenize_text()))
        .select(*DOCUMENT_KEY, F.size("hashes").cast("long").alias("n_words"), chunks)
        .withColumn(
            "nth",
            F.explode(
                F.sequence(F.lit(0), F.least(F.size("hashes"), F.lit(_CHUNK_SIZE - 1)))
            ),
        )
    )
    fingerprint_exprs = []
    for guarantee in guarantees:
        kgrams = [
            _hash_kgrams(offset - 1, guarantee, kgram_size)[0],
            *_hash_kgrams(offset, guarantee, kgram_size),
        ]
        kgram_cols = [f"gram_{guarantee}_{i}" for i in range(len(kgrams))]
        positions = positions.withColumns(dict(zip(kgram_cols, kgrams, strict=True)))
        evicted_hash, *window_hashes = map(F.col, kgram_cols)
        min_hash = F.least(window_hashes[-1], *window_hashes)
        is_new = (
            (offset == 0) | (evicted_hash < min_hash) | (window_hashes[-1] == min_hash)
        )
        fingerprint_exprs.append(
            F.when(is_new & (start + guarantee <= F.col("n_words")), min_hash)
        )
    fingerprint = F.explode_outer(F.array(fingerprint_exprs).cast("array<long>")).alias(
        "fingerprint"
    )
    fingerprints = positions.select(
        *DOCUMENT_KEY, "n_words", start.alias("start"), fingerprint
    )
    return fingerprints.where(F.col("fingerprint").isNotNull() | (F.col("start") == 0))


def _extend_seed_matches(
    docs: DataFrame, candidates: DataFrame, windows: Snapshot
) -> DataFrame:
    """Expand seeds into candidate windows, verify them against the benchmark, and merge the matches into spans."""

    def expand_seed(seed: Column) -> Column:
        def build_windows(start: Column) -> Column:
            return F.transform(
                seed["lengths"],
                lambda length: F.struct(
                    start.alias("start"),
                    F.array_join(_run(start, length), " ").alias("window"),
                ),
            )

        return F.flatten(
            F.transform(
                F.sequence(seed["start"], seed["start"] + seed["reach"] - 1),
                build_windows,
            )
        )

    candidate_docs = join_groups(
        docs.select(*identity(), "text"), candidates, DOCUMENT_KEY
    )
    # Referencing the words column twice stops the optimizer from inlining it and re-tokenizing for every seed.
    expanded_seeds = F.when(
        F.size("words") > 0, F.flatten(F.transform("seeds", expand_seed))
    )
    candidate_windows = candidate_docs.select(
        *DOCUMENT_KEY, "seeds", _tokenize_text()
    ).select(*DOCUMENT_KEY, F.inline(expanded_seeds))
    matches = broadcast_or_salted_join(
        candidate_windows, windows, ["window"], [*DOCUMENT_KEY, "start"]
    )

    ranges = F.collect_set(F.sequence("start", F.col("start") + F.col("length") - 1))
    matches_by_doc = matches.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.array_distinct(F.flatten(ranges))).alias("hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    span_starts = F.filter(
        "hit", lambda pos, i: ~F.get("hit", i - 1).eqNullSafe(pos - 1)
    )
    span_ends = F.filter("hit", lambda pos, i: ~F.get("hit", i + 1).eqNullSafe(pos + 1))
    spans = F.zip_with(
        span_starts,
        span_ends,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
    return matches_by_doc.select(
        *DOCUMENT_KEY, F.size("hit").alias("n_hit"), spans.alias("spans"), "item_ids"
    )


def _tokenize_text() -> Column:
    return extract_words(lower_ascii(F.col("text")), _WORD_PATTERN).alias("words")


def _run(start: Column, length: Column | int) -> Column:
    return F.slice("words", start + 1, length)


def _hash_words(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word)).alias("hashes")


def _hash_kgrams(start: Column, guarantee: int, kgram_size: int) -> list[Column]:
    """Hash each k-gram in the window of ``guarantee`` word ``hashes`` beginning at ``start``."""
    word_hashes, kgram_size = [
        F.get("hashes", start + offset) for offset in range(guarantee)
    ], min(kgram_size, guarantee)
    return [
        F.xxhash64(F.lit(guarantee), *word_hashes[i : i + kgram_size])
        for i in range(guarantee - kgram_size + 1)
    ]
