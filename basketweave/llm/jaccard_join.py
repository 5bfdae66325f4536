"""An exact Jaccard self-join on word shingles, using vertical partitioning.

Shingles are globally ordered, rarest first, and the ordering is partitioned into fragments. This splits each
document into one segment per fragment. The overlap of two documents is counted per fragment and summed per pair.

Four exact filters prune the candidate pairs. Shingles that occur only once are dropped, along with any document
that has too many of them. Documents with identical sets are deduplicated to one representative. A pair must share
a shingle early enough in the ordering to still reach the required overlap (prefix filtering). Finally, their parity
bitmaps, where each shingle flips one bit, must not differ in too many bits (the bitmap filter of Sandes et al., 2017).
"""

from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketweave.functions.ordering import symmetrize_pairs
from basketweave.llm.slabs import SlabResponse, Entries, Slabs
from basketweave.llm.steps import (
    DOCUMENT_KEY,
    identity,
    document_join_condition,
    store,
    exclude_documents,
)
from basketweave.llm.words import (
    Words,
    enumerate_groups,
    fingerprint_runs,
    group_sums,
    sizes_to_offsets,
    pack,
    mix64,
)
from basketweave.operators.graphs import connected_components
from basketweave.operators.groups import join_salted, broadcast_or_salted_join
from basketweave.sources.workspace import Snapshot

# A shingle's global sort key is the bit length of its frequency, followed by this many bits of its hash.
_HASH_BITS = 56

# Number of leading hash bits used to partition each frequency class into fragments.
_FRAGMENT_BITS = 2

# Parity bitmap size in 64-bit words. It detects nearly all set differences when they are far fewer than its bits.
_PARITY_WORDS = 8

_SHINGLE_SET_SCHEMA = (
    "doc_id long, text_hash long, n_shingles long, linkable boolean, set_key binary, "
    "segments array<array<long>>, parity array<long>"
)


class JaccardJoin:
    """Find links among ``docs``: pairs whose shingle sets have a Jaccard similarity of at least ``percent``.

    A document's set holds its distinct n-grams of ``shingle_words`` words, with A-Z lowercased. A shorter text is
    a single shingle. A null or blank text has no shingles and no links. All input rows are included, even those
    with null or duplicate ids. Other columns are ignored.
    """

    def __init__(self, docs: DataFrame, shingle_words: int = 5, percent: int = 80):
        if shingle_words < 1 or not 0 < percent <= 100:
            raise ValueError(
                "shingles need at least one word, and percent must be from 1 to 100"
            )
        self._percent = percent
        slabs = Slabs(docs.select(*identity(), "text"))
        frequencies = slabs.tally(
            lambda slab: _extract_shingles(slab, shingle_words)[0]
        )
        sets = slabs.judge(
            [frequencies],
            partial(_build_ordered_sets, shingle_words, percent),
            _SHINGLE_SET_SCHEMA,
        )
        self._sets = store(
            sets.withColumn("row", F.monotonically_increasing_id())
        ).frame
        slabs.release()
        frequencies.release()

        first = F.min(
            F.struct(F.isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY)
        ).alias("first")
        self._classes = store(
            self._sets.where("linkable")
            .groupBy("set_key")
            .agg(F.min("row").alias("node"), first)
        )
        segmented = self._sets.where(F.size("segments") > 0)
        records = segmented.select(
            F.col("row").alias("node"), "n_shingles", "segments", "parity"
        )
        self._records = store(
            records.join(self._classes.lookup(), "node", "left_semi")
        ).frame

    def membership(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``class_id`` (the smallest id with the same shingle set)."""
        return self._rows(self._classes).select(
            "doc_id", "n_shingles", F.col("first.doc_id").alias("class_id")
        )

    def links(self) -> DataFrame:
        """Return all linked class pairs: ``class_id``, the larger ``other_class_id``, ``overlap`` and ``jaccard``.

        A group of n distinct near-duplicates has up to n(n-1)/2 links. :meth:`components` avoids enumerating them.
        """
        links = self._all_links
        for side, other_side in (("low", "high"), ("high", "low")):
            class_ids = self._classes.frame.select(
                F.col("node").alias(side), F.col("first.doc_id").alias(f"{side}_id")
            )
            links = store(join_salted(links.frame, class_ids, [side], [other_side]))
        ids = F.array_sort(F.array("low_id", "high_id"))
        jaccard = (F.col("overlap") / (F.col("sizes") - F.col("overlap"))).alias(
            "jaccard"
        )
        return links.frame.select(
            ids[0].alias("class_id"), ids[1].alias("other_class_id"), "overlap", jaccard
        )

    def link_counts(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``n_links``: the number of other rows linked to it, including duplicates."""
        classes = (
            self._sets.where("linkable")
            .groupBy("set_key")
            .agg(F.min("row").alias("partner"), F.count("*"))
        )
        sizes = store(classes.toDF("set_key", "partner", "copies")).frame
        partners = join_salted(
            symmetrize_pairs(self._all_links.frame),
            sizes.drop("set_key"),
            ["partner"],
            ["item"],
        )
        cross_class_counts = partners.groupBy(F.col("item").alias("partner")).agg(
            F.sum("copies").alias("outside")
        )
        n_links = (F.col("copies") - 1 + F.zeroifnull("outside")).alias("n_links")
        counts = store(
            sizes.join(cross_class_counts, "partner", "left").select("set_key", n_links)
        )
        linkable = broadcast_or_salted_join(
            self._sets.where("linkable"), counts, ["set_key"], ["row"]
        )
        return linkable.select("doc_id", "n_links").union(
            self._sets.where("NOT linkable").selectExpr("doc_id", "0L")
        )

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``text_hash`` and ``n_shingles`` with its connected component.

        ``component_id`` is the smallest reachable id, or null if there is none. ``is_first`` flags the
        document with that id, including all its duplicate rows.

        The first pass compares each record with the most central record (the hub) for each of its prefix shingles,
        which connects a group of near-duplicates in linear time. A second pass compares all remaining candidates
        that are not yet connected, so no link between two components is missed.
        """
        hub_links = self._linked(self._candidates(self._meet_hubs()))
        groups = self._groups(hub_links.frame)
        cross_group_links = self._linked(self._candidates(self._meet_strangers(groups)))
        if cross_group_links.rows:
            groups = self._groups(hub_links.frame.union(cross_group_links.frame))
        representatives = groups.frame.groupBy("group").agg(
            F.min("first").alias("first")
        )
        rows = self._rows(
            store(
                join_salted(
                    groups.frame.drop("first"), representatives, ["group"], ["node"]
                )
            )
        )
        is_first = F.col("first.doc_id").eqNullSafe(F.col("doc_id")) & (
            F.col("first.text_hash") == F.col("text_hash")
        )
        return rows.select(
            *DOCUMENT_KEY,
            "n_shingles",
            F.col("first.doc_id").alias("component_id"),
            is_first.alias("is_first"),
        )

    @cached_property
    def _all_links(self) -> Snapshot:
        postings = self._postings(self._records, "n_shared", "parity")
        pairs = join_salted(
            postings,
            postings.withColumnRenamed("record", "partner"),
            ["shingle"],
            ["record.node"],
        )
        return self._linked(
            self._candidates(
                pairs.where(
                    (F.col("record.node") < F.col("partner.node")) & self._alike()
                )
            )
        )

    def _groups(self, links: DataFrame) -> Snapshot:
        """Label each class with a ``group``: its connected component under ``links``."""
        labels = connected_components(links).withColumnRenamed("item", "node")
        labelled = self._classes.frame.join(labels, "node", "left")
        return store(
            labelled.withColumn("group", F.coalesce("component", "node")).drop(
                "component"
            )
        )

    def _rows(self, classes: Snapshot) -> DataFrame:
        """Return all input rows with their set's ``first`` document from ``classes``. Unlinkable rows use their own."""
        rows = self._sets
        output_cols = [*DOCUMENT_KEY, "n_shingles"]
        own_key = F.struct(F.isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY).alias(
            "first"
        )
        joined = broadcast_or_salted_join(
            rows.where("linkable"), classes, ["set_key"], ["row"]
        )
        return joined.select(*output_cols, "first").union(
            rows.where(~F.col("linkable")).select(*output_cols, own_key)
        )

    def _postings(self, records: DataFrame, *extra_cols: str) -> DataFrame:
        """Return one row per ``record`` and prefix ``shingle``, i.e. one that could be the first shared with a match.

        ``record.room`` counts the shingles from that position onward, so it is an upper bound on the overlap.
        """
        ordered = records.select("*", F.flatten("segments").alias("shared")).withColumn(
            "n_shared", F.size("shared")
        )
        max_skipped = F.col("n_shared") - F.expr(
            f"(n_shingles * {self._percent} + 99) div 100"
        )
        prefix = F.posexplode(F.slice("shared", 1, max_skipped.cast("int") + 1)).alias(
            "skipped", "shingle"
        )
        max_overlap = (F.col("n_shared") - F.col("skipped")).alias("room")
        exploded = ordered.select("*", prefix)
        return exploded.select(
            "shingle",
            F.struct("node", "n_shingles", max_overlap, *extra_cols).alias("record"),
        )

    def _meet_hubs(self) -> DataFrame:
        """Pair each posting with a hub ``partner``: the record with the lowest share of its set before that shingle."""
        postings = self._postings(self._records)
        centrality = F.col("record.room") / F.col("record.n_shingles")
        hub = F.max(F.struct(centrality, "record"))["record"].alias("partner")
        hubs = (
            postings.groupBy("shingle")
            .agg(hub, F.count("*").alias("holders"))
            .where(F.col("holders") > 1)
        )
        pairs = join_salted(postings, hubs, ["shingle"], ["record.node"])
        return pairs.where(F.col("record.node") != F.col("partner.node"))

    def _meet_strangers(self, groups: Snapshot) -> DataFrame:
        """Pair each posting with every ``partner`` from another group that shares its shingle.

        Partners are taken only from outside a shingle's largest group, which avoids self-joining that group.
        """
        grouped = self._records.join(groups.lookup().select("node", "group"), "node")
        postings = self._postings(grouped, "group", "n_shared", "parity")
        record_group = F.col("record.group")
        partner_group = F.col("partner.group")
        group_stats = postings.groupBy("shingle", record_group.alias("group")).agg(
            F.count("*").alias("holders"), F.min("record.n_shingles").alias("smallest")
        )
        shingle_stats = group_stats.groupBy("shingle").agg(
            F.max(F.struct("holders", "group"))["group"].alias("largest"),
            F.min("smallest").alias("smallest"),
            F.count("*").alias("groups"),
        )
        joined = join_salted(
            postings,
            shingle_stats.where(F.col("groups") > 1),
            ["shingle"],
            ["record.node"],
        )
        can_link = self._enough(
            F.col("record.room"), F.col("record.n_shingles") + F.col("smallest")
        )
        eligible = store(joined.where(can_link)).frame
        partners = eligible.where(record_group != F.col("largest")).select(
            "shingle", F.col("record").alias("partner")
        )
        pairs = join_salted(eligible, partners, ["shingle"], ["record.node"])
        return pairs.where(
            ((record_group == F.col("largest")) | (record_group < partner_group))
            & self._alike()
        )

    def _alike(self) -> Column:
        """Check whether a ``record`` and its ``partner`` pass the parity bitmap filter.

        Each differing bit implies a shingle that only one of them has. The filter is applied during the join,
        so pairs of template variants that fall just below the threshold are never stored or shuffled.
        """
        record_parity = F.col("record.parity")
        partner_parity = F.col("partner.parity")
        hamming_dist = sum(
            F.bit_count(record_parity[i].bitwiseXOR(partner_parity[i]))
            for i in range(_PARITY_WORDS)
        )
        max_overlap = F.shiftright(
            F.col("record.n_shared") + F.col("partner.n_shared") - hamming_dist, 1
        )
        return self._enough(
            max_overlap, F.col("record.n_shingles") + F.col("partner.n_shingles")
        )

    def _candidates(self, posting_pairs: DataFrame) -> DataFrame:
        """Return the distinct pairs ``low < high`` whose maximum possible overlap meets the threshold."""
        nodes = ["record.node", "partner.node"]
        sizes = F.col("record.n_shingles") + F.col("partner.n_shingles")
        eligible = posting_pairs.where(
            self._enough(F.least("record.room", "partner.room"), sizes)
        )
        pairs = eligible.select(
            F.least(*nodes).alias("low"),
            F.greatest(*nodes).alias("high"),
            sizes.alias("sizes"),
        )
        return store(pairs.distinct()).frame

    def _linked(self, pairs: DataFrame) -> Snapshot:
        """Verify candidate ``pairs``: sum their per-fragment overlaps and keep those that meet the threshold."""

        def explode_side(side: str, other_side: str) -> DataFrame:
            records = self._records.select(F.col("node").alias(side), "segments")
            segments = join_salted(pairs, records, [side], [other_side]).select(
                *pairs.columns, F.explode("segments").alias("cut")
            )
            fragment = F.shiftright(F.col("cut")[0], _HASH_BITS - _FRAGMENT_BITS).alias(
                "fragment"
            )
            return segments.select(
                *pairs.columns, fragment, F.col("cut").alias(f"{side}_segment")
            )

        fragments = explode_side("low", "high").join(
            explode_side("high", "low").hint("merge"), [*pairs.columns, "fragment"]
        )
        partial_overlap = F.size(F.array_intersect("low_segment", "high_segment"))
        overlaps = fragments.groupBy(*pairs.columns).agg(
            F.sum(partial_overlap).alias("overlap")
        )
        return store(overlaps.where(self._enough(F.col("overlap"), F.col("sizes"))))

    def _enough(self, overlap: Column, total_size: Column) -> Column:
        """Check whether ``overlap`` meets the Jaccard threshold for two sets whose sizes sum to ``total_size``."""
        return 100 * overlap.cast("long") >= self._percent * (total_size - overlap)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each group of near-duplicates, preserving all columns.

    Texts without words never match and are all kept. Rows with the same id and text are deduplicated.
    """
    counts = (
        JaccardJoin(docs, shingle_words, percent)
        .components()
        .groupBy(*DOCUMENT_KEY, "is_first")
        .count()
    )
    duplicates = store(
        counts.where(~F.col("is_first") | (F.col("count") > 1)),
        repeated=F.count_if("is_first"),
    )
    unique_docs = exclude_documents(docs, duplicates)
    if not duplicates.measures["repeated"]:
        return unique_docs
    repeated_keys = store(duplicates.frame.where("is_first")).lookup()
    repeated_docs = docs.join(
        repeated_keys, document_join_condition(docs, repeated_keys), "left_semi"
    )
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))


def _extract_shingles(docs: pa.RecordBatch, length: int) -> tuple[Entries, np.ndarray]:
    """Return a slab's shingles, deduplicated within each document, and the document index of each occurrence."""
    words = Words.split(docs["text"], lower=True)
    doc_idx, offset = enumerate_groups(
        np.maximum(words.counts - length + 1, words.counts > 0)
    )
    starts = words.bounds[doc_idx] + offset
    shingles = fingerprint_runs(
        words.hashes(), starts, np.minimum(starts + length, words.bounds[doc_idx + 1])
    )
    is_first = ~pd.Index(
        shingles.route + mix64(np.arange(len(docs)))[doc_idx]
    ).duplicated()
    return Entries.of(shingles.take(is_first), is_first[is_first]), doc_idx[is_first]


def _build_ordered_sets(
    length: int, percent: int, docs: pa.RecordBatch, frequencies: SlabResponse
) -> tuple:
    shingles, doc_idx = _extract_shingles(docs, length)
    frequency = frequencies.totals(shingles)[shingles.codes]
    keys = shingles.keys.take(shingles.codes)
    sizes = np.bincount(doc_idx, minlength=len(docs))
    bounds = sizes_to_offsets(sizes)
    linkable = (sizes > 0) & (
        100 * group_sums(frequency > 1, bounds) >= percent * sizes
    )
    set_keys = np.stack([group_sums(key_part, bounds) for key_part in keys], axis=1)

    # Among identical sets in a slab, only the first can become the class representative.
    mask = (linkable & ~pd.DataFrame(set_keys).duplicated().to_numpy())[doc_idx] & (
        frequency > 1
    )
    frequency_class = np.frexp(frequency[mask] - 1)[1].astype(np.int64)
    sort_keys = frequency_class << _HASH_BITS | (
        keys.check[mask] >> np.uint64(64 - _HASH_BITS)
    ).astype(np.int64)
    segments = _build_segments(doc_idx[mask], sort_keys, len(docs))
    parities = _build_parity_bitmaps(doc_idx[mask], sort_keys, len(docs))
    packed_keys = pack(set_keys.ravel(), 2 * np.arange(len(docs) + 1))
    return (
        docs["doc_id"],
        docs["text_hash"],
        sizes,
        linkable,
        packed_keys,
        segments,
        parities,
    )


def _build_segments(
    doc_idx: np.ndarray, sort_keys: np.ndarray, n_docs: int
) -> pa.ListArray:
    """Group each document's shingle sort keys into one ascending list per fragment."""
    sort_keys = sort_keys[np.lexsort([sort_keys, doc_idx])]
    fragment = sort_keys >> (_HASH_BITS - _FRAGMENT_BITS)
    starts = np.flatnonzero(
        np.diff(doc_idx, prepend=-1) | np.diff(fragment, prepend=-1)
    )
    segments = pa.ListArray.from_arrays(np.append(starts, len(sort_keys)), sort_keys)
    return pa.ListArray.from_arrays(
        np.searchsorted(doc_idx[starts], np.arange(n_docs + 1)), segments
    )


def _build_parity_bitmaps(
    doc_idx: np.ndarray, sort_keys: np.ndarray, n_docs: int
) -> pa.ListArray:
    """Build a bitmap for each document that has sort keys. Each key flips the bit indexed by its lowest hash bits."""
    bounds = sizes_to_offsets(
        _PARITY_WORDS * (np.bincount(doc_idx, minlength=n_docs) > 0)
    )
    bitmaps = np.zeros(bounds[-1], np.int64)
    np.bitwise_xor.at(
        bitmaps,
        bounds[doc_idx] + (sort_keys >> 6) % _PARITY_WORDS,
        1 << (sort_keys & 63),
    )
    return pa.ListArray.from_arrays(bounds, bitmaps)
