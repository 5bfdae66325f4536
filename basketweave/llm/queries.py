"""Queries that run each operator on a folder of Parquet tables with production settings and return a flat report.

The tables are ``documents``, ``benchmark``, ``labels`` and ``pages``. Texts and ids are reported as digests, so that
two runs can be compared cheaply. Files are written to scratch space that lasts for the lifetime of the application.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.llm.backoff_automaton import score_documents
from basketweave.llm.compression_bands import profile_documents
from basketweave.llm.decontamination import find_contamination
from basketweave.llm.jaccard_join import JaccardJoin
from basketweave.llm.mixing import mix_sources
from basketweave.llm.quality_classifier import fit_quality_model, score_quality
from basketweave.llm.substring_dedup import remove_repeated_passages
from basketweave.llm.token_shards import TokenShards, write_token_shards
from basketweave.llm.url_rules import (
    SiteRule,
    apply_site_rules,
    classify_urls,
    mine_url_rules,
)
from basketweave.llm.warc import read_archives, write_archives
from basketweave.llm.words import extract_words
from basketweave.sources.workspace import create_scratch_folder

# The tokenizer file name (under TOKENIZER_DIR) and the end-of-document token id.
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1

# Manually curated allow and block rules for sites.
SITE_RULES = (
    SiteRule("block", "net", "/"),
    SiteRule("allow", "example.net", "/en/"),
    SiteRule("block", "example.com", "/de/"),
    SiteRule("allow", "org", "/fr/"),
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document are covered by a benchmark 10-gram, and the matching items."""
    overlaps = find_contamination(
        read(spark, data_dir, "documents"),
        read(spark, data_dir, "benchmark"),
        window=10,
    )
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log10 probability under a trigram model trained on six of seven folds."""
    scores = score_documents(
        read(spark, data_dir, "documents"), training=~_is_held_out(folds=7), order=3
    )
    return scores.select(
        "doc_id",
        (~F.col("trained")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-grams, and report each document's removed word count and a digest of the rest."""
    cleaned = remove_repeated_passages(read(spark, data_dir, "documents"), window=20)
    text_digest = F.sha2(F.array_join(extract_words(F.col("text")), " "), 256)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", text_digest.alias("kept_sha256")
    )


def token_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards, and report each one's stored offset, token count and checksum."""
    return pack_and_verify(
        read(spark, data_dir, "documents"), create_scratch_folder(spark).path
    )


def pack_and_verify(
    docs: DataFrame, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write ``docs`` as token shards, read them back via the index, and return their offsets and token checksums."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    shards = write_token_shards(docs, folder, tokenizer_file, END_ID, by_word=True)
    fetched = TokenShards.open(shards.folder).fetch(docs)
    return fetched.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives, and report the stored record for each page."""
    folder = create_scratch_folder(spark).path
    write_archives(read(spark, data_dir, "pages"), folder, min_revisit_bytes=1000)
    return read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the full token count with near-uniform source weights, returning one row per document and epoch."""
    mixture = mix_sources(
        read(spark, data_dir, "documents"),
        budget_share=1.0,
        target_entropy=0.995,
        max_epochs=4.0,
    )
    return mixture.draws.frame.drop("text_hash").withColumn(
        "exponent", F.lit(mixture.exponent)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every page as allowed or blocked. Pages matching the site rules provide training labels for the rest."""
    pages = read(spark, data_dir, "pages")
    return classify_urls(
        pages, mine_url_rules(apply_site_rules(pages, SITE_RULES)), SITE_RULES
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, training on 3/4 of the labels. The threshold is 0.7."""
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels")
    model = fit_quality_model(
        docs,
        labels.where(~_is_held_out(folds=4)).select(
            "doc_id", F.col("quality").alias("label")
        ),
    )
    return score_quality(docs, model).select(
        "doc_id",
        _is_held_out(folds=4).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "n_passages",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group, using 4-word shingles and a Jaccard threshold of 0.85."""
    groups = JaccardJoin(
        read(spark, data_dir, "documents"), shingle_words=4, percent=85
    ).components()
    return groups.select("doc_id", "n_shingles", "component_id")


def quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts and compression ratios, and whether it passes the quality rules."""
    return profile_documents(read(spark, data_dir, "documents"))


def _is_held_out(folds: int) -> Column:
    """Check whether a row is in the held-out fold when ids are hashed into ``folds`` folds. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(2)
