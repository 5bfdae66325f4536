"""Build token shards from raw documents: filter, deduplicate, decontaminate, mix and pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. All but the last return rows of ``docs`` with the schema unchanged. The first stage
drops null and empty texts and the second drops duplicate rows, but every stage accepts such rows, as documented
by its operator. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from basketweave.llm.compression_bands import drop_low_quality
from basketweave.llm.decontamination import drop_contaminated
from basketweave.llm.jaccard_join import drop_near_duplicates
from basketweave.llm.mixing import mix_sources
from basketweave.llm.queries import pack_and_verify, read
from basketweave.llm.steps import step_settings
from basketweave.sources.workspace import (
    make_unique_path,
    create_scratch_folder,
    scratch_scope,
)


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are too short, too repetitive or incompressible."""
    return drop_low_quality(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"), window=10)


def level_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the tokens, balancing sources as evenly as possible without repeating a document."""
    return mix_sources(
        docs, budget_share=0.8, target_entropy=0.995, max_epochs=1.0
    ).apply(docs)


def pack_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write token shards to ``output`` (default: a new path in the shared directory) and report their contents."""
    return pack_and_verify(docs, output or make_unique_path(spark, "token-shards"))


STAGES = [
    ("quality_rules", keep_good_text),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", level_sources),
    ("token_shards", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return each packed document's offset and checksum.

    Each stage's output is written to the shared directory and read back, so losing an executor recomputes only
    part of one stage. A stage's intermediate tables and its input are deleted as soon as it completes.
    """
    *filter_stages, pack_stage = (stage for _, stage in STAGES)
    docs = read(spark, sf_dir, "documents")
    previous_dir = None
    for stage in filter_stages:
        stage_dir = create_scratch_folder(spark)
        with scratch_scope(), step_settings(spark):
            stage(spark, docs, sf_dir).write.mode("append").parquet(stage_dir.path)
        if previous_dir:
            previous_dir.remove()
        docs = spark.read.schema(docs.schema).parquet(stage_dir.path)
        previous_dir = stage_dir
    return (
        pack_stage(spark, docs, sf_dir)
        if output is None
        else pack_stage(spark, docs, sf_dir, output)
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token shards")
    args = parser.parse_args()
    packed_df = run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(),
        args.data,
        args.output,
    )
    packed_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
