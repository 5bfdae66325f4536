"""Running pair counts over a stream of tab-separated key-value files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.functions.caps import OverflowPolicy, PairCap
from basketweave.functions.ordering import order_pair_as_text
from basketweave.operators.keyed_text import parse_lenient
from basketweave.operators.runs import build_run_baskets
from basketweave.sources.incremental import IncrementalTable, make_merge_fn
from basketweave.sources.text_files import with_read_position, with_file_metadata
from basketweave.streaming.jobs import StreamJob
from basketweave.streaming.replay import DELIVERIES, replay_files, get_replay_folders


class KeyedTextStream(StreamJob):
    """Aggregates each new file once and adds its pair counts to the totals.

    Spark assigns each file in full to exactly one batch, so both counts are additive across batches.
    Files must be complete when they appear in the folder.
    """

    def __init__(
        self, spark: SparkSession, feed: str, folder: str, *, item_set_max: int = 45
    ):
        super().__init__(spark, feed, folder)
        self.cap = PairCap(item_set_max, OverflowPolicy.WRAP)
        schema = "x string, y string, cnt bigint, file_count bigint"
        self.totals = IncrementalTable(
            spark,
            f"{folder}/result",
            schema,
            ["x", "y"],
            make_merge_fn(F.sum, "x", "y"),
        )

    def rows(self) -> DataFrame:
        return with_file_metadata(self.files().text(self.feed))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        records = parse_lenient(with_read_position(batch_df)).where("is_record")
        counts = (
            build_run_baskets(records, ["file_key"], self.cap)
            .pairs()
            .groupBy("low", "high")
            .agg(
                F.sum("weight").alias("cnt"),
                F.count_distinct("file_key").alias("file_count"),
            )
        )
        self.totals.add(batch_id, order_pair_as_text(counts, "x", "y"))

    def result(self) -> DataFrame:
        return self.totals.read()


def stream_keyed_text_pairs(
    spark: SparkSession,
    data_dir: str | None,
    *,
    output: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Replay the files archived in ``keyed_lines`` into a watched folder and maintain running pair counts.

    Returns the final ``x``, ``y``, ``cnt`` and ``file_count``, the number of files that produce the pair.
    """
    job = KeyedTextStream(
        spark, *get_replay_folders(spark, "keyed_text_stream", output)
    )
    return replay_files(job, data_dir, deliveries)
