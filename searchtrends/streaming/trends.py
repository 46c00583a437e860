"""Streaming trend boards: hashtag counts per sliding window, top k per window.

Each micro-batch counts its hashtags per second and adds these counts to a
ledger; they are expanded to the windows that contain them only once a window
has closed.  So what is kept for the open windows is one row for each second
and hashtag, not one for each of the 180 windows around it.

A window closes when the greatest time seen, less a delay, reaches its end.  It
is then written once, with all its hashtags together, so ranking it inside the
batch is exact.  Every batch writes ``<sink>/batch=<id>`` with overwrite and
reads only what earlier batches have left in the checkpoint folder: a batch that
runs again replaces its own output.  A replay of a bounded input ends with
windows still open, and ``close_windows`` writes those.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from ..functions.text import hashtags
from ..operators.posts import first_arrivals, hashtag_events
from ..operators.prefix import prior_max
from ..operators.windows import MICROS, epoch_second, pane_sums, window_top_k
from .landing import new_rows
from .ledger import Ledger

WINDOW_SECONDS = 180
WATERMARK_SECONDS = 10
LONG_AGO = -2**40  # seconds, before any window

Transform = Callable[[DataFrame], DataFrame]


def ranked(k: int, key: str = "hashtag") -> Transform:
    return lambda counts: window_top_k(counts, k, key)


def unranked(counts: DataFrame) -> DataFrame:
    return counts


@dataclass
class Board:
    """What a board keeps between batches, below its checkpoint folder.

    ``time`` names the column by which windows close, ``delay`` how many seconds
    they wait, and ``measures`` what is summed for each hashtag and window.
    """

    checkpoint: str
    time: str = "received_at"
    delay: int = 0
    measures: tuple[str, ...] = ("n",)

    @property
    def panes(self) -> Ledger:
        fields = StructType().add("first", LongType()).add("last", LongType()).add("hashtag", StringType())
        for m in self.measures:
            fields = fields.add(m, LongType())
        return Ledger(f"{self.checkpoint}/board/panes", fields)

    @property
    def progress(self) -> Ledger:
        return Ledger(f"{self.checkpoint}/board/progress", StructType().add("seen", LongType()))

    def seen_before(self, spark: SparkSession, batch_id: int) -> int | None:
        """The greatest time in earlier batches, in microseconds."""
        return self.progress.before(spark, batch_id).agg(F.max("seen")).first()[0]

    def closed(self, seen: int | None) -> int:
        """End of the last window that has closed once ``seen`` is the greatest time."""
        return LONG_AGO if seen is None else seen // MICROS - self.delay

    def write(self, batch: DataFrame, batch_id: int, panes: DataFrame, sink: str, transform: Transform) -> None:
        """Adds the ``panes`` counted in a micro-batch and writes the windows that the batch closes."""
        spark = batch.sparkSession
        seen = self.seen_before(spark, batch_id)
        now = batch.agg(F.max(F.unix_micros(self.time))).first()[0]
        now = max((t for t in (seen, now) if t is not None), default=None)
        before, until = self.closed(seen), self.closed(now)

        def still_open(rows: DataFrame) -> DataFrame:
            return (rows.where(F.col("last") > before).groupBy("first", "last", "hashtag")
                    .agg(*[F.sum(m).alias(m) for m in self.measures]))

        self.panes.add(panes, batch_id, still_open)
        transform(pane_sums(self.panes.before(spark, batch_id + 1), "hashtag", self.measures, before, until)) \
            .write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")
        latest = spark.range(1).select(F.lit(now).cast("long").alias("seen"), F.lit(batch_id).alias("batch"))
        self.progress.add(latest, batch_id, lambda rows: rows.agg(F.max("seen").alias("seen")))
        latest.write.mode("overwrite").parquet(f"{self.checkpoint}/board/latest")

    def close_windows(self, spark: SparkSession, sink: str, transform: Transform) -> None:
        """At the end of a bounded input, writes the windows that are still open."""
        seen, last = spark.read.parquet(f"{self.checkpoint}/board/latest").select("seen", "batch").first()
        transform(pane_sums(self.panes.before(spark, last + 1), "hashtag", self.measures, self.closed(seen))) \
            .write.mode("overwrite").parquet(f"{sink}/batch=final")


def panes_of(events: DataFrame, length: int = WINDOW_SECONDS) -> DataFrame:
    """(first, last, hashtag, n): (ts, hashtag) rows counted per second."""
    return (events.groupBy(epoch_second(F.col("ts")).alias("_s"), "hashtag").agg(F.count("*").alias("n"))
            .select((F.col("_s") + 1).alias("first"), (F.col("_s") + length).alias("last"), "hashtag", "n"))


def run_batches(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str,
                trigger: dict | None = None, name: str | None = None):
    """Starts a query that hands every micro-batch, kept for its duration, to ``write``."""
    def kept(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write(batch, batch_id)
        finally:
            batch.unpersist()

    w = stream.writeStream.foreachBatch(kept).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    return w.trigger(**(trigger or {"processingTime": "1 second"})).start()


def start_arrival_board(posts: DataFrame, sink: str, checkpoint: str, transform: Transform,
                        topic_only: bool = False, delay: int = 0, trigger: dict | None = None):
    """The board by arrival time: every arriving row counts."""
    board = Board(checkpoint, delay=delay)

    def write(batch: DataFrame, batch_id: int) -> None:
        board.write(batch, batch_id, panes_of(hashtag_events(batch, "received_at", topic_only)), sink, transform)
    return run_batches(posts.select("received_at", "text"), write, checkpoint, trigger)


def writing_time_board(checkpoint: str, delay: int = WATERMARK_SECONDS) -> Board:
    return Board(checkpoint, time="created_at", delay=delay)


def start_writing_time_board(posts: DataFrame, sink: str, late: str, checkpoint: str, transform: Transform,
                             delay: int = WATERMARK_SECONDS, trigger: dict | None = None):
    """The board by writing time, each post once, with its late posts.

    A window has closed for a post when it ends ``delay`` seconds or more before
    the greatest ``created_at`` among the rows received earlier.  That maximum is
    carried from batch to batch and continued row by row within one, so the
    result doesn't depend on how the stream is cut, as long as rows of one
    ``received_at`` come in one batch.  ``<late>/batch=<id>`` lists the posts that
    miss windows: post_id, created_at, received_at, the number of their
    ``hashtags`` and of ``windows_missed``.
    """
    board = writing_time_board(checkpoint, delay)

    def write(batch: DataFrame, batch_id: int) -> None:
        seen = board.seen_before(batch.sparkSession, batch_id)
        once = first_arrivals(batch).withColumn("written_day", F.floor(F.unix_seconds("created_at") / 86400))
        fresh = new_rows(once, batch_id, f"{checkpoint}/keys", "post_id", "written_day")
        met = F.greatest(F.unix_micros("_seen"), F.lit(seen).cast("long"))
        marked = prior_max(fresh, "received_at", "created_at", "_seen", source=batch).select(
            "post_id", "created_at", "received_at", hashtags(F.col("text")).alias("tags"),
            epoch_second(F.col("created_at")).alias("_s"),
            F.coalesce(F.floor(met / MICROS) - delay, F.lit(LONG_AGO)).alias("_closed")) \
            .where(F.size("tags") > 0).persist()
        missed = F.least(F.greatest(F.col("_closed") - F.col("_s"), F.lit(0)), F.lit(WINDOW_SECONDS)).cast("int")
        marked.select("post_id", "created_at", "received_at", F.size("tags").cast("long").alias("hashtags"),
                      missed.alias("windows_missed")).where("windows_missed > 0") \
            .write.mode("overwrite").parquet(f"{late}/batch={batch_id}")
        panes = (marked.select((F.greatest("_s", "_closed") + 1).alias("first"),
                               (F.col("_s") + WINDOW_SECONDS).alias("last"), F.explode("tags").alias("hashtag"))
                 .where("first <= last").groupBy("first", "last", "hashtag").agg(F.count("*").alias("n")))
        board.write(batch, batch_id, panes, sink, transform)
        marked.unpersist()
        fresh.unpersist()
    return run_batches(posts.select("post_id", "created_at", "received_at", "text"), write, checkpoint, trigger)


def read_sink(spark: SparkSession, sink: str) -> DataFrame:
    """All batches written by a per-batch sink, without the batch column."""
    return spark.read.option("basePath", sink).parquet(sink).drop("batch")
