"""Click-through rates that stay right while searches and clicks stream in, in any order.

Each micro-batch looks only at the user, query and half hours that its new
entries touch.  It works these out without and with the new entries and adds
the difference to the daily figures, so a late search or click corrects its day,
however old.  Entries, daily figures and clicks without a search are ledgers
below the output folder: a batch that runs again replaces what it had written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructType

from ..operators import click_through as K
from ..operators.sessions import MICROS, log_entries
from ..schemas import SEARCH_LOG
from .ledger import Ledger
from .trends import run_batches

NEARBY = 4 * K.REACH_SECONDS * MICROS


def _entries(out: str) -> Ledger:
    return Ledger(f"{out}/entries", SEARCH_LOG)


def _rates(out: str) -> Ledger:
    fields = StructType().add("query", StringType()).add("day", DateType())
    for m in K.MEASURES:
        fields = fields.add(m, LongType())
    return Ledger(f"{out}/rates", fields)


def _unmatched(out: str) -> Ledger:
    return Ledger(f"{out}/unmatched", StructType([*SEARCH_LOG]).add("change", LongType()))


def _changed(clicks: DataFrame) -> DataFrame:
    """Clicks that have come to stand, or no longer stand, without a search."""
    return clicks.groupBy(*SEARCH_LOG.fieldNames()).agg(F.sum("change").alias("change")).where("change <> 0")


def _touched(fresh: DataFrame, known: DataFrame) -> DataFrame:
    """The known entries that new ones can affect, with all that decides where these belong."""
    slots = F.explode(F.sequence(K.half_hour() - 2, K.half_hour() + 1)).alias("_slot")
    keys = fresh.select("user_id", "query", slots).distinct()
    return known.withColumn("_slot", K.half_hour()).join(keys, ["user_id", "query", "_slot"], "left_semi").drop("_slot")


def add_entries(batch: DataFrame, batch_id: int, out: str) -> None:
    """Brings the tables below ``out`` up to date with a micro-batch of the search log."""
    spark, columns = batch.sparkSession, SEARCH_LOG.fieldNames()
    entries = log_entries(batch)
    first, last = entries.agg(F.min(F.unix_micros("happened_at")), F.max(F.unix_micros("happened_at"))).first()
    # Entries are stored by time, so only the stretch around the batch is read.
    known = _entries(out).before(spark, batch_id).where(F.lit(False) if first is None else F.col("happened_at").between(
        F.timestamp_micros(F.lit(first - NEARBY)), F.timestamp_micros(F.lit(last + NEARBY))))
    fresh = entries.join(known.select("entry_id"), "entry_id", "left_anti").select(*columns).persist()
    before = _touched(fresh, known).select(*columns).persist()
    after = before.unionByName(fresh)
    old, new = K.clicks_with_search(before).persist(), K.clicks_with_search(after).persist()

    gone = K.daily_outcomes(before, old).withColumns({m: -F.col(m) for m in K.MEASURES})
    _rates(out).add(K.daily_outcomes(after, new).unionByName(gone), batch_id, K.summed)
    alone = [clicks.where("search IS NULL").select(*columns, F.lit(sign).cast("long").alias("change"))
             for clicks, sign in ((new, 1), (old, -1))]
    _unmatched(out).add(alone[0].unionByName(alone[1]), batch_id, _changed)
    _entries(out).add(fresh, batch_id, lambda rows: rows.repartitionByRange("happened_at").sortWithinPartitions("happened_at"))
    # Two places take turns, so that a reader always finds one of them whole.
    spark.range(1).select(F.lit(batch_id).alias("batch")).write.mode("overwrite").parquet(f"{out}/latest/turn={batch_id % 2}")
    for kept in (old, new, before, fresh):
        kept.unpersist()


def start_click_through(log: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Keeps every query's daily click-through rate current from the stream of searches and clicks."""
    return run_batches(log, lambda batch, batch_id: add_entries(batch, batch_id, out), checkpoint, trigger)


def _end(spark: SparkSession, out: str) -> int:
    latest = spark.read.schema("batch int, turn int").option("ignoreMissingFiles", True).parquet(f"{out}/latest")
    last = latest.agg(F.max("batch")).first()[0]
    return 0 if last is None else last + 1


def current_rates(spark: SparkSession, out: str) -> DataFrame:
    """The click-through rate of each query and day, as of the last batch."""
    return K.click_through(K.summed(_rates(out).before(spark, _end(spark, out))))


def unmatched_clicks(spark: SparkSession, out: str) -> DataFrame:
    """The clicks that belong to no search, as of the last batch."""
    return _changed(_unmatched(out).before(spark, _end(spark, out))).drop("change")
