"""Structured Streaming jobs over the sales feed.

The feed lands as Parquet files in a folder.  Each job reads the folder as a
stream, keeps its progress and state in a checkpoint folder, and can be
stopped and restarted at any point: Spark replays the unfinished micro-batch
from the checkpoint and the sinks below are idempotent, so nothing is lost
or counted twice.

Sinks:

* File sinks (``format('parquet')``) are exactly-once through their commit
  log; readers of the folder see only committed files.
* Running aggregates are written per micro-batch with ``foreachBatch`` into a
  change table tagged with the batch id; the current result is, per key, the
  row of the newest batch.  A replayed batch writes the same rows again under
  the same id, which changes nothing.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_day_first, utc_date
from ..functions.numbers import round_money
from ..sources.sinks import write_and_read
from ..sources.tables import SALE_LINE_KEY, SALES_FEED_SCHEMA


@dataclass(frozen=True)
class FeedSource:
    """A landing folder of feed Parquet files, optionally narrowed by a file-name glob."""

    folder: str
    file_glob: str | None = None
    files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(SALES_FEED_SCHEMA)
        if self.file_glob:
            reader = reader.option("pathGlobFilter", self.file_glob)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.folder)


def _revenue(q: Column | str = "quantity_purchased", p: Column | str = "price") -> Column:
    q = F.col(q) if isinstance(q, str) else q
    p = F.col(p) if isinstance(p, str) else p
    return (q.cast("decimal(10,0)") * p).cast("decimal(23,2)")


def _run(writer, available_now: bool = True):
    """Start a stream; with ``available_now`` process what has landed, then stop."""
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return None
    return writer.start()


def _change_log_writer(path: str):
    """foreachBatch function appending a batch's rows, tagged with its id, to ``path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("append").parquet(path)
    return write


def read_change_log(spark: SparkSession, path: str, keys: list[str], values: list[str]) -> DataFrame:
    """Current rows of a change table: per key, the values from the newest batch."""
    log = spark.read.parquet(path)
    newest = [F.max_by(v, "_batch").alias(v) for v in values]
    return log.groupBy(*keys).agg(*newest)


# --- ingest -----------------------------------------------------------------

def typed_sale_lines(stream: DataFrame) -> DataFrame:
    """Feed rows as typed sale lines: parsed sale date and exact revenue."""
    return stream.select(
        *SALE_LINE_KEY,
        parse_day_first("transaction_date").alias("sale_date"),
        _revenue().alias("revenue"),
        "loaded_at",
    )


def stream_ingest_sales(
    spark: SparkSession,
    source: FeedSource,
    out_dir: str,
    available_now: bool = True,
) -> DataFrame:
    """Ingest the feed into a typed sales table, one row per distinct sale line.

    The stream appends typed lines to ``out_dir/landed`` through an
    exactly-once file sink (no state to grow).  The current table,
    ``out_dir/sales``, keeps one row per sale line with the earliest landing
    time among its copies; it is rebuilt from the landed lines after the
    stream has caught up, so copies arriving in any order give the same
    table.  Lines are dealt out by their key first, as few are repeated and
    looking for copies before that would hold nearly every line in memory.
    """
    landed = posixpath.join(out_dir, "landed")
    writer = (
        typed_sale_lines(source.read(spark)).writeStream.format("parquet")
        .option("path", landed)
        .option("checkpointLocation", posixpath.join(out_dir, "_checkpoints", "ingest"))
        .outputMode("append")
    )
    _run(writer, available_now)
    lines = spark.read.parquet(landed).repartition(*SALE_LINE_KEY).groupBy(*SALE_LINE_KEY).agg(
        F.first("sale_date").alias("sale_date"),
        F.first("revenue").alias("revenue"),
        F.min("loaded_at").alias("loaded_at"),
    )
    table = lines.select(
        "transaction_id", "customer_id", "product_id", "quantity_purchased",
        "sale_date", "price", "revenue", "loaded_at",
    )
    return write_and_read(table, posixpath.join(out_dir, "sales"))


# --- running aggregates -----------------------------------------------------

def stream_monthly_revenue(
    spark: SparkSession,
    source: FeedSource,
    out_dir: str,
    available_now: bool = True,
) -> DataFrame:
    """Running lines, buyers and revenue per sale month over the feed stream.

    Repeated deliveries are dropped by streaming deduplication (state keyed
    by sale line).  Distinct buyers come from a second deduplication on
    (year, month, customer).  Each query keeps a complete per-month result,
    which is small (one row per month), and writes it per batch to its change
    table.
    """
    lines = typed_sale_lines(source.read(spark)).filter(F.col("sale_date").isNotNull())
    month = [F.year("sale_date").alias("year"), F.month("sale_date").alias("month")]
    base = posixpath.join(out_dir, "monthly_revenue")
    totals = (
        lines.dropDuplicates(list(SALE_LINE_KEY))
        .groupBy(*month)
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue"))
    )
    buyers = (
        lines.filter(F.col("customer_id").isNotNull())
        .select(*month, "customer_id")
        .dropDuplicates(["year", "month", "customer_id"])
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("buyers"))
    )
    for name, agg in (("totals", totals), ("buyers", buyers)):
        writer = (
            agg.writeStream.outputMode("update")
            .foreachBatch(_change_log_writer(posixpath.join(base, name)))
            .option("checkpointLocation", posixpath.join(base, "_checkpoints", name))
        )
        _run(writer, available_now)
    t = read_change_log(spark, posixpath.join(base, "totals"), ["year", "month"], ["lines", "revenue"])
    b = read_change_log(spark, posixpath.join(base, "buyers"), ["year", "month"], ["buyers"])
    joined = t.join(b, ["year", "month"], "left")
    return joined.select(
        "year", "month", "lines",
        F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"),
        round_money("revenue").alias("revenue"),
    )


def stream_customer_transaction_counts(
    spark: SparkSession,
    source: FeedSource,
    out_dir: str,
    available_now: bool = True,
) -> DataFrame:
    """Running count of distinct sale lines and latest landing time per customer.

    Distinct lines come from streaming deduplication on the sale-line key;
    the latest landing time is a plain running maximum over every delivery.
    Both run in update mode, so each batch writes only the customers it
    changed.
    """
    feed = source.read(spark)
    base = posixpath.join(out_dir, "customer_counts")
    counts = (
        feed.dropDuplicates(list(SALE_LINE_KEY))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("transaction_count"))
    )
    latest = feed.groupBy("customer_id").agg(F.max("loaded_at").alias("last_loaded_at"))
    for name, agg in (("counts", counts), ("latest", latest)):
        writer = (
            agg.writeStream.outputMode("update")
            .foreachBatch(_change_log_writer(posixpath.join(base, name)))
            .option("checkpointLocation", posixpath.join(base, "_checkpoints", name))
        )
        _run(writer, available_now)
    c = read_change_log(spark, posixpath.join(base, "counts"), ["customer_id"], ["transaction_count"])
    last = read_change_log(spark, posixpath.join(base, "latest"), ["customer_id"], ["last_loaded_at"])
    joined = c.join(last, c["customer_id"].eqNullSafe(last["customer_id"]))
    return joined.select(c["customer_id"], "transaction_count", "last_loaded_at")


def stream_on_time_daily_revenue(
    spark: SparkSession,
    source: FeedSource,
    out_dir: str,
    max_days: int = 3,
    available_now: bool = True,
) -> DataFrame:
    """Daily revenue of sale lines that landed within ``max_days`` of the sale day.

    The stream appends deliveries that landed in time to one table and late
    ones to a side table.  It keeps no state for any day, so no line is lost
    however late or early others arrive; repeated deliveries are removed when
    the tables are read.  A line counts as on time when any copy of it did, and as
    late only when every copy was late.
    """
    lines = typed_sale_lines(source.read(spark)).filter(F.col("sale_date").isNotNull())
    lag = F.datediff(utc_date("loaded_at"), F.col("sale_date"))
    flagged = lines.withColumn("_on_time", lag <= max_days)
    base = posixpath.join(out_dir, "on_time")
    on_time = flagged.filter(F.col("_on_time")).drop("_on_time")
    late = flagged.filter(~F.col("_on_time")).drop("_on_time")
    for name, df in (("lines", on_time), ("late", late)):
        writer = (
            df.writeStream.format("parquet").outputMode("append")
            .option("path", posixpath.join(base, name))
            .option("checkpointLocation", posixpath.join(base, "_checkpoints", name))
        )
        _run(writer, available_now)
    on = spark.read.parquet(posixpath.join(base, "lines")).select(*SALE_LINE_KEY, "sale_date", "revenue").dropDuplicates(list(SALE_LINE_KEY))
    late_df = spark.read.parquet(posixpath.join(base, "late")).select(*SALE_LINE_KEY, "sale_date").distinct()
    late_only = late_df.alias("l").join(
        on.select(*SALE_LINE_KEY).alias("o"),
        [F.col(f"l.{k}").eqNullSafe(F.col(f"o.{k}")) for k in SALE_LINE_KEY],
        "left_anti",
    )
    daily_on = on.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("on_time_lines"), F.coalesce(F.sum("revenue"), F.lit(0)).alias("_rev")
    )
    daily_late = late_only.groupBy("sale_date").agg(F.count(F.lit(1)).alias("late_lines"))
    daily = daily_on.join(daily_late, "sale_date", "full")
    return daily.select(
        "sale_date",
        F.coalesce("on_time_lines", F.lit(0)).cast("bigint").alias("on_time_lines"),
        round_money(F.coalesce("_rev", F.lit(0))).alias("on_time_revenue"),
        F.coalesce("late_lines", F.lit(0)).cast("bigint").alias("late_lines"),
    )
