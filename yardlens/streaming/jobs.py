"""Continuously maintained versions of the sales and yard tables.

Every job keeps its progress and operator state in a checkpoint folder, so a
stopped job restarts where it left off. Results are written so that a
restart can neither lose nor double a row:

- aggregates run in update mode; each micro-batch appends its changed rows,
  tagged with the batch id, to an update log and then a commit record. Readers
  take the latest committed row per key, so a half-written batch is never seen
  and nothing is ever deleted or overwritten;
- row streams use the file sink, whose commit log gives exactly-once files.

Repeated lines are dropped by their line key. Daily sales forget keys once lines are
``LATENESS`` old, which also bounds how late an upload may arrive (the yard's registers
upload within 20 days). The other tables accept lines of any age, so their state keeps
every line key; run them with Spark's RocksDB state store, which holds state on disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardlens.operators.sales import GATE_FEE_PART
from yardlens.operators.stays import vehicle_stays
from yardlens.sources.schemas import VEHICLES

LATENESS = "21 days"


def run(writer, checkpoint: str, available_now: bool = True):
    """Start a stream writer with its checkpoint; with ``available_now`` process what is there and stop."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def with_event_time(lines: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Add the watermarked event time ``EventTime`` (the line time as a zoned timestamp).

    Watermarks need a zoned timestamp; reading the zone-less line time in the
    session zone only shifts it by a constant.
    """
    return lines.withColumn("EventTime", F.col("CreDtTm").cast("timestamp")).withWatermark("EventTime", lateness)


def distinct_stream_lines(lines: DataFrame, lateness: str | None = None) -> DataFrame:
    """Drop repeated lines; with ``lateness``, lines and copies older than that are not looked at."""
    if lateness is None:
        return lines.dropDuplicates(["PosSaleDtlRno"])
    timed = with_event_time(lines, lateness)
    return timed.dropDuplicates(["PosSaleDtlRno", "EventTime"]).drop("EventTime")


COMMIT = "batch_id bigint, attempt string"


def append_batch(batch: DataFrame, batch_id: int, log_dir: str) -> None:
    """Write one micro-batch into an attempt folder of its own, then its commit record.

    A batch replayed after a failure lands in another attempt folder; readers take one
    committed attempt per batch id.
    """
    attempt = f"a{uuid.uuid4().hex}"
    batch.write.mode("errorifexists").parquet(f"{log_dir}/rows/batch_id={batch_id}/attempt={attempt}")
    record = batch.sparkSession.createDataFrame([(batch_id, attempt)], COMMIT)
    record.coalesce(1).write.mode("append").parquet(f"{log_dir}/commits")


def committed_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """The rows of an update log, one committed attempt per batch id."""
    commits = spark.read.schema(COMMIT).parquet(f"{log_dir}/commits")
    chosen = commits.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return spark.read.parquet(f"{log_dir}/rows").join(chosen, ["batch_id", "attempt"], "left_semi").drop("attempt")


def update_log_writer(changes: DataFrame, log_dir: str):
    """Writer that appends each micro-batch's changed rows to ``log_dir``, tagged with its batch id."""
    return changes.writeStream.outputMode("update").foreachBatch(lambda batch, batch_id: append_batch(batch, batch_id, log_dir))


def latest_rows(log: DataFrame, keys: list[str]) -> DataFrame:
    """The newest row per key of an update log."""
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return newest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def daily_sales_stream(
    spark: SparkSession, lines: DataFrame, parts: DataFrame, log_dir: str, checkpoint: str,
    available_now: bool = True, lateness: str = LATENESS, fee_parts=(GATE_FEE_PART,),
):
    """Keep daily sales current as receipt lines stream in; late uploads count on their own day."""
    kept = distinct_stream_lines(lines, lateness).where(~F.col("PartRno").isin(list(fee_parts)))
    kept = kept.join(parts.select("PartRno"), "PartRno")
    daily = kept.groupBy(F.to_date("CreDtTm").alias("Date")).agg(
        F.count("Qty").alias("TotalPartsSold"), F.sum("UnitPrice").alias("TotalPrice")
    )
    return run(update_log_writer(daily, log_dir), checkpoint, available_now)


def read_daily_sales(spark: SparkSession, log_dir: str) -> DataFrame:
    latest = latest_rows(committed_log(spark, log_dir), ["Date"])
    return latest.select(
        "Date", F.col("TotalPartsSold").cast("bigint"), F.col("TotalPrice").cast("decimal(18,2)")
    )


def part_totals_stream(
    spark: SparkSession, lines: DataFrame, parts: DataFrame, log_dir: str, checkpoint: str,
    available_now: bool = True,
):
    """Keep revenue, line count and units per part name current as receipt lines stream in."""
    named = distinct_stream_lines(lines).join(parts.select("PartRno", "LongName"), "PartRno")
    named = named.where(F.col("LongName").isNotNull())
    totals = named.groupBy(F.col("LongName").alias("PartName")).agg(
        F.sum(F.col("Qty") * F.col("UnitPrice")).alias("TotalPrice"),
        F.count(F.lit(1)).alias("PartCount"),
        F.sum("Qty").alias("TotalPartQuantity"),
    )
    return run(update_log_writer(totals, log_dir), checkpoint, available_now)


def read_part_totals(spark: SparkSession, log_dir: str) -> DataFrame:
    latest = latest_rows(committed_log(spark, log_dir), ["PartName"])
    return latest.select(
        "PartName",
        F.coalesce("TotalPrice", F.lit(0)).cast("decimal(38,2)").alias("TotalPrice"),
        F.col("PartCount").cast("bigint"),
        F.coalesce("TotalPartQuantity", F.lit(0)).cast("bigint").alias("TotalPartQuantity"),
    )


def pos_lines_stream(
    spark: SparkSession, lines: DataFrame, parts: DataFrame, table_dir: str, checkpoint: str,
    available_now: bool = True,
):
    """Append receipt lines joined with part names to a stored line table, exactly once."""
    joined = distinct_stream_lines(lines).join(parts.select("PartRno", "PartId", "LongName"), "PartRno")
    rows = joined.select(
        "PartRno",
        "PartId",
        F.col("LongName").alias("PartName"),
        F.col("PosSaleDtlRno").alias("LineItemID"),
        F.col("PosSaleHdrRno").alias("TransactionID"),
        "Seq",
        "PartPriceRno",
        "Qty",
        "UnitPrice",
        "ExtPrice",
        "CreDtTm",
    )
    return run(rows.writeStream.format("parquet").option("path", table_dir).outputMode("append"), checkpoint, available_now)


def basket_counts_stream(
    spark: SparkSession, lines: DataFrame, parts: DataFrame, log_dir: str, checkpoint: str, available_now: bool = True
):
    """Keep every receipt's basket current, also when its lines arrive in several batches.

    The state of a receipt is its set of lines, so repeated lines change nothing.
    """
    named = lines.join(parts.select("PartRno", "LongName"), "PartRno").where(F.col("LongName").isNotNull())
    line = F.struct(F.col("PosSaleDtlRno").alias("id"), F.col("LongName").alias("name"))
    receipts = named.groupBy("PosSaleHdrRno").agg(F.collect_set(line).alias("lines"))
    baskets = receipts.select("PosSaleHdrRno", F.array_sort(F.col("lines.name")).alias("TransactionLists"))
    return run(update_log_writer(baskets, log_dir), checkpoint, available_now)


def read_basket_counts(spark: SparkSession, log_dir: str) -> DataFrame:
    """How many receipts hold each basket, from the newest basket of every receipt."""
    latest = latest_rows(committed_log(spark, log_dir), ["PosSaleHdrRno"])
    return latest.groupBy("TransactionLists").agg(F.count(F.lit(1)).alias("Count"))


def vehicle_records_stream(
    spark: SparkSession, vehicles: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True
):
    """Append each distinct vehicle record to a stored table, exactly once.

    A vehicle has one record, so the de-duplication state is bounded by the fleet.
    """
    distinct = vehicles.dropDuplicates(["VehicleRno"])
    return run(distinct.writeStream.format("parquet").option("path", table_dir).outputMode("append"), checkpoint, available_now)


def read_vehicle_stays(spark: SparkSession, table_dir: str) -> DataFrame:
    """Repaired stays over every record stored so far, filled from the current mean stay."""
    return vehicle_stays(spark.read.schema(VEHICLES).parquet(table_dir), ordered=True)
