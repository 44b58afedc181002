"""Structured Streaming jobs over the change feed.

The feed arrives as Parquet files in a landing folder, in delivery order. Every
job keeps its progress in a checkpoint folder, so it can be stopped and started
again at any point: Spark replays only uncommitted micro-batches, and the sinks
are idempotent per batch (file sink log, full-state overwrite, or versioned
table commits), so no event is lost or applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from registerkit.operators import updates
from registerkit.schema import UPDATE_FIELDS

FEED_SCHEMA = StructType(
    [
        StructField("update_id", LongType()),
        StructField("house_id", LongType()),
        StructField("op", StringType()),
        StructField("changed_at", TimestampType()),
        StructField("received_at", TimestampType()),
        StructField("maintenance_year", IntegerType()),
        StructField("square", DoubleType()),
        StructField("population", IntegerType()),
        StructField("communal_service_id", LongType()),
        StructField("description", StringType()),
        StructField("source_system", StringType()),
    ]
)

# How long after an event's arrival a redelivered copy can still show up.
REDELIVERY_WINDOW = "1 day"


def feed_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The change feed as a stream over the Parquet files of a landing folder."""
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def dedup_stream(stream: DataFrame, redelivery_window: str = REDELIVERY_WINDOW) -> DataFrame:
    """Each ``update_id`` once, the first time it arrives.

    Copies of an event are identical, arrival time included, so keying the
    de-duplication state on (update_id, received_at) with a watermark on
    ``received_at`` drops every copy while the state forgets ids once the
    watermark has passed them.
    """
    return stream.withWatermark("received_at", redelivery_window).dropDuplicates(["update_id", "received_at"])


def run_dedup(spark: SparkSession, landing_dir: str, checkpoint: str, out_dir: str, files_per_batch: int = 1) -> None:
    """Run the de-duplicating stream over what has landed; the file sink commits once per batch."""
    q = (
        dedup_stream(feed_stream(spark, landing_dir, files_per_batch))
        .select("update_id", "house_id", "op", "changed_at", "received_at", "source_system")
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", out_dir)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def hourly_counts(events: DataFrame) -> DataFrame:
    """Events and deletes per UTC event-time hour."""
    return events.groupBy(F.window("changed_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("op") == "delete").alias("deletes")
    ).select(F.col("w.start").alias("window_start"), "events", "deletes")


def run_hourly_counts(
    spark: SparkSession, landing_dir: str, checkpoint: str, out_dir: str, files_per_batch: int = 1
) -> None:
    """Hourly counts that late events keep updating; each batch rewrites the full table.

    There is no event-time watermark, so an hour stays open for late events; the
    state is one row per hour. The sink overwrites the table with the complete
    counts each batch, which is idempotent when a batch is replayed.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_dir)

    q = (
        hourly_counts(dedup_stream(feed_stream(spark, landing_dir, files_per_batch)))
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def run_watermarked_counts(
    spark: SparkSession,
    landing_dir: str,
    checkpoint: str,
    out_dir: str,
    lateness: str = "2 hours",
    files_per_batch: int = 1,
) -> None:
    """Hourly counts with bounded state: an hour is final once the event-time
    watermark passes its end plus ``lateness``; events later than that are dropped.

    Finalised hours are appended through the exactly-once file sink.
    """
    events = (
        feed_stream(spark, landing_dir, files_per_batch)
        .withWatermark("changed_at", lateness)
        .dropDuplicates(["update_id", "changed_at"])
    )
    q = (
        hourly_counts(events)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", out_dir)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def bucket_of(col: str = "house_id", buckets: int = 64):
    """The hash bucket a building's rows live in within the merge target."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def _commits(spark: SparkSession, target_root: str) -> DataFrame | None:
    from pyspark.errors import AnalysisException

    try:
        return spark.read.parquet(f"{target_root}/_commits")
    except AnalysisException:
        return None


def _current_paths(spark: SparkSession, target_root: str, buckets: list[int] | None = None) -> list[str]:
    """Folder of the latest committed version of each bucket (or of the listed ones)."""
    commits = _commits(spark, target_root)
    if commits is None:
        return []
    if buckets is not None:
        commits = commits.where(F.col("bucket").isin(buckets))
    latest = commits.groupBy("bucket").agg(F.max("batch_id").alias("b")).collect()
    return [f"{target_root}/batch={int(r['b'])}/bucket={int(r['bucket'])}" for r in latest]


def current_state(spark: SparkSession, target_root: str, buckets: list[int] | None = None) -> DataFrame:
    """The committed state of the merge target (tombstones included), optionally for some buckets."""
    paths = _current_paths(spark, target_root, buckets)
    if not paths:
        return spark.createDataFrame([], STATE_SCHEMA)
    return spark.read.option("basePath", target_root).parquet(*paths).select(*STATE_COLUMNS)


STATE_COLUMNS = [
    "house_id",
    *UPDATE_FIELDS,
    "region",
    "locality_name",
    "address",
    "last_update_id",
    "last_changed_at",
    "is_deleted",
]

STATE_SCHEMA = (
    "house_id long, maintenance_year int, square double, population int, communal_service_id long, "
    "description string, region string, locality_name string, address string, last_update_id long, "
    "last_changed_at timestamp, is_deleted boolean"
)


# Every batch writes the buckets it touches anew, so a dense codec pays for its time.
CODEC = "zstd"


def init_merge_target(register_rows: DataFrame, target_root: str, buckets: int = 64) -> None:
    """Start a merge target from register rows (no events applied yet), split into hash buckets."""
    state = register_rows.select(
        "house_id",
        *UPDATE_FIELDS,
        "region",
        "locality_name",
        "address",
        F.lit(None).cast("long").alias("last_update_id"),
        F.lit(None).cast("timestamp").alias("last_changed_at"),
        F.lit(False).alias("is_deleted"),
    ).withColumn("bucket", bucket_of("house_id", buckets))
    # The starting rows are version -1 of every bucket they fall in.
    state.write.mode("overwrite").option("compression", CODEC).partitionBy("bucket").parquet(f"{target_root}/batch=-1")
    written = register_rows.sparkSession.read.parquet(f"{target_root}/batch=-1").select("bucket").distinct()
    written.select(F.lit(-1).cast("long").alias("batch_id"), "bucket").write.mode("overwrite").parquet(
        f"{target_root}/_commits"
    )


def apply_batch(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge one batch of events into the state.

    Per building, the batch's winner replaces the state row only if it is newer
    by (changed_at, update_id) than the change already applied, so late or
    replayed events never overwrite later ones. Deletes leave a tombstone that
    remembers the winning change.
    """
    winners = updates.latest_events(batch, ["op", *UPDATE_FIELDS]).select(
        "house_id",
        F.col("update_id").alias("_uid"),
        F.col("changed_at").alias("_at"),
        F.col("op").alias("_op"),
        *[F.col(c).alias(f"_{c}") for c in UPDATE_FIELDS],
    )
    j = state.join(winners, "house_id", "full_outer")
    newer = F.col("_uid").isNotNull() & (
        F.col("last_update_id").isNull()
        | (F.struct(F.col("_at"), F.col("_uid")) > F.struct(F.col("last_changed_at"), F.col("last_update_id")))
    )
    return j.select(
        "house_id",
        *[F.when(newer, F.col(f"_{c}")).otherwise(F.col(c)).alias(c) for c in UPDATE_FIELDS],
        "region",
        "locality_name",
        "address",
        F.when(newer, F.col("_uid")).otherwise(F.col("last_update_id")).alias("last_update_id"),
        F.when(newer, F.col("_at")).otherwise(F.col("last_changed_at")).alias("last_changed_at"),
        F.when(newer, F.col("_op") == "delete").otherwise(F.coalesce("is_deleted", F.lit(False))).alias("is_deleted"),
    )


def run_merge(
    spark: SparkSession,
    landing_dir: str,
    checkpoint: str,
    target_root: str,
    files_per_batch: int = 1,
    buckets: int = 64,
) -> None:
    """Upsert each micro-batch of the feed into the bucketed merge target.

    A batch rewrites only the hash buckets its events touch: it reads their
    committed versions, merges, writes new versions under ``batch=<id>``, then
    appends (batch, bucket) entries to the commit log. A replayed batch whose id
    is already committed is skipped; one that failed before committing rewrites
    its own folder. Untouched buckets are never read or rewritten.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        commits = _commits(spark, target_root)
        if commits is not None and commits.where(F.col("batch_id") == batch_id).limit(1).count():
            return
        events = batch.dropDuplicates(["update_id"]).withColumn("bucket", bucket_of("house_id", buckets))
        touched = [int(r["bucket"]) for r in events.select("bucket").distinct().collect()]
        if not touched:
            return
        state = current_state(spark, target_root, touched)
        merged = apply_batch(state, events.drop("bucket")).withColumn("bucket", bucket_of("house_id", buckets))
        merged.write.mode("overwrite").option("compression", CODEC).partitionBy("bucket").parquet(f"{target_root}/batch={batch_id}")
        spark.createDataFrame([(batch_id, b) for b in touched], "batch_id long, bucket int").write.mode(
            "append"
        ).parquet(f"{target_root}/_commits")

    q = (
        feed_stream(spark, landing_dir, files_per_batch)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def merged_view(spark: SparkSession, target_root: str) -> DataFrame:
    """The merge target as a register: live buildings only, public columns."""
    return current_state(spark, target_root).where(~F.col("is_deleted")).select(
        "house_id", *UPDATE_FIELDS, "region", "locality_name", "address", "last_update_id"
    )
