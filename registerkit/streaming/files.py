"""Continuous intake of delivered register files with Structured Streaming.

Delivered files land as Parquet rows (name, metadata, bytes) in a landing
folder. Each micro-batch runs the full intake on its files, appends accepted
files' cleaned records to the register table and records every verdict;
rejected files go to a quarantine table with the check they failed. Both
tables are written one partition per file with dynamic partition overwrite, so
a batch replayed after a restart rewrites its own partitions and never adds a
second copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from registerkit.operators import register
from registerkit.plans.intake import run_intake
from registerkit.sources import delivered

FILES_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("delivered_at", TimestampType()),
        StructField("member_name", StringType()),
        StructField("encoding", StringType()),
        StructField("published_md5", StringType()),
        StructField("expected_rows", LongType()),
        StructField("content", BinaryType()),
    ]
)


def files_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Delivered files as a stream over the landing folder, oldest first."""
    return (
        spark.readStream.schema(FILES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def ingest_batch(batch: DataFrame, register_path: str, verdict_path: str, quarantine_path: str) -> None:
    """Check one batch of delivered files and write its results idempotently."""
    intake = run_intake(batch)
    verdicts = intake.verdicts
    accepted = verdicts.where(F.col("status") == "accepted").select("file_name")
    recs = intake.records.join(accepted, "file_name", "left_semi")
    rows = register.clean(delivered.record_columns(recs, strict=True), keep=("file_name",))
    rows = rows.withColumnRenamed("file_name", "source_filename")

    def by_partition(df: DataFrame, col: str, path: str) -> None:
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(col)
            .parquet(path)
        )

    by_partition(rows, "source_filename", register_path)
    by_partition(verdicts, "file_name", verdict_path)
    by_partition(verdicts.where(F.col("status") == "rejected"), "file_name", quarantine_path)


def run_file_ingest(
    spark: SparkSession,
    landing_dir: str,
    checkpoint: str,
    register_path: str,
    verdict_path: str,
    quarantine_path: str,
    files_per_batch: int = 1,
) -> None:
    """Process everything that has landed, then stop; restart later to continue."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.limit(1).count():
            ingest_batch(batch, register_path, verdict_path, quarantine_path)

    q = (
        files_stream(spark, landing_dir, files_per_batch)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
