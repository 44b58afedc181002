"""Validity intervals of change events without gathering a building in one task.

A window partitioned by building would send every event of a hot building to
one task. Instead the events are range-partitioned and sorted by (house_id,
changed_at, update_id): the range boundaries come from a sample, so a hot
building's events are spread over several partitions in time order. Each task
pairs every event with its successor inside its own partition, streaming batch
by batch of Arrow columns, which keep every value as it is; the last event of a partition then takes the first event of the next
non-empty partition, found from a table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType, TimestampType

from registerkit.schema import UPDATE_FIELDS
from registerkit.tasks import ship_with_job

ORDER = ["house_id", "changed_at", "update_id"]
_COLUMNS = ["update_id", "house_id", "op", "changed_at", *UPDATE_FIELDS]


def _pair_with_successor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    pid = TaskContext.get().partitionId()

    def paired(rows: pa.Table, next_at: pa.ChunkedArray, first: bool, last: bool) -> Iterator[pa.RecordBatch]:
        n = rows.num_rows
        rows = rows.append_column("_next_at", next_at)
        rows = rows.append_column("_pid", pa.array([pid] * n, pa.int32()))
        rows = rows.append_column("_first", pa.array([first and i == 0 for i in range(n)]))
        return iter(rows.append_column("_last", pa.array([last] * n)).to_batches())

    # The last row read waits for the batch that holds its successor.
    pending, first = None, True
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        if pending is not None:
            rows = pa.concat_tables([pending, rows])
        done, following, pending = rows.slice(0, rows.num_rows - 1), rows.slice(1), rows.slice(rows.num_rows - 1)
        if done.num_rows:
            same = pc.equal(done["house_id"], following["house_id"])
            none = pa.scalar(None, following["changed_at"].type)
            yield from paired(done, pc.if_else(same, following["changed_at"], none), first, last=False)
            first = False
    if pending is not None:
        yield from paired(pending, pa.chunked_array([pa.nulls(1, pending["changed_at"].type)]), first, last=True)


def history_versions(spark: SparkSession, events: DataFrame, stage_dir: str, partitions: int | None = None) -> DataFrame:
    """``update_id, house_id, valid_from, valid_to, is_deleted, is_current`` and field values.

    ``events`` are de-duplicated change events. The paired events are staged in
    ``stage_dir`` so the partition numbers used for the boundary fix are fixed.
    """
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = events.select(*_COLUMNS).repartitionByRange(n, *ORDER).sortWithinPartitions(*ORDER)
    schema = StructType(
        [*ordered.schema.fields]
        + [
            StructField("_next_at", TimestampType()),
            StructField("_pid", IntegerType()),
            StructField("_first", BooleanType()),
            StructField("_last", BooleanType()),
        ]
    )
    ordered.mapInArrow(_pair_with_successor, schema).write.mode("overwrite").parquet(stage_dir)
    paired = spark.read.parquet(stage_dir)

    firsts = paired.where("_first").select("_pid", "house_id", "changed_at")
    following = Window.orderBy("_pid")
    # One row per non-empty partition: the first event of the next non-empty one.
    successors = firsts.select(
        "_pid",
        F.lead("house_id").over(following).alias("_nh"),
        F.lead("changed_at").over(following).alias("_nat"),
    )
    lasts = paired.where("_last").join(F.broadcast(successors), "_pid", "left").select(
        *paired.columns,
        F.when(F.col("_nh") == F.col("house_id"), F.col("_nat")).alias("_across"),
    )
    middle = paired.where(~F.col("_last")).withColumn("_across", F.lit(None).cast("timestamp"))
    resolved = middle.unionByName(lasts).withColumn("_to", F.coalesce("_next_at", "_across"))
    return resolved.select(
        "update_id",
        "house_id",
        F.col("changed_at").alias("valid_from"),
        F.col("_to").alias("valid_to"),
        (F.col("op") == "delete").alias("is_deleted"),
        F.col("_to").isNull().alias("is_current"),
        *UPDATE_FIELDS,
    )


ship_with_job(__name__)
