"""What buildings were like over time: values carried along sorted events, and stock month by month.

A building may receive a large share of all events. Its events are therefore never
gathered in one task: either they are sorted across tasks and only one row per task
is passed on to the next, or they are reduced to one event per month before they meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import date

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registerkit.operators.updates import utc_day
from registerkit.tasks import ship_with_job

# Areas are summed as exact decimals, so that what is added and later taken away leaves
# nothing behind. From this size on an area counts as infinite.
EXACT_AREA = "decimal(38,6)"
INFINITE_AREA = 1e30


def _carry(key: str, value: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that adds to sorted rows the value of the row before, if that has the same key."""

    def carry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, last = TaskContext.get().partitionId(), None
        for batch in batches:
            if not len(batch):
                continue
            before = [pa.nulls(1, batch[name].type) if last is None else last[name] for name in (key, value)]
            keys, values = (
                pa.concat_arrays([first, batch[name].slice(0, len(batch) - 1)]) for name, first in zip((key, value), before)
            )
            previous = pc.if_else(pc.fill_null(pc.equal(keys, batch[key]), False), values, pa.scalar(None, values.type))
            starts = pa.array([last is None and i == 0 for i in range(len(batch))])
            yield (
                batch.append_column("previous", previous)
                .append_column("_task", pa.array([task] * len(batch), pa.int32()))
                .append_column("_starts", starts)
            )
            last = batch.slice(len(batch) - 1)

    return carry


def with_previous(rows: DataFrame, key: str, order: list[str], value: str, stage_dir: str) -> DataFrame:
    """``rows`` with ``previous``: the ``value`` of the row before it, in ``order``, that has the same ``key``.

    NULL for the first row of a key. Rows are sorted across tasks and staged in the new
    folder ``stage_dir``; the first row of a task then takes the last one of the task before.
    """
    spark = rows.sparkSession
    sort = [key, *order, value]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    fields = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes)
    schema = f"{fields}, previous {dict(rows.dtypes)[value]}, _task int, _starts boolean"
    (
        rows.repartitionByRange(tasks, *sort).sortWithinPartitions(*sort)
        .mapInArrow(_carry(key, value), schema).write.parquet(stage_dir)
    )
    staged = spark.read.parquet(stage_dir)
    # One row per task that had any: the last row of the one before it.
    lasts = staged.groupBy("_task").agg(F.max(F.struct(*sort)).alias("_last"))
    before = lasts.select("_task", F.lag("_last").over(Window.orderBy("_task")).alias("_last"))
    starts = staged.where("_starts").join(before, "_task").withColumn(
        "previous", F.when(F.col(f"_last.{key}") == F.col(key), F.col(f"_last.{value}"))
    )
    return staged.where("NOT _starts").select(*rows.columns, "previous").unionByName(starts.select(*rows.columns, "previous"))


def organisation_changes(reports: DataFrame, register_rows: DataFrame, stage_dir: str) -> DataFrame:
    """Events that replace a building's known organisation by another one.

    ``reports`` are events that name an organisation (``update_id, house_id, changed_at,
    communal_service_id``); copies do no harm. ``register_rows`` give the organisation before
    the first of them. Returns ``update_id, house_id, changed_at, from_org_id, to_org_id``.
    """
    reports = reports.select("update_id", "house_id", "changed_at", F.col("communal_service_id").alias("to_org_id"))
    carried = with_previous(reports, "house_id", ["changed_at", "update_id"], "to_org_id", stage_dir)
    carried = carried.withColumnRenamed("previous", "from_org_id")
    # Only a building's first report, one row each, looks into the register.
    known = register_rows.select("house_id", F.col("communal_service_id").alias("from_org_id")).where("from_org_id IS NOT NULL")
    first = carried.where("from_org_id IS NULL").drop("from_org_id").join(known, "house_id")
    changed = carried.where("from_org_id IS NOT NULL").unionByName(first).where("from_org_id != to_org_id")
    return changed.select("update_id", "house_id", "changed_at", "from_org_id", "to_org_id")


def month_of(ts: Column) -> Column:
    """The first day of a timestamp's calendar month in UTC."""
    return F.trunc(utc_day(ts), "month").cast("date")


def _measures(standing: Column, area: Column) -> dict[str, Column]:
    """What a building adds to its region: itself, its area, and whether that is infinite; 0 unless ``standing``."""
    usable = F.when(standing & ~F.isnan(area), area)
    finite = F.when(F.abs(usable) < INFINITE_AREA, usable)
    count = lambda condition: F.coalesce(condition.cast("long"), F.lit(0))
    return {
        "buildings": count(standing),
        "area": F.coalesce(finite.cast(EXACT_AREA), F.lit(0).cast(EXACT_AREA)),
        "endless": count(usable >= INFINITE_AREA),
        "bottomless": count(usable <= -INFINITE_AREA),
    }


def monthly_stock(register_rows: DataFrame, events: DataFrame, first: date, last: date) -> DataFrame:
    """``month, region, buildings, total_area`` at the end of every month from ``first`` to ``last``.

    ``register_rows`` (``house_id, region, square``) is the stock before the first event. A
    building's last event of a month decides how it stands at the month's end: an upsert
    gives its area, a delete removes it, and its region stays the register's. Each month adds
    its changes to the one before, so the work grows with the events, not with the months.
    Copies of events do no harm.
    """
    event = F.max(F.struct("changed_at", "update_id", (F.col("op") != "delete").alias("standing"), "square"))
    ends = events.groupBy("house_id", month_of(F.col("changed_at")).alias("month")).agg(event.alias("now"))
    # At most one row per building and month.
    earlier = Window.partitionBy("house_id").orderBy("month")
    ends = ends.withColumn("before", F.lag("now").over(earlier))
    base = register_rows.select("house_id", "region", F.col("square").alias("_square"), F.lit(True).alias("_known"))
    seen = F.col("before").isNotNull()
    was = F.when(seen, F.col("before.standing")).otherwise(F.coalesce("_known", F.lit(False)))
    now = _measures(F.col("now.standing"), F.col("now.square"))
    then = _measures(was, F.when(seen, F.col("before.square")).otherwise(F.col("_square")))
    changes = ends.join(base, "house_id", "left").select("month", "region", *((now[m] - then[m]).alias(m) for m in now))
    start = base.select(F.lit(first).alias("month"), "region", *(c.alias(m) for m, c in _measures(F.lit(True), F.col("_square")).items()))
    total = lambda rows: rows.groupBy("month", "region").agg(*(F.sum(m).cast("long" if m != "area" else EXACT_AREA).alias(m) for m in now))
    sums = total(start).unionByName(total(changes))

    # Every region has a row in every month, also where nothing changed.
    months = F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("month")
    quiet = sums.select("region").distinct().select(months, "region", *(F.lit(0).cast(sums.schema[m].dataType).alias(m) for m in now))
    so_far = Window.partitionBy("region").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    stock = total(sums.unionByName(quiet)).select("month", "region", *(F.sum(m).over(so_far).alias(m) for m in now))
    area = (
        F.when((F.col("endless") > 0) & (F.col("bottomless") > 0), float("nan"))
        .when(F.col("endless") > 0, float("inf"))
        .when(F.col("bottomless") > 0, float("-inf"))
        .otherwise(F.col("area").cast("double"))
    )
    return stock.where("buildings > 0").select("month", "region", "buildings", area.alias("total_area"))


ship_with_job(__name__)
