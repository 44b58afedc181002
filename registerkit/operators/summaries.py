"""The register's summaries: counts, rankings, per-group extremes and histograms.

All take a cleaned register DataFrame (see ``operators.register.clean``) and return a
lazy DataFrame. Aggregations are hash aggregates with map-side partial aggregation,
so a region holding a large share of rows is reduced before the shuffle; top-k
lists sort only the aggregated groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registerkit.functions.cleaning import usable_double


def missing_profile(clean: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """Rows and counts of missing year, area and coordinates (either one missing).

    NaN areas count as present. With ``groups``, one row per group (NULL included).
    """
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("maintenance_year").isNull()).alias("missing_years"),
        F.count_if(F.col("square").isNull()).alias("missing_squares"),
        F.count_if(F.col("latitude").isNull() | F.col("longitude").isNull()).alias(
            "missing_coordinates"
        ),
    ]
    if groups:
        return clean.groupBy(*groups).agg(*aggs)
    return clean.agg(*aggs)


def count_by(clean: DataFrame, key: str, name: str = "count") -> DataFrame:
    """Rows per non-NULL value of ``key``."""
    return clean.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def top_values(clean: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-NULL values of ``key``; ties by value ascending.

    Sort and limit stay adjacent so Spark plans a bounded top-k, not a full sort.
    """
    return count_by(clean, key).orderBy(F.desc("count"), F.asc(key)).limit(k)


def with_position(top: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number the rows of a small, already-limited result 1..n in ``order``."""
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def group_extremes(
    clean: DataFrame,
    group: str = "region",
    value: str = "square",
    tiebreak: str = "house_id",
    columns: tuple[str, ...] = ("locality_name", "address"),
) -> DataFrame:
    """Per group, the row with the largest and the one with the smallest ``value``.

    Rows need a non-NULL group, value and tiebreak. NaN ranks above every number;
    ties go to the lowest ``tiebreak``. A group with one eligible row yields it
    twice. Both extremes come from one aggregation of structs, so each map task
    keeps only its local winners and a hot group never gathers in one task.
    Returns ``group, extreme, tiebreak, *columns, value`` with ``extreme`` =
    'max' or 'min'.
    """
    base = clean.where(
        F.col(group).isNotNull() & F.col(value).isNotNull() & F.col(tiebreak).isNotNull()
    )
    payload = [F.col(tiebreak)] + [F.col(c) for c in columns]
    # Largest value first, then the lowest id: order by (value, NOT id) descending.
    largest = F.max(F.struct(F.col(value).alias("v"), F.bitwise_not(tiebreak).alias("k"), *payload))
    smallest = F.min(F.struct(F.col(value).alias("v"), F.col(tiebreak).alias("k"), *payload))
    winners = base.groupBy(group).agg(largest.alias("mx"), smallest.alias("mn"))
    fields = [tiebreak, *columns]

    def tagged(side: str, tag: str) -> Column:
        return F.struct(
            F.lit(tag).alias("extreme"),
            *[F.col(f"{side}.{f}").alias(f) for f in fields],
            F.col(f"{side}.v").alias(value),
        )

    return winners.select(
        group, F.explode(F.array(tagged("mx", "max"), tagged("mn", "min"))).alias("e")
    ).select(group, "e.extreme", *[f"e.{f}" for f in fields], f"e.{value}")


def extreme_range(
    clean: DataFrame,
    group: str = "region",
    value: str = "square",
    tiebreak: str = "house_id",
    floor: float = 0.01,
) -> DataFrame:
    """Smallest and largest ``value`` per group, raised to ``floor`` for a log axis.

    The rows are those of ``group_extremes``; NaN stays NaN. Sorted by the
    maximum, then the group, as the range chart draws them.
    """
    ext = group_extremes(clean, group, value, tiebreak, columns=())
    wide = ext.groupBy(group).agg(
        F.first(F.when(F.col("extreme") == "min", F.col(value)), ignorenulls=True).alias("lo"),
        F.first(F.when(F.col("extreme") == "max", F.col(value)), ignorenulls=True).alias("hi"),
        F.count_if(F.col("extreme") == "min").alias("n_min"),
        F.count_if(F.col("extreme") == "max").alias("n_max"),
    )
    return (
        wide.where((F.col("n_min") > 0) & (F.col("n_max") > 0))
        .select(
            group,
            F.greatest(F.col("lo"), F.lit(floor)).alias(f"min_{_area_name(value)}"),
            F.greatest(F.col("hi"), F.lit(floor)).alias(f"max_{_area_name(value)}"),
        )
        .orderBy(f"max_{_area_name(value)}", group)
    )


def _area_name(value: str) -> str:
    return "area" if value == "square" else value


def histogram(clean: DataFrame, bucket: str = "decade") -> DataFrame:
    """Rows per non-NULL bucket, ascending; empty buckets are absent, not zero."""
    return (
        clean.where(F.col(bucket).isNotNull())
        .groupBy(bucket)
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(bucket)
    )


def labelled_histogram(hist: DataFrame, bucket: str = "decade", suffix: str = "-е") -> DataFrame:
    """Histogram rows with a chart label: the bucket's digits and ``suffix`` (``1960-е``)."""
    return hist.select(
        bucket, F.concat(F.col(bucket).cast("string"), F.lit(suffix)).alias("label"), "count"
    ).orderBy(bucket)


def cumulative_share(hist: DataFrame, bucket: str = "decade") -> DataFrame:
    """Running total of a histogram and its share of the grand total.

    The histogram has one row per bucket (a few dozen decades), so one ordered
    window over it is cheap.
    """
    running = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    cum = F.sum("count").over(running)
    return hist.select(
        bucket,
        "count",
        cum.alias("cumulative"),
        (cum / F.sum("count").over(everything)).alias("share"),
    ).orderBy(bucket)


def top_rows_above(
    clean: DataFrame,
    value: str = "square",
    threshold: float = 60.0,
    k: int = 25,
    tiebreak: str = "house_id",
    columns: tuple[str, ...] = (
        "house_id",
        "region",
        "locality_name",
        "address",
        "square",
        "maintenance_year",
    ),
) -> DataFrame:
    """The ``k`` rows with the largest ``value`` strictly above ``threshold``.

    NULL and NaN values are excluded (Spark would rank NaN above every number).
    Ordered by value descending, then ``tiebreak`` ascending.
    """
    v = F.col(value)
    return (
        clean.where(F.col(tiebreak).isNotNull() & usable_double(v) & (v > F.lit(threshold)))
        .orderBy(F.desc(value), F.asc(tiebreak))
        .limit(k)
        .select(*columns)
    )


def year_statistics(clean: DataFrame, year: str = "maintenance_year") -> DataFrame:
    """Mean year and exact lower median over rows with a valid year (one row).

    Years are a small discrete domain, so both come from per-year counts: one
    partial aggregation of the register, then a running sum over at most a few
    hundred rows gives the median and a weighted sum gives the mean.
    """
    counts = clean.where(F.col(year).isNotNull()).groupBy(year).agg(F.count(F.lit(1)).alias("_c"))
    running = Window.orderBy(year).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.select(
        year, "_c", F.sum("_c").over(running).alias("_cum"), F.sum("_c").over(Window.partitionBy()).alias("_n")
    )
    return ranked.agg(
        (F.sum(F.col(year) * F.col("_c")) / F.sum("_c")).alias("average_year"),
        F.min(F.when(F.col("_cum") >= F.floor((F.col("_n") + 1) / 2), F.col(year))).cast("int").alias("median_year"),
    )


def one_row(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row frames side by side.

    Done as a union of null-padded rows and one global ``first`` aggregate, so no
    join is planned.
    """
    names: list[tuple[str, object]] = []
    for f in frames:
        for field in f.schema.fields:
            names.append((field.name, field.dataType))
    padded = []
    for f in frames:
        own = set(f.columns)
        padded.append(
            f.select(
                *[
                    (F.col(n) if n in own else F.lit(None).cast(t)).alias(n)
                    for n, t in names
                ]
            )
        )
    stacked = padded[0]
    for p in padded[1:]:
        stacked = stacked.unionByName(p)
    return stacked.agg(*[F.first(n, ignorenulls=True).alias(n) for n, _ in names])


def region_area_ranking(clean: DataFrame, group: str = "region") -> DataFrame:
    """Buildings and total floor area per group, ranked by area (ties share a rank)."""
    per = clean.where(F.col(group).isNotNull()).groupBy(group).agg(
        F.count(F.lit(1)).alias("buildings"),
        F.coalesce(
            F.sum(F.when(usable_double(F.col("square")), F.col("square"))), F.lit(0.0)
        ).alias("total_area"),
    )
    # One row per region: the ranking window sorts only the aggregated groups.
    return per.withColumn(
        "area_rank", F.rank().over(Window.orderBy(F.desc("total_area"))).cast("int")
    )


def top_per_group(
    clean: DataFrame, group: str, key: str, k: int = 10
) -> DataFrame:
    """Per ``group``, the ``k`` most frequent ``key`` values; ties by key ascending.

    Counting first shrinks the data to one row per (group, key); the filter on
    ``row_number`` lets Spark trim each partition to ``k`` rows per group before
    the window's shuffle.
    """
    counts = (
        clean.where(F.col(group).isNotNull() & F.col(key).isNotNull())
        .groupBy(group, key)
        .agg(F.count(F.lit(1)).alias("count"))
    )
    w = Window.partitionBy(group).orderBy(F.desc("count"), F.asc(key))
    return (
        counts.withColumn("position", F.row_number().over(w).cast("int"))
        .where(F.col("position") <= k)
        .select(group, "position", key, "count")
    )
