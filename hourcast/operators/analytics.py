"""Descriptive statistics over the analysis frame (see ``flatten_lenient``).

Every statistic is a distributed aggregate with map-side partial
aggregation; only one-row or per-group results ever reach the driver.
Exact quantiles use Spark's ``percentile`` over per-group counts of distinct
values: weather measures carry one or two decimals, so a group's distinct
values stay few however many rows a hot place has.
``approx_box_stats`` is the bounded-memory alternative for any data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.schemas import ANALYSIS_MEASURES

BOX_MEASURES = ("temperature", "humidity", "wind_speed")
HISTOGRAM_BINS = 30


# Repeats of one outlier value that are unfolded from one array.
_REPEATS_AT_ONCE = 10_000


def _present(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def measure_values(flat: DataFrame, measure: str = "precipitation", city: str | None = None) -> DataFrame:
    """``city`` and ``value`` of one measure, without NULL or NaN values.

    With ``city`` given, only rows whose city text equals it exactly.
    """
    if measure not in ANALYSIS_MEASURES:
        raise ValueError(f"unknown measure {measure!r}; expected one of {sorted(ANALYSIS_MEASURES)}")
    rows = flat.select("city", F.col(measure).alias("value")).filter(_present(F.col("value")))
    if city is not None:
        rows = rows.filter(F.col("city") == F.lit(city))
    return rows


def summary_stats(flat: DataFrame, measure: str = "precipitation") -> DataFrame:
    """One row: n, min, max, mean and the sample standard deviation."""
    v = measure_values(flat, measure).select("value")
    return v.agg(
        F.count("value").alias("n"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
    ).select(
        "n",
        "min",
        "max",
        "mean",
        F.when(F.col("n") >= 2, F.col("std")).alias("std"),
    )


def median_value(flat: DataFrame, measure: str = "precipitation") -> DataFrame:
    """Exact, interpolated median of one measure (NULL when there are none).

    Equal values are counted first, so the last task merges distinct values only.
    """
    counts = measure_values(flat, measure).groupBy("value").agg(F.count(F.lit(1)).alias("count"))
    return counts.agg(F.percentile("value", 0.5, F.col("count")).alias("median"))


def histogram(flat: DataFrame, measure: str = "precipitation", bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histogram from minimum to maximum, empty bins kept.

    Edges are ``lo + k * step`` (the last edge is the maximum itself); bin
    ``i`` holds ``e_i <= x < e_(i+1)`` and the last bin also holds the
    maximum. A constant column uses the range ``x - 0.5`` to ``x + 0.5``. The
    bin index is computed arithmetically and then corrected against the two
    edges, so values sitting on an edge land exactly as the edges say.
    """
    v = measure_values(flat, measure).select("value")
    spark = v.sparkSession
    bounds = v.agg(F.min("value").alias("vmin"), F.max("value").alias("vmax"), F.count("value").alias("n"))
    bounds = bounds.filter(F.col("n") > 0).select(
        F.when(F.col("vmin") == F.col("vmax"), F.col("vmin") - 0.5).otherwise(F.col("vmin")).alias("lo"),
        F.when(F.col("vmin") == F.col("vmax"), F.col("vmax") + 0.5).otherwise(F.col("vmax")).alias("hi"),
    ).withColumn("step", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))

    def edge(k: Column) -> Column:
        return F.when(k >= bins, F.col("hi")).otherwise(F.col("lo") + k * F.col("step"))

    # The bounds are one row; broadcasting it keeps the binning a narrow map.
    x = F.col("value")
    raw_i = F.least(F.floor((x - F.col("lo")) / F.col("step")), F.lit(bins - 1)).cast("int")
    binned = v.crossJoin(F.broadcast(bounds)).select(raw_i.alias("i"), x, "lo", "hi", "step")
    i = F.col("i")
    corrected = (
        F.when(x < edge(i), i - 1)
        .when((i < bins - 1) & (x >= edge(i + 1)), i + 1)
        .otherwise(i)
    )
    counts = binned.select(corrected.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    grid = all_bins.crossJoin(F.broadcast(bounds))
    return (
        grid.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            edge(F.col("bin")).alias("lo_edge"),
            edge(F.col("bin") + 1).alias("hi_edge"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        )
    )


def _long_measures(flat: DataFrame, measures: tuple[str, ...]) -> DataFrame:
    """(city, measure, value) for the given measures, NULL city and values dropped."""
    stacked = flat.filter(F.col("city").isNotNull()).select(
        "city",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
        ).alias("mv"),
    )
    return stacked.select("city", "mv.measure", "mv.value").filter(_present(F.col("value")))


def value_counts(flat: DataFrame, measures: tuple[str, ...] = BOX_MEASURES) -> DataFrame:
    """(city, measure, value, count): each group's distinct values and their counts.

    Counting is combined map-side, so what crosses the shuffle is bounded by
    the distinct values of a group, however many rows a hot place holds.
    """
    values = _long_measures(flat, measures)
    return values.groupBy("city", "measure", "value").agg(F.count(F.lit(1)).alias("count"))


def _box_from_counts(counts: DataFrame) -> DataFrame:
    quartiles = counts.groupBy("city", "measure").agg(
        F.sum("count").alias("n"),
        F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("count")).alias("q"),
    ).select(
        "city",
        "measure",
        F.col("n").cast("bigint").alias("n"),
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    fenced = counts.join(
        quartiles.select(
            "city", "measure", (F.col("q1") - 1.5 * iqr).alias("lo_fence"), (F.col("q3") + 1.5 * iqr).alias("hi_fence")
        ),
        ["city", "measure"],
    )
    x = F.col("value")
    reach = fenced.groupBy("city", "measure").agg(
        F.min(F.when(x >= F.col("lo_fence"), x)).alias("lo_reach"),
        F.max(F.when(x <= F.col("hi_fence"), x)).alias("hi_reach"),
    )
    return quartiles.join(reach, ["city", "measure"]).select(
        "city",
        "measure",
        "n",
        "q1",
        "median",
        "q3",
        F.least(F.col("lo_reach"), F.col("q1")).alias("whisker_lo"),
        F.greatest(F.col("hi_reach"), F.col("q3")).alias("whisker_hi"),
    )


def box_stats(flat: DataFrame, measures: tuple[str, ...] = BOX_MEASURES) -> DataFrame:
    """Box-plot statistics per city and measure.

    Quartiles interpolate linearly at position ``(n - 1) * p``; whiskers
    reach the furthest values within 1.5 IQR and never fall inside the box.
    Everything is computed from :func:`value_counts`: the exact quartiles
    weight each distinct value by its count, and the whiskers scan the same
    small table, whose shuffle Spark reuses instead of flattening twice.
    """
    return _box_from_counts(value_counts(flat, measures))


def box_outliers(flat: DataFrame, measures: tuple[str, ...] = BOX_MEASURES) -> DataFrame:
    """Values beyond the whiskers, one row per value (repeats repeat).

    A value's repeats are made in chunks, so no array grows with its count.
    """
    counts = value_counts(flat, measures)
    stats = _box_from_counts(counts).select("city", "measure", "whisker_lo", "whisker_hi")
    x = F.col("value")
    beyond = counts.join(stats, ["city", "measure"]).filter((x < F.col("whisker_lo")) | (x > F.col("whisker_hi")))
    chunk = F.lit(_REPEATS_AT_ONCE)
    starts = F.sequence(F.lit(0).cast("long"), F.col("count") - 1, chunk.cast("long"))
    chunks = beyond.select("city", "measure", "value", "count", F.explode(starts).alias("start"))
    size = F.least(F.col("count") - F.col("start"), chunk).cast("int")
    return chunks.select("city", "measure", F.explode(F.array_repeat("value", size)).alias("value"))


def approx_box_stats(
    flat: DataFrame, measures: tuple[str, ...] = BOX_MEASURES, accuracy: int = 1000
) -> DataFrame:
    """Approximate quartiles per city and measure in bounded memory.

    ``percentile_approx`` with ``accuracy`` A keeps a sketch per group whose
    rank error is at most ``n / A``; the default keeps it below 0.1% of the
    group size. ``n`` is exact.
    """
    values = _long_measures(flat, measures)
    return values.groupBy("city", "measure").agg(
        F.count("value").alias("n"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("q"),
    ).select(
        "city",
        "measure",
        "n",
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3"),
    )


def distinct_cities(docs: DataFrame) -> DataFrame:
    """Distinct city values of the analysis frame, NULL included once: those of documents with at least one hour."""
    return docs.filter(F.size("data.hourly.time") > 0).select("city").distinct()


def city_totals(docs: DataFrame) -> DataFrame:
    """Number of distinct city values (NULL counts as one) and of documents."""
    per_city = docs.groupBy("city").agg(F.count(F.lit(1)).alias("n"))
    return per_city.agg(
        F.count(F.lit(1)).alias("total_cities"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_documents"),
    )


def rank_cities(docs: DataFrame) -> DataFrame:
    """Cities by document count, most first; ties by city, NULL last.

    The ranking window runs over the per-city counts, one row per distinct
    city text, never over the documents themselves.
    """
    counts = docs.groupBy("city").agg(F.count(F.lit(1)).alias("n"))
    order = Window.orderBy(F.col("n").desc(), F.col("city").asc_nulls_last())
    return counts.select("city", "n", F.row_number().over(order).cast("int").alias("rank"))


def city_series(flat: DataFrame, measure: str = "temperature") -> DataFrame:
    """Each city's measure in forecast-time order; overlaps, gaps and NULLs kept.

    A global sort: Spark range-partitions on (city, timestamp, doc_timestamp),
    so a hot city is spread over several sorted partitions.
    """
    return (
        flat.filter(F.col("city").isNotNull())
        .select("city", "timestamp", "doc_timestamp", F.col(measure).alias(measure))
        .orderBy(F.col("city"), F.col("timestamp").asc_nulls_last(), F.col("doc_timestamp"))
    )


def preview(flat: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the analysis frame in a total column order."""
    cols = ["doc_timestamp", "city", "timestamp", "temperature", "precipitation", "humidity", "wind_speed"]
    return flat.orderBy(*[F.col(c).asc_nulls_last() for c in cols]).limit(n).select(
        "city", "doc_timestamp", "timestamp", "temperature", "precipitation", "humidity", "wind_speed"
    )
