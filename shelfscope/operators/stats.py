"""Descriptive statistics of the catalog.

Overall / per-category / per-source figures are one ``groupingSets``
aggregation. Quantile cut-offs are exact (linear interpolation) and enter
filters as scalar subqueries, so Spark computes each once and keeps the plan
declarative. Fixed-size grids (bins, bands, pairs) are tiny literal tables.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfscope.operators.catalog import with_catalog
from shelfscope.operators.selection import quantiles, value_counts
from shelfscope.schemas import FEEDS

SOURCE_RANK = {name: i for i, name in enumerate(FEEDS)}


def _source_rank() -> Column:
    expr = F.lit(len(FEEDS))
    for name, rank in reversed(list(SOURCE_RANK.items())):
        expr = F.when(F.col("data_source") == name, F.lit(rank)).otherwise(expr)
    return expr


def quantiles_of(df: DataFrame, *specs: tuple) -> list[Column]:
    """Several (column, q) quantiles as one scalar subquery."""
    values = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("own"))
                                           for c in dict(specs)])).alias("e")).select("e.*")
    wanted = {f"q{i}": q for i, (_, q) in enumerate(specs)}
    found = quantiles(value_counts(values, ["column"], "own"), ["column"], wanted)
    packed = found.agg(F.struct(*[F.max(F.when(F.col("column") == c, F.col(f"q{i}"))).alias(f"q{i}")
                                  for i, (c, _) in enumerate(specs)])).scalar()
    return [packed[f"q{i}"] for i in range(len(specs))]


def trim_outliers(df: DataFrame, limits: dict) -> DataFrame:
    """Keep rows at or below each column's upper quantile, e.g. {"price": 0.99}.

    All cut-offs come from the same input in one pass; nulls fail the comparison.
    """
    cuts = quantiles_of(df, *limits.items())
    cond = None
    for col, cut in zip(limits, cuts):
        c = F.col(col) <= cut
        cond = c if cond is None else cond & c
    return df.filter(cond)


def complete_cases(df: DataFrame, cols: list) -> DataFrame:
    """Rows with a value in every one of ``cols``."""
    return df.dropna(subset=list(cols))


# ---------------------------------------------------------------- summary

def catalog_summary(catalog_full: DataFrame) -> DataFrame:
    """One row: rows, distinct products, rows per source, categories in first-seen order."""
    first_seen = (catalog_full.groupBy("category")
                  .agg(F.min(F.struct(_source_rank().alias("s"), "crawled_at", "pos", "record_id")).alias("f")))
    ordered = first_seen.agg(F.transform(F.array_sort(F.collect_list(F.struct("f", "category"))),
                                         lambda x: x["category"]).alias("categories")).scalar()
    return catalog_full.agg(
        F.count("*").alias("total_products"),
        F.count_distinct("clean_product_id").alias("unique_products"),
        *[F.count_if(F.col("data_source") == s).alias(f"{s}_count") for s in FEEDS],
        F.coalesce(ordered, F.array().cast("array<string>")).alias("categories"),
        F.max("processed_at").alias("processed_at"),
    )


CATALOG_SUMMARY_SQL = with_catalog("""
SELECT count(*) AS total_products, count(DISTINCT clean_product_id) AS unique_products,
  count(*) FILTER (WHERE data_source = 'bestsellers') AS bestsellers_count,
  count(*) FILTER (WHERE data_source = 'trends') AS trends_count,
  count(*) FILTER (WHERE data_source = 'new_releases') AS new_releases_count,
  COALESCE((SELECT list(category ORDER BY f) FROM (
     SELECT category, min((CASE data_source WHEN 'bestsellers' THEN 0 WHEN 'trends' THEN 1
                           WHEN 'new_releases' THEN 2 ELSE 3 END, crawled_at, pos, record_id)) AS f
     FROM catalog GROUP BY category)), []::VARCHAR[]) AS categories,
  max(processed_at) AS processed_at
FROM catalog""")


def category_source_counts(catalog: DataFrame) -> DataFrame:
    """Rows per (category, source), zero-filled over the three sources."""
    counts = catalog.groupBy("category", "data_source").agg(F.count("*").alias("rows"))
    grid = catalog.select("category").distinct().select(
        "category", F.explode(F.array(*[F.lit(s) for s in FEEDS])).alias("data_source"))
    return (grid.join(counts, ["category", "data_source"], "left")
            .select("category", "data_source", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


CATEGORY_SOURCE_COUNTS_SQL = with_catalog("""
SELECT c.category, s.data_source, count(k.clean_product_id) AS rows
FROM (SELECT DISTINCT category FROM catalog) c
CROSS JOIN (VALUES ('bestsellers'), ('trends'), ('new_releases')) s(data_source)
LEFT JOIN catalog k ON k.category = c.category AND k.data_source = s.data_source
GROUP BY ALL""")


def category_share(catalog: DataFrame) -> DataFrame:
    """Each category's rows and share of all catalog rows."""
    total = catalog.agg(F.count("*")).scalar()
    return (catalog.groupBy("category").agg(F.count("*").alias("rows"))
            .select("category", "rows", (F.col("rows") / total).alias("share")))


CATEGORY_SHARE_SQL = with_catalog("""
SELECT category, count(*) AS rows, count(*) / (SELECT count(*) FROM catalog) AS share
FROM catalog GROUP BY ALL""")


# ---------------------------------------------------------------- grouped statistics

def with_overall(groups: DataFrame, overall: int, counts: list[str]) -> DataFrame:
    """Grouping-set rows with the overall one (grouping id ``overall``) present even without input rows.

    In an added row ``counts`` are 0 and everything else is null.
    """
    row = groups.sparkSession.range(1).select(F.lit(overall).cast("long").alias("gid"))
    return groups.join(row, "gid", "full").fillna(0, counts)


def measure_stats(catalog: DataFrame, col: str, with_total: bool = False, approx: bool = False) -> DataFrame:
    """n, mean, median, min, max and sample std of ``col``: overall, by category, by source.

    The median is exact by default; ``approx=True`` takes it from a sketch in the same pass
    (rank error at most 1/10,000 of n).
    """
    aggs = [F.grouping_id().alias("gid"), F.count(col).alias("n"), F.avg(col).alias("mean"), F.min(col).cast("double").alias("min"),
            F.max(col).cast("double").alias("max"), F.stddev_samp(col).alias("std")]
    if approx:
        aggs.append(F.percentile_approx(col, 0.5, 10000).cast("double").alias("median"))
    if with_total:
        aggs.append(F.coalesce(F.sum(col), F.lit(0)).cast("long").alias("total"))
    g = catalog.groupingSets([[], ["category"], ["data_source"]], "category", "data_source").agg(*aggs)
    g = with_overall(g, 3, ["n", "total"] if with_total else ["n"])
    level = (F.when(F.col("gid") == 3, F.lit("overall"))
             .when(F.col("gid") == 1, F.lit("category")).otherwise(F.lit("data_source")))
    group = (F.when(F.col("gid") == 3, F.lit("all"))
             .when(F.col("gid") == 1, F.col("category")).otherwise(F.col("data_source")))
    cols = ["n", "mean", "median", "min", "max", "std"] + (["total"] if with_total else [])
    g = g.withColumns({"level": level, "group": group})
    if not approx:
        levels = F.array(*[F.struct(F.lit(name).alias("level"), own.alias("group")) for name, own in (
            ("overall", F.lit("all")), ("category", F.col("category")), ("data_source", F.col("data_source")))])
        counts = value_counts(catalog, ["category", "data_source"], col).select(F.explode(levels).alias("e"), "value", "rows")
        counts = counts.groupBy("e.level", "e.group", "value").agg(F.sum("rows").alias("rows"))
        g = g.join(quantiles(counts, ["level", "group"], {"median": 0.5}), ["level", "group"], "left")
    return g.select("level", "group", *cols)


def _stats_sql(col: str, with_total: bool = False) -> str:
    total = f", COALESCE(sum({col}), 0)::BIGINT AS total" if with_total else ""
    body = (f"count({col}) AS n, avg({col}) AS mean, median({col})::DOUBLE AS median, "
            f"min({col})::DOUBLE AS min, max({col})::DOUBLE AS max, stddev_samp({col}) AS std{total}")
    return with_catalog(f"""
SELECT 'overall' AS level, 'all' AS "group", {body} FROM catalog
UNION ALL SELECT 'category', category, {body} FROM catalog GROUP BY category
UNION ALL SELECT 'data_source', data_source, {body} FROM catalog GROUP BY data_source""")


PRICE_STATS_SQL = _stats_sql("price")
RATING_STATS_SQL = _stats_sql("rating_value")
REVIEW_STATS_SQL = _stats_sql("review_count_value", with_total=True)


def category_mean_ranking(catalog: DataFrame) -> DataFrame:
    """Categories by mean rating and by mean reviews, sources by mean rating, highest first."""
    parts = []
    for measure, col, level in [("rating", "rating_value", "category"), ("reviews", "review_count_value", "category"),
                                ("rating", "rating_value", "data_source")]:
        parts.append(catalog.groupBy(F.col(level).alias("group"))
                     .agg(F.avg(col).alias("mean"))
                     .select(F.lit(measure).alias("measure"), F.lit(level).alias("level"), "group", "mean"))
    u = parts[0].unionByName(parts[1]).unionByName(parts[2])
    w = Window.partitionBy("measure", "level").orderBy(F.col("mean").desc_nulls_last(), F.col("group"))
    return u.withColumn("rank", F.row_number().over(w).cast("int"))


CATEGORY_MEAN_RANKING_SQL = with_catalog("""
, u AS (
  SELECT 'rating' AS measure, 'category' AS level, category AS "group", avg(rating_value) AS mean
  FROM catalog GROUP BY category
  UNION ALL SELECT 'reviews', 'category', category, avg(review_count_value) FROM catalog GROUP BY category
  UNION ALL SELECT 'rating', 'data_source', data_source, avg(rating_value) FROM catalog GROUP BY data_source)
SELECT measure, level, "group", mean,
  (row_number() OVER (PARTITION BY measure, level ORDER BY mean DESC NULLS LAST, "group"))::INT AS rank
FROM u""")


# ---------------------------------------------------------------- histograms and densities

def histogram_values(catalog: DataFrame) -> DataFrame:
    """(measure, bins, v): price within p99 (50 bins), rating (20), reviews within p95 (50).

    One pass over the catalog: each row emits its (up to three) measure values.
    """
    p99, r95 = quantiles_of(catalog, ("price", 0.99), ("review_count_value", 0.95))
    reviews = F.col("review_count_value").cast("double")
    entries = F.array(
        F.when(F.col("price") <= p99, F.struct(F.lit("price").alias("measure"), F.lit(50).alias("bins"),
                                               F.col("price").alias("v"))),
        F.when(F.col("rating_value").isNotNull(), F.struct(F.lit("rating").alias("measure"), F.lit(20).alias("bins"),
                                                           F.col("rating_value").alias("v"))),
        F.when(F.col("review_count_value") <= r95, F.struct(F.lit("reviews").alias("measure"),
                                                            F.lit(50).alias("bins"), reviews.alias("v"))))
    return (catalog.select(F.explode(entries).alias("e")).filter(F.col("e").isNotNull())
            .select("e.measure", "e.bins", "e.v"))


def _edge(lo, hi, bins, i) -> Column:
    """Left edge i of ``bins`` equal-width bins from lo to hi (the last edge is hi exactly)."""
    return F.when(i >= bins, hi).otherwise(i * ((hi - lo) / bins) + lo)


def histogram(values: DataFrame) -> DataFrame:
    """Equal-width bin counts per measure from (measure, bins, v) rows.

    Bin i covers [lower, upper); the last bin also holds its upper edge. When
    all values are equal the bins span min - 0.5 to max + 0.5. Empty bins are 0.
    """
    ranges = (values.groupBy("measure", "bins").agg(F.min("v").alias("vmin"), F.max("v").alias("vmax"))
              .select("measure", "bins",
                      F.when(F.col("vmin") == F.col("vmax"), F.col("vmin") - 0.5).otherwise(F.col("vmin")).alias("lo"),
                      F.when(F.col("vmin") == F.col("vmax"), F.col("vmax") + 0.5).otherwise(F.col("vmax")).alias("hi")))
    lo, hi, bins = F.col("lo"), F.col("hi"), F.col("bins")
    idx0 = F.least(F.floor((F.col("v") - lo) / (hi - lo) * bins).cast("int"), bins - 1)
    with_idx = values.join(F.broadcast(ranges), ["measure", "bins"]).withColumn("i0", idx0)
    i0 = F.col("i0")
    i1 = F.when(F.col("v") < _edge(lo, hi, bins, i0), i0 - 1).otherwise(i0)
    with_idx = with_idx.withColumn("i1", i1)
    i1 = F.col("i1")
    idx = F.when((F.col("v") >= _edge(lo, hi, bins, i1 + 1)) & (i1 != bins - 1), i1 + 1).otherwise(i1)
    counts = with_idx.groupBy("measure", idx.alias("bin")).agg(F.count("*").alias("count"))
    grid = ranges.select("measure", "lo", "hi", "bins", F.explode(F.sequence(F.lit(0), bins - 1)).alias("bin"))
    b = F.col("bin")
    return (grid.join(counts, ["measure", "bin"], "left")
            .select("measure", b.cast("int").alias("bin"), _edge(lo, hi, bins, b).alias("lower"),
                    _edge(lo, hi, bins, b + 1).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


#: exp(-x * x / 2) is 0 in double precision from here on.
KERNEL_REACH = 39


def density_curves(values: DataFrame, grid: int = 200) -> DataFrame:
    """Gaussian density of each measure's values, scaled to its histogram counts.

    Bandwidth h = s * n^(-1/5) (Scott); ``grid`` points from min to max. Values
    are first reduced to (value, count); each distinct value then adds its
    kernel at the grid points within ``KERNEL_REACH`` bandwidths, as it is 0
    beyond them, and Spark sums per (measure, point) with map-side partial
    aggregation.
    """
    stats = (values.groupBy("measure", "bins")
             .agg(F.count("*").alias("n"), F.stddev_samp("v").alias("s"),
                  F.min("v").alias("vmin"), F.max("v").alias("vmax"))
             .filter((F.col("n") >= 2) & (F.col("s") > 0))
             .select("measure", "vmin", "vmax",
                     ((F.col("vmax") - F.col("vmin")) / F.col("bins")).alias("w"),
                     (F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("h")))
    distinct = values.groupBy("measure", "v").agg(F.count("*").alias("c"))
    j = F.col("point")
    step = (F.col("vmax") - F.col("vmin")) / (grid - 1)
    x = F.when(j == grid - 1, F.col("vmax")).otherwise(j * step + F.col("vmin"))
    first, last = ((F.col("v") + side * KERNEL_REACH * F.col("h") - F.col("vmin")) / step for side in (-1, 1))
    points = F.sequence(F.greatest(F.ceil(first), F.lit(0)), F.least(F.floor(last), F.lit(grid - 1)))
    kernels = distinct.join(F.broadcast(stats), "measure").select(
        "measure", "w", "h", "vmin", "vmax", "v", "c", F.explode(points).alias("point"))
    # Points that no kernel reaches have a density of 0.
    every = stats.select("measure", "w", "h", "vmin", "vmax", F.col("vmin").alias("v"), F.lit(0).alias("c"),
                         F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("point"))
    contrib = (kernels.unionByName(every).withColumn("x", x)
               .withColumn("k", F.col("c") * F.exp(-F.pow((F.col("x") - F.col("v")) / F.col("h"), 2) / 2)))
    return (contrib.groupBy("measure", "point", "x", "w", "h").agg(F.sum("k").alias("ksum"))
            .select("measure", F.col("point").cast("int"), "x",
                    (F.col("w") * F.col("ksum") / (F.col("h") * F.lit(math.sqrt(2 * math.pi)))).alias("value")))


_HIST_VALUES_SQL = """
, cuts AS (SELECT quantile_cont(price, 0.99) AS p99, quantile_cont(review_count_value, 0.95) AS r95 FROM catalog),
vals AS (
  SELECT 'price' AS measure, 50 AS bins, price AS v FROM catalog, cuts WHERE price <= p99
  UNION ALL SELECT 'rating', 20, rating_value FROM catalog WHERE rating_value IS NOT NULL
  UNION ALL SELECT 'reviews', 50, review_count_value::DOUBLE FROM catalog, cuts WHERE review_count_value <= r95),
ranges AS (
  SELECT measure, bins,
    CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
    CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
  FROM vals GROUP BY ALL)"""

MEASURE_HISTOGRAMS_SQL = with_catalog(_HIST_VALUES_SQL + """,
grid AS (
  SELECT measure, bins, lo, hi, i AS bin,
    CASE WHEN i >= bins THEN hi ELSE i * ((hi - lo) / bins) + lo END AS lower,
    CASE WHEN i + 1 >= bins THEN hi ELSE (i + 1) * ((hi - lo) / bins) + lo END AS upper
  FROM ranges, generate_series(0, 99) g(i) WHERE i < bins),
idx AS (
  SELECT v.measure, v.v, r.bins, r.lo, r.hi,
    least(floor((v.v - r.lo) / (r.hi - r.lo) * r.bins)::INT, r.bins - 1) AS i0
  FROM vals v JOIN ranges r USING (measure)),
idx1 AS (
  SELECT *, CASE WHEN v < (CASE WHEN i0 >= bins THEN hi ELSE i0 * ((hi - lo) / bins) + lo END)
                 THEN i0 - 1 ELSE i0 END AS i1 FROM idx),
idx2 AS (
  SELECT measure, CASE WHEN v >= (CASE WHEN i1 + 1 >= bins THEN hi ELSE (i1 + 1) * ((hi - lo) / bins) + lo END)
                        AND i1 <> bins - 1 THEN i1 + 1 ELSE i1 END AS bin FROM idx1),
counts AS (SELECT measure, bin, count(*) AS c FROM idx2 GROUP BY ALL)
SELECT g.measure, g.bin::INT AS bin, g.lower, g.upper, COALESCE(c.c, 0) AS count
FROM grid g LEFT JOIN counts c ON c.measure = g.measure AND c.bin = g.bin""")

MEASURE_DENSITY_CURVES_SQL = with_catalog(_HIST_VALUES_SQL + """,
st AS (
  SELECT measure, count(*) AS n, stddev_samp(v) AS s, min(v) AS vmin, max(v) AS vmax, any_value(bins) AS bins
  FROM vals GROUP BY measure HAVING count(*) >= 2 AND stddev_samp(v) > 0),
p AS (
  SELECT measure, j AS point, (vmax - vmin) / bins AS w, s * pow(n::DOUBLE, -0.2) AS h,
    CASE WHEN j = 199 THEN vmax ELSE j * ((vmax - vmin) / 199) + vmin END AS x
  FROM st, generate_series(0, 199) g(j))
SELECT p.measure, p.point::INT AS point, p.x,
  p.w * sum(exp(-pow((p.x - v.v) / p.h, 2) / 2)) / (p.h * sqrt(2 * pi())) AS value
FROM p JOIN vals v ON v.measure = p.measure
GROUP BY p.measure, p.point, p.x, p.w, p.h""")


# ---------------------------------------------------------------- box figures

def box_stats(values: DataFrame) -> DataFrame:
    """Box-plot figures per (level, group) from (level, group, price) rows.

    Quartiles interpolate linearly; whiskers are the furthest prices within
    1.5 IQR of the quartiles; outliers are prices outside that range.
    """
    counts = value_counts(values, ["level", "group"], "price")
    quartiles = quantiles(counts, ["level", "group"], {"q1": 0.25, "median": 0.5, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    price, rows = F.col("value"), F.col("rows")
    inside = (price >= F.col("q1") - 1.5 * iqr) & (price <= F.col("q3") + 1.5 * iqr)
    return (counts.join(quartiles, ["level", "group"]).groupBy("level", "group", "q1", "median", "q3")
            .agg(F.sum(rows).alias("n"), F.min(F.when(inside, price)).alias("whisker_low"),
                 F.max(F.when(inside, price)).alias("whisker_high"), F.sum(F.when(inside, 0).otherwise(rows)).alias("outliers"))
            .select("level", "group", "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"))


def box_inputs(catalog: DataFrame, segmented: DataFrame | None = None) -> DataFrame:
    """(level, group, price): category and source within p99, Prime flag within p95, segments."""
    p99, p95 = quantiles_of(catalog, ("price", 0.99), ("price", 0.95))
    prime = F.when(F.col("is_prime"), "true").otherwise("false")
    entries = F.array(
        F.when(F.col("price") <= p99, F.struct(F.lit("category").alias("level"), F.col("category").alias("group"))),
        F.when(F.col("price") <= p99, F.struct(F.lit("data_source").alias("level"), F.col("data_source").alias("group"))),
        F.when(F.col("price") <= p95, F.struct(F.lit("is_prime").alias("level"), prime.alias("group"))))
    out = (catalog.select("price", F.explode(entries).alias("e")).filter(F.col("e").isNotNull())
           .select("e.level", "e.group", "price"))
    if segmented is not None:
        out = out.unionByName(segmented.select(F.lit("segment").alias("level"), F.col("label").alias("group"), "price"))
    return out


# ---------------------------------------------------------------- bands and Prime

RATING_BANDS = [(1.0 + 0.5 * i, 1.5 + 0.5 * i) for i in range(8)]
# Review-count bands: (lower, upper] and label; the last band is open-ended.
REVIEW_BANDS = [(0, 10, "<10"), (10, 100, "10-100"), (100, 1000, "100-1K"), (1000, 10000, "1K-10K"),
                (10000, None, ">10K")]


def rating_band(c: Column) -> Column:
    """Right-closed half-point rating band label, e.g. '(4.0, 4.5]'; null outside (1, 5]."""
    expr = F.lit(None).cast("string")
    for lo, hi in reversed(RATING_BANDS):
        expr = F.when((c > lo) & (c <= hi), F.lit(f"({lo:.1f}, {hi:.1f}]")).otherwise(expr)
    return expr


def review_band(c: Column) -> Column:
    """Review-count band label; null for 0, negatives and nulls."""
    expr = F.lit(None).cast("string")
    for lo, hi, label in reversed(REVIEW_BANDS):
        cond = (c > lo) if hi is None else ((c > lo) & (c <= hi))
        expr = F.when(cond, F.lit(label)).otherwise(expr)
    return expr


def rating_review_crosstab(catalog: DataFrame) -> DataFrame:
    """Rows per (rating band, review band), all 8 x 5 pairs."""
    spark = catalog.sparkSession
    grid = F.broadcast(spark.createDataFrame(
        [(f"({lo:.1f}, {hi:.1f}]", label) for lo, hi in RATING_BANDS for _, _, label in REVIEW_BANDS],
        "rating_band string, review_band string"))
    counts = (catalog.select(rating_band(F.col("rating_value")).alias("rating_band"),
                             review_band(F.col("review_count_value")).alias("review_band"))
              .filter(F.col("rating_band").isNotNull() & F.col("review_band").isNotNull())
              .groupBy("rating_band", "review_band").agg(F.count("*").alias("count")))
    return (grid.join(counts, ["rating_band", "review_band"], "left")
            .select("rating_band", "review_band", F.coalesce("count", F.lit(0)).cast("long").alias("count")))


RATING_REVIEW_CROSSTAB_SQL = with_catalog("""
, rb AS (SELECT lo, lo + 0.5 AS hi, '(' || printf('%.1f', lo) || ', ' || printf('%.1f', lo + 0.5) || ']' AS rating_band
         FROM (SELECT 1.0 + 0.5 * i AS lo FROM generate_series(0, 7) g(i))),
vb AS (SELECT * FROM (VALUES (0, 10, '<10'), (10, 100, '10-100'), (100, 1000, '100-1K'),
                             (1000, 10000, '1K-10K'), (10000, NULL, '>10K')) t(lo, hi, review_band))
SELECT rb.rating_band, vb.review_band, count(c.clean_product_id) AS count
FROM rb CROSS JOIN vb
LEFT JOIN catalog c ON c.rating_value > rb.lo AND c.rating_value <= rb.hi
  AND c.review_count_value > vb.lo AND (vb.hi IS NULL OR c.review_count_value <= vb.hi)
GROUP BY ALL""")


def prime_share(catalog: DataFrame) -> DataFrame:
    """Prime and non-Prime rows and the Prime fraction, overall and per category."""
    g = (catalog.groupingSets([[], ["category"]], "category")
         .agg(F.grouping_id().alias("gid"), F.count_if(F.col("is_prime")).alias("prime_count"),
              F.count_if(~F.col("is_prime")).alias("non_prime_count"), F.count("*").alias("rows")))
    g = with_overall(g, 1, ["prime_count", "non_prime_count"])
    return g.select(F.when(F.col("gid") == 1, "overall").otherwise("category").alias("level"),
                    F.when(F.col("gid") == 1, F.lit("all")).otherwise(F.col("category")).alias("group"),
                    "prime_count", "non_prime_count", (F.col("prime_count") / F.col("rows")).alias("prime_fraction"))


PRIME_SHARE_SQL = with_catalog("""
SELECT 'overall' AS level, 'all' AS "group", count(*) FILTER (WHERE is_prime) AS prime_count,
  count(*) FILTER (WHERE NOT is_prime) AS non_prime_count, count(*) FILTER (WHERE is_prime) / count(*) AS prime_fraction
FROM catalog
UNION ALL
SELECT 'category', category, count(*) FILTER (WHERE is_prime), count(*) FILTER (WHERE NOT is_prime),
  count(*) FILTER (WHERE is_prime) / count(*)
FROM catalog GROUP BY category""")


def prime_price_comparison(catalog: DataFrame) -> DataFrame:
    """Mean and median price of Prime and of non-Prime rows (two rows always)."""
    spark = catalog.sparkSession
    flags = F.broadcast(spark.createDataFrame([(True,), (False,)], "is_prime boolean"))
    agg = (catalog.groupBy("is_prime")
           .agg(F.count("price").alias("n"), F.avg("price").alias("mean_price")))
    median = quantiles(value_counts(catalog, ["is_prime"], "price"), ["is_prime"], {"median_price": 0.5})
    return (flags.join(agg, "is_prime", "left").join(median, "is_prime", "left")
            .select("is_prime", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mean_price", "median_price"))


PRIME_PRICE_COMPARISON_SQL = with_catalog("""
SELECT f.is_prime, count(c.price) AS n, avg(c.price) AS mean_price, median(c.price) AS median_price
FROM (VALUES (true), (false)) f(is_prime) LEFT JOIN catalog c ON c.is_prime = f.is_prime
GROUP BY f.is_prime""")


# ---------------------------------------------------------------- points and z-scores

def price_rating_points(catalog: DataFrame) -> DataFrame:
    """Rated rows within the p95 of price and of reviews, weighted by reviews / 100."""
    return (trim_outliers(catalog, {"price": 0.95, "review_count_value": 0.95})
            .filter(F.col("rating_value").isNotNull())
            .select("data_source", "category", "clean_product_id", "price", "rating_value",
                    (F.col("review_count_value") / 100).alias("weight")))


PRICE_RATING_POINTS_SQL = with_catalog("""
SELECT data_source, category, clean_product_id, price, rating_value, review_count_value / 100 AS weight
FROM catalog
WHERE rating_value IS NOT NULL
  AND price <= (SELECT quantile_cont(price, 0.95) FROM catalog)
  AND review_count_value <= (SELECT quantile_cont(review_count_value, 0.95) FROM catalog)""")


def segmentation_rows(catalog: DataFrame) -> DataFrame:
    """Rows with a price at or below the p99 of prices: the input of price segmentation."""
    return trim_outliers(catalog, {"price": 0.99})


def price_zscores(catalog: DataFrame) -> DataFrame:
    """Z-scores of segmentation prices with the population deviation, and the way back."""
    rows = segmentation_rows(catalog)
    mean = rows.agg(F.avg("price")).scalar()
    sd = rows.agg(F.stddev_pop("price")).scalar()
    z = F.when(sd != 0, (F.col("price") - mean) / sd)
    return (rows.select("data_source", "category", "clean_product_id", "price", z.alias("z"))
            .withColumn("restored", F.col("z") * sd + mean))


PRICE_ZSCORES_SQL = with_catalog("""
, rows AS (SELECT * FROM catalog WHERE price <= (SELECT quantile_cont(price, 0.99) FROM catalog)),
m AS (SELECT avg(price) AS mean, stddev_pop(price) AS sd FROM rows)
SELECT data_source, category, clean_product_id, price,
  CASE WHEN sd <> 0 THEN (price - mean) / sd END AS z,
  CASE WHEN sd <> 0 THEN (price - mean) / sd END * sd + mean AS restored
FROM rows, m""")


# ---------------------------------------------------------------- top-k

TOP_COLUMNS = ["clean_product_id", "product_name", "category", "data_source", "price", "rating_value",
               "review_count_value"]


def top_rows(catalog: DataFrame, measure: str, n: int = 20, min_reviews: int | None = None) -> DataFrame:
    """The n rows with the largest ``measure`` (nulls last), ties by id, source, category."""
    rows = catalog if min_reviews is None else catalog.filter(F.col("review_count_value") >= min_reviews)
    w = Window.orderBy(F.col(measure).desc_nulls_last(), "clean_product_id", "data_source", "category")
    return (rows.select(*TOP_COLUMNS).withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= n).select("rank", *TOP_COLUMNS))


def _top_sql(measure: str, where: str = "") -> str:
    return with_catalog(f"""
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY {measure} DESC NULLS LAST, clean_product_id, data_source, category))::INT AS rank,
    clean_product_id, product_name, category, data_source, price, rating_value, review_count_value
  FROM catalog {where})
WHERE rank <= 20""")


TOP_BY_REVIEWS_SQL = _top_sql("review_count_value")
TOP_BY_RATING_SQL = _top_sql("rating_value", "WHERE review_count_value >= 100")
TOP_BY_PRICE_SQL = _top_sql("price")
