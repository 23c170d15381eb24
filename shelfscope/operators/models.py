"""Statistical models over the catalog: price segments and price regressions.

Price segmentation is one-dimensional k-means. Spark sums the prices up in a
few thousand ranges, and a dynamic programme (divide and conquer over monotone
split points) finds the best partition of these ranges for every k at once.
Ranges next to a segment boundary that hold more than one price are then summed
up again in finer steps, until every boundary lies between two single prices.
The summary on the driver has a fixed size however many prices there are; when
each range holds one price from the start, the first partition is exact.

Silhouette scores are exact without any pairwise join: in one dimension the
clusters are disjoint intervals, so a price's mean distance to its own
cluster follows from running counts and sums, and its mean distance to
another cluster is its distance to that cluster's mean.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfscope.functions.distributions import p_value_udf, t975_udf
from shelfscope.operators.selection import quantiles, range_of, value_counts
from shelfscope.operators.stats import complete_cases, segmentation_rows, trim_outliers
from shelfscope.session import checkpoint_root

SEGMENT_ROW_COLUMNS = ["data_source", "category", "clean_product_id", "price", "rating_value", "review_count_value"]

# Segment labels from the cheapest up; further segments are "Tier 6", "Tier 7", ...
SEGMENT_LABELS = ["Budget", "Economy", "Mid-range", "Premium", "Luxury"]


def segment_label(i: Column) -> Column:
    """Label of segment i (0 = cheapest)."""
    labels = F.array(*[F.lit(x) for x in SEGMENT_LABELS])
    return F.coalesce(F.try_element_at(labels, (i + 1).cast("int")),
                      F.concat(F.lit("Tier "), (i + 1).cast("string")))


# ---------------------------------------------------------------- exact 1-D k-means

def optimal_partitions(x: np.ndarray, w: np.ndarray, kmax: int):
    """Least-squares partitions of sorted points x (weights w) into 1..kmax intervals.

    Returns (cost, split) arrays: cost[k][j] is the least SSE of points 0..j in
    k intervals, split[k][j] the first point of the last interval.
    """
    n = len(x)
    xc = x - np.average(x, weights=w)
    cw = np.concatenate([[0.0], np.cumsum(w)])
    cs = np.concatenate([[0.0], np.cumsum(w * xc)])
    cq = np.concatenate([[0.0], np.cumsum(w * xc * xc)])

    def sse(i, j):
        wt = cw[j + 1] - cw[i]
        s = cs[j + 1] - cs[i]
        return np.maximum((cq[j + 1] - cq[i]) - s * s / wt, 0.0)

    cost = np.full((kmax + 1, n), np.inf)
    split = np.zeros((kmax + 1, n), dtype=np.int64)
    cost[1] = sse(np.zeros(n, dtype=np.int64), np.arange(n))
    for k in range(2, kmax + 1):
        prev = cost[k - 1]
        # Divide and conquer over monotone split points, one recursion level per numpy pass.
        seg = np.array([[k - 1, n - 1, k - 1, n - 1]], dtype=np.int64)
        while len(seg):
            seg = seg[seg[:, 0] <= seg[:, 1]]
            if not len(seg):
                break
            jlo, jhi, olo, ohi = seg.T
            mid = (jlo + jhi) // 2
            counts = np.minimum(ohi, mid) - olo + 1
            offsets = np.concatenate([[0], np.cumsum(counts)[:-1]])
            owner = np.repeat(np.arange(len(seg)), counts)
            cand = olo[owner] + (np.arange(counts.sum()) - offsets[owner])
            vals = prev[cand - 1] + sse(cand, mid[owner])
            mins = np.minimum.reduceat(vals, offsets)
            hits = np.flatnonzero(vals == mins[owner])
            _, first = np.unique(owner[hits], return_index=True)
            best = cand[hits[first]]
            cost[k, mid] = mins
            split[k, mid] = best
            seg = np.concatenate([np.stack([jlo, mid - 1, olo, best], axis=1),
                                  np.stack([mid + 1, jhi, best, ohi], axis=1)])
    return cost, split


def interval_starts(split: np.ndarray, k: int, n: int) -> list[int]:
    """First point index of each of the k intervals, ascending."""
    starts, j = [], n - 1
    for kk in range(k, 0, -1):
        i = int(split[kk, j])
        starts.append(i)
        j = i - 1
    return sorted(starts)


@dataclass
class PriceSegmentation:
    """Fitted segment boundaries for each candidate k.

    ``bounds[k]`` holds k - 1 ascending thresholds: a price belongs to segment
    ``count(threshold < price)``.
    """
    ks: list[int]
    bounds: dict[int, list[float]] = field(default_factory=dict)

    def segment_of(self, k: int, price: Column) -> Column:
        th = self.bounds[k]
        expr = F.lit(0)
        for t in th:
            expr = expr + F.when(price > F.lit(float(t)), 1).otherwise(0)
        return expr.cast("int")


def price_points(rows: DataFrame) -> DataFrame:
    """Distinct prices with their row counts, checkpointed to the shared folder."""
    checkpoint_root(rows.sparkSession)
    return rows.groupBy("price").agg(F.count("*").alias("w")).checkpoint(eager=True)


def fit_price_segments(points: DataFrame, ks=range(2, 11), depth: int = 14) -> PriceSegmentation:
    """Fit 1-D k-means for each candidate k on a (price, w) table, from a summary of 2^``depth`` price ranges."""
    whole = points.agg(F.min("price").alias("lo"), F.max("price").alias("hi"), F.count("*").alias("d"),
                       F.sum("w").alias("n")).first()
    cands = [k for k in ks if k <= whole["d"] and k < whole["n"]] if whole["d"] else []
    model = PriceSegmentation(ks=cands)
    if not cands:
        return model
    # Place of a price between 0 and 1 on a log scale; halving a range is one more binary digit of the place.
    place = F.log1p(F.col("price") - whole["lo"]) / math.log1p(whole["hi"] - whole["lo"])
    ranges = _summed_ranges(points, place, {0: [0, 1]}, depth)
    while True:
        x, w = (ranges["s"] / ranges["w"]).to_numpy(float), ranges["w"].to_numpy(float)
        _, split = optimal_partitions(x, w, min(max(cands), len(x)))
        starts = {k: interval_starts(split, k, len(x))[1:] for k in cands if k <= len(x)}
        beside = {i for cuts in starts.values() for cut in cuts for i in (cut - 1, cut)}
        coarse = ranges["lo"] < ranges["hi"]
        if len(starts) == len(cands):
            coarse &= ranges.index.isin(beside)
        if not coarse.any():
            break
        parts = {int(d): own["place"].tolist() for d, own in ranges[coarse].groupby("depth")}
        ranges = pd.concat([ranges[~coarse], _summed_ranges(points, place, parts, 7)]).sort_values(
            "lo", ignore_index=True)
    for k in cands:
        model.bounds[k] = [float(ranges["hi"][cut - 1]) for cut in starts[k]]
    return model


def _summed_ranges(points: DataFrame, place: Column, parts: dict[int, list[int]], finer: int) -> pd.DataFrame:
    """Sums of prices in 2^``finer`` steps of each given range; ``parts`` lists ranges by their depth.

    From 45 binary digits on, prices are told apart by themselves.
    """
    def at(depth: int) -> Column:
        return F.floor(place * float(2 ** depth))

    step = F.coalesce(*[F.when(at(d).isin(own), F.struct(F.lit(d + finer).alias("depth"), at(d + finer).alias("place")))
                        for d, own in parts.items()])
    alone = F.when(step["depth"] > 45, F.col("price"))
    return (points.select(step.alias("step"), alone.alias("alone"), "price", "w").filter(F.col("step").isNotNull())
            .groupBy("step", "alone").agg(F.min("price").alias("lo"), F.max("price").alias("hi"), F.sum("w").alias("w"),
                                          F.sum(F.col("price") * F.col("w")).alias("s"))
            .select("step.*", "lo", "hi", "w", "s").orderBy("lo").toPandas())


def silhouette_scores(points: DataFrame, model: PriceSegmentation) -> DataFrame:
    """Exact mean silhouette per candidate k from the (price, w) table."""
    spark = points.sparkSession
    if not model.ks:
        return spark.createDataFrame([], "k int, score double, chosen boolean")
    per_k = None
    for k in model.ks:
        part = points.select(F.lit(k).alias("k"), model.segment_of(k, F.col("price")).alias("g"), "price", "w")
        per_k = part if per_k is None else per_k.unionByName(part)
    x, w = F.col("price"), F.col("w")
    # Running totals go over ranges of prices first, then over the prices of each range.
    per_k = per_k.withColumn("range", range_of(x))
    cluster = Window.partitionBy("k", "g")
    before = cluster.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = per_k.groupBy("k", "g", "range").agg(F.sum(w).alias("n"), F.sum(x * w).alias("s")).select(
        "k", "g", "range", *[F.sum(c).over(cluster).alias(f"tot_{c}") for c in ("n", "s")],
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"before_{c}") for c in ("n", "s")])
    upto = Window.partitionBy("k", "g", "range").orderBy("price")
    scored = (per_k.join(ranges, ["k", "g", "range"])
              .withColumn("cum_n", F.col("before_n") + F.sum(w).over(upto))
              .withColumn("cum_s", F.col("before_s") + F.sum(x * w).over(upto)))
    means = (per_k.groupBy("k", "g").agg((F.sum(x * w) / F.sum(w)).alias("m"))
             .groupBy("k").agg(F.collect_list(F.struct("g", "m")).alias("means")))
    tot_n, tot_s, cum_n, cum_s = F.col("tot_n"), F.col("tot_s"), F.col("cum_n"), F.col("cum_s")
    a = F.try_divide(x * cum_n - cum_s + (tot_s - cum_s) - x * (tot_n - cum_n), tot_n - 1)
    b = F.array_min(F.transform(F.filter("means", lambda e: e["g"] != F.col("g")),
                                lambda e: F.abs(x - e["m"])))
    sil = (F.when(tot_n <= 1, F.lit(0.0))
           .when(F.greatest(F.col("a"), F.col("b")) == 0, F.lit(0.0))
           .otherwise((F.col("b") - F.col("a")) / F.greatest(F.col("a"), F.col("b"))))
    scores = (scored.join(F.broadcast(means), "k").withColumn("a", a).withColumn("b", b)
              .groupBy("k").agg((F.sum(sil * w) / F.sum(w)).alias("score")))
    best = Window.orderBy(F.col("score").desc(), F.col("k"))
    return (scores.withColumn("chosen", F.row_number().over(best) == 1)
            .select(F.col("k").cast("int"), "score", "chosen"))


@dataclass
class SegmentationResult:
    rows: DataFrame          # segmented catalog rows
    sweep: DataFrame         # silhouette per k
    k: int | None
    model: PriceSegmentation


def segment_prices(catalog: DataFrame, ks=range(2, 11)) -> SegmentationResult:
    """Segment catalog prices (within p99) by 1-D k-means with k chosen by silhouette."""
    checkpoint_root(catalog.sparkSession)
    # The trimmed rows are written once to the shared checkpoint folder; points, fits and
    # segment labels all read them instead of rebuilding the catalog.
    rows = segmentation_rows(catalog).select(*SEGMENT_ROW_COLUMNS).checkpoint(eager=True)
    points = price_points(rows)
    model = fit_price_segments(points, ks)
    scores = silhouette_scores(points, model).collect()
    sweep = rows.sparkSession.createDataFrame(
        [(r["k"], r["score"], r["chosen"]) for r in scores], "k int, score double, chosen boolean")
    chosen = [r["k"] for r in scores if r["chosen"]]
    k = int(chosen[0]) if chosen else None
    if k is None:
        seg = rows.limit(0).select("*", F.lit(None).cast("int").alias("segment"))
        seg = seg.select("*", F.lit(None).cast("string").alias("label"), F.lit(None).cast("double").alias("centre"),
                         F.lit(None).cast("int").alias("k"))
        return SegmentationResult(seg, sweep, None, model)
    seg = rows.withColumn("segment", model.segment_of(k, F.col("price")))
    # Centres from the (price, rows) points: at most k rows, so the broadcast is bounded by k.
    centres = (points.withColumn("segment", model.segment_of(k, F.col("price"))).groupBy("segment")
               .agg((F.sum(F.col("price") * F.col("w")) / F.sum("w")).alias("centre")))
    seg = (seg.join(F.broadcast(centres), "segment")
           .withColumn("label", segment_label(F.col("segment")))
           .withColumn("k", F.lit(k)))
    return SegmentationResult(seg, sweep, k, model)


def price_segmentation_rows(result: SegmentationResult) -> DataFrame:
    """Segmented rows with their segment, label, centre and the chosen k."""
    return result.rows.select("data_source", "category", "clean_product_id", "price", "segment", "label",
                              "centre", F.col("k").cast("int"))


def segment_profile(segmented: DataFrame) -> DataFrame:
    """Per segment: size and price, rating and review statistics."""
    median = quantiles(value_counts(segmented, ["segment"], "price"), ["segment"], {"price_median": 0.5})
    return (segmented.groupBy("segment", "label")
            .agg(F.count("*").alias("rows"), F.avg("price").alias("price_mean"), F.min("price").alias("price_min"),
                 F.max("price").alias("price_max"), F.stddev_samp("price").alias("price_std"),
                 F.avg("rating_value").alias("rating_mean"), F.count("rating_value").alias("rating_count"),
                 F.avg("review_count_value").alias("review_mean"),
                 F.coalesce(F.sum("review_count_value"), F.lit(0)).cast("long").alias("review_sum"))
            .join(median, "segment").select("segment", "label", "rows", "price_mean", "price_median", "price_min", "price_max",
                    "price_std", "rating_mean", "rating_count", "review_mean", "review_sum"))


def segment_mix(segmented: DataFrame, k: int | None) -> DataFrame:
    """Each segment's share of rows within each category, zeros included."""
    if k is None:
        return segmented.sparkSession.createDataFrame(
            [], "category string, segment int, label string, rows long, fraction double")
    grid = segmented.select("category").distinct().select(
        "category", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("segment"))
    counts = segmented.groupBy("category", "segment").agg(F.count("*").alias("rows"))
    totals = segmented.groupBy("category").agg(F.count("*").alias("total"))
    return (grid.join(counts, ["category", "segment"], "left").join(totals, "category")
            .select("category", F.col("segment").cast("int"), segment_label(F.col("segment")).alias("label"),
                    F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                    (F.coalesce("rows", F.lit(0)) / F.col("total")).alias("fraction")))


# ---------------------------------------------------------------- regressions

RELATIONS = [("reviews_on_price", "review_count_value"), ("rating_on_price", "rating_value")]


def regression_rows(catalog: DataFrame) -> DataFrame:
    """Complete rows within the p99 of price and of reviews (cut-offs from complete rows)."""
    complete = complete_cases(catalog, ["price", "rating_value", "review_count_value"])
    return trim_outliers(complete, {"price": 0.99, "review_count_value": 0.99})


def _relations_long(rows: DataFrame, by: list[str]) -> DataFrame:
    return rows.select(*by, F.col("price").alias("x"), F.explode(F.array(*[
        F.struct(F.lit(name).alias("relation"), F.col(col).cast("double").alias("y")) for name, col in RELATIONS
    ])).alias("rel")).select(*by, "rel.relation", "x", "rel.y")


def regression_fits(rows: DataFrame, by: list[str] | None = None) -> DataFrame:
    """n, Pearson r, r^2, OLS slope, intercept and p-value per relation (and ``by`` group)."""
    by = by or []
    long = _relations_long(rows, by)
    m = (long.groupBy(*by, "relation")
         .agg(F.count("*").alias("n"), F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"),
              F.regr_sxy("y", "x").alias("sxy"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
              F.min("x").alias("xmin"), F.max("x").alias("xmax")))
    r = F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy")))
    slope = F.try_divide(F.col("sxy"), F.col("sxx"))
    fits = (m.withColumn("r", r).withColumn("slope", slope)
            .withColumn("intercept", F.col("my") - F.col("slope") * F.col("mx"))
            .withColumn("r2", F.col("r") * F.col("r")))
    return fits.withColumn("p", F.when(F.col("r").isNotNull() & (F.col("n") >= 3),
                                       p_value_udf(F.col("n").cast("double"), F.col("r"))))


def price_elasticity(catalog: DataFrame) -> DataFrame:
    """Reviews-on-price and rating-on-price: n, r, r^2, slope, intercept and p."""
    fits = regression_fits(regression_rows(catalog))
    return fits.select("relation", "n", "r", "r2", "slope", "intercept", "p")


def price_elasticity_by_category(catalog: DataFrame, min_rows: int = 10) -> DataFrame:
    """The two regressions per category on the globally trimmed rows."""
    fits = regression_fits(regression_rows(catalog), by=["category"])
    return (fits.filter(F.col("n") >= min_rows)
            .select("category", "relation", "n", "r", "r2", "slope", "intercept", "p"))


def regression_line(catalog: DataFrame, points: int = 100) -> DataFrame:
    """Fitted line and 95% confidence band on a price grid, per relation."""
    fits = regression_fits(regression_rows(catalog)).filter(F.col("slope").isNotNull() & (F.col("n") >= 3))
    ssr = F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0))
    fits = (fits.withColumn("s", F.sqrt(ssr / (F.col("n") - 2)))
            .withColumn("t", t975_udf((F.col("n") - 2).cast("double"))))
    i = F.col("point")
    x = F.when(i == points - 1, F.col("xmax")).otherwise(
        i * ((F.col("xmax") - F.col("xmin")) / (points - 1)) + F.col("xmin"))
    grid = fits.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")).withColumn("xg", x)
    fitted = F.col("intercept") + F.col("slope") * F.col("xg")
    half = F.col("t") * F.col("s") * F.sqrt(1 / F.col("n") + F.pow(F.col("xg") - F.col("mx"), 2) / F.col("sxx"))
    return grid.select("relation", F.col("point").cast("int"), F.col("xg").alias("x"), fitted.alias("fitted"),
                       (fitted - half).alias("lower"), (fitted + half).alias("upper"),
                       (F.col("s") / F.sqrt(F.col("sxx"))).alias("slope_se"))


def top_elastic_categories(by_category: DataFrame, n: int = 10) -> DataFrame:
    """Categories whose review counts move most with price, by |r|."""
    rows = by_category.filter(F.col("relation") == "reviews_on_price")
    w = Window.orderBy(F.abs("r").desc_nulls_last(), F.col("category"))
    return (rows.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)
            .select("rank", "category", "r", "n", "p"))


def standardize(df: DataFrame, col: str) -> DataFrame:
    """Z-score of ``col`` with the population deviation (null when it is 0)."""
    mean = df.agg(F.avg(col)).scalar()
    sd = df.agg(F.stddev_pop(col)).scalar()
    return df.withColumn(f"{col}_z", F.when(sd != 0, (F.col(col) - mean) / sd))


def _regression_sql(by: str = "", min_rows: int = 0) -> str:
    """Reference SQL for the price regressions.

    The p-value uses the finite-sum form of Student's t tail with nu = n - 2
    degrees of freedom and theta = asin(|r|), independent of the incomplete beta.
    """
    from shelfscope.operators.catalog import with_catalog
    sel = f"{by}, " if by else ""
    return with_catalog(f"""
, complete AS (SELECT * FROM catalog
               WHERE price IS NOT NULL AND rating_value IS NOT NULL AND review_count_value IS NOT NULL),
cut AS (SELECT quantile_cont(price, 0.99) AS p99, quantile_cont(review_count_value, 0.99) AS r99 FROM complete),
kept AS (SELECT c.* FROM complete c, cut WHERE price <= p99 AND review_count_value <= r99),
long AS (SELECT {sel}'reviews_on_price' AS relation, price AS x, review_count_value::DOUBLE AS y FROM kept
         UNION ALL SELECT {sel}'rating_on_price', price, rating_value FROM kept),
m AS (SELECT {sel}relation, count(*) AS n, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy,
        avg(x) AS mx, avg(y) AS my FROM long GROUP BY ALL),
f AS (SELECT *, CASE WHEN sxx * syy <> 0 THEN sxy / sqrt(sxx * syy) END AS r,
        CASE WHEN sxx <> 0 THEN sxy / sxx END AS slope, n - 2 AS nu FROM m),
jj AS (SELECT {sel}relation, r, nu,
         unnest(range(0, CASE WHEN nu % 2 = 1 THEN (nu - 1) // 2 ELSE nu // 2 END)) AS j
       FROM f WHERE r IS NOT NULL AND n >= 3),
s AS (SELECT {sel}relation,
        sum(CASE WHEN nu % 2 = 1 THEN exp(j * ln(4) + 2 * lgamma(j + 1) - lgamma(2 * j + 2))
                 ELSE exp(lgamma(2 * j + 1) - j * ln(4) - 2 * lgamma(j + 1)) END * pow(1 - r * r, j)) AS s
      FROM jj GROUP BY ALL)
SELECT {"f." + sel if by else ""}f.relation, n, r, r * r AS r2, slope, my - slope * mx AS intercept,
  CASE WHEN r IS NOT NULL AND n >= 3 THEN 1 - CASE WHEN nu % 2 = 1
       THEN 2 / pi() * (asin(abs(r)) + abs(r) * sqrt(1 - r * r) * COALESCE(s.s, 0))
       ELSE abs(r) * s.s END END AS p
FROM f LEFT JOIN s ON s.relation = f.relation {"AND s." + by + " = f." + by if by else ""}
WHERE n >= {min_rows}""")


PRICE_ELASTICITY_SQL = _regression_sql()
PRICE_ELASTICITY_BY_CATEGORY_SQL = _regression_sql("category", 10)
TOP_ELASTIC_CATEGORIES_SQL = f"""
WITH e AS ({PRICE_ELASTICITY_BY_CATEGORY_SQL})
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, category))::INT AS rank, category, r, n, p
  FROM e WHERE relation = 'reviews_on_price')
WHERE rank <= 10"""
