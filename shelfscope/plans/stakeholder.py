"""The whole analysis in one job: clean, explore, model, and write the stakeholder report.

Without a catalog there is nothing to analyse, so a failure there ends the run.
Every later result set stands for itself: if one fails, the report lacks its
figures and the list of stages says why.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators import scorecards
from shelfscope.plans import jobs, reports
from shelfscope.session import run_dir

FIGURE_SCHEMA = "section string, group string, metric string, value double"
STAGE_SCHEMA = "stage string, outcome string, seconds double, error string"
TITLES = {"summary": "Summary", "market": "Market by category", "segments": "Price segments", "insights": "Insights by category"}


def figures_of(name: str, found: DataFrame) -> list[DataFrame]:
    """The report's figures that come from result set ``name``."""
    def figures(section: str, group: Column, source: DataFrame = found, /, **metrics: Column) -> list[DataFrame]:
        return [source.select(F.lit(section).alias("section"), group.cast("string").alias("group"), F.lit(metric).alias("metric"),
                            value.cast("double").alias("value")) for metric, value in metrics.items()]

    everything, category, by_category = F.lit("all"), F.col("category"), F.col("group")
    if name == "headline_figures":
        return figures("summary", everything, **{m: F.col(m) for m in (
            "total_rows", "unique_products", "categories", "avg_price", "avg_rating")})
    if name == "silhouette_sweep":
        return figures("summary", everything, found.agg(F.max(F.when(F.col("chosen"), F.col("k"))).alias("k")), segment_count=F.col("k"))
    if name == "price_elasticity":
        overall = found.agg(F.max(F.when(F.col("relation") == "rating_on_price", F.col("r"))).alias("r"))
        return figures("summary", everything, overall, price_rating_r=F.col("r"))
    if name == "category_share":
        return figures("market", category, share=F.col("share"))
    if name in ("price_statistics", "rating_statistics", "prime_share"):
        metric, column = {"price_statistics": ("price_mean", "mean"), "rating_statistics": ("rating_mean", "mean"),
                          "prime_share": ("prime_fraction", "prime_fraction")}[name]
        return figures("market", by_category, found.filter(F.col("level") == "category"), **{metric: F.col(column)})
    if name == "segment_profile":
        return figures("segments", F.col("label"), rows=F.col("rows"), price_mean=F.col("price_mean"))
    if name == "market_concentration":
        return figures("insights", category, hhi=F.col("hhi"), price_cv=F.col("price_cv"))
    if name == "price_elasticity_by_category":
        return figures("insights", category, found.filter(F.col("relation") == "reviews_on_price"), reviews_price_r=F.col("r"))
    return []


def stakeholder_report_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the whole analysis and return the report's figures: ``(section, group, metric, value)``.

    ``out_dir`` holds the catalog, a folder per result set, ``figures``
    (Parquet), ``report`` (the readable document, Markdown) and ``stages``
    (outcome, seconds and error of each step).
    """
    out_dir = out_dir or run_dir(spark, "stakeholder_report")
    stages: list[tuple] = []
    try:
        catalog = _timed(stages, "catalog", lambda: jobs.clean_listing_catalog(spark, data_dir, os.path.join(out_dir, "catalog")))
        sets = {"headline_figures": lambda: scorecards.executive_kpis(catalog, None, None)}
        sets |= {name: partial(made, catalog) for name, made in reports.EXPLORATORY_SETS.items()}
        sets |= reports.deep_analysis_sets(catalog)

        def analyse(name: str, made: Callable[[], DataFrame]) -> list[DataFrame]:
            def write() -> list[DataFrame]:
                found, path = made(), os.path.join(out_dir, name)
                found.write.mode("overwrite").json(path)
                return figures_of(name, spark.read.schema(found.schema).json(path))
            try:
                return _timed(stages, name, write)
            except Exception:       # recorded with the stage; the other analyses go on
                return []

        # The first set segments the prices, which the next three share.
        first = analyse("price_segmentation", sets.pop("price_segmentation"))
        with ThreadPoolExecutor(max_workers=4) as pool:
            found = first + [part for parts in pool.map(lambda item: analyse(*item), sets.items()) for part in parts]
        figures = reduce(DataFrame.union, found, spark.createDataFrame([], FIGURE_SCHEMA))
        path = os.path.join(out_dir, "figures")
        figures.write.mode("overwrite").parquet(path)
        figures = spark.read.schema(FIGURE_SCHEMA).parquet(path)
        _timed(stages, "report", lambda: write_report(figures, os.path.join(out_dir, "report")))
    finally:
        spark.createDataFrame(stages, STAGE_SCHEMA).coalesce(1).write.mode("overwrite").json(os.path.join(out_dir, "stages"))
    return figures


def _timed(stages: list[tuple], name: str, work: Callable):
    """Do a step of the run and note how it went."""
    start = time.monotonic()
    try:
        done = work()
    except Exception as error:
        stages.append((name, "failed", time.monotonic() - start, str(error)[:1000]))
        raise
    stages.append((name, "done", time.monotonic() - start, None))
    return done


def write_report(figures: DataFrame, path: str) -> None:
    """Write the figures as one Markdown document with a table per section; there are a few per category."""
    shown = F.when(F.col("value").isNull(), "-").when(F.col("value") == F.rint("value"), F.format_number("value", 0)).otherwise(
        F.format_number("value", 3))
    rows = figures.select("section", F.lit(1).alias("part"), "group", "metric", F.concat(
        F.lit("| "), F.replace(F.col("group"), F.lit("|"), F.lit("\\|")), F.lit(" | "), "metric", F.lit(" | "), shown, F.lit(" |")).alias("value"))
    heads = figures.sparkSession.createDataFrame(
        [(section, 0, "", "", f"\n## {title}\n\n| Group | Figure | Value |\n| --- | --- | ---: |") for section, title in TITLES.items()],
        rows.schema)
    place = F.array_position(F.array(*map(F.lit, TITLES)), F.col("section"))
    heads.union(rows).coalesce(1).sortWithinPartitions(place, "part", "group", "metric").select("value").write.mode("overwrite").text(path)
