"""Removal of site boilerplate: lines that a large share of one site's pages repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.text_blocks import quoted
from shelfscope.session import checkpoint_root

#: Up to so many boilerplate lines, of 8 bytes each, are sent to every task.
BROADCAST_LINES = 1_000_000
SITE_PARTS = 64
#: Repeated lines go far below a tenth of a site's pages.
MAX_SHARE = 0.01
#: Pages with less text of their own are copies, or have nothing but boilerplate.
OWN_SHARE = 0.25


def boilerplate_lines(pages: DataFrame, host_col: str = "source", text_col: str = "text", max_share: float = MAX_SHARE,
                      min_pages: int = 5) -> DataFrame:
    """``(host, lines)``: per host the hashes of the lines that more than ``max_share`` of its pages add to their own text.

    First come all lines on so many pages. A page's own text is what it has
    besides these. An article that a site stores many times has next to none,
    so it doesn't make boilerplate of itself: only pages with at least
    ``OWN_SHARE`` of own text count, those with the same own text once.

    A line counts once per page, without surrounding spaces; blank lines do
    not count. A line on fewer than ``min_pages`` pages is never boilerplate,
    so small sites keep their texts. A null host is one host. Hosts without
    boilerplate are left out. A host can have at most ``1 / max_share`` times
    its mean number of lines a page in the list.
    """
    checkpoint_root(pages.sparkSession)
    pages = pages.select(quoted(host_col).alias("host"), quoted(text_col).alias("text"))
    totals = pages.groupBy("host").agg(F.count("*").alias("total")).withColumnRenamed("host", "site")

    def frequent(found: DataFrame, n: Column) -> DataFrame:
        counts = found.groupBy("host", "line").agg(n.alias("n")).filter(F.col("n") >= min_pages)
        often = counts.join(totals, F.col("host").eqNullSafe(F.col("site"))).filter(F.col("n") > max_share * F.col("total"))
        return often.groupBy("host").agg(F.collect_list("line").alias("lines"))

    found = pages.select("host", F.explode(F.array_distinct(_line_hashes(F.split("text", "\n")))).alias("line"))
    repeated = frequent(found.filter(F.col("line").isNotNull()), F.count("*")).checkpoint()
    shared = _beside_lines(pages.select("host", F.split("text", "\n").alias("all"), F.hash("text").alias("spread")), repeated)
    shared = shared.filter(F.col("lines").isNotNull()).select(
        "host", F.filter("all", _is_among).alias("common"), F.array_join(F.filter("all", lambda line: ~_is_among(line)), "").alias("own"))
    size = F.length("own") + F.length(F.array_join("common", ""))
    shared = shared.filter(F.length("own") >= OWN_SHARE * size).select(
        "host", F.xxhash64("own").alias("own"), F.explode(F.array_distinct(_line_hashes(F.col("common")))).alias("line"))
    return frequent(shared, F.count_distinct("own"))


def _beside_lines(pages: DataFrame, found: DataFrame) -> DataFrame:
    """``pages`` with the ``lines`` found for their ``host``, null if there are none; ``spread`` is any number of a page."""
    small = (found.agg(F.sum(F.size("lines"))).first()[0] or 0) <= BROADCAST_LINES
    # A large site is spread over tasks: its lines are copied to each of its parts.
    parts = 1 if small else SITE_PARTS
    found = found.select(F.col("host").alias("site"), "lines", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    own_part = F.pmod(F.col("spread"), F.lit(parts))
    return pages.join(F.broadcast(found) if small else found,
                      F.col("host").eqNullSafe(F.col("site")) & (own_part == F.col("part")), "left").drop("site", "part", "spread")


def _is_among(line: Column) -> Column:
    return (_trimmed(line) != "") & F.array_contains("lines", F.xxhash64(_trimmed(line)))


def _trimmed(line: Column) -> Column:
    return F.trim(line, F.lit(" \t\r\f\v"))


def _line_hashes(lines: Column) -> Column:
    """One 64-bit hash per line; null for a blank line."""
    return F.transform(lines, lambda line: F.when(_trimmed(line) != "", F.xxhash64(_trimmed(line))))


def drop_boilerplate(pages: DataFrame, host_col: str = "source", text_col: str = "text", max_share: float = MAX_SHARE,
                     min_pages: int = 5) -> DataFrame:
    """``pages`` with boilerplate lines cut from the text, and ``lines_dropped``.

    Rows and other columns stay as they are; a column ``lines_dropped`` of the
    input is replaced. A text of boilerplate alone becomes empty; null stays null.
    """
    found = boilerplate_lines(pages, host_col, text_col, max_share, min_pages).checkpoint()
    columns = [c for c in pages.columns if c != "lines_dropped"]
    page = pages.select(F.struct(*map(quoted, columns)).alias("page"), quoted(host_col).alias("host"),
                        F.split(quoted(text_col), "\n").alias("all"), F.hash(quoted(text_col)).alias("spread"))
    page = _beside_lines(page, found)
    own = F.filter("all", lambda line: ~_is_among(line))
    page = page.select("page", "all", F.when(F.col("lines").isNull(), F.col("all")).otherwise(own).alias("own"))
    return page.select(*[F.array_join("own", "\n").alias(c) if c == text_col else F.col("page").getField(c).alias(c)
                         for c in columns],
                       F.coalesce(F.size("all") - F.size("own"), F.lit(0)).cast("long").alias("lines_dropped"))
