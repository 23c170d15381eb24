"""Keep a current-state listing table by merging ingest batches.

Batches are feed records grouped by the UTC date of ``ingested_at``. The state
is split into parts by a hash of the listing key. Each run takes the records
that no earlier run has merged, writes new versions of the parts that hold
their keys and leaves all others alone, writes the records' ids beside them,
and then records the version and its parts in a commit file. A version without
a commit is ignored and rewritten on the next run. So replaying a batch is a
no-op, rows that reach a day after it was first merged are added once, and
resuming after a stop never counts a record twice.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.parsing import utc_date
from shelfscope.operators import catalog as cat
from shelfscope.session import checkpoint_root, path_exists, run_dir
from shelfscope.sources.tables import read_table

EPOCH, ONE_DAY = dt.date(1970, 1, 1), dt.timedelta(days=1)
STATE_KEY = cat.LISTING_KEY
STATE_COLUMNS = STATE_KEY + ["record_id", "price", "rating_value", "review_count_value", "is_prime",
                             "first_seen_at", "last_seen_at", "observations"]


def _latest_order():
    # Latest observation: greatest crawled_at, then smallest pos, then smallest record_id.
    return F.struct(F.col("crawled_at"), (-F.col("pos")).alias("np"), (-F.col("record_id")).alias("nr"))


def batch_observations(raw: DataFrame) -> DataFrame:
    """Per listing key of a batch: its latest observation, crawl span and distinct records."""
    per_record = cat.valid_listings(raw).dropDuplicates(["record_id"])
    seen = F.struct("crawled_at", "pos", "record_id", "discounted_price", "rating", "review_count", "is_prime")
    latest = (per_record.groupBy(*STATE_KEY)
              .agg(F.max_by(seen, _latest_order()).alias("seen"), F.min("crawled_at").alias("first_seen_at"),
                   F.max("crawled_at").alias("last_seen_at"), F.count("*").alias("observations")))
    parsed = cat.typed_listing_columns(latest.select("*", "seen.*"))        # texts of the latest records alone
    return parsed.select(*STATE_KEY, F.struct("crawled_at", "pos", "record_id", "price", "rating_value",
                                              "review_count_value", "is_prime").alias("latest"),
                         "first_seen_at", "last_seen_at", "observations")


def merge_state(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge batch observations into the state by key (both in the batch_observations shape)."""
    both = batch if state is None else state.unionByName(batch)
    lt = F.col("latest")
    order = F.struct(lt["crawled_at"], (-lt["pos"]).alias("np"), (-lt["record_id"]).alias("nr"))
    return (both.groupBy(*STATE_KEY)
            .agg(F.max_by("latest", order).alias("latest"), F.min("first_seen_at").alias("first_seen_at"),
                 F.max("last_seen_at").alias("last_seen_at"), F.sum("observations").alias("observations")))


def state_view(state: DataFrame) -> DataFrame:
    return state.select(*STATE_KEY, "latest.record_id", "latest.price", "latest.rating_value",
                        "latest.review_count_value", "latest.is_prime", "first_seen_at", "last_seen_at",
                        F.col("observations").cast("long"))


class ListingStateTable:
    """A Parquet state table in parts with versions of their own, and a log of the merged batches.

    ``parts`` counts for a new table only; an existing one keeps the number it
    was made with. A run reads and writes whole parts, so choose enough of them
    for a part to fit a task.
    """

    COMMIT = "version long, parts int, touched array<int>, batches array<string>"

    def __init__(self, spark: SparkSession, path: str, parts: int = 64):
        self.spark, self.path = spark, path
        self.commit_dir, self.records_dir = (os.path.join(path, name) for name in ("_commits", "_records"))
        self.parts = next((c["parts"] for c in self.commits()), parts)

    def commits(self) -> list[Row]:
        """The merges so far, oldest first; an unreadable log raises an error."""
        if not path_exists(self.spark, self.commit_dir):
            return []
        rows = (self.spark.read.option("recursiveFileLookup", "true").option("mode", "FAILFAST")
                .schema(self.COMMIT).json(self.commit_dir).collect())
        return sorted(rows, key=lambda c: c["version"])

    def part_versions(self) -> dict[int, int]:
        """The version that holds the current rows of each part."""
        return {part: c["version"] for c in self.commits() for part in c["touched"]}

    def current(self, parts: set[int] | None = None) -> tuple[int, DataFrame | None]:
        """The last version, and the state rows of ``parts`` (of all by default)."""
        version = max((c["version"] for c in self.commits()), default=0)
        paths = [os.path.join(self.path, f"v{v}", f"part={part}") for part, v in self.part_versions().items()
                 if parts is None or part in parts]
        return version, self.spark.read.parquet(*paths) if paths else None

    def applied(self) -> set[str]:
        return {batch for c in self.commits() for batch in c["batches"]}

    def _part(self, *columns: str) -> Column:
        return F.pmod(F.xxhash64(*columns), F.lit(self.parts)).cast("int")

    def _unmerged(self, raw: DataFrame) -> DataFrame:
        """Rows of ``raw`` whose record no committed version holds."""
        versions = [c["version"] for c in self.commits()]
        if not versions:
            return raw
        # Few new records meet few of the old ids: only their parts are read.
        asked = [r[0] for r in raw.select(self._part("record_id")).distinct().collect()]
        merged = (self.spark.read.schema("record_id long, version long, id_part int").parquet(self.records_dir)
                  .filter(F.col("version").isin(versions) & F.col("id_part").isin(asked)))
        return raw.join(merged.select("record_id"), "record_id", "left_anti")

    def apply(self, raw: DataFrame, max_batches: int | None = None) -> list[str]:
        """Merge pending records of ``raw`` (of all days, or of the oldest ``max_batches``); returns the days."""
        day = utc_date("ingested_at")
        days = self._unmerged(raw.select("record_id", "ingested_at")).select(day.alias("d")).distinct().collect()
        pending = sorted(r["d"] for r in days if r["d"] is not None)[: max_batches or None]
        if not pending:
            return []
        # The range reaches the Parquet scan, the exact days don't.
        start, end = (F.timestamp_seconds(F.lit((d - EPOCH).days * 86400)) for d in (pending[0], pending[-1] + ONE_DAY))
        new = self._unmerged(raw.filter((F.col("ingested_at") >= start) & (F.col("ingested_at") < end)
                                        & day.isin(pending)))
        checkpoint_root(self.spark)
        batch = batch_observations(new).checkpoint()        # read for its parts, then merged
        touched = {r[0] for r in batch.select(self._part(*STATE_KEY)).distinct().collect()}
        version, state = self.current(touched)
        version += 1
        if touched:
            self._write(merge_state(state, batch).withColumn("part", self._part(*STATE_KEY)), "part",
                        os.path.join(self.path, f"v{version}"))
        self._write(new.select("record_id", self._part("record_id").alias("id_part")).distinct(), "id_part",
                    os.path.join(self.records_dir, f"version={version}"))
        batches = [d.isoformat() for d in pending]
        commit = self.spark.createDataFrame([(version, self.parts, sorted(touched), batches)], self.COMMIT)
        commit.coalesce(1).write.mode("overwrite").json(os.path.join(self.commit_dir, f"v{version}"))
        return batches

    @staticmethod
    def _write(rows: DataFrame, part: str, path: str) -> None:
        """Write a folder for each part; what an unfinished run left at ``path`` goes."""
        (rows.hint("rebalance", part).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(part).parquet(path))

    def table(self) -> DataFrame:
        _, state = self.current()
        if state is None:
            return self.spark.createDataFrame([], ", ".join(
                ["data_source string", "category string", "clean_product_id string", "record_id long",
                 "price double", "rating_value double", "review_count_value long", "is_prime boolean",
                 "first_seen_at timestamp", "last_seen_at timestamp", "observations long"]))
        return state_view(state)


def catalog_latest_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          max_batches: int | None = None) -> DataFrame:
    """Apply every pending ingest batch of feed_records to a current-state table and return it."""
    out_dir = out_dir or run_dir(spark, "catalog_latest_upsert")
    table = ListingStateTable(spark, os.path.join(out_dir, "listing_state"))
    raw = read_table(spark, data_dir, "feed_records")
    while table.apply(raw, max_batches):
        if max_batches is None:
            break
    return table.table()


def _latest_state_sql() -> str:
    from shelfscope.operators.competitors import _VALID_SQL
    return _VALID_SQL + r""",
typed AS (
  SELECT *, TRY_CAST(replace(regexp_extract(discounted_price, '[\d,]+\.?\d*', 0), ',', '') AS DOUBLE) AS price,
    TRY_CAST(regexp_extract(rating, '(\d+\.\d+|\d+)', 1) AS DOUBLE) AS rating_value,
    TRY_CAST(replace(regexp_extract(review_count, '[\d,]+', 0), ',', '') AS BIGINT) AS review_count_value,
    COALESCE(is_prime, false) AS prime
  FROM valid)
SELECT feed AS data_source, feed_category AS category, clean_product_id,
  arg_max({'record_id': record_id, 'price': price, 'rating_value': rating_value,
           'review_count_value': review_count_value, 'is_prime': prime}, (crawled_at, -pos, -record_id)) AS l,
  min(crawled_at) AS first_seen_at, max(crawled_at) AS last_seen_at, count(DISTINCT record_id) AS observations
FROM typed GROUP BY ALL"""


# Final state after every batch, stated over the whole input at once.
CATALOG_LATEST_UPSERT_SQL = f"""
SELECT data_source, category, clean_product_id, l.record_id, l.price, l.rating_value, l.review_count_value,
  l.is_prime, first_seen_at, last_seen_at, observations
FROM ({_latest_state_sql()})"""
