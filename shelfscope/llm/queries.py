"""The operators of this package applied to whole tables with production settings.

Every function takes ``(spark, data_dir)``, reads ``<data_dir>/<table>.parquet``
and returns one row per document, conversation, capture, query match or piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm import (
    chat, hash_forest, line_dedup, packing, phrases, pieces, private_data, quality, simhash, top_products, toxicity, whitening)
from shelfscope.llm.text_blocks import expect_long_texts
from shelfscope.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    expect_long_texts(spark)
    return spark.read.parquet(table_path(data_dir, name))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents read like natural text? Figures and verdict per document."""
    docs = read(spark, data_dir, "documents")
    return docs.withColumn("quality", quality.quality_rules(F.col("text"), F.col("lang"))).select("doc_id", "quality.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of one another? Fingerprint and group per document."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without the lines that its site repeats on many pages."""
    return line_dedup.drop_boilerplate(read(spark, data_dir, "documents")).select(
        "doc_id", "source", "text", "lines_dropped")


def private_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where do documents hold personal data? Counts and spans per document."""
    docs = read(spark, data_dir, "documents")
    return docs.withColumn("found", private_data.find_private_data(F.col("text"))).select("doc_id", "found.*")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens: one row per piece, with a checksum of its ids."""
    pieces = packing.pack_documents(read(spark, data_dir, "documents"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def conversation_texts(conversations: DataFrame) -> DataFrame:
    """Formatted conversations, and what they hold when read back: turns and trained text as digests."""
    turns = F.transform(chat.read_turns(F.col("formatted")),
                        lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    shaped = chat.format_conversations(conversations).select(
        "conv_id", "formatted", turns.alias("turns"), chat.trained_text(F.col("segments")).alias("trained"))
    return shaped.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic is each document? Learned from two thirds of the labelled ones, the rest being held out."""
    docs = read(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = toxicity.learn_toxicity(docs, read(spark, data_dir, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.CALLED_TOXIC).cast("int"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all others."""
    vectors = read(spark, data_dir, "embeddings")
    return hash_forest.nearest(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def piece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as SentencePiece tokens, and whether decoding gives its text back."""
    docs = read(spark, data_dir, "documents").withColumn("ids", pieces.encode_pieces(F.col("text")))
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids",
                       (pieces.decode_pieces(F.col("ids")) == F.coalesce("text", F.lit(""))).alias("restored"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 strongest whitened components of every vector, on a grid of 1/64.

    ``deviation`` is the squared distance from the mean times the squared
    number of vectors, null where a long can't hold it.
    """
    vector = F.col("embedding")
    grid = F.transform(vector, lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    rows = read(spark, data_dir, "embeddings").select("vec_id", F.when(whitening.is_finite(vector), grid).alias("vector"))
    model = whitening.fit_whitening(rows, components=32)
    if model is None:
        return spark.createDataFrame([], WHITENED_COLUMNS)
    sums = F.array(*[F.lit(s).cast("long") for s in model.sums])
    gaps = F.zip_with("vector", sums, lambda x, s: F.try_subtract(F.try_multiply(F.lit(model.n).cast("long"), x), s))
    deviation = F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: F.try_add(total, F.try_multiply(gap, gap)))
    error = whitening.identity_error(rows, model)
    rows = rows.select("vec_id", deviation.alias("deviation"), F.posexplode(whitening.whitened(F.col("vector"), model)))
    return rows.select("vec_id", (F.col("pos") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                       F.col("col").alias("whitened"), F.array(*map(F.lit, model.explained.tolist()))[F.col("pos")].alias("explained"),
                       F.lit(error).alias("identity_error"))


WHITENED_COLUMNS = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
                    "identity_error double")


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which words belong together? The 2,000 best phrases of two or three words of each language."""
    return phrases.collocations(read(spark, data_dir, "documents"))


def greatest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten greatest inner products of every hundredth vector with all others, on a grid of 1/1024."""
    vector = F.col("embedding")
    # Greater entries than 2^26 are cut to it, so that every product fits a long.
    grid = F.transform(vector, lambda c: F.floor(F.greatest(F.least(1024 * c.cast("double"), F.lit(2.0 ** 26)), F.lit(-2.0 ** 26))))
    rows = read(spark, data_dir, "embeddings").select("vec_id", F.when(whitening.is_finite(vector), grid).alias("vector"))
    return top_products.top_products(rows, rows.filter(F.col("vec_id") % 100 == 0))
