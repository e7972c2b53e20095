"""Ready-made jobs over a folder with the tables ``documents``, ``labels`` and ``embeddings``.

Each takes the session and the folder, applies one operator of this package to the
whole table and returns one row for each result, with digests in place of long texts.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.llm import (
    bpe,
    centroids,
    language,
    licenses,
    line_quality,
    line_rules,
    line_runs,
    neighbours,
    packing,
    periodic,
    repeats,
    simhash,
    token_counts,
)

END_OF_TEXT = 1


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _fold(folds: int) -> Column:
    """A fixed part of the documents, by the checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one, by inner product."""
    return neighbours.nearest(_read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near-duplicates it belongs to."""
    groups = simhash.near_duplicates(_read(spark, folder, "documents"), shingle=3, radius=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document; a third of them is held out from learning."""
    docs = _read(spark, folder, "documents")
    model = line_quality.learn(docs, _read(spark, folder, "labels").filter(_fold(3) != 1))
    scored = docs.select("doc_id", (_fold(3) == 1).alias("held_out"), line_quality.score_column("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without runs of four lines or 100 characters that stand earlier in the corpus."""
    return line_runs.drop_repeated_runs(_read(spark, folder, "documents"), doublings=2, chars=100)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's measures and whether the quality rules keep it."""
    return line_rules.judge(_read(spark, folder, "documents"), host="source")


def context_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens that the corpus keeps under each context limit."""
    counted = token_counts.add_token_counts(_read(spark, folder, "documents"), bpe.read_spec(tokenizer_file()))
    return token_counts.context_totals(token_counts.length_histogram(counted))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = packing.pack(
        _read(spark, folder, "documents"), bpe.read_spec(tokenizer_file()), length=2048, end_id=END_OF_TEXT
    )
    length = (F.octet_length("ids") / 4).cast("bigint").alias("length")
    return pieces.select("doc_id", "start", length, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document; a fifth of them is held out from learning."""
    docs = _read(spark, folder, "documents")
    model = language.learn(docs.filter(_fold(5) != 0))
    found = docs.select("doc_id", (_fold(5) == 0).alias("held_out"), language.identify_column("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    spec = bpe.read_spec(tokenizer_file())
    coded = _read(spark, folder, "documents").select("doc_id", bpe.round_trip_column("text", spec).alias("coded"))
    return coded.select("doc_id", "coded.*").select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one has."""
    cut = repeats.drop_repeats(_read(spark, folder, "documents").select("doc_id", "text"), window=50)
    kept = F.array_join(F.array_remove(F.split(F.coalesce("text", F.lit("")), line_rules.WHITE_SPACE), ""), " ")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's cluster after five rounds with 40 centroids, and how far clusters reach."""
    found = centroids.cluster(_read(spark, folder, "embeddings"), k=40, rounds=5, dimension=64, seed=2)
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(found.centroids.tolist())]
    digests = spark.createDataFrame(digests, "cluster int, centroid_sha256 string")
    inertia = found.assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    # One row for each centroid.
    inertia = inertia.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy(F.lit(0)))).join(digests, "cluster")
    return found.assigned.withColumnRenamed("id", "vec_id").join(F.broadcast(inertia), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Which licenses each document names, declares or contains, and where names stand."""
    return licenses.find_licenses(_read(spark, folder, "documents"))


def periodic_passages(docs: DataFrame) -> DataFrame:
    """Each document's periodic runs of twelve words or more: their number, the longest, and digests of all and of what is left."""
    found = periodic.collapse_runs(docs.select("doc_id", "text"), shortest=12)
    # Longest first; then the one that starts first.
    longest = F.element_at(F.array_sort(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"], r["period"]))), 1)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    first = found.withColumn("first", F.when(F.size("runs") > 0, longest)).withColumn("length", -F.col("first.shorter"))
    return first.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        F.col("first.start").alias("start"),
        "length",
        F.col("first.period").alias("period"),
        F.floor(1000 * F.col("length") / F.col("first.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
