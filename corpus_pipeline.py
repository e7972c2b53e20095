"""Turn a folder of documents into packed training sequences.

The stages of ``STAGES`` run one after another; each reads what the one before
wrote. A stage takes the session, the documents and the folder, and returns the
documents it keeps with the same columns; the last returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm import bpe, line_quality, line_runs, packing, repeats, simhash
from agora.llm.queries import END_OF_TEXT, tokenizer_file
from agora.session import scratch_path

#: Names for what stages count, which no column of the documents has.
COUNTS = ("__before", "__removed")


def _with_text_of(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the length of the text brought up to date."""
    return changed.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the line classifier finds bad; null and empty texts are judged too."""
    model = line_quality.learn(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.filter(line_quality.score_column("text", model) >= 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete runs of lines that an earlier document has; all documents stay."""
    return _with_text_of(line_runs.drop_repeated_runs(docs, counts=COUNTS), docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the smallest ``doc_id`` of each near-duplicate group, once; rows without an id stay.

    Different texts under one id are different documents.
    """
    known = docs.filter(F.col("doc_id").isNotNull()).withColumn("__version", F.xxhash64("text"))
    groups = simhash.near_duplicates(known.select(F.struct("doc_id", "__version").alias("doc_id"), "text"), shingle=3, radius=2)
    first = groups.filter(F.col("doc_id") == F.col("component_id")).select("doc_id.*")
    kept = known.join(first, ["doc_id", "__version"], "left_semi").dropDuplicates(["doc_id", "__version"])
    return kept.select(docs.columns).union(docs.filter(F.col("doc_id").isNull()))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete passages of 50 words or more that a smaller ``doc_id`` has; all documents stay."""
    return _with_text_of(repeats.drop_repeats(docs, window=50, counts=COUNTS), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of 2048 tokens."""
    return packing.pack(docs, bpe.read_spec(tokenizer_file()), length=2048, end_id=END_OF_TEXT)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("substring dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; needs a checkpoint folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        written = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
