"""Structured Streaming jobs over arriving forum rows.

Every job keeps its progress in a checkpoint folder and writes each
micro-batch into its own ``batch_id=N`` folder with overwrite, so a batch that
is replayed after a crash or restart replaces its earlier attempt instead of
adding to it: each input row is counted exactly once. Readers take the latest
state from those folders with the ``current_*`` functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from agora.functions.days import utc_day
from agora.functions.ordering import number_rows, top_n
from agora.operators.writes import complete_reaction, largest_id, lookup_first
from agora.schema import BATCH_SCHEMAS, QUESTIONS, SCHEMAS


def read_stream(
    spark: SparkSession,
    directory: str,
    name: str,
    file_glob: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Rows of table ``name`` arriving as Parquet files in ``directory``."""
    schema = SCHEMAS.get(name) or BATCH_SCHEMAS[name]
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(directory)


@dataclass(frozen=True)
class StreamPaths:
    """Output folder and progress checkpoint of one streaming job."""

    output: str
    checkpoint: str


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def _committed_batches(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(root)
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return None
        raise


def _previous_batch(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """What batch ``batch_id - 1`` wrote under ``root``, found without listing older batches.

    Batch ids of one query are consecutive; if the previous folder is absent
    (that batch wrote nothing) the latest earlier folder is used.
    """
    if batch_id <= 0:
        return None
    found = _committed_batches(spark, _batch_folder(root, batch_id - 1))
    if found is not None:
        return found
    every = _committed_batches(spark, root)
    if every is None:
        return None
    earlier = every.filter(F.col("batch_id") < batch_id)
    last = earlier.agg(F.max("batch_id")).first()[0]
    return None if last is None else earlier.filter(F.col("batch_id") == last).drop("batch_id")


def _run(query_builder, paths: StreamPaths, until_done: bool, name: str) -> StreamingQuery:
    writer = query_builder.option("checkpointLocation", paths.checkpoint).queryName(name)
    if until_done:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if until_done:
        query.awaitTermination()
    return query


# Running counts ---------------------------------------------------------------


def running_counts(
    edges: DataFrame, key: str, count_name: str, paths: StreamPaths, until_done: bool = True, on_batch: Callable | None = None
) -> StreamingQuery:
    """Keep a count of rows per ``key``; each batch publishes the keys whose count changed.

    The counts live in Spark's state store (one entry per key, partitioned
    across executors); the update-mode output is the new total of each key
    touched by the batch.
    """
    counts = edges.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_folder(f"{paths.output}/changes", batch_id))
        if on_batch is not None:
            on_batch(batch, batch_id)

    builder = counts.writeStream.outputMode("update").foreachBatch(publish)
    return _run(builder, paths, until_done, f"counts-{key}-{abs(hash(paths.output))}")


def _published(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All committed batch folders under ``root``, or no rows if no batch has run yet."""
    found = _committed_batches(spark, root)
    if found is None:
        return spark.createDataFrame([], f"{schema}, batch_id int")
    return found


def current_counts(spark: SparkSession, output: str, key: str, count_name: str) -> DataFrame:
    """The latest published count per key: counts only grow, so the latest is the largest."""
    changes = _published(spark, f"{output}/changes", f"{key} bigint, {count_name} bigint")
    return changes.groupBy(key).agg(F.max(count_name).cast("bigint").alias(count_name))


def streaming_like_counts(likes: DataFrame, paths: StreamPaths, until_done: bool = True) -> StreamingQuery:
    return running_counts(likes, "question_id", "num_likes", paths, until_done)


def streaming_follow_counts(follows: DataFrame, paths: StreamPaths, until_done: bool = True) -> StreamingQuery:
    return running_counts(follows, "question_id", "num_follows", paths, until_done)


def streaming_daily_reactions(reactions: DataFrame, paths: StreamPaths, until_done: bool = True) -> StreamingQuery:
    """Keep likes and follows per UTC day and question while reactions arrive.

    The state store remembers every event id, so a copy is dropped however late it
    comes; a late reaction counts for the day on which it occurred.
    """
    counted = reactions.filter(F.col("kind").isin("like", "follow") & complete_reaction()).dropDuplicates(["event_id"])
    counts = counted.groupBy(utc_day("occurred_at").alias("day"), "question_id").agg(
        F.count_if(F.col("kind") == "like").alias("num_likes"), F.count_if(F.col("kind") == "follow").alias("num_follows")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_folder(f"{paths.output}/changes", batch_id))

    builder = counts.writeStream.outputMode("update").foreachBatch(publish)
    return _run(builder, paths, until_done, f"daily-reactions-{abs(hash(paths.output))}")


def current_daily_reactions(spark: SparkSession, output: str) -> DataFrame:
    """The latest published counts; they only grow, so the latest are the largest."""
    schema = "day date, question_id bigint, num_likes bigint, num_follows bigint"
    changes = _published(spark, f"{output}/changes", schema)
    return changes.groupBy("day", "question_id").agg(
        F.max("num_likes").alias("num_likes"), F.max("num_follows").alias("num_follows")
    )


# Leaderboard ----------------------------------------------------------------


def streaming_most_liked(
    spark: SparkSession,
    likes: DataFrame,
    questions: DataFrame,
    paths: StreamPaths,
    n: int = 10,
    until_done: bool = True,
) -> StreamingQuery:
    """Maintain the ``n`` most-liked existing questions while likes arrive.

    Like counts only grow, so after a batch the new board is drawn from the
    old board and the questions whose counts the batch changed; each batch
    therefore touches its own changes plus ``n`` rows, never all questions.
    """
    existing = questions.select(F.col("id").alias("question_id")).distinct()
    boards = f"{paths.output}/board"

    def refresh(changed: DataFrame, batch_id: int) -> None:
        previous = _previous_batch(spark, boards, batch_id)
        candidates = changed.join(existing, "question_id", "left_semi").select(
            F.col("question_id").alias("id"), "num_likes"
        )
        if previous is not None:
            candidates = candidates.unionByName(previous.select("id", "num_likes"))
        best = candidates.groupBy("id").agg(F.max("num_likes").alias("num_likes"))
        board = top_n(best, [F.col("num_likes").desc(), F.col("id")], n)
        board.select("rank", "id", "num_likes").write.mode("overwrite").parquet(_batch_folder(boards, batch_id))

    return running_counts(likes, "question_id", "num_likes", paths, until_done, on_batch=refresh)


def current_board(spark: SparkSession, output: str) -> DataFrame:
    """The board written by the latest committed batch."""
    boards = _published(spark, f"{output}/board", "rank int, id bigint, num_likes bigint")
    last = boards.agg(F.max("batch_id")).first()[0]
    return boards.filter(F.col("batch_id") == last).select(
        F.col("rank").cast("int"), "id", F.col("num_likes").cast("bigint")
    )


# Like quarantine --------------------------------------------------------------


def like_status(likes: DataFrame, users: DataFrame, questions: DataFrame) -> DataFrame:
    """Tag each like row ``ok``, ``missing_user``, ``missing_question`` or ``missing_both``."""
    user_ids = users.select(F.col("id").alias("user_id"), F.lit(True).alias("__user")).distinct()
    question_ids = questions.select(F.col("id").alias("question_id"), F.lit(True).alias("__question")).distinct()
    tagged = likes.join(user_ids, "user_id", "left").join(question_ids, "question_id", "left")
    has_user = F.col("__user").isNotNull()
    has_question = F.col("__question").isNotNull()
    status = (
        F.when(has_user & has_question, "ok")
        .when(has_question, "missing_user")
        .when(has_user, "missing_question")
        .otherwise("missing_both")
    )
    return tagged.select("id", "user_id", "question_id", status.alias("status"))


def streaming_like_quarantine(
    likes: DataFrame, users: DataFrame, questions: DataFrame, paths: StreamPaths, until_done: bool = True
) -> StreamingQuery:
    """Route arriving likes to ``accepted`` or ``quarantine`` by whether user and question exist."""
    tagged = like_status(likes, users, questions)

    def route(batch: DataFrame, batch_id: int) -> None:
        batch.filter("status = 'ok'").write.mode("overwrite").parquet(
            _batch_folder(f"{paths.output}/accepted", batch_id)
        )
        batch.filter("status <> 'ok'").write.mode("overwrite").parquet(
            _batch_folder(f"{paths.output}/quarantine", batch_id)
        )

    return _run(tagged.writeStream.foreachBatch(route), paths, until_done, f"quarantine-{abs(hash(paths.output))}")


def current_like_routes(spark: SparkSession, output: str) -> DataFrame:
    schema = "id bigint, user_id bigint, question_id bigint, status string"
    parts = [
        _published(spark, f"{output}/{folder}", schema).select("id", "user_id", "question_id", "status")
        for folder in ("accepted", "quarantine")
    ]
    return parts[0].unionByName(parts[1])


# User saves -----------------------------------------------------------------


def streaming_user_saves(
    spark: SparkSession, saves: DataFrame, paths: StreamPaths, until_done: bool = True
) -> list[StreamingQuery]:
    """Fold arriving save requests into per-user winners and an insert log.

    Two queries share the source. Updates: the state store keeps, per user
    id, the request with the latest ``requested_at`` (ties to the larger
    request id) — a max, so retried copies and late arrivals fold in
    correctly in any order, and each batch publishes only the winners it
    changed. Inserts: the state store drops retried request ids and each
    batch logs its new requests; they are numbered by request id when read.
    """
    winners = (
        saves.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.max(F.struct("requested_at", "request_id", "fname", "lname")).alias("win"))
    )
    inserts = (
        saves.filter(F.col("user_id").isNull())
        .select("request_id", "fname", "lname")
        .dropDuplicates(["request_id"])
    )

    def publish_winners(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_folder(f"{paths.output}/winners", batch_id))

    def log_inserts(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_folder(f"{paths.output}/inserts", batch_id))

    tag = abs(hash(paths.output))
    return [
        _run(
            winners.writeStream.outputMode("update").foreachBatch(publish_winners),
            StreamPaths(paths.output, f"{paths.checkpoint}/winners"),
            until_done,
            f"user-save-winners-{tag}",
        ),
        _run(
            inserts.writeStream.foreachBatch(log_inserts),
            StreamPaths(paths.output, f"{paths.checkpoint}/inserts"),
            until_done,
            f"user-save-inserts-{tag}",
        ),
    ]


def current_users(spark: SparkSession, users: DataFrame, output: str) -> DataFrame:
    """The users table after every request folded in so far."""
    win_type = "struct<requested_at: timestamp, request_id: bigint, fname: string, lname: string>"
    winners = (
        _published(spark, f"{output}/winners", f"user_id bigint, win {win_type}")
        .groupBy("user_id")
        .agg(F.max("win").alias("win"))
        .select(
            F.col("user_id").alias("id"),
            F.lit(True).alias("__matched"),
            F.col("win.fname").alias("__fname"),
            F.col("win.lname").alias("__lname"),
        )
    )
    joined = users.select("id", "fname", "lname").join(winners, "id", "left")
    matched = F.col("__matched").isNotNull()
    updated = joined.select(
        "id",
        F.when(matched, F.col("__fname")).otherwise(F.col("fname")).alias("fname"),
        F.when(matched, F.col("__lname")).otherwise(F.col("lname")).alias("lname"),
    )
    base = users.agg(F.max("id")).first()[0] or 0
    inserts = (
        _published(spark, f"{output}/inserts", "request_id bigint, fname string, lname string")
        .drop("batch_id")
        .dropDuplicates(["request_id"])
    )
    numbered = number_rows(inserts, ["request_id"], "id", start=int(base) + 1)
    return updated.unionByName(numbered.select("id", "fname", "lname"))


# Question submissions -------------------------------------------------------


def streaming_question_submissions(
    spark: SparkSession,
    submissions: DataFrame,
    users: DataFrame,
    paths: StreamPaths,
    until_done: bool = True,
) -> StreamingQuery:
    """Resolve the authors of arriving submissions; accepted ones are numbered when read.

    Retried submissions are dropped by the state store; each batch looks authors
    up in the fixed users table. Ids follow the order of submission ids, whatever
    the order of arrival, so they are given by ``current_submission_outcomes`` and
    ``publish_questions``.
    Rejected submissions also go to ``quarantine`` as they came.
    """

    def ingest(fresh: DataFrame, batch_id: int) -> None:
        resolved = lookup_first(fresh, "author_fname", users, "fname", "author_id")
        resolved.write.mode("overwrite").parquet(_batch_folder(f"{paths.output}/outcomes", batch_id))
        written = spark.read.schema(resolved.schema).parquet(_batch_folder(f"{paths.output}/outcomes", batch_id))
        rejected = written.filter(F.col("author_id").isNull()).drop("author_id")
        rejected.withColumn("reason", F.lit("author_not_found")).write.mode("overwrite").parquet(
            _batch_folder(f"{paths.output}/quarantine", batch_id)
        )

    # The state store remembers every submission id, so a retry arriving in a
    # later batch is dropped before it reaches the batch function.
    fresh = submissions.dropDuplicates(["submission_id"])
    return _run(
        fresh.writeStream.foreachBatch(ingest), paths, until_done, f"question-submissions-{abs(hash(paths.output))}"
    )


def current_submission_outcomes(spark: SparkSession, questions: DataFrame, output: str) -> DataFrame:
    """What became of every submission so far, with the ids of accepted questions.

    These continue from the largest id in ``questions`` in submission id order, as
    if all submissions had come in one batch.
    """
    schema = "submission_id bigint, author_id bigint, title string, body string"
    known = _published(spark, f"{output}/outcomes", schema).withColumn("accepted", F.col("author_id").isNotNull())
    accepted = number_rows(known.filter("accepted"), ["submission_id"], "question_id", start=largest_id(questions) + 1)
    rejected = known.filter("NOT accepted").withColumn("question_id", F.lit(None).cast("bigint"))
    columns = ["submission_id", "accepted", "question_id", "author_id", "title", "body"]
    return accepted.select(*columns).unionByName(rejected.select(*columns))


def publish_questions(spark: SparkSession, questions: DataFrame, output: str) -> str:
    """Write the questions table with all submissions accepted so far appended; gives where it lies.

    ``questions`` is the table that the stream began with. The written one is replaced as a
    whole, so repeating this after a stop adds nothing twice.
    """
    accepted = current_submission_outcomes(spark, questions, output).filter("accepted")
    columns = SCHEMAS[QUESTIONS].names
    written = f"{output}/questions"
    appended = questions.select(columns).union(accepted.withColumnRenamed("question_id", "id").select(columns))
    appended.write.mode("overwrite").parquet(written)
    return written


# Waves of attention -----------------------------------------------------------


def attention_waves(days: DataFrame) -> DataFrame:
    """``(question_id, started_at, ended_at, num_reactions, num_users)``: reactions at most 24 hours apart.

    ``days`` holds what each user did on a question on a UTC day: ``(question_id, day,
    user_id, first_at, last_at, n)``, in one row or several. Reactions of one day always
    belong together, so only days are put in order, however many reactions they hold.
    """
    in_order = Window.partitionBy("question_id").orderBy("day")
    spans = days.groupBy("question_id", "day").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("n").alias("n")
    )
    quiet = F.col("first_at") > F.lag("last_at").over(in_order) + F.expr("INTERVAL 24 HOURS")
    spans = spans.withColumn("begins", F.coalesce(quiet, F.lit(True)).cast("int"))
    spans = spans.withColumn("wave", F.sum("begins").over(in_order)).checkpoint()
    waves = spans.groupBy("question_id", "wave").agg(
        F.min("first_at").alias("started_at"), F.max("last_at").alias("ended_at"), F.sum("n").alias("num_reactions")
    )
    seen = days.select("question_id", "day", "user_id").join(spans.select("question_id", "day", "wave"), ["question_id", "day"])
    users = seen.select("question_id", "wave", "user_id").distinct().groupBy("question_id", "wave").agg(F.count(F.lit(1)).alias("num_users"))
    return waves.join(users, ["question_id", "wave"]).drop("wave")


def streaming_attention_waves(
    spark: SparkSession, reactions: DataFrame, paths: StreamPaths, until_done: bool = True
) -> StreamingQuery:
    """Keep each question's waves of likes and follows up to date while reactions arrive.

    A late reaction may lengthen a wave or join two, so a batch stores its reactions by
    question, day and user, and publishes all waves of the questions that it touched,
    drawn from what is stored for them. The state store remembers every event id.
    """
    counted = reactions.filter(F.col("kind").isin("like", "follow") & complete_reaction()).dropDuplicates(["event_id"])
    days = f"{paths.output}/days"

    def publish(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.groupBy("question_id", utc_day("occurred_at").alias("day"), "user_id").agg(
            F.min("occurred_at").alias("first_at"), F.max("occurred_at").alias("last_at"), F.count(F.lit(1)).alias("n")
        )
        arrived.write.mode("overwrite").parquet(_batch_folder(days, batch_id))
        touched = spark.read.parquet(_batch_folder(days, batch_id)).select("question_id").distinct()
        stored = spark.read.parquet(days).filter(F.col("batch_id") <= batch_id)
        waves = attention_waves(stored.join(touched, "question_id", "left_semi"))
        waves.write.mode("overwrite").parquet(_batch_folder(f"{paths.output}/waves", batch_id))

    builder = counted.writeStream.outputMode("append").foreachBatch(publish)
    return _run(builder, paths, until_done, f"attention-waves-{abs(hash(paths.output))}")


def current_attention_waves(spark: SparkSession, output: str) -> DataFrame:
    """Each question's waves as the last batch that touched it published them."""
    schema = "question_id bigint, started_at timestamp, ended_at timestamp, num_reactions bigint, num_users bigint"
    waves = _published(spark, f"{output}/waves", schema)
    latest = waves.groupBy("question_id").agg(F.max("batch_id").alias("batch_id"))
    return waves.join(latest, ["question_id", "batch_id"]).drop("batch_id")
