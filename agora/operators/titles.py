"""Questions asked again: merging equal titles and suggesting similar ones."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.operators.metrics import edge_counts
from agora.operators.writes import distinct_requests, refuse_inputs, write_table
from agora.schema import FOLLOWS, LIKES, QUESTIONS, REPLIES, SCHEMAS, Forum

# Merging ----------------------------------------------------------------------


def repeated_questions(questions: DataFrame) -> DataFrame:
    """``(question_id, merged_into)`` for every question whose title a lower id already has.

    Titles are compared without case and without blanks, tabs and line breaks at
    either end. Null titles and titles that are then empty are equal to none.
    """
    key = F.lower(F.btrim("title", F.lit(" \t\r\n")))
    titled = questions.select(F.col("id").alias("question_id"), key.alias("__key")).filter("__key != ''")
    first = titled.groupBy("__key").agg(F.min("question_id").alias("merged_into"), F.count(F.lit(1)).alias("__n"))
    # Stored, so that a join on a title that very many questions share can be split.
    first = first.filter("__n > 1").drop("__n").checkpoint()
    return titled.join(first, "__key").filter("question_id != merged_into").select("question_id", "merged_into")


def merge_questions_job(forum: Forum, out: str, inputs: Sequence[str] = ()) -> dict[str, str]:
    """Write the forum with each repeated question folded into the first of its title.

    Replies, follows and likes move along, each as a row of its own. Writes the four
    tables and ``merged_questions``, which tells what went into which; gives where
    each lies. The given tables stay as they are.
    """
    written = {name: f"{out}/{name}" for name in (QUESTIONS, REPLIES, FOLLOWS, LIKES, "merged_questions")}
    refuse_inputs(list(written.values()), inputs)
    write_table(repeated_questions(forum.questions), written["merged_questions"])
    merged = forum.questions.sparkSession.read.schema("question_id bigint, merged_into bigint").parquet(
        written["merged_questions"]
    )
    gone = merged.select(F.col("question_id").alias("id"))
    write_table(forum.questions.join(gone, "id", "left_anti").select(*SCHEMAS[QUESTIONS].names), written[QUESTIONS])
    for name in (REPLIES, FOLLOWS, LIKES):
        moved = forum.table(name).join(merged, "question_id", "left")
        moved = moved.withColumn("question_id", F.coalesce("merged_into", "question_id"))
        write_table(moved.select(*SCHEMAS[name].names), written[name])
    return written


def merged_question_counts(forum: Forum, merged: DataFrame) -> DataFrame:
    """One row for each question of a merged ``forum``: what was folded into it and what it now has."""
    counts = {
        "num_merged": edge_counts(merged.select(F.col("merged_into").alias("question_id")), "question_id", "num_merged"),
        "num_replies": edge_counts(forum.replies, "question_id", "num_replies"),
        "num_follows": edge_counts(forum.follows, "question_id", "num_follows"),
        "num_likes": edge_counts(forum.likes, "question_id", "num_likes"),
    }
    result = forum.questions.select(F.col("id").alias("question_id"), "title")
    for count in counts.values():
        result = result.join(count, "question_id", "left")
    return result.select("question_id", "title", *[F.coalesce(name, F.lit(0)).alias(name) for name in counts])


# Suggesting -------------------------------------------------------------------

#: Sets of at most this many words are found by all that they can have in common.
SHORT = 8

#: Runs of letters, combining marks and digits.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def title_words(title: str) -> Column:
    """The distinct words of a title in lower case, sorted."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower(title), F.lit(WORD), F.lit(0))))


def _rarest_words(sets: DataFrame, frequency: DataFrame, least: float) -> DataFrame:
    """``(words, size, word)``: as many of the rarest words as two similar sets can't both lack.

    Two sets share at least ``least`` of the words of either. If all are sorted by
    frequency, the first words of both, up to the ones that may be missing, have one in common.
    """
    rated = sets.select("words", F.explode("words").alias("word")).join(frequency, "word", "left")
    rated = rated.groupBy("words").agg(F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)), "word"))).alias("rated"))
    size = F.size("words")
    shared = F.ceil(size * least - 1e-9).cast("int")
    return rated.select("words", size.alias("size"), F.explode(F.slice(F.col("rated.word"), 1, size - shared + 1)).alias("word"))


def _common_parts(sets: DataFrame, least: float) -> DataFrame:
    """Every choice of words, ``part``, that a short set may have in common with a similar one; ``shared`` is its size."""
    # Bounded by itself, since Spark may list the choices before it leaves out long sets.
    bits = F.least(F.size("words"), F.lit(SHORT))
    choices = F.sequence(F.lit(1), (F.pow(F.lit(2), bits) - 1).cast("int"))
    enough = F.ceil(F.size("words") * least - 1e-9)
    choices = F.filter(choices, lambda choice: F.bit_count(choice) >= enough)
    chosen = sets.filter(F.size("words") <= SHORT).withColumn("choice", F.explode(choices))
    part = F.expr("array_join(filter(words, (word, i) -> getbit(choice, i) = 1), ' ')")
    return chosen.withColumns({"part": part, "shared": F.bit_count("choice"), "size": F.size("words")}).drop("choice", "words")


def similar_short_sets(asked: DataFrame, known: DataFrame, n: int, least: float) -> DataFrame:
    """``(search, question_id, similarity)`` with the ``n`` most similar short sets for each short one asked for.

    ``asked`` has ``(search, words)`` and ``known`` ``(question_id, words)``. All sets of one
    size that share just the same words with the one asked for are equally similar, so only the
    ``n`` lowest ids are kept for each choice of words, however many titles are alike.
    A pair may come up again with a part of what it shares and a lower similarity.
    """
    lowest = Window.partitionBy("part", "size").orderBy("question_id")
    kept = _common_parts(known, least).withColumn("place", F.row_number().over(lowest)).filter(F.col("place") <= n)
    parts = _common_parts(asked, least).withColumnRenamed("size", "asked")
    largest = F.floor(F.col("shared") / least + 1e-9).cast("int") + F.col("shared") - F.col("asked")
    parts = parts.withColumn("size", F.explode(F.sequence("shared", F.greatest("shared", largest))))
    similarity = F.col("shared") / (F.col("asked") + F.col("size") - F.col("shared"))
    found = parts.join(kept.select("part", "size", "question_id"), ["part", "size"])
    return found.select("search", "question_id", similarity.alias("similarity")).filter(F.col("similarity") >= least)


def _similar_long_sets(asked: DataFrame, known: DataFrame, least: float) -> DataFrame:
    """``(search, question_id, similarity)`` of all similar pairs in which one set or both are long.

    Only sets that share a rare word and are of similar size are compared, which finds every pair.
    """
    frequency = known.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    sizes = F.sequence(
        F.ceil(F.col("size") * least - 1e-9).cast("int"), F.floor(F.col("size") / least + 1e-9).cast("int")
    )
    matching = F.filter(sizes, lambda size: F.greatest(size, "size") > SHORT)
    probes = _rarest_words(asked.select("words"), frequency, least).select(
        F.col("words").alias("asked"), "word", F.explode(matching).alias("size")
    )
    rare = _rarest_words(known.filter(F.size("words") >= SHORT * least).select("words"), frequency, least)
    shared = F.size(F.array_intersect("asked", "words"))
    return (
        probes.join(rare, ["word", "size"])
        .select("asked", "words", (shared / (F.size("asked") + F.size("words") - shared)).alias("similarity"))
        .filter(F.col("similarity") >= least)
        .distinct()
        .join(known, "words")
        .join(asked.withColumnRenamed("words", "asked"), "asked")
        .select("search", "question_id", "similarity")
    )


def suggest_existing_questions(
    questions: DataFrame, submissions: DataFrame, n: int = 5, least: float = 0.6
) -> DataFrame:
    """``(submission_id, rank, question_id, title, similarity)``: up to ``n`` questions like each submitted one.

    Similarity is the share of words that two titles have in common, at least
    ``least``. Of questions with the same words only the lowest id is suggested; ties
    go to the lower id. Titles without a word are like no other.

    Equal sets of words are compared once.
    """
    known = questions.select("id", title_words("title").alias("words")).filter(F.size("words") > 0)
    known = known.groupBy("words").agg(F.min("id").alias("question_id")).checkpoint()
    asked = distinct_requests(submissions, "submission_id").select("submission_id", title_words("title").alias("words"))
    asked = asked.filter(F.size("words") > 0)
    sets = asked.groupBy("words").agg(F.min("submission_id").alias("search")).checkpoint()

    pairs = similar_short_sets(sets, known, n, least).union(_similar_long_sets(sets, known, least))
    pairs = pairs.groupBy("search", "question_id").agg(F.max("similarity").alias("similarity"))
    order = Window.partitionBy("search").orderBy(F.desc("similarity"), "question_id")
    best = pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
    best = best.join(sets, "search").select("words", "rank", "question_id", "similarity").checkpoint()
    titles = questions.select(F.col("id").alias("question_id"), "title")
    return asked.join(best.join(titles, "question_id"), "words").select(
        "submission_id", "rank", "question_id", "title", "similarity"
    )
