"""Full-text search over whole threads: a question with all its replies is one text.

How much a word counts in a text (BM25) depends on the two alone, not on who searches. So of
all texts that hold the same words of a search, only the best few can be among its results,
and these are found once for all searches with these words: for each word, and for each pair
of words that is searched for together. Every text is read with its words side by side, which
finds its pairs without moving lists of questions for each search. Texts that hold three or
more words of a search are rated whole. The result is the same as from rating all texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.ordering import number_rows
from agora.functions.sizes import FEW_ROWS, broadcast_if_few, few_at_a_time
from agora.operators.titles import WORD, title_words
from agora.operators.writes import distinct_requests, write_table
from agora.session import drop_scratch, scratch_path

#: Scores are compared as given out, with six decimals.
DECIMALS = 6
ROUNDING = 10.0**-DECIMALS


def _words(text: str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def thread_words(questions: DataFrame, replies: DataFrame, searched: DataFrame) -> DataFrame:
    """``(question_id, length, numbers, counts)``: which of the ``searched`` words each thread has, and how often.

    ``searched`` has ``(word, number)``. ``length`` counts all words of the title, the body and the replies.
    """
    searched = broadcast_if_few(searched)

    def numbered(texts: DataFrame) -> DataFrame:
        words = texts.select("question_id", F.explode_outer(_words("text")).alias("word")).join(searched, "word", "left")
        return words.select("question_id", "number", F.when(F.col("word").isNotNull(), 1).otherwise(0).alias("f"))

    own = numbered(questions.select(F.col("id").alias("question_id"), F.concat_ws(" ", "title", "body").alias("text")))
    # Counted before they are brought together, so that a very long thread is no more than its different words.
    replied = numbered(replies.select("question_id", F.col("body").alias("text"))).groupBy("question_id", "number").agg(F.sum("f").alias("f"))
    words = own.withColumn("own", F.lit(True)).union(replied.withColumn("own", F.lit(False))).repartition("question_id")
    counts = words.groupBy("question_id", "number").agg(F.sum("f").alias("f"), F.max("own").alias("own"))
    held = F.collect_list(F.when(F.col("number").isNotNull(), F.struct("number", F.col("f").cast("int").alias("f"))))
    threads = counts.groupBy("question_id").agg(F.sum("f").alias("length"), F.max("own").alias("own"), held.alias("held"))
    return threads.filter("own").select("question_id", "length", F.col("held.number").alias("numbers"), F.col("held.f").alias("counts"))


def _weight(f: Column, mean: float) -> Column:
    """Grows with how often a word occurs and falls with the length of the text."""
    return 2.2 * f / (f + 0.3 + 0.9 * F.col("length") / F.lit(mean or 1.0))


def _best(scores: DataFrame, keys: list[str], n: int) -> DataFrame:
    """The ``n`` best questions for each of ``keys`` with their ``rank``; ties go to the lower id."""
    scores = scores.withColumn("score", F.round("score", DECIMALS))
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "question_id")
    return scores.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)


def _best_of(found: DataFrame, n: int) -> DataFrame:
    """The ``n`` best questions of each search; what was found by some of its words counts as far as it goes."""
    scores = found.repartition("search").groupBy("search", "question_id").agg(F.max("score").alias("score"))
    return _best(scores, ["search"], n)


def _bars(best: DataFrame, key: str, n: int) -> DataFrame:
    """``(key, bar)``: what a question must reach to be among the ``n`` best, where there are as many."""
    return best.filter(F.col("rank") == n).select(key, (F.col("score") - ROUNDING).alias("bar"))


def _pair_scores(threads: DataFrame, known: DataFrame, pairs: DataFrame, mean: float) -> DataFrame:
    """``(low, high, question_id, score)`` of the threads that have both words of a pair and may be among its best.

    A thread that does not reach the bars of both words is never a result. One that does has
    at least half of the bar of one of them, so pairs start from such words: in long texts they are few.
    """
    known = broadcast_if_few(known)
    score = F.col("rarity") * _weight(F.get("counts", F.col("at")), mean)
    one = threads.select("*", F.posexplode("numbers").alias("at", "number")).join(known, "number")
    one = one.withColumn("score", score).filter(F.col("score") * 2 >= F.col("bar"))
    one = one.select("question_id", "length", "numbers", "counts", *[F.col(c).alias(f"one_{c}") for c in ("number", "score", "bar")])
    both = one.select("*", F.posexplode("numbers").alias("at", "number")).filter("number != one_number")
    both = both.withColumns({"low": F.least("one_number", "number"), "high": F.greatest("one_number", "number")})
    both = both.join(pairs, ["low", "high"], "left_semi").join(known, "number").withColumn("score", score)
    both = both.filter((F.col("score") * 2 < F.col("bar")) | (F.col("one_number") < F.col("number")))
    both = both.withColumn("score", F.col("one_score") + F.col("score")).filter(F.col("score") >= F.greatest("one_bar", "bar"))
    return both.select("low", "high", "question_id", "score")


def _whole_scores(threads: DataFrame, reads: DataFrame, mean: float) -> DataFrame:
    """``(search, question_id, score)`` of the threads that have a word to read and reach the ``bar``, from all words.

    ``reads`` has ``(number, search, terms, bar)``, a row for each word to read; ``terms`` are all words of the search.
    """

    def add(total: Column, term: Column) -> Column:
        f = F.get("counts", (F.array_position("numbers", term["number"]) - 1).cast("int"))
        return total + F.coalesce(term["rarity"] * _weight(f, mean), F.lit(0.0))

    # What the search would add if all its words counted as much as the most frequent one here.
    most = F.aggregate("terms", F.lit(0.0), lambda total, term: total + term["rarity"]) * F.col("weight")
    threads = threads.withColumn("weight", _weight(F.array_max("counts"), mean))
    found = threads.select("*", F.explode("numbers").alias("number")).join(reads, "number").filter(most >= F.col("bar"))
    found = found.withColumn("score", F.aggregate("terms", F.lit(0.0), add)).filter(F.col("score") >= F.col("bar"))
    return found.select("search", "question_id", "score")


def _words_to_read(searches: DataFrame, known: DataFrame, bars: DataFrame) -> DataFrame:
    """``(number, search, terms, bar)`` for the searches with three words or more.

    A thread with three of them has one besides the two commonest. Of these words, only
    those are read that can lift a thread over the bar together with all commoner ones.
    """
    terms = searches.filter(F.size("numbers") > 2).select("search", F.explode("numbers").alias("number")).join(known.drop("bar"), "number")
    rarest = Window.partitionBy("search").orderBy("n", "number")
    rest = F.sum("most").over(rarest.rowsBetween(0, Window.unboundedFollowing))
    ranked = terms.withColumns({"rest": rest, "after": F.count(F.lit(1)).over(Window.partitionBy("search")) - F.row_number().over(rarest)})
    whole = terms.groupBy("search").agg(F.collect_list(F.struct("number", "rarity")).alias("terms"))
    read = ranked.filter("after >= 2").join(whole, "search").join(bars, "search", "left").withColumn("bar", F.coalesce("bar", F.lit(0.0)))
    return read.filter(F.col("rest") >= F.col("bar")).select("number", "search", "terms", "bar")


def search_questions(questions: DataFrame, replies: DataFrame, submissions: DataFrame, n: int = 10) -> DataFrame:
    """``(submission_id, rank, question_id, title, score)``: the ``n`` best questions for each submitted title.

    Ties go to the lower id. Questions without any of the words are never given. Words that more
    than a twentieth of all questions have are not searched for, and searches with the same words are run once.
    """
    spark = questions.sparkSession
    asked = distinct_requests(submissions, "submission_id").select("submission_id", F.explode(title_words("title")).alias("word"))
    searched = number_rows(asked.select("word").distinct(), ["word"], "number").withColumn("number", F.col("number").cast("int")).checkpoint()
    stored = scratch_path(spark, "thread-words")
    write_table(thread_words(questions, replies, searched), stored)
    threads = spark.read.schema("question_id bigint, length bigint, numbers array<int>, counts array<int>").parquet(stored)
    n_questions, mean = threads.agg(F.count(F.lit(1)), F.avg("length")).first()

    # The best threads for each word.
    known = threads.select(F.explode("numbers").alias("number")).groupBy("number").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log(1 + (n_questions - F.col("n") + 0.5) / (F.col("n") + 0.5))
    known = known.filter(F.col("n") * 20 <= n_questions).withColumn("rarity", rarity).checkpoint()
    held = threads.select("question_id", "length", F.explode(F.arrays_zip("numbers", "counts")).alias("held"))
    held = held.select("question_id", "length", F.col("held.numbers").alias("number"), F.col("held.counts").alias("f"))
    scores = held.join(broadcast_if_few(known), "number").select("number", "question_id", (F.col("rarity") * _weight(F.col("f"), mean)).alias("score"))
    by_word = _best(scores, ["number"], n).checkpoint()
    most = by_word.groupBy("number").agg((F.max("score") + ROUNDING).alias("most"))
    known = known.join(most, "number").join(_bars(by_word, "number", n), "number", "left").fillna(0.0, ["bar"]).checkpoint()

    # The best threads for each pair of words.
    sets = asked.join(broadcast_if_few(searched), "word").join(broadcast_if_few(known), "number")
    sets = sets.groupBy("submission_id").agg(F.array_sort(F.collect_list("number")).alias("numbers")).checkpoint()
    searches = sets.groupBy("numbers").agg(F.min("submission_id").alias("search")).checkpoint()
    words = searches.select("search", "numbers", F.explode("numbers").alias("low"))
    pairs = words.select("search", "low", F.explode("numbers").alias("high")).filter("low < high")
    different = few_at_a_time(pairs.select("low", "high").distinct().checkpoint())
    by_pair = _best(reduce(DataFrame.union, [_pair_scores(threads, known, part, mean) for part in different]), ["low", "high"], n)

    found = words.withColumnRenamed("low", "number").join(broadcast_if_few(by_word), "number").select("search", "question_id", "score")
    found = found.union(pairs.join(by_pair, ["low", "high"]).select("search", "question_id", "score"))
    best = _best_of(found, n).checkpoint()

    # Threads with three words of a search or more.
    reads = few_at_a_time(_words_to_read(searches, known, _bars(best, "search", n)).checkpoint(), FEW_ROWS // 4)
    whole = reduce(DataFrame.union, [_whole_scores(threads, part, mean) for part in reads])
    best = _best_of(best.select("search", "question_id", "score").union(whole), n).checkpoint()
    drop_scratch(spark, stored)

    titles = questions.select(F.col("id").alias("question_id"), "title")
    results = sets.join(searches, "numbers").select("submission_id", "search").join(best.join(titles, "question_id"), "search")
    return results.select("submission_id", "rank", "question_id", "title", "score")
