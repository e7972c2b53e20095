"""What large forums ask for: work that grows with the tables, not with their largest group."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from agora.operators import answerers, checks, search, threads, titles
from agora.schema import BATCH_SCHEMAS, QUESTION_SUBMISSIONS


def test_reading_order_takes_as_many_rounds_for_large_threads_as_for_small(spark, monkeypatch):
    rounds, settle = [], threads._settle
    monkeypatch.setattr(threads, "_settle", lambda df: rounds.append(1) or settle(df))

    def stored(n):
        rounds.clear()
        # The first two replies follow each other, all others answer the second.
        parent = F.when(F.col("id") > 1, F.least(F.col("id") - 1, F.lit(2)))
        replies = spark.range(1, n + 1).withColumn("parent_reply_id", parent)
        order = threads.reply_thread_order(replies).collect()
        assert sorted(r.position for r in order) == list(range(n))
        return len(rounds)

    assert stored(300) == stored(8)


def test_ids_are_dealt_to_tasks_before_they_are_counted(spark):
    ids = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "id bigint")
    found = checks.primary_key_violations(ids, "users")
    assert {(r.id, r.rows) for r in found.collect()} == {(1, 2), (None, 2)}
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()


def test_only_users_who_were_answered_hand_weight_on(spark, monkeypatch):
    handing = []
    monkeypatch.setattr(answerers, "broadcast_if_few", lambda rows: handing.append(rows.count()) or rows, raising=False)
    users = spark.range(1, 34).select("id")
    questions = spark.createDataFrame([(1, 1), (2, 2)], "id bigint, author_id bigint")
    # 1 and 2 answer each other; all others answer 1 and are answered by nobody.
    rows = [(i, 1 if i != 1 else 2, None, i) for i in range(1, 34)]
    replies = spark.createDataFrame(rows, "id bigint, question_id bigint, parent_reply_id bigint, user_id bigint")
    scores = {r.user_id: r.score for r in answerers.rank_answerers(users, questions, replies).collect()}
    assert sum(scores.values()) == pytest.approx(1)
    assert handing and set(handing) <= {0, 1, 2}


def test_titles_that_are_all_alike_are_not_compared_pair_by_pair(spark):
    words = F.array_sort(F.array(F.lit("can"), F.lit("someone"), F.lit("explain"), F.concat(F.lit("w"), F.col("id"))))
    known = spark.range(500).select(F.col("id").alias("question_id"), words.alias("words"))
    asked = spark.range(600, 700).select(F.col("id").alias("search"), words.alias("words"))
    pairs = titles.similar_short_sets(asked, known, n=5, least=0.6).collect()
    assert len(pairs) == 100 * 5
    assert {(r.question_id, r.similarity) for r in pairs} == {(i, 0.6) for i in range(5)}


def test_searches_store_their_best_questions_not_all_that_have_a_word(spark, monkeypatch):
    stored, frame = [], type(spark.range(1))
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df, *a, **k: stored.append((kept := checkpoint(df, *a, **k)).count()) or kept)
    # Each of ten words is in 100 of 2,000 questions, next to the word before or after it.
    words = [f"w{i}" for i in range(10)]
    texts = [f"{words[i % 10]} {words[(i + 1) % 10]}" if i < 500 else "other" for i in range(2000)]
    questions = spark.createDataFrame([(i, text, None, 1) for i, text in enumerate(texts)], "id bigint, title string, body string, author_id bigint")
    replies = spark.createDataFrame([], "id bigint, question_id bigint, body string")
    asked = [(i, None, f"{a} {b}", None, None) for i, (a, b) in enumerate(combinations(words, 2))]
    submissions = spark.createDataFrame(asked, BATCH_SCHEMAS[QUESTION_SUBMISSIONS])
    found = search.search_questions(questions, replies, submissions, n=3).collect()
    assert [r.question_id for r in sorted(found) if r.submission_id == 0] == [0, 10, 20]
    assert len(found) == 3 * len(asked) and max(stored) <= len(found)
