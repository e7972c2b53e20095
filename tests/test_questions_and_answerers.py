"""Answerer scores, trends, repeated and similar titles on small forums worked out by hand."""

from __future__ import annotations

from datetime import date, datetime, timezone

import numpy as np
import pytest

from agora.operators import answerers, titles, trends, writes
from agora.schema import BATCH_SCHEMAS, FOLLOWS, LIKES, QUESTION_SAVES, QUESTION_SUBMISSIONS, QUESTIONS, REACTIONS, REPLIES, USERS, Forum
from agora.sources.tables import read_forum


def _at(day: int, hour: int = 12) -> datetime:
    return datetime(2026, 3, day, hour, tzinfo=timezone.utc)


def _exact_scores(forum: Forum) -> dict[int, float]:
    """The scores by solving the whole system of equations."""
    users = [r.id for r in forum.users.collect()]
    place = {user: i for i, user in enumerate(users)}
    replies = forum.replies.collect()
    wrote = {r.id: r.user_id for r in replies}
    asked = {r.id: r.author_id for r in forum.questions.collect()}
    n = len(users)
    links = np.zeros((n, n))
    for r in replies:
        asker = wrote[r.parent_reply_id] if r.parent_reply_id in wrote else asked.get(r.question_id)
        if asker in place and r.user_id in place and asker != r.user_id:
            links[place[r.user_id], place[asker]] += 1
    out = links.sum(axis=0)
    moves = np.where(out > 0, links / np.where(out > 0, out, 1), 1 / n)
    scores = np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))
    return dict(zip(users, scores))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_answerer_scores_solve_the_equations(spark, data_root, scale):
    forum = read_forum(spark, str(data_root / scale))
    want = _exact_scores(forum)
    got = {r.user_id: r.score for r in answerers.rank_answerers(forum.users, forum.questions, forum.replies).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[u] - want[u]) <= 1e-3 * want[u] for u in want)
    assert sum(got.values()) == pytest.approx(1)


def test_answering_a_good_answerer_counts_for_more(spark):
    """2 answers 1's question, 3 answers 2's reply, 4 answers 5, whom nobody else heard of."""
    forum = Forum.from_rows(
        spark,
        {
            USERS: [(i, "n", "m") for i in range(1, 7)],
            QUESTIONS: [(1, "a", None, 1), (2, "b", None, 5), (3, "c", None, 99)],
            REPLIES: [
                (1, 1, None, 2, ""),
                (2, 1, 1, 3, ""),
                (3, 2, 77, 4, ""),  # the parent is missing, so the question's author is answered
                (4, 2, None, 5, ""),  # answers their own question
                (5, 3, None, 6, ""),  # the question's author is no user
            ],
        },
    )
    score = {r.user_id: r.score for r in answerers.rank_answerers(forum.users, forum.questions, forum.replies).collect()}
    assert score[3] > score[2] == pytest.approx(score[4])
    assert score[1] == score[5] == score[6] == min(score.values())


def test_trends_fill_quiet_days_in_any_time_zone(spark):
    questions = spark.createDataFrame([(1, "one", None, 1), (2, "two", None, 1)], Forum.from_rows(spark, {}).questions.schema)
    rows = [
        (1, "like", 5, 2, _at(1, 0)),
        (1, "like", 5, 2, _at(1, 0)),  # a retry
        (2, "like", 5, 1, _at(1, 23)),
        (3, "like", 6, 1, _at(2)),
        (4, "follow", 6, 2, _at(2)),
        (5, "like", None, 2, _at(2)),
        (6, "like", 6, 9, _at(20)),  # no such question
        (7, "like", 6, 2, _at(10)),
    ]
    reactions = spark.createDataFrame(rows, BATCH_SCHEMAS[REACTIONS])
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = sorted((r.day, r.rank, r.question_id, r.num_likes) for r in trends.trending_questions(questions, reactions).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    days = {d: [(1, 1, 2), (2, 2, 1)] for d in range(2, 8)} | {1: [(1, 1, 1), (2, 2, 1)], 8: [(1, 1, 1)], 10: [(1, 2, 1)]}
    assert got == sorted((date(2026, 3, d), *row) for d, rows in days.items() for row in rows)


def test_merging_twice_changes_nothing_more(spark, tmp_path):
    forum = Forum.from_rows(
        spark,
        {
            QUESTIONS: [(3, "How? ", "x", 1), (5, "\thow?\n", "y", 2), (7, "HOW?", None, 3), (8, " ", None, 1), (9, " ", None, 1), (10, None, None, 1)],
            REPLIES: [(1, 5, None, 1, "r"), (2, 7, 1, 1, "s"), (3, 99, None, 1, "t")],
            LIKES: [(1, 4, 3), (2, 4, 5), (3, 4, 5)],
            FOLLOWS: [(1, 4, 9)],
        },
    )

    def merge(before: Forum, out: str):
        written = titles.merge_questions_job(before, out)
        merged = spark.read.parquet(written.pop("merged_questions"))
        after = Forum.from_tables({USERS: before.users} | {name: spark.read.parquet(path) for name, path in written.items()})
        return after, sorted(map(tuple, merged.collect())), sorted(map(tuple, titles.merged_question_counts(after, merged).collect()))

    after, merged, counts = merge(forum, str(tmp_path / "once"))
    assert merged == [(5, 3), (7, 3)]
    assert counts == [(3, "How? ", 2, 2, 0, 3), (8, " ", 0, 0, 0, 0), (9, " ", 0, 0, 1, 0), (10, None, 0, 0, 0, 0)]
    assert sorted(r.question_id for r in after.replies.collect()) == [3, 3, 99]
    again, none, _ = merge(after, str(tmp_path / "twice"))
    assert none == [] and again.questions.count() == 4


def test_similar_titles(spark):
    questions = Forum.from_rows(
        spark,
        {QUESTIONS: [(1, "red green blue", "", 1), (2, "Blue, green & RED!", "", 1), (3, "red green blue cyan pink", "", 1), (4, "red", "", 1), (5, "...", "", 1), (6, None, "", 1)]},
    ).questions
    rows = [(1, "f", "green red blue?", None, _at(1)), (2, "f", "??", None, _at(1)), (3, "f", None, None, _at(1)), (4, "f", "new words", None, _at(1))]
    submissions = spark.createDataFrame(rows + rows[:1], BATCH_SCHEMAS[QUESTION_SUBMISSIONS])
    got = sorted(map(tuple, titles.suggest_existing_questions(questions, submissions).collect()))
    assert got == [(1, 1, 1, "red green blue", 1.0), (1, 2, 3, "red green blue cyan pink", 0.6)]


def test_question_saves(spark, tmp_path):
    questions = Forum.from_rows(spark, {QUESTIONS: [(1, "a", "b", 1), (4, "c", "d", 2)]}).questions
    rows = [
        (10, 1, "late", None, 7, _at(3)),
        (11, 1, "early", "e", 8, _at(2)),
        (12, 4, "no author", None, None, _at(4)),
        (13, 99, "unknown", None, 1, _at(4)),
        (15, None, "second", None, 1, _at(1)),
        (14, None, "first", None, 1, _at(5)),
        (14, None, "first", None, 1, _at(5)),
    ]
    written = writes.question_saves_job(questions, spark.createDataFrame(rows, BATCH_SCHEMAS[QUESTION_SAVES]), str(tmp_path))
    after = sorted(map(tuple, spark.read.parquet(written.table).collect()))
    assert after == [(1, "late", None, 7), (4, "c", "d", 2), (5, "first", None, 1), (6, "second", None, 1)]
    assert [r.request_id for r in spark.read.parquet(written.quarantine).collect()] == [12]
