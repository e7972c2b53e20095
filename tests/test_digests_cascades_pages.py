"""Follower digests, cascading removals, thread pages and waves of attention against direct Python."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from agora.operators import cascades, digests, pages
from agora.schema import BATCH_SCHEMAS, FOLLOWS, FORUM_TABLES, LIKES, QUESTIONS, REPLIES, REPLY_SUBMISSIONS, USERS, Forum
from agora.sources.tables import read_forum, read_table
from agora.streaming.jobs import attention_waves

START = datetime(2024, 3, 1, tzinfo=timezone.utc)


@pytest.mark.parametrize("seed", range(3))
def test_digest_tells_each_follower_what_others_wrote(spark, seed):
    rng = random.Random(seed)
    # The names, titles and replies are made up.
    users = [(i, rng.choice("abcd") if i > 3 else "abcd"[i], None) for i in range(12)]
    questions = [(i, rng.choice(["x", "y", "z", None]), None, 1) for i in range(6)]
    follows = [(i, rng.randrange(14), rng.randrange(7)) for i in range(60)]
    asked = [
        (i, rng.choice(["x", "x", "y", "Y", None]), None, rng.choice(["a", "b", "c", "q", None]), "text", START + timedelta(hours=rng.randrange(4)))
        for i in range(40)
    ]
    forum = Forum.from_rows(spark, {USERS: users, QUESTIONS: questions, FOLLOWS: follows})
    news = defaultdict(list)
    for submission, title, _, fname, _, at in asked:
        question = min((q[0] for q in questions if q[1] == title and title), default=None)
        author = min((u[0] for u in users if u[1] == fname and fname), default=None)
        if question is not None and author is not None:
            news[question].append((at, submission, author))
    wanted = set()
    for _, user, question in follows:
        seen = [n for n in news[question] if n[2] != user]
        if user < 12 and seen:
            wanted.add((user, question, questions[question][1], len(seen), max(seen)[0].timestamp(), max(seen)[2]))
    batch = spark.createDataFrame(asked + asked[:5], BATCH_SCHEMAS[REPLY_SUBMISSIONS])
    rows = digests.follower_digest(forum, batch).collect()
    got = [(r.user_id, r.question_id, r.title, r.num_new, r.last_reply_at.timestamp(), r.last_user_id) for r in rows]
    assert len(got) == len(wanted) > 0 and set(got) == wanted


def _removed(tables: dict[str, list[tuple]]) -> set[tuple[str, int]]:
    """Removes rows with broken references until none is left."""
    left, gone = {name: list(rows) for name, rows in tables.items()}, set()
    while True:
        ids = {name: {row[0] for row in rows} for name, rows in left.items()}
        bad = {(QUESTIONS, r[0]) for r in left[QUESTIONS] if r[3] not in ids[USERS]}
        bad |= {(t, r[0]) for t in (FOLLOWS, LIKES) for r in left[t] if r[1] not in ids[USERS] or r[2] not in ids[QUESTIONS]}
        bad |= {
            (REPLIES, r[0])
            for r in left[REPLIES]
            if r[1] not in ids[QUESTIONS] or r[3] not in ids[USERS] or (r[2] is not None and r[2] not in ids[REPLIES])
        }
        if not bad:
            return gone
        gone |= bad
        left = {name: [r for r in rows if (name, r[0]) not in bad] for name, rows in left.items()}


@pytest.mark.parametrize("seed", range(3))
def test_what_remains_holds_all_references(spark, tmp_path, seed):
    rng = random.Random(seed)
    # Made-up rows; some name users, questions or replies that do not exist, some replies lie on loops.
    tables = {
        USERS: [(i, None, None) for i in range(20)],
        QUESTIONS: [(i, None, None, rng.randrange(21)) for i in range(20)],
        FOLLOWS: [(i, rng.randrange(21), rng.randrange(21)) for i in range(30)],
        LIKES: [(i, rng.randrange(21), rng.randrange(21)) for i in range(30)],
        REPLIES: [(i, rng.randrange(20), rng.choice([None, i + 1, i - 1, rng.randrange(200)]), rng.randrange(20), None) for i in range(200)]
        + [(i, 0, i - 1 if i > 300 else seed or None, 0, None) for i in range(300, 340)],
    }
    tables[QUESTIONS][0] = (0, None, None, 0)
    forum = Forum.from_rows(spark, tables)
    written = cascades.enforce_foreign_keys_job(forum, str(tmp_path / "clean"))
    rows = spark.read.parquet(written["removed"]).collect()
    assert len(rows) == len({(r.table_name, r.id) for r in rows})
    assert {(r.table_name, r.id) for r in rows} == _removed(tables)
    ids = {name: {r[0] for r in table} for name, table in tables.items()}
    for row in rows:
        if row.table_name == REPLIES:
            _, question, parent, user, _ = next(r for r in tables[REPLIES] if r[0] == row.id)
            broken = question not in ids[QUESTIONS] or user not in ids[USERS] or (parent is not None and parent not in ids[REPLIES])
            assert row.direct == broken
    kept = {name: read_table(spark, written[name], name) for name in FORUM_TABLES}
    for name in FORUM_TABLES:
        gone = read_table(spark, written[f"removed_{name}"], name)
        assert kept[name].count() + gone.count() == len(tables[name])
    assert cascades.dependent_rows(Forum.from_tables(kept)).count() == 0


def _read_in_order(questions, replies) -> dict[int, list[tuple[int, int]]]:
    """``(reply, depth)`` of each question in reading order."""
    home = {r[0]: r[1] for r in replies}
    parent = {r[0]: r[2] if r[2] is not None and home.get(r[2]) == r[1] else None for r in replies}
    for reply in sorted(parent):
        at, seen = reply, set()
        while at is not None and at not in seen:
            seen.add(at)
            at = parent[at]
        if at == reply:
            parent[reply] = None
    answers = defaultdict(list)
    for reply in sorted(parent):
        answers[parent[reply]].append(reply)
    found = {q[0]: [] for q in questions}
    waiting = [(reply, 0) for reply in reversed(answers[None])]
    while waiting:
        reply, depth = waiting.pop()
        if home[reply] in found:
            found[home[reply]].append((reply, depth))
        waiting += [(answer, depth + 1) for answer in reversed(answers[reply])]
    return found


@pytest.mark.parametrize("source,size", [("sf0.001", 50), ("odd", 50), ("odd", 3)])
def test_pages_hold_each_reply_in_reading_order(spark, data_root, source, size):
    forum = read_forum(spark, str(data_root / source))
    users = {r.id: (r.fname, r.lname) for r in forum.users.collect()}
    questions = {r.id: r for r in forum.questions.collect()}
    replies = {r.id: r for r in forum.replies.collect()}
    wanted = _read_in_order(
        [(q,) for q in questions], [(r.id, r.question_id, r.parent_reply_id) for r in replies.values()]
    )
    got = defaultdict(list)
    nobody = (None, None)
    for row in sorted(pages.thread_pages(forum, size).collect(), key=lambda r: (r.question_id, r.page)):
        question, order = questions[row.question_id], wanted[row.question_id]
        start = len(got[row.question_id])
        assert row.page == start // size + 1 and row.num_pages == max(1, -(-len(order) // size))
        assert (row.title, row.body, (row.fname, row.lname)) == (question.title, question.body, users.get(question.author_id, nobody))
        assert len(row.replies) == min(size, len(order) - start)
        for reply in row.replies:
            given = replies[reply.reply_id]
            assert ((reply.fname, reply.lname), reply.body) == (users.get(given.user_id, nobody), given.body)
            got[row.question_id].append((reply.reply_id, reply.depth))
    assert got == wanted


def test_a_wave_ends_after_more_than_a_day(spark):
    day = timedelta(days=1)
    times = [START, START + day, START + 2 * day + timedelta(microseconds=1), START + 2.5 * day]
    rows = [(1, at.date(), user, at, at, 1) for user, at in zip([7, 7, 8, 9], times)]
    days = spark.createDataFrame(rows, "question_id bigint, day date, user_id bigint, first_at timestamp, last_at timestamp, n bigint")
    waves = sorted((r.started_at.timestamp(), r.ended_at.timestamp(), r.num_reactions, r.num_users) for r in attention_waves(days).collect())
    stamps = [at.timestamp() for at in times]
    assert waves == [(stamps[0], stamps[1], 2, 1), (stamps[2], stamps[3], 2, 2)]
