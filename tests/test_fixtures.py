"""Answers worked out by hand on a four-user forum and edge cases on a dirtier one.

All names and texts below are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from agora.operators import checks, filters, metrics, relations, writes
from agora.schema import SCHEMAS, Forum

SEED = {
    "users": [(5, "Mia", "Stone"), (6, "Noor", "Stone"), (8, "Raj", "Vale"), (9, "Mia", "Hart")],
    "questions": [
        (21, "Where to sail?", "Any lakes nearby?", 8),
        (22, "Best soup?", None, 5),
        (24, "Loud fan", "It rattles at night.", 8),
        (25, "Old maps", "Who collects them?", 6),
    ],
    "question_follows": [(1, 5, 21), (2, 9, 21), (3, 8, 25), (4, 5, 25), (5, 6, 21)],
    "replies": [
        (31, 22, None, 6, "Leek."),
        (32, 22, None, 9, "Pea."),
        (33, 22, 31, 5, "With cream?"),
        (34, 22, 33, 6, "Always."),
        (35, 24, None, 5, "Oil it."),
    ],
    "question_likes": [(1, 5, 24), (2, 6, 24), (3, 9, 22), (4, 6, 21), (5, 9, 24), (6, 8, 22)],
}

EDGE = {
    "users": [(0, "Ada", "Lane"), (1, "Ada", "Lane"), (2, "ada", None), (3, "Cy", "O'Neil")],
    "questions": [(10, "t", "b", 0), (11, "t", None, 0), (12, "u", "b", 1), (13, "v", "b", 2), (14, "w", "b", 99)],
    "question_follows": [(1, 0, 12), (2, 0, 12), (3, 1, 10), (4, 98, 10), (5, 1, 7)],
    "replies": [
        (1, 10, None, 0, "a"),
        (2, 10, 1, 1, "b"),
        (3, 10, 1, 2, "c"),
        (4, 10, 2, 0, "d"),
        (5, 12, 55, 1, "e"),
        (6, 12, 6, 3, "f"),
    ],
    "question_likes": [(1, 1, 10), (2, 1, 10), (3, 98, 10), (4, 0, 12), (5, 2, 14), (6, 0, 7)],
}


@pytest.fixture(scope="module")
def seed(spark):
    return Forum.from_rows(spark, SEED)


@pytest.fixture(scope="module")
def edge(spark):
    return Forum.from_rows(spark, EDGE)


def ids(df, column="id"):
    return sorted(r[column] for r in df.collect())


def pairs(df, a, b):
    return sorted((r[a], r[b]) for r in df.collect())


# Seed ------------------------------------------------------------------------


def test_seed_lookups(seed):
    assert ids(filters.where_equals(seed.users, {"lname": "Stone"})) == [5, 6]
    assert ids(filters.find_by_name(seed.users, "Mia", "Hart")) == [9]
    assert ids(filters.questions_by_author(seed.questions, 8)) == [21, 24]
    assert ids(filters.replies_by_user(seed.replies, 6)) == [31, 34]
    assert ids(filters.replies_by_question(seed.replies, 22)) == [31, 32, 33, 34]


def test_seed_relations_from_one(seed):
    assert ids(relations.followers_for_question(seed.users, seed.follows, 21)) == [5, 6, 9]
    assert ids(relations.followed_questions_for_user(seed.questions, seed.follows, 5)) == [21, 25]
    assert ids(relations.likers_for_question(seed.users, seed.likes, 24)) == [5, 6, 9]
    assert ids(relations.liked_questions_for_user(seed.users, seed.questions, seed.likes, 6)) == [21, 24]


def test_seed_relations_from_all(seed):
    f, r = seed, relations
    found = {
        "question_author": (r.question_author(f.questions, f.users), [(21, 8), (22, 5), (24, 8), (25, 6)]),
        "authored_questions": (r.authored_questions(f.users, f.questions), [(5, 22), (6, 25), (8, 21), (8, 24)]),
        "authored_replies": (r.authored_replies(f.users, f.replies), [(5, 33), (5, 35), (6, 31), (6, 34), (9, 32)]),
        "followed_questions": (r.followed_questions(f.users, f.follows, f.questions), [(5, 21), (5, 25), (6, 21), (8, 25), (9, 21)]),
        "liked_questions": (r.liked_questions(f.users, f.likes, f.questions), [(5, 24), (6, 21), (6, 24), (8, 22), (9, 22), (9, 24)]),
        "question_replies": (r.question_replies(f.questions, f.replies), [(22, 31), (22, 32), (22, 33), (22, 34), (24, 35)]),
        "question_followers": (r.question_followers(f.questions, f.follows, f.users), [(21, 5), (21, 6), (21, 9), (25, 5), (25, 8)]),
        "reply_author": (r.reply_author(f.replies, f.users), [(31, 6), (32, 9), (33, 5), (34, 6), (35, 5)]),
        "reply_question": (r.reply_question(f.replies, f.questions), [(31, 22), (32, 22), (33, 22), (34, 22), (35, 24)]),
        "parent_reply": (r.parent_reply(f.replies, f.replies), [(33, 31), (34, 33)]),
        "child_replies": (r.child_replies(f.replies, f.replies), [(31, 33), (33, 34)]),
    }
    for name, (frame, wanted) in found.items():
        assert pairs(frame, "owner_id", "id") == wanted, name


def test_seed_metrics(seed):
    assert metrics.num_likes_for_question(seed.likes, 25).first()["num_likes"] == 0
    assert pairs(metrics.num_likes(seed.questions, seed.likes), "owner_id", "num_likes") == [(21, 1), (22, 2), (24, 3), (25, 0)]
    karma = {r.owner_id: r.average_karma for r in metrics.average_karma(seed.users, seed.questions, seed.likes).collect()}
    assert karma == {5: 2.0, 6: 0.0, 8: 2.0, 9: None}
    assert [r.id for r in metrics.most_followed(seed.questions, seed.follows, 3).orderBy("rank").collect()] == [21, 25]
    assert [r.id for r in metrics.most_liked(seed.questions, seed.likes, 3).orderBy("rank").collect()] == [24, 22, 21]


def test_seed_boards_and_lists(seed):
    karma = metrics.karma_leaderboard(seed.users, seed.questions, seed.likes).orderBy("rank").collect()
    assert [tuple(r) for r in karma] == [(1, 5, "Mia", "Stone", 1, 2, 2.0), (2, 8, "Raj", "Vale", 2, 4, 2.0), (3, 6, "Noor", "Stone", 1, 0, 0.0)]
    repliers = metrics.top_repliers(seed.users, seed.replies).orderBy("rank").collect()
    assert [(r.user_id, r.num_replies) for r in repliers] == [(5, 2), (6, 2), (9, 1)]
    assert ids(metrics.unanswered_questions(seed.questions, seed.replies)) == [21, 25]
    assert ids(metrics.users_without_questions(seed.users, seed.questions)) == [9]
    assert pairs(metrics.question_participants(seed.questions, seed.replies, seed.follows, seed.likes), "question_id", "participants") == [
        (21, 4),
        (22, 4),
        (24, 4),
        (25, 3),
    ]


@pytest.mark.parametrize("n", [0, 10, 1000, 1001, -1])
def test_boards_of_any_size_begin_alike(spark, n):
    """More than a thousand questions and users, question i with i % 7 likes and follows."""
    users = spark.range(1, 1206).selectExpr("id", "concat('f', id) fname", "'l' lname")
    questions = spark.range(1, 1206).selectExpr("id", "'t' title", "'b' body", "id author_id")
    edges = questions.selectExpr("explode(sequence(0, id % 7)) nth", "id question_id").filter("nth > 0")
    edges = edges.selectExpr("question_id * 10 + nth id", "nth user_id", "question_id")
    replies = edges.selectExpr("id", "question_id", "cast(null as bigint) parent_reply_id", "question_id user_id", "'b' body")
    wanted = sorted((i for i in range(1, 1206) if i % 7), key=lambda i: (-(i % 7), i))
    boards = {
        "id": [metrics.most_liked(questions, edges, n), metrics.most_followed(questions, edges, n)],
        "question_id": [
            metrics.most_liked_with_authors(users, questions, edges, n),
            metrics.most_followed_with_authors(users, questions, edges, n),
        ],
        "user_id": [metrics.top_repliers(users, replies, n), metrics.karma_leaderboard(users, questions.filter("id % 7 > 0"), edges, n)],
    }
    for key, frames in boards.items():
        for frame in frames:
            assert [r[key] for r in frame.orderBy("rank").collect()] == (wanted if n < 0 else wanted[:n])


# Edge ------------------------------------------------------------------------


def test_edge_lookups(edge):
    assert ids(filters.find_by_id(edge.users, 0)) == [0]
    assert ids(filters.where_equals(edge.users, {"fname": "Ada"})) == [0, 1]
    assert ids(filters.where_equals(edge.users, {"lname": None})) == []
    assert ids(filters.where_equals(edge.users, {"lname": "O'Neil"})) == [3]
    assert ids(filters.find_by_name(edge.users, "Ada", "Lane")) == [0]


def test_edge_lookup_arguments(edge):
    with pytest.raises(ValueError):
        filters.where_equals(edge.users, {})
    with pytest.raises(ValueError):
        filters.where_equals(edge.users, {"nickname": "x"})
    with pytest.raises(ValueError):
        filters.find_by_fields(edge.users, ["fname", "lname"], ["Ada"])
    with pytest.raises(ValueError):
        filters.find_by_fields(edge.users, ["fname", "fname"], ["Ada", "Ada"])
    assert ids(filters.find_by_id(edge.users, "abc")) == []
    assert ids(filters.find_by_id(edge.users, 2.5)) == []
    assert ids(filters.find_by_id(edge.users, "2")) == [2]
    with pytest.raises(TypeError):
        filters.where(edge.users, 5)


def test_edge_expression_filter(edge, spark):
    assert ids(filters.where_expr(edge.questions, "author_id = 0 OR body IS NULL")) == [10, 11]
    with pytest.raises(Exception):
        filters.where_expr(edge.questions, "author_id")
    with pytest.raises(Exception):
        filters.where_expr(edge.questions, "author_id = 0 ORDER BY id")


def test_edge_relations(edge):
    assert ids(relations.followers_for_question(edge.users, edge.follows, 12)) == [0, 0]
    assert ids(relations.followers_for_question(edge.users, edge.follows, 7)) == [1]
    assert ids(relations.followed_questions_for_user(edge.questions, edge.follows, 98)) == [10]
    assert ids(relations.liked_questions_for_user(edge.users, edge.questions, edge.likes, 98)) == []
    assert ids(relations.likers_for_question(edge.users, edge.likes, 10)) == [1, 1]
    assert pairs(relations.question_author(edge.questions, edge.users), "owner_id", "id") == [
        (10, 0),
        (11, 0),
        (12, 1),
        (13, 2),
    ]
    assert pairs(relations.parent_reply(edge.replies, edge.replies), "owner_id", "id") == [
        (2, 1),
        (3, 1),
        (4, 2),
        (6, 6),
    ]
    assert pairs(relations.child_replies(edge.replies, edge.replies), "owner_id", "id") == [
        (1, 2),
        (1, 3),
        (2, 4),
        (6, 6),
    ]


def test_edge_metrics(edge):
    assert metrics.num_likes_for_question(edge.likes, 10).first()["num_likes"] == 3
    assert pairs(metrics.num_likes(edge.questions, edge.likes), "owner_id", "num_likes") == [
        (10, 3),
        (11, 0),
        (12, 1),
        (13, 0),
        (14, 1),
    ]
    karma = {r.owner_id: r.average_karma for r in metrics.average_karma(edge.users, edge.questions, edge.likes).collect()}
    assert karma == {0: 1.5, 1: 1.0, 2: 0.0, 3: None}


@pytest.mark.parametrize(
    "n,expected",
    [(2, [10, 12]), (0, []), (-1, [10, 12, 14]), (1, [10])],
)
def test_edge_most_liked_limits(edge, n, expected):
    board = metrics.most_liked(edge.questions, edge.likes, n).orderBy("rank").collect()
    assert [r.id for r in board] == expected
    assert [r.rank for r in board] == list(range(1, len(expected) + 1))


def test_edge_most_followed_tie(edge):
    board = metrics.most_followed(edge.questions, edge.follows, 5).orderBy("rank").collect()
    assert [(r.id, r.num_follows) for r in board] == [(10, 2), (12, 2)]


def test_edge_checks(edge):
    assert checks.check_primary_key(edge).count() == 0
    assert checks.check_not_null(edge).count() == 0
    found = sorted((r.table_name, r.id) for r in checks.check_foreign_keys(edge).collect())
    assert found == [
        ("question_follows", 4),
        ("question_follows", 5),
        ("question_likes", 3),
        ("question_likes", 6),
        ("questions", 14),
        ("replies", 5),
    ]


def test_planted_key_violations(spark):
    rows = dict(EDGE)
    rows["users"] = EDGE["users"] + [(1, "Dup", "Row"), (None, "No", "Id")]
    rows["question_likes"] = EDGE["question_likes"] + [(7, None, 10)]
    forum = Forum.from_rows(spark, rows)
    pk = {(r.table_name, r.id, r.rows) for r in checks.check_primary_key(forum).collect()}
    assert pk == {("users", 1, 2), ("users", None, 1)}
    nn = [(r.table_name, r.column_name, r.id) for r in checks.check_not_null(forum).collect()]
    assert nn == [("question_likes", "user_id", 7)]
    problems = sorted({r.problem for r in checks.validate_forum_integrity(forum).collect()})
    assert problems == ["duplicate_id", "missing_reference", "null_id", "null_value"]


# Writes ----------------------------------------------------------------------


def _new_users(spark, rows):
    return spark.createDataFrame(rows, "seq long, fname string, lname string")


def test_bulk_insert_ids(spark, edge):
    new_rows, table = writes.bulk_insert(edge.users, _new_users(spark, [(1, "Eve", "Ng"), (2, "Flo", "Ng")]), ["seq"], "users")
    assert pairs(new_rows, "id", "fname") == [(4, "Eve"), (5, "Flo")]
    assert table.count() == 6
    empty = spark.createDataFrame([], SCHEMAS["users"])
    first, _ = writes.bulk_insert(empty, _new_users(spark, [(1, "Eve", "Ng"), (2, "Flo", "Ng")]), ["seq"], "users")
    assert ids(first) == [1, 2]


def test_insert_with_lookup(spark, edge):
    batch = spark.createDataFrame([(1, "Ada", "q", "b")], "seq long, author_fname string, title string, body string")
    new_rows, _ = writes.insert_with_lookup(
        edge.questions, batch, [("author_fname", edge.users, "fname", "author_id")], ["seq"], "questions"
    )
    assert [(r.id, r.author_id) for r in new_rows.collect()] == [(15, 0)]
    unknown = spark.createDataFrame([(1, "Zed", "q", "b")], "seq long, author_fname string, title string, body string")
    with pytest.raises(writes.RejectedBatch):
        writes.insert_with_lookup(
            edge.questions, unknown, [("author_fname", edge.users, "fname", "author_id")], ["seq"], "questions"
        )


def test_save_update_and_insert(spark, edge):
    records = spark.createDataFrame(
        [(1, 3, "Cy", None), (2, 50, "X", "Y")], "seq long, id long, fname string, lname string"
    )
    saved = {r.id: (r.fname, r.lname) for r in writes.save(edge.users, records, ["seq"], "users").collect()}
    assert saved[3] == ("Cy", None)
    assert 50 not in saved and len(saved) == 4
    again = writes.save(writes.save(edge.users, records, ["seq"], "users"), records, ["seq"], "users")
    assert sorted(again.collect()) == sorted(writes.save(edge.users, records, ["seq"], "users").collect())
    mixed = spark.createDataFrame(
        [(1, 0, "Al", "Lane"), (2, None, "Di", "Fox"), (3, 50, "X", "Y")],
        "seq long, id long, fname string, lname string",
    )
    result = {r.id: (r.fname, r.lname) for r in writes.save(edge.users, mixed, ["seq"], "users").collect()}
    assert result[0] == ("Al", "Lane") and result[4] == ("Di", "Fox") and 50 not in result and len(result) == 5


def test_user_saves_order_and_ties(spark, edge):
    saves = spark.createDataFrame(
        [
            (1, 0, "Late", "Old", "2026-03-01 00:00:00"),
            (2, 0, "New", "Win", "2026-03-05 00:00:00"),
            (3, 0, "Tie", "Loses", "2026-03-05 00:00:00"),
            (3, 0, "Tie", "Loses", "2026-03-05 00:00:00"),
            (4, None, "Ins", "One", "2026-03-02 00:00:00"),
            (4, None, "Ins", "One", "2026-03-02 00:00:00"),
            (5, 77, "No", "Body", "2026-03-02 00:00:00"),
            (6, None, None, None, "2026-01-02 00:00:00"),
        ],
        "request_id long, user_id long, fname string, lname string, requested_at string",
    ).withColumn("requested_at", F.to_timestamp("requested_at"))
    result = {r.id: (r.fname, r.lname) for r in writes.apply_user_saves(edge.users, saves).collect()}
    # Request 3 ties request 2 on time and wins on the larger request id.
    assert result[0] == ("Tie", "Loses")
    assert result[4] == ("Ins", "One") and result[5] == (None, None)
    assert len(result) == 6
    assert [r.user_id for r in writes.ignored_updates(edge.users, saves).collect()] == [77]


def test_edge_reply_pairs_and_reach(edge):
    # Reply 5's parent is missing and reply 6 answers itself.
    board = [tuple(r) for r in metrics.top_reply_pairs(edge.replies, 10).collect()]
    assert sorted(board) == [(1, 0, 1, 1), (2, 1, 0, 1), (3, 2, 0, 1), (4, 3, 3, 1)]
    assert [tuple(r) for r in metrics.top_reply_pairs(edge.replies, 2).orderBy("rank").collect()] == [
        (1, 0, 1, 1),
        (2, 1, 0, 1),
    ]
    reach = sorted(tuple(r) for r in metrics.user_reply_reach(edge.users, edge.replies).collect())
    assert reach == [(0, 1, 2), (1, 1, 1), (2, 1, 0), (3, 0, 0)]


def test_repeated_answers_add_up(spark):
    rows = dict(EDGE)
    rows["replies"] = [
        (1, 10, None, 0, "a"),
        (2, 10, 1, 1, "b"),
        (3, 10, 1, 1, "c"),
        (4, 10, 3, 1, "d"),
        (5, 10, 4, None, "e"),
    ]
    forum = Forum.from_rows(spark, rows)
    board = [tuple(r) for r in metrics.top_reply_pairs(forum.replies, 10).orderBy("rank").collect()]
    # Two answers from user 1 under user 0's reply; one from user 1 to itself.
    assert board == [(1, 1, 0, 2), (2, 1, 1, 1)]
    reach = sorted(tuple(r) for r in metrics.user_reply_reach(forum.users, forum.replies).collect())
    assert reach == [(0, 0, 1), (1, 1, 0), (2, 0, 0), (3, 0, 0)]
