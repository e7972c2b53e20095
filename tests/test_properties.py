"""Laws that hold for any input: numbering, rankings, relationship mirrors, idempotent saves."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from agora.functions.ordering import number_rows, top_n
from agora.operators import metrics, relations, writes
from agora.schema import SCHEMAS, Forum

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.lists(st.integers(min_value=-50, max_value=50), min_size=0, max_size=40, unique=True)


@SLOW
@given(keys, st.integers(min_value=1, max_value=7), st.integers(min_value=-5, max_value=100))
def test_numbering_is_consecutive_and_partition_free(spark, values, parts, start):
    df = spark.createDataFrame([(v,) for v in values], "k long").repartition(parts)
    got = sorted((r.k, r.n) for r in number_rows(df, ["k"], "n", start=start).collect())
    assert got == [(k, start + i) for i, k in enumerate(sorted(values))]


edge_rows = st.lists(
    st.tuples(st.integers(0, 6), st.integers(0, 6)), min_size=0, max_size=30
)


def _forum(spark, likes):
    return Forum.from_rows(
        spark,
        {
            "users": [(i, f"f{i % 3}", None if i == 4 else "l") for i in range(6)],
            "questions": [(i, f"t{i}", None, i % 4) for i in range(5)],
            "question_likes": [(i + 1, u, q) for i, (u, q) in enumerate(likes)],
            "question_follows": [(i + 1, u, q) for i, (u, q) in enumerate(likes[::2])],
            "replies": [(i + 1, q, (i if i % 3 else None), u, "b") for i, (u, q) in enumerate(likes)],
        },
    )


@SLOW
@given(edge_rows, st.integers(0, 6))
def test_top_n_is_a_prefix_of_top_n_plus_one(spark, likes, n):
    forum = _forum(spark, likes)
    shorter = [(r.rank, r.id) for r in metrics.most_liked(forum.questions, forum.likes, n).orderBy("rank").collect()]
    longer = [(r.rank, r.id) for r in metrics.most_liked(forum.questions, forum.likes, n + 1).orderBy("rank").collect()]
    everything = [(r.rank, r.id) for r in metrics.most_liked(forum.questions, forum.likes, -1).orderBy("rank").collect()]
    assert longer[: len(shorter)] == shorter
    assert everything[: len(longer)] == longer


@SLOW
@given(edge_rows)
def test_many_owner_join_restricted_to_one_owner_equals_one_key_form(spark, likes):
    forum = _forum(spark, likes)
    many = relations.question_likers(forum.questions, forum.likes, forum.users)
    for q in range(5):
        restricted = sorted(tuple(r)[1:] for r in many.filter(F.col("owner_id") == q).collect())
        single = sorted(tuple(r) for r in relations.likers_for_question(forum.users, forum.likes, q).collect())
        assert restricted == single


@SLOW
@given(edge_rows)
def test_parent_and_child_replies_mirror(spark, likes):
    forum = _forum(spark, likes)
    up = {(r.owner_id, r.id) for r in relations.parent_reply(forum.replies, forum.replies).collect()}
    down = {(r.id, r.owner_id) for r in relations.child_replies(forum.replies, forum.replies).collect()}
    assert up == down


saves = st.lists(
    st.tuples(
        st.integers(1, 12),
        st.one_of(st.none(), st.integers(0, 8)),
        st.one_of(st.none(), st.sampled_from(["A", "b", "C "])),
        st.integers(0, 3),
    ),
    max_size=15,
)


@SLOW
@given(saves)
def test_applying_updates_twice_changes_nothing(spark, requests):
    users = spark.createDataFrame([(i, "x", "y") for i in range(6)], SCHEMAS["users"])
    batch = spark.createDataFrame(
        [(rid, uid, name, name, f"2026-01-0{1 + day} 00:00:00") for rid, uid, name, day in requests],
        "request_id long, user_id long, fname string, lname string, requested_at string",
    ).withColumn("requested_at", F.to_timestamp("requested_at")).dropDuplicates(["request_id"])
    once = writes.save_update_users(users, batch)
    twice = writes.save_update_users(once, batch)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == users.count()


@SLOW
@given(keys)
def test_ranks_follow_order(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "k long")
    ranked = [(r.rank, r.k) for r in top_n(df, [F.col("k").desc()], 5).orderBy("rank").collect()]
    assert ranked == [(i + 1, k) for i, k in enumerate(sorted(values, reverse=True)[:5])]


reply_rows = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(1, 25)), st.one_of(st.none(), st.integers(0, 5))),
    min_size=0,
    max_size=25,
)


@SLOW
@given(reply_rows, st.integers(0, 8))
def test_reply_pairs_and_reach_match_a_direct_count(spark, rows, n):
    # Reply i + 1 names parent p (possibly missing, null or itself) and author u.
    replies = [(i + 1, 1, p, u, "b") for i, (p, u) in enumerate(rows)]
    forum = Forum.from_rows(
        spark, {"users": [(i, "f", "l") for i in range(6)], "replies": replies}
    )
    author = {r[0]: r[3] for r in replies}
    counts = {}
    for _, _, parent, user, _ in replies:
        if parent in author and user is not None and author[parent] is not None:
            counts[(user, author[parent])] = counts.get((user, author[parent]), 0) + 1
    ordered = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1]))[:n]
    want = [(i + 1, a, b, c) for i, ((a, b), c) in enumerate(ordered)]
    got = [tuple(r) for r in metrics.top_reply_pairs(forum.replies, n).orderBy("rank").collect()]
    assert got == want
    others = {pair for pair in counts if pair[0] != pair[1]}
    reach = [(u, sum(a == u for a, _ in others), sum(b == u for _, b in others)) for u in range(6)]
    assert sorted(tuple(r) for r in metrics.user_reply_reach(forum.users, forum.replies).collect()) == reach
