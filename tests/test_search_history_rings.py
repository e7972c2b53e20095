"""Thread search, question versions and like rings against direct Python and hand-made cases."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest

from agora.operators import history, rings, search
from agora.schema import BATCH_SCHEMAS, LIKES, QUESTION_SAVES, QUESTION_SUBMISSIONS, QUESTIONS, REACTIONS, REPLIES, Forum
from agora.sources.tables import read_forum


def _best(texts: dict[int, list[str]], title: str, n: int) -> list[tuple[int, float]]:
    """The best questions by going through every text."""
    words = {q: Counter(w for part in parts for w in part.lower().split()) for q, parts in texts.items()}
    lengths = {q: sum(c.values()) for q, c in words.items()}
    mean = sum(lengths.values()) / len(texts)
    scores: dict[int, float] = defaultdict(float)
    for word in set(title.lower().split()):
        having = [q for q in texts if word in words[q]]
        if len(having) * 20 > len(texts):
            continue
        for q in having:
            f = words[q][word]
            rarity = math.log(1 + (len(texts) - len(having) + 0.5) / (len(having) + 0.5))
            scores[q] += rarity * 2.2 * f / (f + 0.3 + 0.9 * lengths[q] / mean)
    return sorted(((q, round(s, 6)) for q, s in scores.items()), key=lambda x: (-x[1], x[0]))[:n]


@pytest.mark.parametrize("n", [1, 3, 10])
def test_search_finds_what_reading_everything_finds(spark, n):
    rng = random.Random(n)
    # The words are made up; low numbers are common.
    vocabulary = [f"w{i}" for i in range(300)]
    weights = [1 / (i + 3) for i in range(300)]

    def text(k):
        return " ".join(rng.choices(vocabulary, weights, k=k))

    questions = [(i, text(3), text(rng.randint(0, 12)) or None, 1) for i in range(400)]
    replies = [(i, rng.choice([5, rng.randrange(420)]), None, 1, text(rng.randint(1, 9))) for i in range(500)]
    texts = {i: [title, body or ""] + [r[4] for r in replies if r[1] == i] for i, title, body, _ in questions}
    asked = [(i, None, text(rng.randint(1, 6)).upper(), None, None) for i in range(60)]
    asked += [asked[3], (900, None, None, None, None), (901, None, "?!", None, None), (902, None, "unheard", None, None)]
    forum = Forum.from_rows(spark, {QUESTIONS: questions, REPLIES: replies})
    found = defaultdict(list)
    submissions = spark.createDataFrame(asked, BATCH_SCHEMAS[QUESTION_SUBMISSIONS])
    for row in sorted(search.search_questions(forum.questions, forum.replies, submissions, n).collect()):
        found[row.submission_id].append((row.question_id, row.score))
        assert row.rank == len(found[row.submission_id]) and row.title == texts[row.question_id][0]
    for submission, _, title, _, _ in asked:
        wanted = _best(texts, title or "", n)
        assert [q for q, _ in found[submission]] == [q for q, _ in wanted]
        assert [s for _, s in found[submission]] == pytest.approx([s for _, s in wanted], abs=2e-6)


def _at(day: int, hour: int) -> datetime:
    return datetime(2026, 5, day, hour, tzinfo=timezone.utc)


def test_versions_and_what_they_drew(spark):
    questions = [(1, "old", "b", 7), (2, "quiet", None, 7)]
    saves = [
        (11, 1, "second", None, 8, _at(3, 9)),
        (12, 1, "fourth", "x", 8, _at(5, 0)),
        (10, 1, "third", None, 8, _at(3, 9)),  # same moment as request 11, but a smaller number: comes first
        (13, 1, "no author", None, None, _at(4, 0)),
        (14, 9, "no such question", None, 8, _at(4, 0)),
        (15, None, "new question", None, 8, _at(4, 0)),
    ]
    likes = [_at(1, 0), _at(3, 8), _at(3, 9), _at(3, 10), _at(4, 23), _at(5, 0), _at(20, 0)]
    reactions = [(i, "like", 1, 1, at) for i, at in enumerate(likes)] + [(50, "follow", 1, 2, _at(9, 0)), (51, "follow", None, 2, _at(9, 0)), (52, "wave", 1, 2, _at(9, 0))]
    rows = history.question_history(
        Forum.from_rows(spark, {QUESTIONS: questions}).questions,
        spark.createDataFrame([*saves, saves[0]], BATCH_SCHEMAS[QUESTION_SAVES]),
        spark.createDataFrame([*reactions, reactions[0]], BATCH_SCHEMAS[REACTIONS]),
    ).selectExpr("question_id", "version", "title", "unix_seconds(valid_from)", "unix_seconds(valid_to)", "num_likes", "num_follows")
    third, fourth = int(_at(3, 9).timestamp()), int(_at(5, 0).timestamp())
    assert sorted(map(tuple, rows.collect())) == [
        (1, 1, "old", None, third, 2, 0),
        (1, 2, "third", third, third, 0, 0),
        (1, 3, "second", third, fourth, 3, 0),
        (1, 4, "fourth", fourth, None, 2, 0),
        (2, 1, "quiet", None, None, 0, 1),
    ]


def _peeled(partners: dict[int, set[int]]) -> dict[int, int]:
    """Strengths by taking away users with too few partners, one number after the other."""
    left, strength, k = {u: set(p) for u, p in partners.items()}, {}, 0
    while left:
        k += 1
        while weak := [u for u, p in left.items() if len(p) < k]:
            for u in weak:
                strength[u] = k - 1
                for other in left.pop(u):
                    left.get(other, set()).discard(u)
    return strength


def _rings_directly(forum: Forum) -> set[tuple[int, int, int, int]]:
    author = {r.id: r.author_id for r in forum.questions.collect()}
    given = Counter((r.user_id, author[r.question_id]) for r in forum.likes.collect() if r.question_id in author)
    partners = defaultdict(set)
    for a, b in given:
        if a != b and (b, a) in given:
            partners[a].add(b)
    strength = _peeled(partners)
    return {(u, len(p), sum(given[other, u] for other in p), strength[u]) for u, p in partners.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_rings_equal_peeling(spark, data_root, scale):
    forum = read_forum(spark, str(data_root / scale))
    rows = rings.find_like_rings(forum.questions, forum.likes).collect()
    assert len(rows) == len(set(rows)) and set(map(tuple, rows)) == _rings_directly(forum)


def test_rings_of_dense_groups(spark):
    rng = random.Random(2)
    users = 40
    likes = [(i, rng.randrange(users), rng.randrange(users // (1 + i % 3))) for i in range(1500)]
    likes += [(9000, 1, 1), (9001, 500, 3)]
    forum = Forum.from_rows(spark, {QUESTIONS: [(q, "t", None, q) for q in range(users)], LIKES: likes})
    rows = set(map(tuple, rings.find_like_rings(forum.questions, forum.likes).collect()))
    assert rows == _rings_directly(forum) and max(r[3] for r in rows) > 3
    assert rings.find_like_rings(forum.questions, forum.likes.limit(0)).count() == 0
