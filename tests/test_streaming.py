"""Streaming jobs: restarts neither lose nor repeat rows, and the final state equals the batch answer."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from agora.operators import metrics, writes
from agora.plans import streams
from agora.schema import FOLLOWS, LIKES, QUESTION_SUBMISSIONS, QUESTIONS, REACTIONS, USER_SAVES
from agora.sources.tables import read_batch, read_forum, read_table, table_path
from agora.streaming import jobs
from tests.helpers import rows_of


def _split(source_file: str, into: str, parts: int, sort_by: str | None = None) -> list[str]:
    """Cut one table file into ``parts`` arrival files, in ``sort_by`` order when given."""
    table = pq.read_table(source_file)
    if sort_by:
        table = table.sort_by(sort_by)
    size = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        chunk = table.slice(i * size, size)
        path = os.path.join(into, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        files.append(path)
    return files


def _staged(tmp_path, folder, name, parts, sort_by=None):
    staging = tmp_path / "staging"
    staging.mkdir()
    arrivals = tmp_path / "arrivals"
    arrivals.mkdir()
    files = _split(table_path(folder, name), str(staging), parts, sort_by)
    return files, arrivals


def _arrive(files, arrivals, upto):
    for f in files[:upto]:
        target = arrivals / os.path.basename(f)
        if not target.exists():
            os.link(f, target)


def _paths(tmp_path):
    return jobs.StreamPaths(output=str(tmp_path / "out"), checkpoint=str(tmp_path / "progress"))


@pytest.mark.parametrize("name,count_name", [(LIKES, "num_likes"), (FOLLOWS, "num_follows")])
def test_counts_survive_restarts(spark, data_root, tmp_path, name, count_name):
    folder = str(data_root / "sf0.01")
    files, arrivals = _staged(tmp_path, folder, name, 4)
    paths = _paths(tmp_path)
    for upto in (1, 1, 3, 4, 4):
        _arrive(files, arrivals, upto)
        stream = jobs.read_stream(spark, str(arrivals), name, files_per_batch=1)
        jobs.running_counts(stream, "question_id", count_name, paths)
    got = jobs.current_counts(spark, paths.output, "question_id", count_name)
    edges = read_forum(spark, folder).table(name)
    want = edges.groupBy("question_id").agg(F.count("*").cast("bigint").alias(count_name))
    assert rows_of(got, ["question_id", count_name]) == rows_of(want, ["question_id", count_name])


def test_board_equals_batch_leaderboard(spark, data_root, tmp_path):
    folder = str(data_root / "sf0.01")
    forum = read_forum(spark, folder)
    files, arrivals = _staged(tmp_path, folder, LIKES, 5)
    paths = _paths(tmp_path)
    for upto in (2, 5):
        _arrive(files, arrivals, upto)
        stream = jobs.read_stream(spark, str(arrivals), LIKES, files_per_batch=1)
        jobs.streaming_most_liked(spark, stream, forum.questions, paths, n=10)
    got = jobs.current_board(spark, paths.output)
    want = metrics.most_liked(forum.questions, forum.likes, 10).select("rank", "id", "num_likes")
    assert rows_of(got, ["rank", "id", "num_likes"]) == rows_of(want, ["rank", "id", "num_likes"])


def test_quarantine_writes_each_row_once(spark, data_root, tmp_path):
    folder = str(data_root / "odd")
    forum = read_forum(spark, folder)
    files, arrivals = _staged(tmp_path, folder, LIKES, 3)
    paths = _paths(tmp_path)
    for upto in (1, 3, 3):
        _arrive(files, arrivals, upto)
        stream = jobs.read_stream(spark, str(arrivals), LIKES, files_per_batch=1)
        jobs.streaming_like_quarantine(stream, forum.users, forum.questions, paths)
    got = jobs.current_like_routes(spark, paths.output)
    want = jobs.like_status(forum.likes, forum.users, forum.questions)
    cols = ["id", "user_id", "question_id", "status"]
    assert rows_of(got, cols) == rows_of(want, cols)


def test_user_saves_with_late_and_retried_requests(spark, data_root, tmp_path):
    folder = str(data_root / "odd")
    forum = read_forum(spark, folder)
    # Arrival order by request time puts retries and late rows in other files
    # than their neighbours by request id.
    files, arrivals = _staged(tmp_path, folder, USER_SAVES, 4, sort_by="requested_at")
    paths = _paths(tmp_path)
    for upto in (1, 2, 4):
        _arrive(files, arrivals, upto)
        stream = jobs.read_stream(spark, str(arrivals), USER_SAVES, files_per_batch=1)
        jobs.streaming_user_saves(spark, stream, paths)
    got = jobs.current_users(spark, forum.users, paths.output)
    saves = read_batch(spark, table_path(folder, USER_SAVES), USER_SAVES)
    want = writes.apply_user_saves(forum.users, saves)
    assert rows_of(got, ["id", "fname", "lname"]) == rows_of(want, ["id", "fname", "lname"])


@pytest.mark.parametrize("order", ["submission_id", "-submission_id", "submitted_at"])
def test_question_submissions_get_the_same_ids_in_any_arrival_order(spark, data_root, tmp_path, order):
    folder = str(data_root / "odd")
    forum = read_forum(spark, folder)
    files, arrivals = _staged(tmp_path, folder, QUESTION_SUBMISSIONS, 3, sort_by=order.lstrip("-"))
    if order.startswith("-"):
        files = files[::-1]
    paths = _paths(tmp_path)
    for upto in (1, 1, 3):  # the second run starts again with nothing new
        _arrive(files, arrivals, upto)
        stream = jobs.read_stream(spark, str(arrivals), QUESTION_SUBMISSIONS, files_per_batch=1)
        jobs.streaming_question_submissions(spark, stream, forum.users, paths)
    got = jobs.current_submission_outcomes(spark, forum.questions, paths.output)
    subs = read_batch(spark, table_path(folder, QUESTION_SUBMISSIONS), QUESTION_SUBMISSIONS)
    want = writes.import_question_submissions(forum.users, forum.questions, subs)
    cols = ["submission_id", "accepted", "question_id", "author_id", "title", "body"]
    assert rows_of(got, cols) == rows_of(want, cols)
    stored = read_table(spark, jobs.publish_questions(spark, forum.questions, paths.output), QUESTIONS)
    assert stored.count() == forum.questions.count() + want.filter("accepted").count()
    appended = stored.join(forum.questions, "id", "left_anti").withColumnRenamed("id", "question_id")
    assert rows_of(appended, cols[2:]) == rows_of(want.filter("accepted"), cols[2:])


def test_a_ready_made_stream_goes_on_where_it_was(spark, data_root, tmp_path):
    """With a lasting folder a second run reads nothing again and gives the same result."""
    folder = str(data_root / "odd")
    spark.conf.set(streams.STREAMS_DIR, str(tmp_path / "streams"))
    try:
        runs = [streams.streaming_like_counts(spark, folder) for _ in range(2)]
        (job,) = (tmp_path / "streams").iterdir()
        assert len(list((job / "out" / "changes").glob("batch_id=*"))) == 1
        assert rows_of(runs[0], runs[0].columns) == rows_of(runs[1], runs[0].columns)
    finally:
        spark.conf.unset(streams.STREAMS_DIR)


def test_waves_do_not_depend_on_arrival(spark, data_root, tmp_path):
    """Reactions that come in the order of their users, with stops between, give the waves of one run."""
    folder = str(data_root / "sf0.001")
    files, arrivals = _staged(tmp_path, folder, REACTIONS, 3, sort_by="user_id")
    paths = _paths(tmp_path)
    for upto in (1, 2, 2, 3):
        _arrive(files, arrivals, upto)
        jobs.streaming_attention_waves(spark, jobs.read_stream(spark, str(arrivals), REACTIONS, files_per_batch=1), paths)
    found = jobs.current_attention_waves(spark, paths.output)
    assert rows_of(found, found.columns) == rows_of(streams.streaming_attention_waves(spark, folder), found.columns)
