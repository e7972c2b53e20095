"""Write jobs: outputs land in their own folders, and re-running a batch replaces rather than repeats."""

from __future__ import annotations

import pytest

from agora.operators import writes
from agora.schema import QUESTION_SUBMISSIONS, REPLY_SUBMISSIONS, SCHEMAS, USER_SAVES
from agora.sources.tables import read_batch, read_forum, table_path


@pytest.fixture(scope="module")
def odd(spark, data_root):
    folder = str(data_root / "odd")
    return folder, read_forum(spark, folder)


def _rows(spark, path, schema=None):
    reader = spark.read.schema(schema) if schema else spark.read
    return sorted(tuple(r) for r in reader.parquet(path).collect())


def test_user_saves_job_is_repeatable(spark, odd, tmp_path):
    folder, forum = odd
    saves = read_batch(spark, table_path(folder, USER_SAVES), USER_SAVES)
    out = str(tmp_path / "saves")
    first = writes.user_saves_job(forum.users, saves, out, inputs=[table_path(folder, "users")])
    once = _rows(spark, first.table, SCHEMAS["users"])
    writes.user_saves_job(forum.users, saves, out)
    assert _rows(spark, first.table, SCHEMAS["users"]) == once
    assert once == sorted(tuple(r) for r in writes.apply_user_saves(forum.users, saves).collect())
    ignored = spark.read.parquet(first.report).collect()
    existing = {r.id for r in forum.users.select("id").collect()}
    assert all(r.user_id not in existing for r in ignored)


def test_user_saves_job_refuses_its_input(spark, odd):
    folder, forum = odd
    saves = read_batch(spark, table_path(folder, USER_SAVES), USER_SAVES)
    with pytest.raises(ValueError):
        writes.user_saves_job(forum.users, saves, folder, inputs=[folder])


def test_jobs_refuse_outputs_that_overlap_inputs(spark, odd, tmp_path):
    """Nothing is deleted: the table read from inside the output folder is still whole."""
    folder, forum = odd
    store = str(tmp_path / "store")
    forum.users.write.parquet(f"{store}/users")
    users = spark.read.schema(SCHEMAS["users"]).parquet(f"{store}/users")
    saves = read_batch(spark, table_path(folder, USER_SAVES), USER_SAVES)
    for inputs in ([f"{store}/users"], [f"file:{store}"], [f"{store}/users/part"]):
        with pytest.raises(ValueError):
            writes.user_saves_job(users, saves, store, inputs=inputs)
        with pytest.raises(ValueError):
            writes.user_inserts_job(users, saves, store, inputs=inputs)
    assert users.count() == forum.users.count()


def test_user_inserts_give_the_whole_table(spark, odd, tmp_path):
    folder, forum = odd
    saves = read_batch(spark, table_path(folder, USER_SAVES), USER_SAVES)
    written = writes.user_inserts_job(forum.users, saves, str(tmp_path / "inserts"))
    new_rows = [tuple(r) for r in spark.read.parquet(written.report).select("id", "fname", "lname").collect()]
    assert new_rows
    assert _rows(spark, written.table, SCHEMAS["users"]) == sorted([*map(tuple, forum.users.collect()), *new_rows], key=lambda r: r[0])


def _check_import(spark, job, table, name, subs, out):
    written = job(out)
    first = sorted(map(tuple, spark.read.parquet(written.table).collect()), key=lambda r: r[0])
    assert sorted(map(tuple, spark.read.parquet(job(out).table).collect()), key=lambda r: r[0]) == first
    old = sorted(map(tuple, table.select(*SCHEMAS[name].names).collect()), key=lambda r: r[0])
    accepted = spark.read.parquet(written.report).filter("accepted").count()
    assert accepted and first[: len(old)] == old and len(first) == len(old) + accepted
    base = max((r[0] for r in old), default=0)
    assert [r[0] for r in first[len(old) :]] == list(range(base + 1, base + 1 + accepted))
    quarantine = spark.read.parquet(written.quarantine)
    assert set(subs.columns) < set(quarantine.columns)
    assert accepted + quarantine.count() == subs.dropDuplicates(["submission_id"]).count()


def test_question_import_gives_the_whole_table_and_same_ids_again(spark, odd, tmp_path):
    folder, forum = odd
    subs = read_batch(spark, table_path(folder, QUESTION_SUBMISSIONS), QUESTION_SUBMISSIONS)
    job = lambda out: writes.question_submissions_job(forum.users, forum.questions, subs, out, inputs=[folder])
    _check_import(spark, job, forum.questions, "questions", subs, str(tmp_path / "questions"))


def test_reply_import_gives_the_whole_table_and_same_ids_again(spark, odd, tmp_path):
    folder, forum = odd
    subs = read_batch(spark, table_path(folder, REPLY_SUBMISSIONS), REPLY_SUBMISSIONS)
    job = lambda out: writes.reply_submissions_job(forum.users, forum.questions, forum.replies, subs, out, inputs=[folder])
    _check_import(spark, job, forum.replies, "replies", subs, str(tmp_path / "replies"))
