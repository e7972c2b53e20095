"""Plain SQL statements of what the write jobs in :mod:`agora.plans.writes` produce.

Each reads the input tables and batches as views under their own names and
states the resulting rows directly, with window functions where the Spark
jobs use a distributed numbering.
"""

USER_SAVE_REQUESTS = "SELECT DISTINCT request_id, user_id, fname, lname, requested_at FROM user_saves"

SAVE_UPDATE_USERS = f"""
WITH s AS ({USER_SAVE_REQUESTS}),
win AS (
  SELECT user_id, fname, lname FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY requested_at DESC, request_id DESC) AS rn
    FROM s WHERE user_id IS NOT NULL
  ) t WHERE rn = 1
)
SELECT u.id,
       CASE WHEN w.user_id IS NOT NULL THEN w.fname ELSE u.fname END AS fname,
       CASE WHEN w.user_id IS NOT NULL THEN w.lname ELSE u.lname END AS lname
FROM users u LEFT JOIN win w ON w.user_id = u.id
"""

SAVE_INSERT_USERS = f"""
WITH s AS ({USER_SAVE_REQUESTS})
SELECT request_id,
       CAST((SELECT COALESCE(MAX(id), 0) FROM users) + ROW_NUMBER() OVER (ORDER BY request_id) AS BIGINT) AS id,
       fname, lname
FROM s WHERE user_id IS NULL
"""

APPLY_USER_SAVES = f"""
SELECT id, fname, lname FROM ({SAVE_UPDATE_USERS}) updated
UNION ALL
SELECT id, fname, lname FROM ({SAVE_INSERT_USERS}) inserted
"""

APPLY_QUESTION_SAVES = """
WITH s AS (SELECT DISTINCT * FROM question_saves WHERE author_id IS NOT NULL),
win AS (
  SELECT * FROM s WHERE question_id IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY question_id ORDER BY requested_at DESC, request_id DESC) = 1
)
SELECT q.id,
       CASE WHEN w.question_id IS NULL THEN q.title ELSE w.title END AS title,
       CASE WHEN w.question_id IS NULL THEN q.body ELSE w.body END AS body,
       COALESCE(w.author_id, q.author_id) AS author_id
FROM questions q LEFT JOIN win w ON w.question_id = q.id
UNION ALL
SELECT CAST((SELECT COALESCE(MAX(id), 0) FROM questions) + ROW_NUMBER() OVER (ORDER BY request_id) AS BIGINT),
       title, body, author_id
FROM s WHERE question_id IS NULL
"""

IMPORT_QUESTION_SUBMISSIONS = """
WITH s AS (SELECT DISTINCT submission_id, author_fname, title, body, submitted_at FROM question_submissions),
a AS (SELECT fname, MIN(id) AS author_id FROM users WHERE fname IS NOT NULL GROUP BY fname),
r AS (SELECT s.*, a.author_id FROM s LEFT JOIN a ON a.fname = s.author_fname)
SELECT submission_id, TRUE AS accepted,
       CAST((SELECT COALESCE(MAX(id), 0) FROM questions) + ROW_NUMBER() OVER (ORDER BY submission_id) AS BIGINT) AS question_id,
       author_id, title, body
FROM r WHERE author_id IS NOT NULL
UNION ALL
SELECT submission_id, FALSE, CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), title, body
FROM r WHERE author_id IS NULL
"""

IMPORT_REPLY_SUBMISSIONS = """
WITH s AS (
  SELECT DISTINCT submission_id, question_title, parent_body, author_fname, body, submitted_at
  FROM reply_submissions
),
q AS (SELECT title, MIN(id) AS question_id FROM questions WHERE title IS NOT NULL GROUP BY title),
p AS (SELECT body, MIN(id) AS parent_reply_id FROM replies WHERE body IS NOT NULL GROUP BY body),
a AS (SELECT fname, MIN(id) AS user_id FROM users WHERE fname IS NOT NULL GROUP BY fname),
r AS (
  SELECT s.submission_id, s.body, q.question_id, p.parent_reply_id, a.user_id
  FROM s
  LEFT JOIN q ON q.title = s.question_title
  LEFT JOIN p ON p.body = s.parent_body
  LEFT JOIN a ON a.fname = s.author_fname
)
SELECT submission_id, TRUE AS accepted,
       CAST((SELECT COALESCE(MAX(id), 0) FROM replies) + ROW_NUMBER() OVER (ORDER BY submission_id) AS BIGINT) AS reply_id,
       question_id, parent_reply_id, user_id, body
FROM r WHERE question_id IS NOT NULL AND user_id IS NOT NULL
UNION ALL
SELECT submission_id, FALSE, CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), body
FROM r WHERE question_id IS NULL OR user_id IS NULL
"""


def _load_summary(table: str, required: tuple[str, ...]) -> str:
    ok = " AND ".join(["id IS NOT NULL", "n = 1"] + [f"{c} IS NOT NULL" for c in required])
    return f"""
SELECT '{table}' AS table_name,
       CAST(COALESCE(SUM(CASE WHEN {ok} THEN 1 ELSE 0 END), 0) AS BIGINT) AS rows_written,
       CAST(COALESCE(SUM(CASE WHEN {ok} THEN 0 ELSE 1 END), 0) AS BIGINT) AS rows_rejected
FROM (SELECT *, COUNT(*) OVER (PARTITION BY id) AS n FROM {table}) t
"""


LOAD_FORUM_TABLES = "\nUNION ALL\n".join(
    [
        _load_summary("users", ()),
        _load_summary("questions", ("author_id",)),
        _load_summary("question_follows", ("user_id", "question_id")),
        _load_summary("replies", ("question_id", "user_id")),
        _load_summary("question_likes", ("user_id", "question_id")),
    ]
)

DEDUPE_LIKES = "SELECT MIN(id) AS id, user_id, question_id FROM question_likes GROUP BY user_id, question_id"

DEDUPE_FOLLOWS = "SELECT MIN(id) AS id, user_id, question_id FROM question_follows GROUP BY user_id, question_id"


def _with_reactions(kind: str, table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, id, user_id, question_id FROM {table}
UNION ALL
SELECT '{table}', CAST((SELECT COALESCE(MAX(id), 0) FROM {table}) + ROW_NUMBER() OVER (ORDER BY event_id) AS BIGINT),
       user_id, question_id
FROM (SELECT DISTINCT * FROM reactions) r
WHERE kind = '{kind}' AND user_id IS NOT NULL AND question_id IS NOT NULL
"""


INSERT_REACTIONS = f"""
SELECT * FROM ({_with_reactions("like", "question_likes")}) likes
UNION ALL
SELECT * FROM ({_with_reactions("follow", "question_follows")}) follows
"""

# Each step reads what the steps before it left, under the tables' own names.
IMPORT_FORUM_BATCHES = f"""
WITH new_users AS ({APPLY_USER_SAVES}),
saved_questions AS ({APPLY_QUESTION_SAVES}),
new_questions AS (
  WITH users AS (SELECT * FROM new_users), questions AS (SELECT * FROM saved_questions)
  SELECT id, title, body, author_id FROM questions
  UNION ALL
  SELECT question_id, title, body, author_id FROM ({IMPORT_QUESTION_SUBMISSIONS}) asked WHERE accepted
),
new_replies AS (
  WITH users AS (SELECT * FROM new_users), questions AS (SELECT * FROM new_questions)
  SELECT id, question_id, parent_reply_id, user_id, body FROM replies
  UNION ALL
  SELECT reply_id, question_id, parent_reply_id, user_id, body FROM ({IMPORT_REPLY_SUBMISSIONS}) answered WHERE accepted
)
SELECT 'users' AS table_name, id, fname, lname, NULL AS title, NULL AS body, NULL AS author_id,
       NULL AS user_id, NULL AS question_id, NULL AS parent_reply_id FROM new_users
UNION ALL SELECT 'questions', id, NULL, NULL, title, body, author_id, NULL, NULL, NULL FROM new_questions
UNION ALL SELECT 'replies', id, NULL, NULL, NULL, body, NULL, user_id, question_id, parent_reply_id FROM new_replies
UNION ALL SELECT table_name, id, NULL, NULL, NULL, NULL, NULL, user_id, question_id, NULL FROM ({INSERT_REACTIONS}) reacted
"""

MERGE_DUPLICATE_QUESTIONS = r"""
WITH titled AS (
  SELECT id, title, CASE WHEN trim(title, E' \t\r\n') <> '' THEN lower(trim(title, E' \t\r\n')) ELSE CAST(id AS VARCHAR) || E'\n' END AS same
  FROM questions
),
kept AS (SELECT id, title, MIN(id) OVER (PARTITION BY same) AS into_id FROM titled)
SELECT k.into_id AS question_id, MAX(k.title) FILTER (k.id = k.into_id) AS title, COUNT(*) - 1 AS num_merged,
       CAST(COALESCE(SUM(r.n), 0) AS BIGINT) AS num_replies,
       CAST(COALESCE(SUM(f.n), 0) AS BIGINT) AS num_follows,
       CAST(COALESCE(SUM(l.n), 0) AS BIGINT) AS num_likes
FROM kept k
LEFT JOIN (SELECT question_id, COUNT(*) AS n FROM replies GROUP BY 1) r ON r.question_id = k.id
LEFT JOIN (SELECT question_id, COUNT(*) AS n FROM question_follows GROUP BY 1) f ON f.question_id = k.id
LEFT JOIN (SELECT question_id, COUNT(*) AS n FROM question_likes GROUP BY 1) l ON l.question_id = k.id
GROUP BY k.into_id
"""

RUN_INSERT_SCRIPT = """
WITH u AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY statement_id, row_id) AS id FROM insert_rows WHERE table_name = 'users'
), q0 AS (
  SELECT r.*, (SELECT MIN(u.id) FROM u WHERE u.fname = r.user_fname AND u.statement_id < r.statement_id) AS author_id
  FROM insert_rows r WHERE table_name = 'questions'
), q AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY statement_id, row_id) AS id FROM q0
  WHERE statement_id NOT IN (SELECT statement_id FROM q0 WHERE author_id IS NULL)
), e0 AS (
  SELECT r.*,
    (SELECT MIN(u.id) FROM u WHERE u.fname = r.user_fname AND u.statement_id < r.statement_id) AS user_id,
    (SELECT MIN(q.id) FROM q WHERE q.title = r.question_title AND q.statement_id < r.statement_id) AS question_id
  FROM insert_rows r WHERE table_name IN ('question_follows', 'question_likes', 'replies')
), e AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY table_name ORDER BY statement_id, row_id) AS id FROM e0
  WHERE (table_name, statement_id) NOT IN (SELECT (table_name, statement_id) FROM e0 WHERE user_id IS NULL OR question_id IS NULL)
)
SELECT 'users' AS table_name, id, fname, lname, NULL AS title, NULL AS body, NULL AS author_id,
       NULL AS user_id, NULL AS question_id, NULL AS parent_reply_id FROM u
UNION ALL SELECT 'questions', id, NULL, NULL, title, body, author_id, NULL, NULL, NULL FROM q
UNION ALL SELECT table_name, id, NULL, NULL, NULL, CASE WHEN table_name = 'replies' THEN body END, NULL, user_id, question_id,
  (SELECT MIN(p.id) FROM e p WHERE e.table_name = 'replies' AND p.table_name = 'replies'
     AND p.body = e.parent_body AND p.statement_id < e.statement_id)
FROM e
"""

ENFORCE_FOREIGN_KEYS = """
WITH RECURSIVE references_of AS (
  SELECT 'questions' AS table_name, id, author_id AS user_id, CAST(NULL AS BIGINT) AS question_id, CAST(NULL AS BIGINT) AS parent_reply_id FROM questions
  UNION ALL SELECT 'question_follows', id, user_id, question_id, NULL FROM question_follows
  UNION ALL SELECT 'question_likes', id, user_id, question_id, NULL FROM question_likes
  UNION ALL SELECT 'replies', id, user_id, question_id, parent_reply_id FROM replies
),
direct AS (
  SELECT table_name, id FROM references_of r
  WHERE (user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = r.user_id))
     OR (question_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM questions q WHERE q.id = r.question_id))
     OR (parent_reply_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM replies p WHERE p.id = r.parent_reply_id))
),
removed AS (
  SELECT table_name, id FROM direct
  UNION
  SELECT r.table_name, r.id FROM references_of r JOIN removed g
  ON (g.table_name = 'questions' AND r.question_id = g.id) OR (g.table_name = 'replies' AND r.parent_reply_id = g.id)
)
SELECT table_name, id, (table_name, id) IN (SELECT (table_name, id) FROM direct) AS direct FROM removed
"""
