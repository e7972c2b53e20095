"""Plain SQL statements of what the reports in :mod:`agora.plans.reports` return.

They are written join-first and group-after, the direct reading of each
report's definition, so comparing them with the Spark plans (which count
before joining) checks that rewrite. They run on any SQL engine that has the
forum tables as views under their own names, such as DuckDB.
"""

SCAN_ALL = """
SELECT 'users' AS table_name, id, fname, lname, NULL AS title, NULL AS body, NULL AS author_id,
       NULL AS user_id, NULL AS question_id, NULL AS parent_reply_id FROM users
UNION ALL SELECT 'questions', id, NULL, NULL, title, body, author_id, NULL, NULL, NULL FROM questions
UNION ALL SELECT 'question_follows', id, NULL, NULL, NULL, NULL, NULL, user_id, question_id, NULL FROM question_follows
UNION ALL SELECT 'replies', id, NULL, NULL, NULL, body, NULL, user_id, question_id, parent_reply_id FROM replies
UNION ALL SELECT 'question_likes', id, NULL, NULL, NULL, NULL, NULL, user_id, question_id, NULL FROM question_likes
"""

FIND_BY_ID = "SELECT id, title, body, author_id FROM questions WHERE id = 1"

WHERE_EQUALS = "SELECT id, fname, lname FROM users WHERE fname = 'Kavrin' AND lname = 'Tolmaray'"

WHERE_EXPR = "SELECT id, title, body, author_id FROM questions WHERE author_id = 1 OR title IS NULL"

FIND_BY_FIELDS = """
SELECT u.id, u.fname, u.lname FROM users u
WHERE EXISTS (SELECT 1 FROM user_saves s WHERE s.fname = u.fname AND s.lname = u.lname)
"""

FIND_BY_NAME = """
SELECT id, fname, lname FROM users
WHERE fname = 'Kavrin' AND lname = 'Tolmaray' ORDER BY id LIMIT 1
"""

FIND_BY_NAME_BATCH = """
SELECT n.fname, n.lname, MIN(u.id) AS user_id
FROM (SELECT DISTINCT fname, lname FROM user_saves WHERE fname IS NOT NULL AND lname IS NOT NULL) n
JOIN users u ON u.fname = n.fname AND u.lname = n.lname
GROUP BY n.fname, n.lname
"""

QUESTIONS_BY_AUTHOR = "SELECT id, title, body, author_id FROM questions WHERE author_id = 1"

REPLIES_BY_USER = "SELECT id, question_id, parent_reply_id, user_id, body FROM replies WHERE user_id = 1"

REPLIES_BY_QUESTION = (
    "SELECT id, question_id, parent_reply_id, user_id, body FROM replies WHERE question_id = 1"
)

FOLLOWERS_FOR_QUESTION = """
SELECT u.id, u.fname, u.lname FROM question_follows f JOIN users u ON u.id = f.user_id
WHERE f.question_id = 1
"""

FOLLOWED_QUESTIONS_FOR_USER = """
SELECT q.id, q.title, q.body, q.author_id FROM question_follows f JOIN questions q ON q.id = f.question_id
WHERE f.user_id = 1
"""

LIKERS_FOR_QUESTION = """
SELECT u.id, u.fname, u.lname FROM question_likes l JOIN users u ON u.id = l.user_id
WHERE l.question_id = 1
"""

LIKED_QUESTIONS_FOR_USER = """
SELECT q.id, q.title, q.body, q.author_id
FROM question_likes l JOIN questions q ON q.id = l.question_id
WHERE l.user_id = 1 AND EXISTS (SELECT 1 FROM users u WHERE u.id = 1)
"""

AUTHORED_QUESTIONS = """
SELECT u.id AS owner_id, q.id, q.title, q.body, q.author_id
FROM users u JOIN questions q ON q.author_id = u.id
"""

AUTHORED_REPLIES = """
SELECT u.id AS owner_id, r.id, r.question_id, r.parent_reply_id, r.user_id, r.body
FROM users u JOIN replies r ON r.user_id = u.id
"""

FOLLOWED_QUESTIONS = """
SELECT u.id AS owner_id, q.id, q.title, q.body, q.author_id
FROM users u JOIN question_follows f ON f.user_id = u.id JOIN questions q ON q.id = f.question_id
"""

LIKED_QUESTIONS = """
SELECT u.id AS owner_id, q.id, q.title, q.body, q.author_id
FROM users u JOIN question_likes l ON l.user_id = u.id JOIN questions q ON q.id = l.question_id
"""

QUESTION_AUTHOR = """
SELECT q.id AS owner_id, u.id, u.fname, u.lname FROM questions q JOIN users u ON u.id = q.author_id
"""

QUESTION_REPLIES = """
SELECT q.id AS owner_id, r.id, r.question_id, r.parent_reply_id, r.user_id, r.body
FROM questions q JOIN replies r ON r.question_id = q.id
"""

QUESTION_FOLLOWERS = """
SELECT q.id AS owner_id, u.id, u.fname, u.lname
FROM questions q JOIN question_follows f ON f.question_id = q.id JOIN users u ON u.id = f.user_id
"""

QUESTION_LIKERS = """
SELECT q.id AS owner_id, u.id, u.fname, u.lname
FROM questions q JOIN question_likes l ON l.question_id = q.id JOIN users u ON u.id = l.user_id
"""

REPLY_AUTHOR = """
SELECT r.id AS owner_id, u.id, u.fname, u.lname FROM replies r JOIN users u ON u.id = r.user_id
"""

REPLY_QUESTION = """
SELECT r.id AS owner_id, q.id, q.title, q.body, q.author_id
FROM replies r JOIN questions q ON q.id = r.question_id
"""

PARENT_REPLY = """
SELECT c.id AS owner_id, p.id, p.question_id, p.parent_reply_id, p.user_id, p.body
FROM replies c JOIN replies p ON p.id = c.parent_reply_id
"""

CHILD_REPLIES = """
SELECT o.id AS owner_id, c.id, c.question_id, c.parent_reply_id, c.user_id, c.body
FROM replies o JOIN replies c ON c.parent_reply_id = o.id
"""

NUM_LIKES_FOR_QUESTION = (
    "SELECT CAST(COUNT(*) AS BIGINT) AS num_likes FROM question_likes WHERE question_id = 1"
)

NUM_LIKES = """
SELECT q.id AS owner_id, CAST(COUNT(l.id) AS BIGINT) AS num_likes
FROM questions q LEFT JOIN question_likes l ON l.question_id = q.id
GROUP BY q.id
"""

AVERAGE_KARMA = """
SELECT u.id AS owner_id,
       CAST(COUNT(l.id) AS DOUBLE) / NULLIF(COUNT(DISTINCT q.id), 0) AS average_karma
FROM users u
LEFT JOIN questions q ON q.author_id = u.id
LEFT JOIN question_likes l ON l.question_id = q.id
GROUP BY u.id
"""

AUTHOR_LIKE_TOTALS = """
SELECT q.author_id,
       CAST(COUNT(DISTINCT q.id) AS BIGINT) AS num_questions,
       CAST(COUNT(l.id) AS BIGINT) AS likes_received,
       CAST(COUNT(DISTINCT CASE WHEN l.id IS NULL THEN q.id END) AS BIGINT) AS unliked_questions
FROM questions q LEFT JOIN question_likes l ON l.question_id = q.id
GROUP BY q.author_id
"""

MOST_LIKED = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY num_likes DESC, id) AS INTEGER) AS rank,
       id, title, body, author_id, num_likes
FROM (
  SELECT q.id, q.title, q.body, q.author_id, CAST(COUNT(*) AS BIGINT) AS num_likes
  FROM question_likes l JOIN questions q ON q.id = l.question_id
  GROUP BY q.id, q.title, q.body, q.author_id
) t
ORDER BY num_likes DESC, id LIMIT 10
"""

MOST_FOLLOWED = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY num_follows DESC, id) AS INTEGER) AS rank,
       id, title, body, author_id, num_follows
FROM (
  SELECT q.id, q.title, q.body, q.author_id, CAST(COUNT(*) AS BIGINT) AS num_follows
  FROM question_follows f JOIN questions q ON q.id = f.question_id
  GROUP BY q.id, q.title, q.body, q.author_id
) t
ORDER BY num_follows DESC, id LIMIT 10
"""

MOST_LIKED_WITH_AUTHORS = f"""
SELECT m.rank, m.id AS question_id, m.title, m.num_likes, m.author_id,
       u.fname AS author_fname, u.lname AS author_lname
FROM ({MOST_LIKED}) m LEFT JOIN users u ON u.id = m.author_id
"""

MOST_FOLLOWED_WITH_AUTHORS = f"""
SELECT m.rank, m.id AS question_id, m.title, m.num_follows, m.author_id,
       u.fname AS author_fname, u.lname AS author_lname
FROM ({MOST_FOLLOWED}) m LEFT JOIN users u ON u.id = m.author_id
"""

KARMA_LEADERBOARD = """
WITH karma AS (
  SELECT u.id AS user_id, u.fname, u.lname,
         CAST(COUNT(DISTINCT q.id) AS BIGINT) AS num_questions,
         CAST(COUNT(l.id) AS BIGINT) AS likes_received
  FROM users u
  JOIN questions q ON q.author_id = u.id
  LEFT JOIN question_likes l ON l.question_id = q.id
  GROUP BY u.id, u.fname, u.lname
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY CAST(likes_received AS DOUBLE) / num_questions DESC, user_id) AS INTEGER) AS rank,
       user_id, fname, lname, num_questions, likes_received,
       CAST(likes_received AS DOUBLE) / num_questions AS average_karma
FROM karma
ORDER BY average_karma DESC, user_id LIMIT 10
"""

TOP_REPLIERS = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY num_replies DESC, user_id) AS INTEGER) AS rank,
       user_id, fname, lname, num_replies
FROM (
  SELECT u.id AS user_id, u.fname, u.lname, CAST(COUNT(*) AS BIGINT) AS num_replies
  FROM replies r JOIN users u ON u.id = r.user_id
  GROUP BY u.id, u.fname, u.lname
) t
ORDER BY num_replies DESC, user_id LIMIT 10
"""

USER_ACTIVITY_SUMMARY = """
SELECT u.id AS user_id,
  CAST((SELECT COUNT(*) FROM questions q WHERE q.author_id = u.id) AS BIGINT) AS questions_written,
  CAST((SELECT COUNT(*) FROM replies r WHERE r.user_id = u.id) AS BIGINT) AS replies_written,
  CAST((SELECT COUNT(*) FROM question_follows f WHERE f.user_id = u.id) AS BIGINT) AS follows_made,
  CAST((SELECT COUNT(*) FROM question_likes l WHERE l.user_id = u.id) AS BIGINT) AS likes_given,
  CAST((SELECT COUNT(*) FROM questions q JOIN question_likes l ON l.question_id = q.id
        WHERE q.author_id = u.id) AS BIGINT) AS likes_received,
  CAST((SELECT COUNT(*) FROM questions q JOIN question_likes l ON l.question_id = q.id
        WHERE q.author_id = u.id) AS DOUBLE)
    / NULLIF((SELECT COUNT(*) FROM questions q WHERE q.author_id = u.id), 0) AS average_karma
FROM users u
"""

QUESTION_ENGAGEMENT_SUMMARY = """
SELECT q.id AS question_id,
  CAST((SELECT COUNT(*) FROM question_likes l WHERE l.question_id = q.id) AS BIGINT) AS num_likes,
  CAST((SELECT COUNT(*) FROM question_follows f WHERE f.question_id = q.id) AS BIGINT) AS num_follows,
  CAST((SELECT COUNT(*) FROM replies r WHERE r.question_id = q.id) AS BIGINT) AS num_replies,
  CAST((SELECT COUNT(DISTINCT l.user_id) FROM question_likes l WHERE l.question_id = q.id) AS BIGINT) AS distinct_likers,
  CAST((SELECT COUNT(DISTINCT f.user_id) FROM question_follows f WHERE f.question_id = q.id) AS BIGINT) AS distinct_followers,
  CAST((SELECT COUNT(DISTINCT r.user_id) FROM replies r WHERE r.question_id = q.id) AS BIGINT) AS distinct_repliers
FROM questions q
"""

QUESTION_PARTICIPANTS = """
SELECT q.id AS question_id, CAST(COUNT(DISTINCT p.user_id) AS BIGINT) AS participants
FROM questions q JOIN (
  SELECT id AS question_id, author_id AS user_id FROM questions
  UNION ALL SELECT question_id, user_id FROM replies
  UNION ALL SELECT question_id, user_id FROM question_follows
  UNION ALL SELECT question_id, user_id FROM question_likes
) p ON p.question_id = q.id
GROUP BY q.id
"""

SELF_LIKES = """
SELECT l.id AS like_id, l.user_id, l.question_id
FROM question_likes l JOIN questions q ON q.id = l.question_id AND q.author_id = l.user_id
"""

REPEATED_LIKES = """
SELECT user_id, question_id, CAST(COUNT(*) AS BIGINT) AS like_rows, MIN(id) AS first_like_id
FROM question_likes GROUP BY user_id, question_id HAVING COUNT(*) >= 2
"""

REPEATED_FOLLOWS = """
SELECT user_id, question_id, CAST(COUNT(*) AS BIGINT) AS follow_rows, MIN(id) AS first_follow_id
FROM question_follows GROUP BY user_id, question_id HAVING COUNT(*) >= 2
"""

FOLLOWED_AND_LIKED = """
SELECT DISTINCT f.user_id, f.question_id FROM question_follows f
WHERE EXISTS (SELECT 1 FROM question_likes l WHERE l.user_id = f.user_id AND l.question_id = f.question_id)
"""

UNANSWERED_QUESTIONS = """
SELECT q.id, q.title, q.author_id FROM questions q
WHERE NOT EXISTS (SELECT 1 FROM replies r WHERE r.question_id = q.id)
"""

USERS_WITHOUT_QUESTIONS = """
SELECT u.id, u.fname, u.lname FROM users u
WHERE NOT EXISTS (SELECT 1 FROM questions q WHERE q.author_id = u.id)
"""

FULL_NAME_COLLISIONS = """
SELECT fname, lname, CAST(COUNT(*) AS BIGINT) AS num_users, MIN(id) AS lowest_user_id
FROM users WHERE fname IS NOT NULL AND lname IS NOT NULL
GROUP BY fname, lname HAVING COUNT(*) >= 2
"""

CROSS_QUESTION_REPLIES = """
SELECT c.id AS reply_id, c.question_id, c.parent_reply_id, p.question_id AS parent_question_id
FROM replies c JOIN replies p ON p.id = c.parent_reply_id
WHERE p.question_id <> c.question_id
"""

REPLY_NOTIFICATION_COUNTS = """
SELECT r.id AS reply_id, r.question_id,
  CAST((SELECT COUNT(DISTINCT f.user_id) FROM question_follows f JOIN users u ON u.id = f.user_id
        WHERE f.question_id = r.question_id AND f.user_id <> r.user_id) AS BIGINT) AS recipients
FROM replies r
"""

CHECK_PRIMARY_KEY = """
SELECT table_name, 'id' AS column_name, id, CAST(n AS BIGINT) AS rows FROM (
  SELECT 'users' AS table_name, id, COUNT(*) AS n FROM users GROUP BY id
  UNION ALL SELECT 'questions', id, COUNT(*) FROM questions GROUP BY id
  UNION ALL SELECT 'question_follows', id, COUNT(*) FROM question_follows GROUP BY id
  UNION ALL SELECT 'replies', id, COUNT(*) FROM replies GROUP BY id
  UNION ALL SELECT 'question_likes', id, COUNT(*) FROM question_likes GROUP BY id
) t WHERE id IS NULL OR n >= 2
"""

CHECK_NOT_NULL = """
SELECT 'questions' AS table_name, 'author_id' AS column_name, id FROM questions WHERE author_id IS NULL
UNION ALL SELECT 'question_follows', 'user_id', id FROM question_follows WHERE user_id IS NULL
UNION ALL SELECT 'question_follows', 'question_id', id FROM question_follows WHERE question_id IS NULL
UNION ALL SELECT 'replies', 'question_id', id FROM replies WHERE question_id IS NULL
UNION ALL SELECT 'replies', 'user_id', id FROM replies WHERE user_id IS NULL
UNION ALL SELECT 'question_likes', 'user_id', id FROM question_likes WHERE user_id IS NULL
UNION ALL SELECT 'question_likes', 'question_id', id FROM question_likes WHERE question_id IS NULL
"""

CHECK_FOREIGN_KEYS = """
SELECT 'questions' AS table_name, 'author_id' AS column_name, id, author_id AS missing_value
  FROM questions c WHERE author_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users p WHERE p.id = c.author_id)
UNION ALL SELECT 'question_follows', 'user_id', id, user_id
  FROM question_follows c WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users p WHERE p.id = c.user_id)
UNION ALL SELECT 'question_follows', 'question_id', id, question_id
  FROM question_follows c WHERE question_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM questions p WHERE p.id = c.question_id)
UNION ALL SELECT 'replies', 'question_id', id, question_id
  FROM replies c WHERE question_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM questions p WHERE p.id = c.question_id)
UNION ALL SELECT 'replies', 'parent_reply_id', id, parent_reply_id
  FROM replies c WHERE parent_reply_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM replies p WHERE p.id = c.parent_reply_id)
UNION ALL SELECT 'replies', 'user_id', id, user_id
  FROM replies c WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users p WHERE p.id = c.user_id)
UNION ALL SELECT 'question_likes', 'user_id', id, user_id
  FROM question_likes c WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users p WHERE p.id = c.user_id)
UNION ALL SELECT 'question_likes', 'question_id', id, question_id
  FROM question_likes c WHERE question_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM questions p WHERE p.id = c.question_id)
"""

VALIDATE_FORUM_INTEGRITY = f"""
SELECT table_name, 'id' AS column_name, CAST(NULL AS BIGINT) AS id, 'null_id' AS problem FROM (
  SELECT 'users' AS table_name FROM users WHERE id IS NULL
  UNION ALL SELECT 'questions' FROM questions WHERE id IS NULL
  UNION ALL SELECT 'question_follows' FROM question_follows WHERE id IS NULL
  UNION ALL SELECT 'replies' FROM replies WHERE id IS NULL
  UNION ALL SELECT 'question_likes' FROM question_likes WHERE id IS NULL
) n
UNION ALL
SELECT table_name, column_name, id, 'duplicate_id' FROM ({CHECK_PRIMARY_KEY}) d WHERE id IS NOT NULL
UNION ALL
SELECT table_name, column_name, id, 'null_value' FROM ({CHECK_NOT_NULL}) v
UNION ALL
SELECT table_name, column_name, id, 'missing_reference' FROM ({CHECK_FOREIGN_KEYS}) f
"""

TOP_REPLY_PAIRS = """
WITH pairs AS (
  SELECT c.user_id, p.user_id AS parent_user_id, COUNT(*) AS num_replies
  FROM replies c JOIN replies p ON p.id = c.parent_reply_id
  WHERE c.user_id IS NOT NULL AND p.user_id IS NOT NULL
  GROUP BY c.user_id, p.user_id
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY num_replies DESC, user_id, parent_user_id) AS INTEGER) AS rank,
       user_id, parent_user_id, num_replies
FROM pairs ORDER BY num_replies DESC, user_id, parent_user_id LIMIT 100
"""

USER_REPLY_REACH = """
WITH pairs AS (
  SELECT DISTINCT c.user_id AS answerer, p.user_id AS answered
  FROM replies c JOIN replies p ON p.id = c.parent_reply_id
  WHERE c.user_id IS NOT NULL AND p.user_id IS NOT NULL AND c.user_id <> p.user_id
)
SELECT u.id AS user_id,
       (SELECT COUNT(*) FROM pairs x WHERE x.answerer = u.id) AS answered_users,
       (SELECT COUNT(*) FROM pairs x WHERE x.answered = u.id) AS answered_by_users
FROM users u
"""

TRENDING_QUESTIONS = """
WITH likes AS (
  SELECT DISTINCT event_id, question_id, CAST(occurred_at AT TIME ZONE 'UTC' AS DATE) AS day
  FROM reactions
  WHERE kind = 'like' AND user_id IS NOT NULL AND question_id IN (SELECT id FROM questions)
),
days AS (SELECT CAST(UNNEST(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM likes),
sums AS (
  SELECT d.day, l.question_id, COUNT(*) AS num_likes
  FROM days d JOIN likes l ON l.day BETWEEN d.day - 6 AND d.day
  GROUP BY d.day, l.question_id
),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY day ORDER BY num_likes DESC, question_id) AS rank FROM sums)
SELECT r.day, CAST(r.rank AS INTEGER) AS rank, r.question_id, q.title, r.num_likes
FROM ranked r JOIN questions q ON q.id = r.question_id
WHERE r.rank <= 10
"""

SUGGEST_EXISTING_QUESTIONS = r"""
WITH known AS (
  SELECT words, MIN(id) AS question_id FROM (
    SELECT id, list_sort(list_distinct(regexp_extract_all(lower(title), '[\p{L}\p{M}\p{Nd}]+'))) AS words FROM questions
  ) q WHERE len(words) > 0 GROUP BY words
),
asked AS (
  SELECT DISTINCT submission_id, list_sort(list_distinct(regexp_extract_all(lower(title), '[\p{L}\p{M}\p{Nd}]+'))) AS words
  FROM question_submissions
),
pairs AS (
  SELECT submission_id, question_id,
         len(list_intersect(a.words, k.words)) AS both_have, len(a.words) + len(k.words) AS together
  FROM asked a JOIN known k ON len(list_intersect(a.words, k.words)) > 0
),
ranked AS (
  SELECT submission_id, question_id, both_have / (together - both_have) AS similarity,
         ROW_NUMBER() OVER (
           PARTITION BY submission_id ORDER BY both_have / (together - both_have) DESC, question_id
         ) AS rank
  FROM pairs WHERE 5 * both_have >= 3 * (together - both_have)
)
SELECT submission_id, CAST(rank AS INTEGER) AS rank, question_id, title, similarity
FROM ranked JOIN questions ON id = question_id
WHERE rank <= 5
"""

SEARCH_QUESTIONS = r"""
WITH texts AS (
  SELECT id AS question_id, title AS text FROM questions
  UNION ALL SELECT id, body FROM questions
  UNION ALL SELECT r.question_id, r.body FROM replies r WHERE r.question_id IN (SELECT id FROM questions)
), words AS (
  SELECT question_id, UNNEST(regexp_extract_all(LOWER(text), '[\p{L}\p{M}\p{Nd}]+')) AS word FROM texts
), lengths AS (
  SELECT q.id AS question_id, COUNT(w.word) AS length FROM questions q LEFT JOIN words w ON w.question_id = q.id GROUP BY q.id
), postings AS (
  SELECT question_id, word, COUNT(*) AS f FROM words GROUP BY ALL
), known AS (
  SELECT word, COUNT(*) AS n FROM postings GROUP BY word HAVING COUNT(*) <= (SELECT COUNT(*) FROM questions) / 20
), asked AS (
  SELECT DISTINCT submission_id, UNNEST(regexp_extract_all(LOWER(title), '[\p{L}\p{M}\p{Nd}]+')) AS word
  FROM question_submissions
), scores AS (
  SELECT submission_id, question_id, ROUND(SUM(
    LN(1 + ((SELECT COUNT(*) FROM questions) - n + 0.5) / (n + 0.5))
      * 2.2 * f / (f + 0.3 + 0.9 * length / (SELECT AVG(length) FROM lengths))), 6) AS score
  FROM asked JOIN known USING (word) JOIN postings USING (word) JOIN lengths USING (question_id)
  GROUP BY submission_id, question_id
), ranked AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY submission_id ORDER BY score DESC, question_id) AS INTEGER) AS rank FROM scores
)
SELECT submission_id, rank, question_id, title, score FROM ranked JOIN questions ON id = question_id WHERE rank <= 10
"""

QUESTION_HISTORY = """
WITH edits AS (
  SELECT DISTINCT s.* FROM question_saves s JOIN questions q ON q.id = s.question_id WHERE s.author_id IS NOT NULL
), versions AS (
  SELECT id AS question_id, 1 AS version, title, body, author_id, NULL::TIMESTAMPTZ AS valid_from FROM questions
  UNION ALL
  SELECT question_id, 1 + ROW_NUMBER() OVER (PARTITION BY question_id ORDER BY requested_at, request_id),
         title, body, author_id, requested_at FROM edits
), standing AS (
  SELECT *, LEAD(valid_from) OVER (PARTITION BY question_id ORDER BY version) AS valid_to FROM versions
), reacted AS (
  SELECT DISTINCT * FROM reactions WHERE user_id IS NOT NULL
)
SELECT v.question_id, CAST(version AS INTEGER) AS version, title, body, author_id,
       CAST(valid_from AS TIMESTAMP) AS valid_from, CAST(valid_to AS TIMESTAMP) AS valid_to,
       COUNT(*) FILTER (kind = 'like') AS num_likes, COUNT(*) FILTER (kind = 'follow') AS num_follows
FROM standing v LEFT JOIN reacted r ON r.question_id = v.question_id
  AND (valid_from IS NULL OR occurred_at >= valid_from) AND (valid_to IS NULL OR occurred_at < valid_to)
GROUP BY ALL
"""

FOLLOWER_DIGEST = """
WITH news AS (
  SELECT s.submission_id, s.submitted_at, q.question_id, u.author_id
  FROM (SELECT DISTINCT submission_id, question_title, author_fname, submitted_at FROM reply_submissions) s
  JOIN (SELECT title, MIN(id) AS question_id FROM questions GROUP BY title) q ON q.title = s.question_title
  JOIN (SELECT fname, MIN(id) AS author_id FROM users GROUP BY fname) u ON u.fname = s.author_fname
),
followers AS (SELECT DISTINCT user_id, question_id FROM question_follows WHERE user_id IN (SELECT id FROM users)),
ranked AS (
  SELECT f.user_id, f.question_id, n.submitted_at, n.author_id,
         COUNT(*) OVER (PARTITION BY f.user_id, f.question_id) AS num_new,
         ROW_NUMBER() OVER (PARTITION BY f.user_id, f.question_id ORDER BY n.submitted_at DESC, n.submission_id DESC) AS place
  FROM followers f JOIN news n ON n.question_id = f.question_id AND n.author_id != f.user_id
)
SELECT r.user_id, r.question_id, q.title, r.num_new, CAST(r.submitted_at AS TIMESTAMP) AS last_reply_at, r.author_id AS last_user_id
FROM ranked r JOIN questions q ON q.id = r.question_id WHERE r.place = 1
"""
