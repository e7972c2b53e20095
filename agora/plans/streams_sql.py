"""Plain SQL statements of the final results of the streaming runs in :mod:`agora.plans.streams`.

After the whole input has arrived, each streaming job must equal its batch
reading, stated here over the input tables as views.
"""

from agora.plans.reports_sql import MOST_LIKED
from agora.plans.writes_sql import APPLY_USER_SAVES, IMPORT_QUESTION_SUBMISSIONS

STREAMING_LIKE_COUNTS = """
SELECT question_id, CAST(COUNT(*) AS BIGINT) AS num_likes FROM question_likes GROUP BY question_id
"""

STREAMING_FOLLOW_COUNTS = """
SELECT question_id, CAST(COUNT(*) AS BIGINT) AS num_follows FROM question_follows GROUP BY question_id
"""

STREAMING_MOST_LIKED = f"SELECT rank, id, num_likes FROM ({MOST_LIKED}) board"

STREAMING_LIKE_QUARANTINE = """
SELECT l.id, l.user_id, l.question_id,
       CASE WHEN u_ok AND q_ok THEN 'ok' WHEN q_ok THEN 'missing_user'
            WHEN u_ok THEN 'missing_question' ELSE 'missing_both' END AS status
FROM (
  SELECT l.*,
         EXISTS (SELECT 1 FROM users u WHERE u.id = l.user_id) AS u_ok,
         EXISTS (SELECT 1 FROM questions q WHERE q.id = l.question_id) AS q_ok
  FROM question_likes l
) l
"""

STREAMING_USER_SAVES = APPLY_USER_SAVES

STREAMING_QUESTION_SUBMISSIONS = IMPORT_QUESTION_SUBMISSIONS

STREAMING_DAILY_REACTIONS = """
SELECT CAST(occurred_at AT TIME ZONE 'UTC' AS DATE) AS day, question_id,
       COUNT(*) FILTER (kind = 'like') AS num_likes, COUNT(*) FILTER (kind = 'follow') AS num_follows
FROM (SELECT DISTINCT * FROM reactions) r
WHERE kind IN ('like', 'follow') AND user_id IS NOT NULL AND question_id IS NOT NULL
GROUP BY ALL
"""

STREAMING_ATTENTION_WAVES = """
WITH counted AS (
  SELECT DISTINCT event_id, question_id, user_id, occurred_at FROM reactions
  WHERE kind IN ('like', 'follow') AND user_id IS NOT NULL AND question_id IS NOT NULL
),
gaps AS (
  SELECT *, occurred_at - LAG(occurred_at) OVER w > INTERVAL 24 HOURS AS quiet
  FROM counted WINDOW w AS (PARTITION BY question_id ORDER BY occurred_at, event_id)
),
waves AS (
  SELECT *, COUNT(*) FILTER (quiet) OVER (PARTITION BY question_id ORDER BY occurred_at, event_id) AS wave FROM gaps
)
SELECT question_id, CAST(MIN(occurred_at) AS TIMESTAMP) AS started_at, CAST(MAX(occurred_at) AS TIMESTAMP) AS ended_at,
       COUNT(*) AS num_reactions, COUNT(DISTINCT user_id) AS num_users
FROM waves GROUP BY question_id, wave
"""
