"""Plain SQL statements for the exact reports in :mod:`agora.plans.graphs`.

The co-liking statement pairs up every user's liked questions with no
pruning, the direct reading of the definition, which checks the pruned
Spark plan. The thread and component statements walk the links one step at
a time with recursive queries, the direct reading of "follow parent links"
and "connected by replies", which checks the round-based Spark jobs.
"""

CO_LIKED_QUESTION_PAIRS = """
WITH liked AS (SELECT DISTINCT user_id, question_id FROM question_likes),
pairs AS (
  SELECT a.question_id AS q1, b.question_id AS q2, CAST(COUNT(*) AS BIGINT) AS co_likers
  FROM liked a JOIN liked b ON a.user_id = b.user_id AND a.question_id < b.question_id
  GROUP BY a.question_id, b.question_id
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY co_likers DESC, q1, q2) AS INTEGER) AS rank, q1, q2, co_likers
FROM pairs ORDER BY co_likers DESC, q1, q2 LIMIT 100
"""

# Reply-thread statements share one recursive walk: from every reply, follow
# parent links through existing replies, keeping the path so far; the walk
# stops at a null or missing parent, or before a reply it already visited.
# Each walk is a single chain, so every (reply, node) pair appears once, at
# its smallest distance.
_REPLY_WALK = """
WITH RECURSIVE walk(reply_id, node_id, hops, path) AS (
  SELECT id, id, 0, [id] FROM replies
  UNION ALL
  SELECT w.reply_id, p.id, w.hops + 1, list_append(w.path, p.id)
  FROM walk w
  JOIN replies n ON n.id = w.node_id
  JOIN replies p ON p.id = n.parent_reply_id
  WHERE NOT list_contains(w.path, p.id)
),
walk_end AS (
  SELECT w.reply_id, w.node_id, w.hops, w.path, n.parent_reply_id AS next_id,
         EXISTS (SELECT 1 FROM replies x WHERE x.id = n.parent_reply_id) AS next_exists
  FROM walk w
  JOIN replies n ON n.id = w.node_id
  WHERE w.hops = (SELECT MAX(v.hops) FROM walk v WHERE v.reply_id = w.reply_id)
)
"""

REPLY_ANCESTOR_PAIRS = (
    _REPLY_WALK
    + """
SELECT reply_id, node_id AS ancestor_id, CAST(hops AS INTEGER) AS hops
FROM walk WHERE hops >= 1
"""
)

REPLY_DEPTHS = (
    _REPLY_WALK
    + """
SELECT reply_id,
       CASE WHEN next_exists THEN NULL ELSE CAST(hops AS INTEGER) END AS depth,
       CASE WHEN next_exists THEN NULL ELSE node_id END AS root_id,
       (next_id IS NOT NULL AND NOT next_exists) AS missing_parent
FROM walk_end
"""
)

REPLY_CYCLES = (
    _REPLY_WALK
    + """
SELECT reply_id, CAST(hops + 1 AS INTEGER) AS cycle_length, list_min(path) AS cycle_id
FROM walk_end WHERE next_exists AND next_id = reply_id
"""
)

REPLY_DESCENDANT_COUNTS = (
    _REPLY_WALK
    + """
SELECT r.id AS reply_id,
       (SELECT COUNT(*) FROM replies c WHERE c.parent_reply_id = r.id) AS direct_children,
       (SELECT COUNT(DISTINCT w.reply_id) FROM walk w WHERE w.node_id = r.id AND w.hops >= 1) AS descendants
FROM replies r
"""
)

THREAD_SHAPE_PER_QUESTION = (
    _REPLY_WALK
    + """
, depths AS (
  SELECT reply_id, CASE WHEN next_exists THEN NULL ELSE CAST(hops AS INTEGER) END AS depth FROM walk_end
)
SELECT r.question_id,
       COUNT(*) AS num_replies,
       COUNT(*) FILTER (WHERE r.parent_reply_id IS NULL) AS top_level,
       MAX(d.depth) AS max_depth,
       COUNT(*) FILTER (
         WHERE (r.parent_reply_id IS NOT NULL AND p.id IS NULL)
            OR p.question_id <> r.question_id
            OR d.depth IS NULL
       ) AS broken
FROM replies r
LEFT JOIN replies p ON p.id = r.parent_reply_id
LEFT JOIN depths d ON d.reply_id = r.id
GROUP BY r.question_id
"""
)

# Reading order: a reply's path read from its root is its sort key, since a
# prefix sorts before its extensions and siblings compare by id.
REPLY_THREAD_ORDER = (
    _REPLY_WALK
    + """
SELECT reply_id, node_id AS root_id, CAST(hops AS INTEGER) AS depth,
       CAST(ROW_NUMBER() OVER (PARTITION BY node_id ORDER BY list_reverse(path)) - 1 AS BIGINT) AS position
FROM walk_end WHERE NOT next_exists
"""
)

# Components by reachability over the undirected user edges.
USER_REPLY_COMPONENTS = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT c.user_id AS src, p.user_id AS dst
  FROM replies c JOIN replies p ON p.id = c.parent_reply_id
  WHERE c.user_id IS NOT NULL AND p.user_id IS NOT NULL
),
both_ways AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
reach(node, other) AS (
  SELECT DISTINCT src, src FROM both_ways
  UNION
  SELECT r.node, b.dst FROM reach r JOIN both_ways b ON b.src = r.other
),
labelled AS (SELECT node, MIN(other) AS component_id FROM reach GROUP BY node)
SELECT node AS user_id, component_id,
       COUNT(*) OVER (PARTITION BY component_id) AS component_size
FROM labelled
"""
