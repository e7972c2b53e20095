"""Reply-thread walks checked against a plain Python walk of the parent links."""

from __future__ import annotations

import pytest

from agora.operators import threads
from agora.schema import SCHEMAS
from agora.sources.tables import read_table, table_path


def _links(rows):
    parent = {}
    for rid, _q, p, _u, _b in rows:
        if rid is None:
            continue
        parent[rid] = p if rid not in parent or (p is not None and (parent[rid] is None or p < parent[rid])) else parent[rid]
    return parent


def walk(parent, start):
    """Positions visited from ``start`` (excluding it) until the walk ends or repeats."""
    seen, order = set(), []
    node = start
    while True:
        nxt = parent.get(node)
        if nxt is None or nxt not in parent:
            return order, False, node
        if nxt in seen:
            return order, True, None
        seen.add(nxt)
        order.append(nxt)
        node = nxt
        if node == start:
            return order, True, None


def brute_depths(rows):
    parent = _links(rows)
    out = {}
    for rid in parent:
        order, looped, end = walk(parent, rid)
        if looped:
            out[rid] = (None, None, False)
        else:
            out[rid] = (len(order), end, parent[end] is not None)
    return out


def brute_ancestors(rows):
    parent = _links(rows)
    pairs = {}
    for rid in parent:
        node, hops, seen = rid, 0, set()
        while True:
            nxt = parent.get(node)
            if nxt is None or nxt not in parent or nxt in seen:
                break
            hops += 1
            seen.add(nxt)
            if nxt != rid:
                pairs.setdefault((rid, nxt), hops)
            node = nxt
    return pairs


def brute_cycles(rows):
    parent = _links(rows)
    out = {}
    for rid in parent:
        order, looped, _ = walk(parent, rid)
        if looped and rid in order or (looped and parent.get(rid) == rid):
            cycle = [rid]
            node = parent[rid]
            while node != rid:
                cycle.append(node)
                node = parent[node]
            out[rid] = (len(cycle), min(cycle))
    return out


# Made-up threads for the test: a chain, a self-parent, a two-reply loop, a
# tail leading into a loop, a missing parent, a cross-question parent.
EDGE_REPLIES = [
    (1, 10, None, 1, "a"),
    (2, 10, 1, 2, "b"),
    (3, 10, 2, 3, "c"),
    (4, 10, 3, 1, "d"),
    (5, 11, 5, 2, "self"),
    (6, 11, 7, 3, "loop"),
    (7, 11, 6, 4, "loop"),
    (8, 11, 6, 5, "tail"),
    (9, 12, 99, 6, "orphan"),
    (10, 12, 9, 7, "under orphan"),
    (11, 13, 1, 8, "elsewhere"),
    (12, 13, 13, 9, "three-loop"),
    (13, 13, 14, 9, "three-loop"),
    (14, 13, 12, 9, "three-loop"),
]


def _replies(spark, data_root, source):
    if source == "edge":
        return spark.createDataFrame(EDGE_REPLIES, SCHEMAS["replies"])
    folder = str(data_root / source)
    return read_table(spark, table_path(folder, "replies"), "replies")


@pytest.mark.parametrize("source", ["edge", "sf0.01", "odd"])
def test_depths_match_walk(spark, data_root, source):
    replies = _replies(spark, data_root, source)
    rows = [tuple(r) for r in replies.collect()]
    got = {r.reply_id: (r.depth, r.root_id, r.missing_parent) for r in threads.reply_depths(replies).collect()}
    assert got == brute_depths(rows)


@pytest.mark.parametrize("source", ["edge", "sf0.01", "odd"])
def test_ancestor_pairs_match_walk(spark, data_root, source):
    replies = _replies(spark, data_root, source)
    rows = [tuple(r) for r in replies.collect()]
    got = {(r.reply_id, r.ancestor_id): r.hops for r in threads.reply_ancestor_pairs(replies).collect()}
    assert got == brute_ancestors(rows)


@pytest.mark.parametrize("source", ["edge", "sf0.01", "odd"])
def test_cycles_match_walk(spark, data_root, source):
    replies = _replies(spark, data_root, source)
    rows = [tuple(r) for r in replies.collect()]
    got = {r.reply_id: (r.cycle_length, r.cycle_id) for r in threads.reply_cycles(replies).collect()}
    assert got == brute_cycles(rows)


@pytest.mark.parametrize("source", ["edge", "sf0.01"])
def test_descendant_counts_match_walk(spark, data_root, source):
    replies = _replies(spark, data_root, source)
    rows = [tuple(r) for r in replies.collect()]
    below = {}
    for (_r, a), _h in brute_ancestors(rows).items():
        below[a] = below.get(a, 0) + 1
    children = {}
    for _rid, _q, p, _u, _b in rows:
        if p is not None:
            children[p] = children.get(p, 0) + 1
    want = {r[0]: (children.get(r[0], 0), below.get(r[0], 0)) for r in rows}
    got = {r.reply_id: (r.direct_children, r.descendants) for r in threads.reply_descendant_counts(replies).collect()}
    assert got == want


def test_edge_thread_shapes(spark):
    replies = spark.createDataFrame(EDGE_REPLIES, SCHEMAS["replies"])
    got = {r.question_id: tuple(r)[1:] for r in threads.thread_shape_per_question(replies).collect()}
    # question 10: a chain of four; 11: self-loop, two-loop and a tail, all
    # broken; 12: orphan and its child (depth 1); 13: a cross-question reply
    # at depth 1 plus a three-reply loop.
    assert got == {10: (4, 1, 3, 0), 11: (4, 0, None, 4), 12: (2, 0, 1, 1), 13: (4, 0, 1, 4)}


def test_edge_cycles(spark):
    replies = spark.createDataFrame(EDGE_REPLIES, SCHEMAS["replies"])
    got = {r.reply_id: (r.cycle_length, r.cycle_id) for r in threads.reply_cycles(replies).collect()}
    assert got == {5: (1, 5), 6: (2, 6), 7: (2, 6), 12: (3, 12), 13: (3, 12), 14: (3, 12)}


def brute_components(rows):
    users_of = {r[0]: r[3] for r in rows}
    adj = {}
    for rid, _q, p, u, _b in rows:
        if p is not None and p in users_of:
            v = users_of[p]
            adj.setdefault(u, set()).add(v)
            adj.setdefault(v, set()).add(u)
    out = {}
    for start in adj:
        if start in out:
            continue
        comp, stack = {start}, [start]
        while stack:
            for nxt in adj[stack.pop()]:
                if nxt not in comp:
                    comp.add(nxt)
                    stack.append(nxt)
        for node in comp:
            out[node] = (min(comp), len(comp))
    return out


@pytest.mark.parametrize("source", ["edge", "sf0.01", "odd"])
def test_user_components_match_search(spark, data_root, source):
    replies = _replies(spark, data_root, source)
    rows = [tuple(r) for r in replies.collect()]
    got = {r.user_id: (r.component_id, r.component_size) for r in threads.user_reply_components(replies).collect()}
    assert got == brute_components(rows)


def brute_thread_order(rows):
    """Depth-first reading order of every finite thread, siblings by ascending id."""
    parent = _links(rows)
    depths = brute_depths(rows)
    children = {}
    for rid, (depth, _root, _missing) in depths.items():
        if depth is not None and depth > 0:
            children.setdefault(parent[rid], []).append(rid)
    out = {}
    for rid, (depth, root, _missing) in depths.items():
        if depth != 0:
            continue
        position, stack = 0, [rid]
        while stack:
            node = stack.pop()
            out[node] = (root, depths[node][0], position)
            position += 1
            stack.extend(sorted(children.get(node, []), reverse=True))
    return out


@pytest.mark.parametrize("source", ["edge", "sf0.01", "odd"])
def test_thread_order_matches_walk(spark, data_root, source):
    replies = _replies(spark, data_root, source)
    rows = [tuple(r) for r in replies.collect()]
    got = {r.reply_id: (r.root_id, r.depth, r.position) for r in threads.reply_thread_order(replies).collect()}
    assert got == brute_thread_order(rows)


def test_edge_thread_order(spark):
    # Made-up thread for the test: root 1 with children 3 and 2; 2 has
    # children 5 and 4; 6 hangs under 3.
    rows = [
        (1, 1, None, 1, "root"),
        (3, 1, 1, 1, "x"),
        (2, 1, 1, 1, "x"),
        (5, 1, 2, 1, "x"),
        (4, 1, 2, 1, "x"),
        (6, 1, 3, 1, "x"),
    ]
    replies = spark.createDataFrame(rows, SCHEMAS["replies"])
    got = {r.reply_id: r.position for r in threads.reply_thread_order(replies).collect()}
    assert got == {1: 0, 2: 1, 4: 2, 5: 3, 3: 4, 6: 5}
