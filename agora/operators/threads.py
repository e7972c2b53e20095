"""Reply threads as a graph: depths, loops, ancestors, sub-thread sizes, reading order, user components.

Each reply has at most one parent, so parent links form a functional graph:
trees, plus the odd loop (a self-parent, two replies naming each other). The
walks here use pointer doubling: every round a reply's pointer jumps to its
pointer's pointer, so a thread of depth D is resolved in about log2(D)
rounds of one equi-join each, never D rounds and never a per-thread task.

Every round's state is checkpointed to the session's checkpoint folder, which
cuts the lineage (the plan would otherwise grow with each round) and lets a
lost executor's work be recovered from shared storage rather than recomputed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.components import connected_components
from agora.functions.ordering import running_totals
from agora.operators.metrics import edge_counts


def _settle(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def reply_links(replies: DataFrame) -> DataFrame:
    """``(id, parent, parent_exists)``: one row per reply id and its stored parent.

    Should an id repeat, its lowest stored parent is used so the walk stays a
    function of the id.
    """
    nodes = replies.groupBy("id").agg(F.min("parent_reply_id").alias("parent")).filter(
        F.col("id").isNotNull()
    )
    ids = nodes.select(F.col("id").alias("parent"), F.lit(True).alias("parent_exists"))
    # Most replies are top-level. They go round the join, whose null key would
    # bring them all to one task.
    below = nodes.filter(F.col("parent").isNotNull()).join(ids, "parent", "left")
    top = nodes.filter(F.col("parent").isNull()).withColumn("parent_exists", F.lit(False))
    return below.select(
        "id", "parent", F.coalesce("parent_exists", F.lit(False)).alias("parent_exists")
    ).unionByName(top)


def reply_depths(replies: DataFrame) -> DataFrame:
    """``(reply_id, depth, root_id, missing_parent)`` for every reply.

    The walk follows parent links through existing replies and stops at a
    reply whose parent is null or missing: that reply is the root. Replies on
    or below a loop never stop and get null depth and root.
    """
    state, _ = _resolve_roots(reply_links(replies))
    return state.select(
        F.col("id").alias("reply_id"),
        F.col("depth").cast("int").alias("depth"),
        F.col("root").alias("root_id"),
        F.coalesce("missing", F.lit(False)).alias("missing_parent"),
    )


def _resolve_roots(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(id, ptr, root, missing, depth, position)`` of all links, and the ids on or below loops.

    ``depth`` counts the steps up to the root and ``position`` adds up their ``step``,
    if the links have one. Both are null for replies whose walk never ends.
    """
    step = F.col("step") if "step" in links.columns else F.lit(None)
    up = F.col("parent_exists")
    first = _settle(
        links.select(
            "id",
            F.when(up, F.col("parent")).alias("ptr"),
            F.when(~up, F.col("id")).alias("root"),
            F.when(~up, F.col("parent").isNotNull()).alias("missing"),
            up.cast("bigint").alias("depth"),
            F.when(up, step).otherwise(F.lit(0)).cast("bigint").alias("position"),
        )
    )
    # Finished replies are kept in checkpointed pieces and never rewritten;
    # each round rewrites only the replies still walking.
    finished_pieces = [first.filter(F.col("root").isNotNull())]
    active = first.filter(F.col("root").isNull())
    while not active.isEmpty():
        state = reduce(lambda a, b: a.unionByName(b), finished_pieces + [active])
        target = state.select(F.col("id").alias("ptr"), *[F.col(c).alias(f"t_{c}") for c in state.columns[1:]])
        moved = _settle(
            active.join(target, "ptr", "inner").select(
                "id",
                F.col("t_ptr").alias("ptr"),
                F.col("t_root").alias("root"),
                F.col("t_missing").alias("missing"),
                (F.col("depth") + F.col("t_depth")).alias("depth"),
                (F.col("position") + F.col("t_position")).alias("position"),
            )
        )
        newly = moved.filter(F.col("root").isNotNull())
        active = moved.filter(F.col("root").isNull())
        # A round that finishes nobody proves that the rest never finish: any
        # finite chain holds a reply at every depth up to its own.
        if newly.isEmpty():
            break
        finished_pieces.append(newly)
    endless = active.withColumns({c: F.lit(None).cast("bigint") for c in ("depth", "position")})
    state = reduce(lambda a, b: a.unionByName(b), finished_pieces + [endless])
    return state, active.select("id")


def reply_cycles(replies: DataFrame) -> DataFrame:
    """``(reply_id, cycle_length, cycle_id)`` for every reply lying on a loop.

    Replies whose walk never ends jump twice as far in every round and carry the
    smallest id seen along the way. Once a round finds no smaller id and lands on
    as many replies as the one before, these are the loop members, and the id is
    the lowest of their loop; so the longest loop sets the number of rounds.
    Replies that merely lead into a loop are not listed.
    """
    _, looping = _resolve_roots(reply_links(replies))
    links = reply_links(replies).join(looping, "id", "left_semi")
    state = _settle(links.select("id", F.col("parent").alias("ptr"), F.col("parent").alias("low")))
    lower, landed, before = True, state.agg(F.count_distinct("ptr")).first()[0], 0
    while lower or landed != before:
        target = state.select(
            F.col("id").alias("ptr"), F.col("ptr").alias("t_ptr"), F.col("low").alias("t_low")
        )
        moved = _settle(
            state.join(target, "ptr", "inner").select(
                "id",
                F.col("t_ptr").alias("ptr"),
                F.least("low", "t_low").alias("low"),
                (F.col("t_low") < F.col("low")).alias("lower"),
            )
        )
        before = landed
        lower, landed = moved.agg(F.coalesce(F.max("lower"), F.lit(False)), F.count_distinct("ptr")).first()
        state = moved.drop("lower")
    members = state.select(F.col("ptr").alias("id")).distinct()
    on_loop = state.join(members, "id", "left_semi").select("id", F.col("low").alias("cycle_id"))
    lengths = on_loop.groupBy("cycle_id").agg(F.count(F.lit(1)).cast("int").alias("cycle_length"))
    return on_loop.join(lengths, "cycle_id", "inner").select(
        F.col("id").alias("reply_id"), "cycle_length", "cycle_id"
    )


def reply_ancestor_pairs(replies: DataFrame) -> DataFrame:
    """``(reply_id, ancestor_id, hops)``: every reply with each ancestor at its least distance.

    Pairs up to 2^k hops are extended to 2^(k+1) by joining each reply's
    2^k-th ancestor with that ancestor's own pairs. A reply stops growing once
    a doubling adds nothing new, which proves its walk has ended or started to
    repeat; the pairs never include a reply with itself.
    """
    links = reply_links(replies).filter("parent_exists")
    jump = _settle(links.select("id", F.col("parent").alias("ptr")))
    # Each round's new pairs are checkpointed once and kept as their own
    # piece, so no round rewrites the pairs found before it.
    pieces = [
        _settle(
            links.filter(F.col("id") != F.col("parent")).select(
                F.col("id").alias("reply_id"),
                F.col("parent").alias("ancestor_id"),
                F.lit(1).cast("bigint").alias("hops"),
            )
        )
    ]
    span = 1
    while True:
        pairs = reduce(lambda a, b: a.unionByName(b), pieces)
        later = jump.join(
            pairs.select(
                F.col("reply_id").alias("ptr"), "ancestor_id", F.col("hops").alias("__h")
            ),
            "ptr",
            "inner",
        ).select(
            F.col("id").alias("reply_id"),
            "ancestor_id",
            (F.col("__h") + F.lit(span)).alias("hops"),
        ).filter(F.col("reply_id") != F.col("ancestor_id"))
        fresh = later.join(pairs, ["reply_id", "ancestor_id"], "left_anti")
        fresh = _settle(fresh.groupBy("reply_id", "ancestor_id").agg(F.min("hops").alias("hops")))
        if fresh.isEmpty():
            break
        pieces.append(fresh)
        target = jump.select(F.col("id").alias("ptr"), F.col("ptr").alias("t_ptr"))
        growing = fresh.select(F.col("reply_id").alias("id")).distinct()
        jump = _settle(
            jump.join(growing, "id", "left_semi").join(target, "ptr", "inner").select(
                "id", F.col("t_ptr").alias("ptr")
            )
        )
        span *= 2
    pairs = reduce(lambda a, b: a.unionByName(b), pieces)
    return pairs.select("reply_id", "ancestor_id", F.col("hops").cast("int").alias("hops"))


def _counts_below(replies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(id, descendants)`` of replies in threads that have answers, and the ids on or below loops.

    In each round a reply hands the number of replies it has met to the ancestor that
    its pointer has reached, then the pointer jumps twice as far: round k counts
    those 2^k to 2^(k+1) - 1 steps below. Only replies whose walk goes on are kept.
    """
    links = reply_links(replies).filter("parent_exists")
    active = _settle(links.select("id", F.col("parent").alias("ptr"), F.lit(1).cast("bigint").alias("met")))
    pieces, before, left = [], None, active.count()
    # A round that finishes nobody leaves only replies on or below loops.
    while left and left != before:
        pieces.append(_settle(active.groupBy(F.col("ptr").alias("id")).agg(F.sum("met").alias("more"))))
        target = active.select(F.col("id").alias("ptr"), F.col("ptr").alias("next"))
        active = _settle(
            active.join(target, "ptr", "inner")
            .join(pieces[-1], "id", "left")
            .select("id", F.col("next").alias("ptr"), (F.col("met") + F.coalesce("more", F.lit(0))).alias("met"))
        )
        before, left = left, active.count()
    looping = active.select("id")
    if not pieces:
        return active.select("id", F.col("met").alias("descendants")), looping
    found = reduce(lambda a, b: a.union(b), pieces).join(looping, "id", "left_anti")
    return found.groupBy("id").agg(F.sum("more").alias("descendants")), looping


def reply_descendant_counts(replies: DataFrame) -> DataFrame:
    """``(reply_id, direct_children, descendants)`` for every reply.

    Descendants are the distinct replies that reach this one by walking
    parent links; loop members count each other, never themselves.

    Threads are added up without building pairs; only on and below loops, where
    a walk meets the same reply again and again, are pairs built.
    """
    ids = replies.select(F.col("id").alias("reply_id")).filter(F.col("reply_id").isNotNull())
    children = edge_counts(replies.filter(F.col("parent_reply_id").isNotNull()), "parent_reply_id", "direct_children")
    below, looping = _counts_below(replies)
    if not looping.isEmpty():
        pairs = reply_ancestor_pairs(replies.join(looping, "id", "left_semi"))
        below = below.union(edge_counts(pairs, "ancestor_id", "descendants"))
    return (
        ids.join(children.withColumnRenamed("parent_reply_id", "reply_id"), "reply_id", "left")
        .join(below.withColumnRenamed("id", "reply_id"), "reply_id", "left")
        .select(
            "reply_id",
            F.coalesce("direct_children", F.lit(0)).cast("bigint").alias("direct_children"),
            F.coalesce("descendants", F.lit(0)).cast("bigint").alias("descendants"),
        )
    )


def reply_thread_order(replies: DataFrame) -> DataFrame:
    """``(reply_id, root_id, depth, position)``: where each reply falls when its thread is read.

    A thread is read depth-first from its root, which has position 0: every
    reply is followed by its whole sub-thread before its next sibling, and
    siblings come in ascending id order. Replies on or below a loop belong to
    no thread and are not listed.

    A reply comes after its parent, its elder siblings and all below these. What it
    has to pass so from its parent is known from the sizes of sub-threads, and a walk
    to the root adds it up. So the deepest thread sets the number of rounds, not the
    largest, and siblings are added up in one distributed sort.
    """
    links = _settle(reply_links(replies))
    below, _ = _counts_below(replies)
    size = (1 + F.coalesce("descendants", F.lit(0))).alias("size")
    children = links.filter("parent_exists").join(below, "id", "left").select("parent", "id", size)
    children = running_totals(children, ["parent", "id"], "size", "passed")
    eldest = _settle(children.groupBy("parent").agg(F.min("passed").alias("start")))
    steps = children.join(eldest, "parent").select("id", (1 + F.col("passed") - F.col("start")).alias("step"))
    state, _ = _resolve_roots(links.join(steps, "id", "left"))
    return state.filter(F.col("root").isNotNull()).select(
        F.col("id").alias("reply_id"), F.col("root").alias("root_id"), F.col("depth").cast("int").alias("depth"), "position"
    )


def thread_shape_per_question(replies: DataFrame) -> DataFrame:
    """Per question id found in replies: size, top-level replies, deepest nesting, broken links.

    A reply is broken when its parent is missing, sits in another question,
    or when its walk never ends (on or below a loop); each counts once.
    """
    depths = reply_depths(replies).select(F.col("reply_id").alias("id"), "depth")
    parents = replies.select(
        F.col("id").alias("parent_reply_id"), F.col("question_id").alias("parent_question_id")
    ).dropDuplicates(["parent_reply_id"])
    links = replies.select("id", "question_id", "parent_reply_id")
    below = links.filter(F.col("parent_reply_id").isNotNull()).join(parents, "parent_reply_id", "left")
    top = links.filter(F.col("parent_reply_id").isNull())
    rows = below.unionByName(top, allowMissingColumns=True).join(depths, "id", "left")
    has_parent = F.col("parent_reply_id").isNotNull()
    missing = has_parent & F.col("parent_question_id").isNull()
    elsewhere = has_parent & F.col("parent_question_id").isNotNull() & (
        F.col("parent_question_id") != F.col("question_id")
    )
    broken = missing | elsewhere | F.col("depth").isNull()
    return rows.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("num_replies"),
        F.count(F.when(~has_parent, F.lit(1))).alias("top_level"),
        F.max("depth").cast("int").alias("max_depth"),
        F.count(F.when(broken, F.lit(1))).alias("broken"),
    )


def reply_user_edges(replies: DataFrame) -> DataFrame:
    """Undirected ``(src, dst)`` user pairs: each reply's author with its parent's author."""
    parents = replies.select(F.col("id").alias("parent_reply_id"), F.col("user_id").alias("parent_user"))
    linked = replies.select("parent_reply_id", "user_id").join(parents, "parent_reply_id", "inner")
    pairs = linked.select(F.col("user_id").alias("src"), F.col("parent_user").alias("dst"))
    both = pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.filter(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct()


def user_reply_components(replies: DataFrame) -> DataFrame:
    """``(user_id, component_id, component_size)`` for users linked by replying to each other."""
    labels = connected_components(reply_user_edges(replies))
    # Stored, so that the join can split the component that most users are in.
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size")).checkpoint()
    return labels.join(sizes, "label", "inner").select(
        F.col("node").alias("user_id"), F.col("label").alias("component_id"), "component_size"
    )
