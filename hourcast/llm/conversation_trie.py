"""Prefix trie of conversations: which opening turns they share, and what sharing them would save.

A node is a distinct sequence of first turns; its members are the conversations
that begin with it. Conversations are first grouped by digests of whole blocks
of turns. Where all members of a block go the same way, its inner nodes follow
from the block alone; only blocks in which conversations part are looked at turn
by turn, once for each distinct block and not for each conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.llm.storage import written

#: Turns of a block.
BLOCK = 4
#: A node is named by two 64-bit sums over its turns and their places.
KEY = ("key1", "key2")
PARENT = ("parent1", "parent2")


def _turn_keys(place: Column, turn: Column) -> tuple[Column, Column]:
    """What a turn at a place adds to the key of every prefix that holds it."""
    return F.xxhash64(place, turn["a"], turn["b"]), F.xxhash64(turn["b"], place, turn["a"])


def _blocks(turns: DataFrame, size: int) -> DataFrame:
    """One row for every ``size`` turns of a conversation, with the keys of the prefixes before and after it."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", role.alias("role"),
        F.xxhash64(role, text).alias("a"), F.xxhash64(text, role).alias("b"), F.octet_length(text).cast("long").alias("bytes"),
    )
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "a", "b")
    placed = hashed.withColumn("place", F.row_number().over(in_order)).select(
        "conv_id", "place", F.struct("a", "b", "bytes").alias("turn"), F.expr(f"(place - 1) div {size}").alias("block")
    )
    one, two = _turn_keys(F.col("place"), F.col("turn"))
    digests = placed.groupBy("conv_id", "block").agg(
        F.sort_array(F.collect_list(F.struct("place", "turn"))).alias("turns"),
        F.bit_xor(one).alias("own1"), F.bit_xor(two).alias("own2"),
    )
    so_far = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, 0)
    return digests.withColumns({f"after{i}": F.bit_xor(f"own{i}").over(so_far) for i in (1, 2)}).select(
        "conv_id", "block", "turns", "after1", "after2",
        *[F.col(f"after{i}").bitwiseXOR(F.col(f"own{i}")).alias(f"before{i}") for i in (1, 2)],
    )


def _turn_by_turn(blocks: DataFrame, *keep: str) -> DataFrame:
    """The node of every turn of the given blocks: depth, key, parent's key and the bytes of its last text."""
    def node(state: Column, turn: Column) -> Column:
        one, two = _turn_keys(turn["place"], turn["turn"])
        last = F.element_at(state, -1)
        return F.concat(state, F.array(F.struct(
            turn["place"].cast("long").alias("depth"),
            last["key1"].bitwiseXOR(one).alias("key1"), last["key2"].bitwiseXOR(two).alias("key2"),
            last["key1"].alias("parent1"), last["key2"].alias("parent2"), turn["turn"]["bytes"].alias("bytes"),
        )))

    nothing = F.lit(0).cast("long")
    start = F.array(F.struct(
        nothing.alias("depth"), F.col("before1").alias("key1"), F.col("before2").alias("key2"),
        nothing.alias("parent1"), nothing.alias("parent2"), nothing.alias("bytes"),
    ))
    nodes = F.aggregate("turns", start, node)
    return blocks.select(*keep, F.explode(F.slice(nodes, F.lit(2), F.size("turns"))).alias("n")).select(*keep, "n.*")


def _nodes(blocks: DataFrame) -> DataFrame:
    """Every node below the root with its members' number and least id, from distinct conversations of weight ``n``."""
    edges = blocks.groupBy("block", "before1", "before2", "after1", "after2").agg(
        F.sum("n").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.any_value("turns").alias("turns")
    )
    ways = edges.groupBy("before1", "before2").agg(F.count("*").alias("ways"))
    edges = edges.join(ways, ["before1", "before2"])
    alone = _turn_by_turn(edges.where("ways = 1"), "n_convs", "conv_id")
    parting = _turn_by_turn(edges.where("ways > 1"), "n_convs", "conv_id").groupBy("depth", *KEY, *PARENT, "bytes").agg(
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id")
    )
    return alone.unionByName(parting)


def _with_subtrees(nodes: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add the leaves and the savings of every node's subtree.

    Each node counts for the conversation that names it, whose nodes form the
    lower end of its path. So a node's subtree holds, of every conversation
    through it, either all of these nodes or those from this node down, and
    one sum over the paths replaces a walk up the levels of the trie.
    """
    downward = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    nodes = nodes.withColumns({"leaf": F.expr("cast(n_children = 0 as long)"), "saving": F.expr("(n_convs - 1) * bytes")})
    nodes = nodes.withColumns({"own_leaves": F.sum("leaf").over(downward), "own_saving": F.sum("saving").over(downward)})
    chains = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("top"), F.sum("leaf").alias("leaves"), F.sum("saving").alias("saving")
    )
    upper = _turn_by_turn(blocks, "conv_id").join(chains, "conv_id").where("depth < top")
    above = upper.groupBy(*KEY).agg(F.sum("leaves").alias("more_leaves"), F.sum("saving").alias("more_saving"))
    everything = chains.where("top > 0").agg(F.sum("leaves").alias("more_leaves"), F.sum("saving").alias("more_saving"))
    above = above.unionByName(everything.select(*[F.lit(0).cast("long").alias(k) for k in KEY], "*"))
    return nodes.join(above, list(KEY), "left").withColumns({
        "n_leaves": F.expr("own_leaves + coalesce(more_leaves, 0)"),
        "saved_bytes": F.expr("own_saving + coalesce(more_saving, 0)"),
    })


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node at which every conversation ends.

    ``turns`` needs ``conv_id`` (integer), ``turn``, ``role`` and ``text``;
    other columns are ignored. Turns are taken in the order of ``turn``, a null
    first; equal numbers are ordered by role, then in a fixed order of their
    texts. Null roles and texts are empty ones. ``conversations`` may list more
    ``conv_id``s, for conversations without turns; a row without an id is left
    out. Repeated rows are repeated turns.

    Nodes: ``key1``, ``key2``; ``conv_id``, the least member, whose first
    ``depth`` turns spell the node out; ``parent_conv_id``, the parent's (null
    for the root); ``n_convs`` members; ``n_children``; ``n_leaves``, childless
    nodes in the subtree; ``saved_bytes``, text that the subtree's members
    repeat. Ends: ``conv_id``, ``depth``, ``key1``, ``key2``. Without any
    conversation both are empty.
    """
    blocks = written(_blocks(turns, block), "conversation-blocks")
    last = F.max(F.struct("block", F.element_at("turns", -1)["place"].cast("long").alias("depth"), "after1", "after2")).alias("l")
    ends = blocks.groupBy("conv_id").agg(last).select(
        "conv_id", "l.depth", F.col("l.after1").alias("key1"), F.col("l.after2").alias("key2")
    )
    if conversations is not None:
        listed = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
        none = listed.join(ends, "conv_id", "left_anti")
        ends = ends.unionByName(none.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in ("depth", *KEY)]))
    ends = written(ends, "conversation-ends")

    same = ends.where("depth > 0").groupBy("depth", *KEY).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n"))
    distinct = written(blocks.join(same.select("conv_id", "n"), "conv_id"), "distinct-conversations")
    root = ends.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0").select(
        "n_convs", "conv_id", *[F.lit(0).cast("long").alias(c) for c in ("depth", *KEY, *PARENT, "bytes")]
    )
    nodes = written(_nodes(distinct).unionByName(root), "trie-nodes")
    children = nodes.where("depth > 0").groupBy(*[F.col(p).alias(k) for p, k in zip(PARENT, KEY)]).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, list(KEY), "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
    nodes = written(nodes, "trie-nodes-with-children")
    parents = nodes.where("n_children > 0").select(*[F.col(k).alias(p) for p, k in zip(PARENT, KEY)], F.col("conv_id").alias("parent_conv_id"))
    full = _with_subtrees(nodes, distinct).join(parents, list(PARENT), "left")
    return full.select(
        *KEY, "conv_id", "depth", F.expr("if(depth > 0, parent_conv_id, null)").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_bytes",
    ), ends
