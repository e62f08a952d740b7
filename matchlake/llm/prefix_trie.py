"""The tree of all openings that conversations have in common.

A node is a distinct sequence of first turns; its members are the
conversations that start with it. Turns are laid out in columns by position,
a block of them in a row, and one ROLLUP over these columns aggregates all
openings of the block together. Longer conversations continue in the next
block, whose rows are keyed by the node that the block before ended in. A
conversation that shares no further turn leaves after its block: what follows
is a chain of its own.

A node is named after its smallest member, which is then also the smallest
one of every deeper node on its own way. So each conversation names one
stretch of its way, and sums over a subtree are sums over the members of its
top, each of which adds what its own stretch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm.hot_keys import join_hot
from matchlake.llm.words import WORD_PATTERN
from matchlake.session import checkpointed

BLOCK_TURNS = 8
_TURNS = [f"t{k}" for k in range(1, BLOCK_TURNS + 1)]
#: Turn numbers that are sorted together: a conversation of any length is
#: numbered in parts.
SPAN_BITS = 12
#: Members whose ids are joined into one text at a time.
CHUNK_BITS = 16

OPENINGS = f"""
SELECT node, {", ".join(_TURNS)},
       {BLOCK_TURNS} - bit_count(grouping_id()) AS level,
       min(conv_id) AS conv_id, count(*) AS n_convs, max(length) AS longest,
       sum(own_tokens) AS own_tokens, sum(own_leaf) AS own_leaves, first(block) AS block
FROM {{rows}}
GROUP BY node, ROLLUP ({", ".join(_TURNS)})
"""


class Trie(NamedTuple):
    """``nodes`` (node, conv_id, depth, parent_conv_id, n_convs, n_children,
    n_leaves, saved_tokens), and the node that each conversation ends in as
    ``ends`` (node, conv_id)."""

    nodes: DataFrame
    ends: DataFrame


def with_positions(turns: DataFrame, *ties: str) -> DataFrame:
    """``turns`` (conv_id, turn, ...) with each turn's ``position`` in its
    conversation, from 1, and the conversation's ``length``. Turns without a
    number come first; equal numbers go by the columns ``ties``."""
    turns = turns.withColumn("span", F.coalesce(F.shiftright("turn", SPAN_BITS),
                                                F.lit(-2**63).cast("long")))
    whole = Window.partitionBy("conv_id")
    before = whole.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = turns.groupBy("conv_id", "span").agg(F.count(F.lit(1)).alias("size")).select(
        "conv_id", "span", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"),
        F.sum("size").over(whole).alias("length"))
    within = Window.partitionBy("conv_id", "span").orderBy(F.col("turn").asc_nulls_first(), *ties)
    return (turns.join(spans, ["conv_id", "span"])
            .withColumn("position", F.col("before") + F.row_number().over(within))
            .drop("span", "before"))


def _blocks(turns: DataFrame) -> DataFrame:
    """One row for each conversation and block: its turns as columns."""
    said = F.struct(
        F.unhex(F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text"))).alias("id"),
        F.regexp_count("text", F.lit(WORD_PATTERN)).alias("words"))
    narrow = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                          F.coalesce("text", F.lit("")).alias("text")).select(
        "conv_id", F.col("turn").cast("long"), said.alias("said"))
    slot = F.pmod(F.col("position") - 1, F.lit(BLOCK_TURNS))
    block = F.floor((F.col("position") - 1) / BLOCK_TURNS)
    return (with_positions(narrow, "said").groupBy("conv_id", block.alias("block"))
            .agg(F.first("length").alias("length"),
                 *[F.max(F.when(slot == k, F.col("said"))).alias(t) for k, t in enumerate(_TURNS)]))


def _way(level: Column | int) -> Column:
    """The name of the node ``level`` turns into a block."""
    level = level if isinstance(level, Column) else F.lit(level)
    turns = [F.coalesce(F.when(level > k, F.col(f"{t}.id")), F.lit(b""))
             for k, t in enumerate(_TURNS)]
    return F.when(level == 0, F.col("node")).otherwise(F.unhex(F.md5(F.concat("node", *turns))))


def _openings(rows: DataFrame) -> DataFrame:
    """All nodes of the given blocks; a block's start belongs to the block
    before it, or is the root."""
    last = F.element_at(F.array(*_TURNS), F.greatest("level", F.lit(1)))
    return (rows.sparkSession.sql(OPENINGS, rows=rows)
            .where((F.col("level") > 0) & last.isNotNull() | (F.col("level") == 0) & (F.col("block") == 0))
            .select(_way(F.col("level")).alias("node"),
                    F.when(F.col("level") > 0, _way(F.col("level") - 1)).alias("parent"),
                    (F.col("block") * BLOCK_TURNS + F.col("level")).alias("depth"), "conv_id",
                    "n_convs", "longest", "own_tokens", "own_leaves",
                    ((F.col("n_convs") - 1) * F.when(F.col("level") > 0, last["words"]).otherwise(0))
                    .alias("repeated")))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of ``turns`` (conv_id, turn, role, text), ordered by turn.

    ``conversations`` (conv_id) may name further conversations, which have no
    turns and end in the root. ``saved_tokens`` is what storing each node's
    last turn once saves: its words for every member but one, summed over the
    subtree.

    A null role or text counts as empty. Turns without a number come first;
    turns of one number are ordered by a digest, so repeated rows are repeated
    turns. Rows without conv_id belong to no conversation and are left out, and
    so are other columns. Without conversations there are no nodes.
    """
    turns = turns.where("conv_id IS NOT NULL")
    blocks = checkpointed(_blocks(turns))
    none = F.lit(0).cast("long")
    rows = blocks.where("block = 0")
    if conversations is not None:
        silent = (conversations.where("conv_id IS NOT NULL").select("conv_id").distinct()
                  .join(rows, "conv_id", "left_anti"))
        rows = rows.unionByName(silent.select("conv_id", none.alias("block"), none.alias("length")),
                                allowMissingColumns=True)
    rows = rows.withColumn("node", F.lit(b""))

    # Down: nodes and names, block by block, while turns are shared.
    shared, nodes, alone, block = [], [], [], 0
    while True:
        rows = checkpointed(rows.withColumns({"own_tokens": none, "own_leaf": none}))
        found = checkpointed(_openings(rows))
        end = (block + 1) * BLOCK_TURNS
        shared.append(rows)
        nodes.append(found)
        alone.append(found.where((F.col("depth") == end) & (F.col("n_convs") == 1)
                                 & (F.col("longest") > end)).select("conv_id", "depth"))
        going = (rows.where(F.col("length") > end).select("conv_id", _way(BLOCK_TURNS).alias("node"))
                 .join(alone[-1], "conv_id", "left_anti"))
        block += 1
        rows = checkpointed(blocks.where(F.col("block") == block).join(going, "conv_id"))
        if rows.isEmpty():
            break

    # Up: what each conversation's own stretch holds, summed over members.
    union = lambda frames: reduce(DataFrame.unionByName, frames)
    stretches = union(nodes).groupBy("conv_id").agg(
        F.sum("repeated").alias("own_tokens"),
        F.max(((F.col("n_convs") == 1) | (F.col("longest") == F.col("depth"))).cast("long"))
        .alias("own_leaf"))
    members = union(shared).drop("own_tokens", "own_leaf").join(stretches, "conv_id", "left")
    found = checkpointed(_openings(members))

    children = found.where("parent IS NOT NULL").groupBy("parent").agg(
        F.count(F.lit(1)).alias("n_children"))
    parents = checkpointed(children.join(found.select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent"))
    linked = (join_hot(found.where("parent IS NOT NULL"), parents.withColumnRenamed(
        "n_children", "siblings"), "parent", "siblings").drop("siblings")
        .unionByName(found.where("parent IS NULL"), allowMissingColumns=True)
        .join(parents.select(F.col("parent").alias("node"), "n_children"), "node", "left"))
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    goes_on = (F.col("n_convs") == 1) & (F.col("longest") > F.col("depth"))
    trie = linked.select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs",
        F.coalesce("n_children", goes_on.cast("long")).alias("n_children"),
        F.col("own_leaves").alias("n_leaves"),
        (F.coalesce("own_tokens", none) - F.coalesce(F.sum("repeated").over(above), none))
        .alias("saved_tokens"))
    ends = union(shared).where(F.col("length") <= (F.col("block") + 1) * BLOCK_TURNS).select(
        _way((F.col("length") - F.col("block") * BLOCK_TURNS)).alias("node"), "conv_id")

    # Conversations alone from some node on: one node for each further turn.
    name = F.unhex(F.md5(F.concat_ws(":", F.col("conv_id").cast("string"), F.col("depth"))))
    turn = F.explode(F.sequence(F.col("block") * BLOCK_TURNS + 1,
                                F.least("length", (F.col("block") + 1) * BLOCK_TURNS)))
    tails = (blocks.join(union(alone), "conv_id")
             .where(F.col("block") * BLOCK_TURNS >= F.col("depth"))
             .select("conv_id", "length", turn.alias("depth")))
    last = F.col("depth") == F.col("length")
    one = F.lit(1).cast("long")
    return Trie(
        trie.unionByName(tails.select(
            name.alias("node"), "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"),
            one.alias("n_convs"), (~last).cast("long").alias("n_children"),
            one.alias("n_leaves"), none.alias("saved_tokens"))),
        ends.unionByName(tails.where(last).select(name.alias("node"), "conv_id")))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's chunks, which come sorted by node."""
    node, digest = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])],
                                          ["node", "digest"])

    for batch in batches:
        for own, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if own == node:
                digest.update(b"," + ids.encode())
                continue
            if digest:
                yield done()
            node, digest = own, sha256(ids.encode())
    if digest:
        yield done()


def member_digests(ends: DataFrame) -> DataFrame:
    """For each node of ``ends`` (node, conv_id), the SHA-256 digest (hex) of
    its ids in ascending order, joined by commas. Ids are joined in chunks
    first, so that even a node with very many of them is read in few rows."""
    chunks = (ends.groupBy("node", F.shiftright("conv_id", CHUNK_BITS).alias("chunk"))
              .agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")),
                                            lambda i: i.cast("string")), ",").alias("ids")))
    return (chunks.repartition("node").sortWithinPartitions("node", "chunk").select("node", "ids")
            .mapInArrow(_digests, "node binary, digest string"))
