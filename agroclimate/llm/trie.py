"""The tree of shared conversation openings, for reuse of what a model has already read.

A node is a sequence of first turns, known by a 128-bit digest. Conversations are first grouped
by the digests at the ends of blocks of several turns. A block that follows its predecessor alone has the same
members throughout; only where several blocks part are the turns inside them compared.

Sums over subtrees need no walk from level to level. Every node belongs to one of the leaves below it, so that
the tree falls into chains. A subtree holds the lower part of its own chain and, as a whole, the
chains of all other leaves below.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F

from agroclimate.llm.common import shared_table

ROOT = xxhash.xxh3_128_digest(b"")
WALKS = "conv long, is_last boolean, before binary, after binary, depth long, nodes array<binary>, chars array<long>"
#: Ids in one piece of the list of conversations that end at a node.
IDS = 1 << 16


def gather_turns(
    rows: DataFrame, *, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """``conv`` and its ``turns`` (``role``, ``text``), by turn, null first, then by role and text.

    Null roles and texts become empty; rows without a conversation id are left out.
    """
    texts = (F.coalesce(F.col(name).cast("string"), F.lit("")).alias(to) for name, to in ((role_col, "role"), (text_col, "text")))
    turn = F.struct(F.col(turn_col).alias("turn"), *texts)
    gathered = rows.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("long").alias("conv"))
    turns = F.sort_array(F.collect_list(turn))
    return gathered.agg(turns.alias("t")).select("conv", F.transform("t", lambda t: t.dropFields("turn")).alias("turns"))


def openings(roles: list[str], texts: list[str]) -> Iterator[bytes]:
    """The digest of the first turn, of the first two, and so on."""
    state = xxhash.xxh3_128()
    for role, text in zip(roles, texts):
        for part in (role.encode(), text.encode()):
            state.update(len(part).to_bytes(8, "little"))
            state.update(part)
        yield state.digest()


def blocks_of_turns(conversations: DataFrame, block: int) -> DataFrame:
    """One row for each ``block`` turns: the digests before and after them and inside, and the texts' lengths.

    The last row of a conversation is marked; it may be shorter, and empty if there are no turns.
    """
    schema = pa.schema([
        ("conv", pa.int64()), ("is_last", pa.bool_()), ("before", pa.binary()), ("after", pa.binary()),
        ("depth", pa.int64()), ("nodes", pa.list_(pa.binary())), ("chars", pa.list_(pa.int64())),
    ])

    def walk(conv: int, turns: pa.StructScalar) -> Iterator[tuple]:
        roles, texts = (turns.values.field(name).to_pylist() for name in ("role", "text"))
        nodes, before = list(openings(roles, texts)), ROOT
        for at in range(0, max(1, len(nodes)), block):
            inside = nodes[at : at + block]
            after = inside[-1] if inside else ROOT
            yield conv, at + block >= len(nodes), before, after, at, inside, list(map(len, texts[at : at + block]))
            before = after

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for conv, turns in zip(batch.column(0).to_pylist(), batch.column(1)) for row in walk(conv, turns)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return conversations.select("conv", "turns").mapInArrow(run, WALKS)


def tree_nodes(walks: DataFrame) -> DataFrame:
    """``node``, ``parent``, ``depth``, ``chars`` of the last text, ``n_convs`` and the smallest ``conv`` of every node."""
    same = [F.first(name).alias(name) for name in ("before", "depth", "nodes", "chars")]
    members = [F.count("*").alias("n_convs"), F.min("conv").alias("conv")]
    blocks = shared_table(walks.where(F.size("nodes") > 0).groupBy("after").agg(*same, *members), "turn-blocks")
    single = blocks.groupBy("before").agg(F.count("*").alias("n"), F.first("after").alias("after")).where("n = 1")

    def turn(node: Column, k: Column) -> Column:
        parent = F.when(k == 0, F.col("before")).otherwise(F.get("nodes", k - 1))
        return F.struct(
            node.alias("node"), parent.alias("parent"), (F.col("depth") + k + 1).alias("depth"), F.get("chars", k).alias("chars")
        )

    turns = blocks.join(single.select("after", F.lit(True).alias("alone")), "after", "left").select(
        "alone", "n_convs", "conv", F.inline(F.transform("nodes", turn))
    )
    names = ["node", "parent", "depth", "chars", "n_convs", "conv"]
    parted = turns.where("alone IS NULL").groupBy("node").agg(
        *(F.first(name).alias(name) for name in names[1:4]), F.sum("n_convs").alias("n_convs"), F.min("conv").alias("conv")
    )
    top = walks.where("is_last").agg(*members).where("n_convs > 0")
    top = top.select(F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"),
                     F.lit(0).cast("long").alias("chars"), "n_convs", "conv")
    return turns.where("alone").select(*names).unionByName(parted).unionByName(top)


def digest_lists(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids ``conv`` of each ``node``, read piece by piece."""
    ids = F.transform(F.sort_array(F.collect_list("conv")), lambda conv: conv.cast("string"))
    pieces = ends.groupBy("node", F.floor(F.col("conv") / IDS).alias("piece")).agg(F.array_join(ids, ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for own, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if own == node:
                    state.update(b",")
                else:
                    if state:
                        done.append((node, state.hexdigest()))
                    node, state = own, hashlib.sha256()
                state.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*done))], ["node", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([state.hexdigest()])], ["node", "ends_sha256"])

    return pieces.repartition("node").sortWithinPartitions("node", "piece").mapInArrow(run, "node binary, ends_sha256 string")


def conversation_tree(conversations: DataFrame, block: int = 4) -> DataFrame:
    """Every distinct opening of ``conversations`` (``conv``, ``turns``: see :func:`gather_turns`), from the empty one on.

    Returns ``conv_id`` (the smallest that begins so), ``depth`` in turns, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` below, ``saved_tokens`` (characters below that need not be read again, as an
    earlier conversation shares them) and ``ends_sha256`` (a digest of the ids that end here). Conversations
    without turns belong to the root; no conversations give no rows.
    """
    walks = shared_table(blocks_of_turns(conversations, block), "conversation-blocks")
    nodes = shared_table(tree_nodes(walks), "tree-nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children")).where("node IS NOT NULL")

    leaves = nodes.join(children, "node", "left_anti").select("conv")
    paths = walks.join(leaves, "conv", "left_semi").select("conv", F.explode("nodes").alias("node"))
    paths = shared_table(paths.unionByName(leaves.select("conv", F.lit(ROOT).alias("node"))), "leaf-paths")
    owners = paths.groupBy("node").agg(F.min("conv").alias("leaf"), F.count("*").alias("n_leaves"))

    chain = Window.partitionBy("leaf")
    saved = (F.col("n_convs") - 1) * F.col("chars")
    held = nodes.join(owners, "node").withColumn("chain", F.sum(saved).over(chain))
    held = shared_table(held.withColumn("lower", F.sum(saved).over(chain.orderBy(F.desc("depth")))), "tree-chains")
    chains = held.groupBy(F.col("leaf").alias("conv")).agg(F.first("chain").alias("chain"))
    through = paths.join(chains, "conv").groupBy("node").agg(F.sum("chain").alias("through"))

    ends = digest_lists(walks.where("is_last").select("conv", F.col("after").alias("node")))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv").alias("parent_conv_id"))
    return (
        held.join(through, "node").join(children, "node", "left").join(ends, "node", "left").join(parents, "parent", "left")
        .select(
            F.col("conv").alias("conv_id"),
            "depth",
            "parent_conv_id",
            "n_convs",
            F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
            "n_leaves",
            (F.col("lower") + F.col("through") - F.col("chain")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
