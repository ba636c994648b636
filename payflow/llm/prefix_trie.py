"""The trie of conversation prefixes: which conversations begin alike, and what sharing their beginnings saves.

Nodes are found by hashing prefixes. Totals over subtrees come from an Euler tour: every node has an arc that
enters and one that leaves it, each arc knows the next, and the weights of all arcs from one on are summed by
list ranking. A subtree's total is the difference between its two arcs. No step gathers a conversation, a
node's children or its members: what must be in order is cut into slices, and a few edge rows join these.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from payflow.llm.common import stored

NODE = ["depth", "k1", "k2"]
#: Ids of members that are written as one text before they are hashed.
IDS_A_TEXT = 4096


def _sliced(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Rows dealt to tasks by ranges of `order`; `slice` numbers the ranges. Stored, so that slices stay as they are."""
    return stored(rows.repartitionByRange(*order).withColumn("slice", F.spark_partition_id()), name)


def _with_carry(rows: DataFrame, carries: list[tuple], columns: str) -> DataFrame:
    """Join what groups bring along from earlier slices: one row at most for each slice."""
    small = rows.sparkSession.createDataFrame(carries, f"slice int, conv_id long, {columns}")
    return rows.join(F.broadcast(small), ["slice", "conv_id"], "left")


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row for each prefix of each conversation: conv_id, depth, its keys, those of its parent, bytes of its last text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.xxhash64(F.lit(1), role, text).alias("h1"), F.xxhash64(F.lit(2), text, role).alias("h2"),
        F.octet_length(text).cast("long").alias("bytes"))
    order = [F.col("turn").asc_nulls_first(), F.col("h1"), F.col("h2")]
    rows = _sliced(rows, [F.col("conv_id"), *order], "turns")
    here = Window.partitionBy("slice", "conv_id").orderBy(*order)
    rows = rows.withColumn("depth", F.row_number().over(here).cast("long"))

    def edges(last: list[str]) -> list[Row]:
        found = rows.groupBy("slice").agg(F.min("conv_id").alias("first"), F.max(F.struct("conv_id", *last)).alias("last"))
        return found.orderBy("slice").collect()

    carries, before = [], None
    for edge in edges(["depth"]):
        last, carried = edge["last"], 0
        if before and before[0] == edge["first"]:
            carried = before[1]
            carries.append((edge["slice"], edge["first"], carried))
        before = last["conv_id"], last["depth"] + (carried if last["conv_id"] == edge["first"] else 0)
    rows = _with_carry(rows, carries, "earlier long").withColumn("depth", F.col("depth") + F.coalesce("earlier", F.lit(0)))

    # A prefix's keys combine the hashes of all its turns with their places.
    own = {"c1": F.xxhash64("depth", "h1", "h2"), "c2": F.xxhash64("h2", "depth", "h1")}
    rows = rows.withColumns(own).withColumns({"k1": F.bit_xor("c1").over(here), "k2": F.bit_xor("c2").over(here)})
    carries, before = [], None
    for edge in edges(["depth", "k1", "k2"]):
        last, carried = edge["last"], (0, 0)
        if before and before[0] == edge["first"]:
            carried = before[1]
            carries.append((edge["slice"], edge["first"], *carried))
        kept = carried if last["conv_id"] == edge["first"] else (0, 0)
        before = last["conv_id"], (last["k1"] ^ kept[0], last["k2"] ^ kept[1])
    rows = _with_carry(rows.drop("earlier"), carries, "e1 long, e2 long")
    keys = {k: F.col(k).bitwiseXOR(F.coalesce(e, F.lit(0))) for k, e in (("k1", "e1"), ("k2", "e2"))}
    return rows.withColumns(keys).select("conv_id", *NODE, F.col("k1").bitwiseXOR(F.col("c1")).alias("p1"), F.col("k2").bitwiseXOR(F.col("c2")).alias("p2"), "bytes")


def _ends(prefixes: DataFrame, ids: DataFrame) -> DataFrame:
    """For each node where conversations end, the SHA-256 of their ids in ascending order, joined by commas."""
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("node"))
    ends = ids.join(last, "conv_id", "left").select("conv_id", *[F.coalesce(f"node.{c}", F.lit(0)).alias(c) for c in NODE])
    texts = ends.groupBy(*NODE, F.floor(F.col("conv_id") / IDS_A_TEXT).alias("part")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        for batch in batches:
            done = []
            for *node, text in zip(*(c.to_pylist() for c in batch.columns)):
                if node == now:
                    state.update(b",")
                else:
                    if now:
                        done.append((*now, state.hexdigest()))
                    now, state = node, hashlib.sha256()
                state.update(text.encode())
            if done:
                yield _batch(done)
        if now:
            yield _batch([(*now, state.hexdigest())])

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], [*NODE, "ends_sha256"])

    ordered = texts.repartition(*NODE).sortWithinPartitions(*NODE, "part").select(*NODE, "text")
    return ordered.mapInArrow(hashed, "depth long, k1 long, k2 long, ends_sha256 string")


def _families(nodes: DataFrame) -> DataFrame:
    """Each node once as head of its family and once among its parent's children, with its parent and the next in the family."""
    heads = nodes.select(*NODE, F.lit(0).alias("child"), "conv_id", "node")
    children = nodes.where("depth > 0").select((F.col("depth") - 1).alias("depth"), F.col("p1").alias("k1"), F.col("p2").alias("k2"),
                                               F.lit(1).alias("child"), "conv_id", "node")
    order = [*NODE, "child", "conv_id"]
    rows = _sliced(heads.union(children), [F.col(c) for c in order], "families")
    here = Window.partitionBy("slice", *NODE).orderBy("child", "conv_id")
    rows = rows.withColumns({"next": F.lead("node").over(here), "head": F.first(F.struct("child", "conv_id", "node")).over(here)})
    edges = rows.groupBy("slice").agg(F.min(F.struct(*order, "node")).alias("first"), F.max(F.struct(*order, "node", "head")).alias("last"))
    heads_of, nexts, before = [], [], None
    for edge in edges.orderBy("slice").collect():
        first, last = edge["first"], edge["last"]
        head = last["head"]
        if before and before[0][:3] == first[:3]:
            nexts.append((before[2], before[0]["child"], before[0]["node"], first["node"]))
            heads_of.append((edge["slice"], *first[:3], before[1]["conv_id"], before[1]["node"]))
            if last[:3] == first[:3]:
                head = before[1]
        before = last, head, edge["slice"]
    spark = nodes.sparkSession
    heads_of = spark.createDataFrame(heads_of, "slice int, depth long, k1 long, k2 long, head_conv long, head_node long")
    nexts = spark.createDataFrame(nexts, "slice int, child int, node long, next_slice long")
    rows = rows.join(F.broadcast(heads_of), ["slice", *NODE], "left").join(F.broadcast(nexts), ["slice", "child", "node"], "left")
    return rows.select("child", "node", F.coalesce("next", "next_slice").alias("next"), F.coalesce("head_conv", "head.conv_id").alias("parent_conv_id"),
                       F.coalesce("head_node", "head.node").alias("parent"))


ARC = "arc long, leaves long, saved long"


def _rank_here(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums from each arc to the end of the list, by pointer jumping in memory."""
    held = list(batches)
    if not held:
        return
    table = pa.Table.from_batches(held)
    arcs, sums = table["arc"].to_numpy(), np.stack([table["leaves"].to_numpy(), table["saved"].to_numpy()])
    order = np.argsort(arcs)
    place = {arc: i for i, arc in enumerate(arcs.tolist())}
    end = len(arcs)
    after = np.array([place.get(a, end) for a in table["next"].to_pylist()] + [end])
    sums = np.concatenate([sums, np.zeros((2, 1), np.int64)], axis=1)
    while (after != end).any():
        sums, after = sums + sums[:, after], after[after]
    yield pa.RecordBatch.from_arrays([pa.array(arcs[order]), pa.array(sums[0][order]), pa.array(sums[1][order])], ["arc", "leaves", "saved"])


def sums_to_end(arcs: DataFrame, gap: int = 16, most_here: int = 1 << 16) -> DataFrame:
    """List ranking: for each arc the sums of `leaves` and `saved` from it to the end of the list.

    `arcs` is one linked list (arc, next, leaves, saved) in any order; `next` is null at its end. One arc
    in `gap` is chosen by its hash. All others walk to the next chosen one, doubling their steps; then the
    chosen ones are ranked in the same way, until at most `most_here` are left for one task.
    """
    if arcs.count() <= most_here:
        return arcs.repartition(1).mapInArrow(_rank_here, ARC)

    def chosen(arc: str) -> Column:
        return F.pmod(F.xxhash64(arc, F.lit(gap)), F.lit(gap)) == 0

    walks = arcs.withColumn("there", F.col("next").isNull() | chosen("next"))
    while not walks.where("not there").isEmpty():
        steps = walks.select(F.col("arc").alias("next"), F.col("next").alias("to"), *[F.col(c).alias(f"more_{c}") for c in ("leaves", "saved", "there")])
        further = walks.where("not there").drop("there").join(steps, "next").select(
            "arc", F.col("to").alias("next"), (F.col("leaves") + F.col("more_leaves")).alias("leaves"),
            (F.col("saved") + F.col("more_saved")).alias("saved"), F.col("more_there").alias("there"))
        walks = stored(walks.where("there").union(further), "walks")
    ranked = sums_to_end(walks.where(chosen("arc")).drop("there"), gap + 1, most_here)
    rest = ranked.select(F.col("arc").alias("next"), F.col("leaves").alias("more_leaves"), F.col("saved").alias("more_saved"))
    return walks.join(rest, "next", "left").select("arc", *[(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in ("leaves", "saved")])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, most_here: int = 1 << 16) -> DataFrame:
    """The trie of all conversations' prefixes, one row for each distinct sequence of first turns.

    `turns` has conv_id, turn, role and text. Turns follow each other by number, null first, equal numbers in
    a fixed order of their contents; null roles and texts are empty. `conversations` names further conv_ids,
    so that those without turns count too. Rows without conv_id are ignored; without any conversation there
    are no nodes. Other columns are ignored.

    Returns for each node: conv_id, its smallest member (a conversation that begins so); depth; parent_conv_id,
    the parent's conv_id, null for the root; n_convs, its members; n_children; n_leaves, nodes without children
    in its subtree, itself included; saved_tokens, the bytes that storing each shared turn of the subtree once
    would save; ends_sha256, a digest of the members that end there.
    """
    prefixes = stored(_prefixes(turns), "prefixes")
    ids = prefixes.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    ids = ids.distinct()
    inner = prefixes.groupBy(*NODE).agg(F.min("p1").alias("p1"), F.min("p2").alias("p2"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
                                        F.max("bytes").alias("bytes"))
    zero = F.lit(0).cast("long")
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        *[zero.alias(c) for c in (*NODE, "p1", "p2")], "conv_id", "n_convs", zero.alias("bytes"))
    nodes = inner.union(root).join(_ends(prefixes, ids), NODE, "left")
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")

    families = stored(_families(nodes), "tour")
    enter, leave = F.col("node") * 2, F.col("node") * 2 + 1
    entering = families.where("child = 0").join(nodes.select("node", ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved")), "node").select(
        enter.alias("arc"), F.coalesce(F.col("next") * 2, leave).alias("next"), F.col("next").isNull().cast("long").alias("leaves"), "saved")
    leaving = families.where("child = 1").select(leave.alias("arc"), F.coalesce(F.col("next") * 2, F.col("parent") * 2 + 1).alias("next"),
                                                 zero.alias("leaves"), zero.alias("saved"))
    last = nodes.where("depth = 0").select(leave.alias("arc"), F.lit(None).cast("long").alias("next"), zero.alias("leaves"), zero.alias("saved"))
    sums = sums_to_end(stored(entering.union(leaving).union(last), "arcs"), most_here=most_here)

    sign, none = F.when(F.col("arc") % 2 == 0, 1).otherwise(-1), F.lit(None).cast("long")
    children = families.where("child = 1")
    facts = (sums.select(F.floor(F.col("arc") / 2).alias("node"), (sign * F.col("leaves")).alias("n_leaves"), (sign * F.col("saved")).alias("saved_tokens"),
                         none.alias("parent_conv_id"), zero.alias("n_children"))
             .union(children.select("node", zero, zero, "parent_conv_id", zero))
             .union(children.select("parent", zero, zero, none, F.lit(1).cast("long"))))
    facts = facts.groupBy("node").agg(F.max("parent_conv_id").alias("parent_conv_id"), *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])
    return nodes.join(facts, "node").select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                                            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
