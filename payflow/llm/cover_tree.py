"""Exact near-duplicate links between embeddings, by a dual traversal of cover trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payflow.llm.common import stored
from payflow.llm.components import components

#: Distances are compared with this much room, so that rounding never prunes a pair.
ROOM = 1e-9
#: Pairs of nodes that one numpy pass compares.
CHUNK = 100_000


class CoverTree:
    """Nested levels over unit vectors. Each level halves the radius within which a node covers its points.

    A node is one of the points and is its own first child. `first[k][i]` to `first[k][i + 1]` are the
    children of node i of level k; `reach[k][i]` is the distance to its farthest descendant. The last
    level holds every point.
    """

    def __init__(self, points: np.ndarray, smallest: float) -> None:
        self.points = points
        members, radius = [np.arange(len(points))], 2.0
        self.nodes, self.reach, self.first = [np.zeros(1, np.int64)], [np.full(1, 2.0)], []
        while radius > smallest and len(members) < len(points):
            radius /= 2
            groups, counts = [], []
            for own in members:
                before = len(groups)
                groups += _cover(points, own, radius) if len(own) > 1 else [own]
                counts.append(len(groups) - before)
            members = groups
            self._level(np.array([g[0] for g in groups]), counts)
            self.reach.append(np.array([np.linalg.norm(points[g] - points[g[0]], axis=1).max() if len(g) > 1 else 0.0 for g in groups]))
        self._level(np.concatenate(members), [len(g) for g in members])
        self.reach.append(np.zeros(len(points)))

    def _level(self, nodes: np.ndarray, children: list[int]) -> None:
        self.nodes.append(nodes)
        self.first.append(np.cumsum([0, *children]))


def _cover(points: np.ndarray, own: np.ndarray, radius: float) -> list[np.ndarray]:
    """Deal points to nodes that lie within `radius` of them, each node's own point first.

    The next points in line are compared with all others at once; those that no node among them covers
    become nodes.
    """
    groups, left = [], points[own]
    while len(own):
        some = min(64, len(own))
        near = left @ left[:some].T >= 1 - radius**2 / 2
        near[np.arange(some), np.arange(some)] = True
        nodes = np.zeros(some, bool)
        for k in range(some):
            nodes[k] = not (near[k, :k] & nodes[:k]).any()
        near &= nodes
        covered, node = near.any(axis=1), near.argmax(axis=1)
        order = np.argsort(node[covered], kind="stable")
        groups += np.split(own[covered][order], np.flatnonzero(np.diff(node[covered][order])) + 1)
        own, left = own[~covered], left[~covered]
    return groups


def _children(tree: CoverTree, level: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The children of the given nodes one level below, or the nodes themselves on the last level; how many each has."""
    if level >= len(tree.first):
        return nodes, np.ones(len(nodes), np.int64)
    first = tree.first[level]
    counts = first[nodes + 1] - first[nodes]
    return np.repeat(first[nodes] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum()), counts


def close_pairs(x: CoverTree, y: CoverTree, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of points (one of each tree; each pair once if both are the same tree) at that cosine or above.

    Both trees are walked down together. A pair of nodes is dropped if it is farther apart than the
    threshold and both reaches allow.
    """
    limit, same = np.sqrt(2 - 2 * cosine) + ROOM, x is y
    depth = max(len(x.nodes), len(y.nodes)) - 1

    def apart(level: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        i, j = min(level, len(x.nodes) - 1), min(level, len(y.nodes) - 1)
        dots = np.einsum("ij,ij->i", x.points[x.nodes[i][a]], y.points[y.nodes[j][b]])
        near = np.sqrt(np.maximum(2 - 2 * dots, 0)) <= limit + x.reach[i][a] + y.reach[j][b]
        return a[near], b[near]

    # where the upper levels drop few pairs, whole levels are compared as matrices
    level, pairs = 0, None
    while pairs is None:
        i, j = min(level, len(x.nodes) - 1), min(level, len(y.nodes) - 1)
        left, right, found, kept = x.points[x.nodes[i]], y.points[y.nodes[j]], [], 0
        for k in range(0, len(left), 256):
            near = 2 - 2 * left[k : k + 256] @ right.T <= (limit + x.reach[i][k : k + 256, None] + y.reach[j][None]) ** 2
            if same:
                near &= np.arange(k, k + len(near))[:, None] <= np.arange(len(right))[None]
            kept += int(near.sum())
            if level < depth and kept > 2 * CHUNK:
                break
            found.append(np.nonzero(near))
            found[-1] = (found[-1][0] + k, found[-1][1])
        else:
            pairs = tuple(np.concatenate(p) for p in zip(*found))
            below = _children(x, level, pairs[0])[1] * _children(y, level, pairs[1])[1]
            if level == depth or below.sum() <= 5 * CHUNK:
                break
            pairs = None
        level += 1

    waiting = [(level, *pairs)]
    while waiting:
        level, a, b = waiting.pop()
        if len(a) > CHUNK:
            waiting += [(level, a[k : k + CHUNK], b[k : k + CHUNK]) for k in range(0, len(a), CHUNK)]
            continue
        if level == depth:
            a, b = x.nodes[-1][a], y.nodes[-1][b]
            close = np.einsum("ij,ij->i", x.points[a], y.points[b]) >= cosine
            if same:
                close &= a != b
            yield a[close], b[close]
            continue
        _, counts = _children(y, level, b)
        below, many = _children(x, level, a)
        b_again, counts = np.repeat(b, many), np.repeat(counts, many)
        a_next = np.repeat(below, counts)
        b_next, _ = _children(y, level, b_again)
        if same:
            once = (np.repeat(np.repeat(a, many), counts) != np.repeat(b_again, counts)) | (a_next <= b_next)
            a_next, b_next = a_next[once], b_next[once]
        if len(a_next):
            for k in range(0, len(a_next), CHUNK):
                waiting.append((level + 1, *apart(level + 1, a_next[k : k + CHUNK], b_next[k : k + CHUNK])))


def _link_block(cosine: float):
    def link(rows: pd.DataFrame) -> pd.DataFrame:
        """For vectors with links between two blocks (or within one): how many, and one id to which they all lead."""
        home = rows["block"].to_numpy() == rows["one"].to_numpy()
        ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
        points = np.array(rows["vector"].tolist(), np.float64)
        points /= np.abs(points).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        smallest = np.sqrt(2 - 2 * cosine) / 2
        sides = [np.flatnonzero(home)] if rows["one"].iat[0] == rows["other"].iat[0] else [np.flatnonzero(home), np.flatnonzero(~home)]
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        if all(map(len, sides)):
            trees = [CoverTree(points[s], smallest) for s in sides]
            for a, b in close_pairs(trees[0], trees[-1], cosine):
                a, b = sides[0][a], sides[-1][b]
                links += np.bincount(a, copies[b], len(ids)).astype(np.int64) + np.bincount(b, copies[a], len(ids)).astype(np.int64)
                while (apart := root[a] != root[b]).any():
                    a, b = a[apart], b[apart]
                    low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
                    np.minimum.at(root, high, low)
                    while (root != root[root]).any():
                        root = root[root]
        found = links > 0
        return pd.DataFrame({"id": ids[found], "links": links[found], "leads_to": ids[root[found]]})

    return link


def near_duplicates(embeddings: DataFrame, cosine: float = 0.98, block: int = 2048) -> DataFrame:
    """Links between vectors of the same label whose cosine is at least `cosine`, and the groups they form.

    Takes `vec_id`, `embedding` and `label`; returns one row per vector: `vec_id`, `n_links` (other vectors
    linked directly), `component_id` (smallest id that links lead to) and `kept` (true for that id).
    Vectors that are null, zero, of no length, or hold null or non-finite numbers link with nothing, as do
    those without label. Equal vectors count as one with several copies. Other columns are left out.

    Each label is dealt into blocks of about `block` vectors. A task compares two blocks, so a label with
    a large share of the vectors is spread over many tasks, and only counts and one link per vector leave it.
    """
    exact = "array<float>" if dict(embeddings.dtypes)["embedding"] == "array<float>" else "array<double>"
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast(exact).alias("vector"), F.col("label"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0)
    usable = F.coalesce(usable, F.lit(False))
    valid = rows.where(usable).withColumn("size", F.size("vector"))
    keys = ["label", "size", "vector"]
    distinct = stored(valid.groupBy(keys).agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")

    blocks = distinct.groupBy("label", "size").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    dealt = distinct.join(blocks, ["label", "size"]).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    paired = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    paired = paired.withColumns({"one": F.least("block", "with"), "other": F.greatest("block", "with")})
    schema = "id long, links long, leads_to long"
    found = stored(paired.groupBy("label", "size", "one", "other").applyInPandas(_link_block(cosine), schema), "vector-links")

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("id").alias("a"), F.col("leads_to").alias("b")))
    classes = distinct.join(links, "id", "left").join(groups, "id", "left").select(
        *keys, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    linked = valid.join(classes, keys).select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long"), "vec_id")
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
