"""Exact join of similar documents on word n-grams, with rare-first prefix, length and positional filters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payflow.llm.common import NOT_SPACE, maybe_in, mix, passes, stored, utf8, word_hashes
from payflow.llm.components import components

#: Counters are added up in this many parts, so that no task handles all of them.
PARTS = 64
#: Bits of a shingle's hash in a prefix row; its frequency takes the others.
HASH_BITS = np.uint64(40)
#: Bits of a set's sketch, and its columns of 64 bits each.
SKETCH_BITS = 10
SKETCH = [f"s{i}" for i in range(2**SKETCH_BITS // 64)]


def shingle_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> list[np.ndarray]:
    """The distinct hashed n-grams of words of each document, sorted.

    A document of fewer words, but not none, has one shingle: all its words.
    """
    words, owned = word_hashes(data, offsets, NOT_SPACE)
    factors = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0xD6E8FEB86659FD93)]
    total = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for k in range(n):
        total += words[k : k + len(total)] * factors[k % 5] + np.uint64(k)
    total = mix(total)
    sets = []
    for a, b in zip(owned[:-1], owned[1:]):
        if b - a >= n:
            found = np.sort(total[a : b - n + 1])
            sets.append(found[np.append(True, found[1:] != found[:-1])])
        elif b > a:
            short = sum((words[a + k : a + k + 1] * factors[k % 5] for k in range(b - a)), np.array([b - a], np.uint64))
            sets.append(mix(mix(short)))
        else:
            sets.append(total[:0])
    return sets


def _sets(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Ids and shingle sets, for a bounded amount of text at a time."""
    for batch in batches:
        data, offsets = utf8(batch.column(1))
        for i, j in passes(offsets):
            yield batch.column(0)[i:j], shingle_sets(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], n)


def _digests(sets: list[np.ndarray]) -> pa.Array:
    """64 bits that stand for a whole set; equal sets are joined as one."""
    sums = np.array([mix(s).sum(dtype=np.uint64) + np.uint64(len(s)) for s in sets], np.uint64)
    return pa.array(mix(sums).view(np.int64))


def _sketches(sets: list[np.ndarray]) -> list[pa.Array]:
    """2**SKETCH_BITS bits for each set: whether an odd number of its shingles has each value of a hash's first bits.

    Every bit in which two sketches differ stands for at least one shingle that only one of the sets has.
    """
    size, first = 2**SKETCH_BITS, np.uint64(64 - SKETCH_BITS)
    at = np.repeat(np.arange(len(sets)) * size, [len(s) for s in sets]) + (np.concatenate(sets) >> first).astype(np.int64)
    odd = np.bincount(at, minlength=size * len(sets)).astype(np.uint8) & 1
    words = np.packbits(odd).view(np.int64).reshape(len(sets), len(SKETCH))
    return [pa.array(np.ascontiguousarray(column)) for column in words.T]


def _survey(documents: DataFrame, n: int, bits: int) -> tuple[DataFrame, np.ndarray]:
    """Size, digest and sketch of each document's set, and in how many documents shingles occur.

    Shingles are counted over all documents by the first `bits` bits of their hash. Each task adds one row
    for each part of its counters to the rows of its documents.
    """

    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**bits, np.int64)
        names = ["id", "n", "node", *SKETCH, "part", "counts"]
        for ids, sets in _sets(batches, n):
            if len(found := np.concatenate(sets)):
                counts += np.bincount((found >> np.uint64(64 - bits)).astype(np.int64), minlength=len(counts))
            nothing = pa.nulls(len(ids), pa.int32()), pa.nulls(len(ids), pa.binary())
            yield pa.RecordBatch.from_arrays([ids, pa.array([len(s) for s in sets], pa.int64()), _digests(sets), *_sketches(sets), *nothing], names)
        packed = [zstandard.compress(x.tobytes(), 1) for x in counts.reshape(PARTS, -1)]
        nothing = [pa.nulls(PARTS, pa.int64())] * (3 + len(SKETCH))
        yield pa.RecordBatch.from_arrays([*nothing, pa.array(range(PARTS), pa.int32()), pa.array(packed, pa.binary())], names)

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2**bits // PARTS, np.int64)
        for batch in batches:
            for packed in batch.column("counts"):
                total += np.frombuffer(zstandard.decompress(packed.as_py()), np.int64)
        total = np.minimum(total, 2**24 - 1).astype(np.uint32)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["part", "counts"])

    found = stored(documents.mapInArrow(survey, f"id long, n long, node long, {', '.join(f'{s} long' for s in SKETCH)}, part int, counts binary"), "shingle-survey")
    parts = found.where("part is not null").select("part", "counts").groupBy("part").applyInArrow(add, "part int, counts binary")
    counts = np.zeros((PARTS, 2**bits // PARTS), np.uint32)
    for part in parts.collect():
        counts[part["part"]] = np.frombuffer(part["counts"], np.uint32)
    return found.where("part is null").select("id", "n", "node", *SKETCH), counts.ravel()


def _prefixes(documents: DataFrame, counts: np.ndarray, n: int, percent: int) -> DataFrame:
    """The rarest shingles of each set, one of which two similar sets must share, and their place by rarity."""
    shared = documents.sparkSession.sparkContext.broadcast(counts)
    bits = (len(counts) - 1).bit_length()

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low = (np.uint64(1) << HASH_BITS) - np.uint64(1)
        for _, sets in _sets(batches, n):
            found = np.concatenate(sets)
            ranked = (shared.value[found >> np.uint64(64 - bits)].astype(np.uint64) << HASH_BITS) | (found & low)
            sizes = np.array([len(s) for s in sets])
            lengths = np.where(sizes > 0, sizes - (percent * sizes + 99) // 100 + 1, 0)
            ends = np.cumsum(sizes)
            rarest = [np.sort(ranked[e - s : e])[:k] for e, s, k in zip(ends, sizes, lengths)]
            owner = np.repeat(np.arange(len(sets)), lengths)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            columns = [_digests(sets).take(pa.array(owner)), pa.array(sizes[owner]), pa.array(np.concatenate(rarest).view(np.int64)), pa.array(place.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["node", "n", "shingle", "place"])

    return documents.mapInArrow(choose, "node long, n long, shingle long, place int")


def _need(percent: int) -> Column:
    """How many shingles similar sets x and y share at least."""
    return F.ceil(percent * (F.col("x.n") + F.col("y.n")) / F.lit(100 + percent))


def _may_match(percent: int) -> Column:
    """Length and positional filter for rows x and y of two sets that share a shingle.

    Similar sets share at least `need` shingles. Their rarest common one stands so early in both that
    enough can follow.
    """
    need = _need(percent)
    return (
        (100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n"))
        & (F.col("x.n") - F.col("x.place") >= need)
        & (F.col("y.n") - F.col("y.place") >= need)
    )


def _near_sketches(percent: int) -> Column:
    """Whether the sketches of sets x and y leave room for enough common shingles; true for all similar sets."""
    differing = sum((F.bit_count(F.col(f"x.{s}").bitwiseXOR(F.col(f"y.{s}"))) for s in SKETCH), F.lit(0))
    return F.col("x.n") + F.col("y.n") - differing >= 2 * _need(percent)


def _candidates(met: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (a, b) of nodes, smaller first, of joined rows x and y that pass the filters."""
    return met.where(_may_match(percent)).select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def _grouped(df: DataFrame, links: DataFrame) -> DataFrame:
    """`df` with the group that links put each node in; a node without links is its own group."""
    groups = components(links).select(F.col("id").alias("node"), F.col("component_id").alias("linked"))
    return df.join(groups, "node", "left").withColumn("group", F.coalesce("linked", "node")).drop("linked")


def _open_shingles(placed: DataFrame) -> DataFrame:
    """Shingles found in several groups: the largest group there, and how many pairs may still be compared."""
    sizes = placed.groupBy("shingle", "group").count()
    size = F.struct("count", F.xxhash64("group", "shingle"))
    both = F.sum("count").cast("double")
    return sizes.groupBy("shingle").agg(
        F.max_by("group", size).alias("largest"), (both * (both - F.max("count"))).alias("pairs"), F.count("*").alias("groups")
    ).where("groups > 1").drop("groups")


def _with_partner(rows: DataFrame, links: DataFrame, percent: int, turn: int) -> DataFrame:
    """Pairs of each node outside a shingle's largest group with one member of that group.

    The member is drawn anew in each turn, with a chance that grows with its links: a text that many others
    were made from is close to the most of them.
    """
    degrees = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("degree"))
    coin = (F.pmod(F.xxhash64("node", "shingle", F.lit(turn)), F.lit(1_000_003)) + 1) / 1_000_004
    wait = -F.ln(coin) / (1 + F.coalesce("degree", F.lit(0)))
    members = rows.where("group = largest").join(degrees, "node", "left")
    partner = members.groupBy("shingle").agg(F.min_by(F.struct("node", "n", "place"), wait).alias("y")).select("shingle", "y.*")
    return _candidates(rows.where("group != largest").alias("x").join(partner.alias("y"), "shingle"), percent)


def _compared_texts(texts: DataFrame, n: int) -> DataFrame:
    """Each text, compressed, with the node of its set: a small fraction of the hashed set, which doesn't compress."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for ids, sets in _sets([batch], n):
                chosen = batch.column(1)[first : first + len(ids)].cast(pa.binary()).to_pylist()
                packed = [zstandard.compress(text or b"") for text in chosen]
                yield pa.RecordBatch.from_arrays([_digests(sets), pa.array(packed, pa.binary())], ["node", "packed"])
                first += len(ids)

    return texts.mapInArrow(pack, "node long, packed binary")


def _similar(pairs: DataFrame, texts: DataFrame, survey: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough, each compared once.

    One document of each set in a pair is read again, so that only these texts are exchanged.
    """

    @F.arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        packed = [x for pair in zip(a.to_pylist(), b.to_pylist()) for x in pair]
        offsets = np.cumsum([0, *map(zstandard.frame_content_size, packed)])
        out = []
        for i, j in passes(offsets[::2]):
            data = np.frombuffer(b"".join(map(zstandard.decompress, packed[2 * i : 2 * j])), np.uint8)
            sets = shingle_sets(data, offsets[2 * i : 2 * j + 1] - offsets[2 * i], n)
            for x, y in zip(sets[::2], sets[1::2]):
                both = np.sort(np.concatenate([x, y]))
                common = int((both[1:] == both[:-1]).sum())
                out.append(100 * common >= percent * (len(both) - common))
        return pa.array(out, pa.bool_())

    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    readers = stored(survey.where("id is not null").groupBy("node").agg(F.min("id").alias("id")).join(nodes, "node").select("id"), "text-readers")
    found = stored(_compared_texts(texts.where(maybe_in(F.col("id"), readers)), n), "compared-texts")
    with_a = pairs.join(found.select(F.col("node").alias("a"), F.col("packed").alias("text_a")), "a")
    with_both = with_a.join(found.select(F.col("node").alias("b"), F.col("packed").alias("text_b")), "b")
    return with_both.where(similar("text_a", "text_b")).select("a", "b")


def similar_groups(documents: DataFrame, n: int = 4, percent: int = 85, id_col: str = "doc_id", text_col: str = "text", counter_bits: int = 20) -> DataFrame:
    """Group documents whose sets of word n-grams have a Jaccard similarity of at least `percent` / 100.

    Returns one row per document: `doc_id`, `n_shingles` and `component_id`, the smallest id that links
    lead to. Words lie between ASCII white space, with ASCII letters lower-cased. Documents without words,
    null texts included, link with nothing; null ids keep their row, with their group's or no component.
    Repeated rows stay. Other columns are left out.

    Equal sets count as one, so copies are never paired. Sets that share one of their rarest shingles are
    candidates. In turns, each is compared with one member of the largest group that holds the shingle, one
    with many links if possible, and links join groups. Once few candidates are left in different groups, or
    turns no longer help, all of those whose sketches are close enough are compared with each other. Every
    pair that could still join two groups is checked, so groups are exact, but large groups of near copies
    don't need all their pairs. Sets are told apart by 64-bit digests.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    survey, counts = _survey(texts, n, counter_bits)
    rows = stored(_prefixes(texts, counts, n, percent), "prefixes")
    common = stored(rows.groupBy("shingle").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high").select("shingle"), "common-shingles")
    postings = stored(rows.where(maybe_in(F.col("shingle"), common)).distinct().join(common, "shingle"), "postings")

    links = seen = documents.sparkSession.createDataFrame([], "a long, b long")
    few, before, turn = postings.count(), float("inf"), 0
    placed = postings.withColumn("group", F.col("node"))
    while True:
        open_ = stored(_open_shingles(placed), "open-shingles")
        rows = stored(placed.join(open_.drop("pairs"), "shingle"), "open-postings")
        left = open_.agg(F.sum("pairs")).first()[0] or 0
        if left <= few or left > before / 2:
            break
        pairs = stored(_with_partner(rows, links, percent, turn).join(seen, ["a", "b"], "left_anti"), "pairs")
        links = links.union(stored(_similar(pairs, texts, survey, n, percent), "links"))
        seen, before, turn = seen.union(pairs), left, turn + 1
        placed = stored(_grouped(rows.drop("group", "largest"), links), "grouped-postings")

    # of two sets in different groups, at least one is outside the shingle's largest group
    rows = stored(rows.join(survey.select("node", *SKETCH).distinct(), "node"), "sketched-postings")
    outside, members = rows.where("group != largest"), rows.drop("largest")
    apart = (F.col("x.group") != F.col("y.group")) & ((F.col("y.group") == F.col("x.largest")) | (F.col("x.node") < F.col("y.node")))
    rest = _candidates(outside.alias("x").join(members.alias("y"), "shingle").where(apart & _near_sketches(percent)), percent)
    rest = stored(rest.join(seen, ["a", "b"], "left_anti"), "other-pairs")
    more = _similar(rest, texts, survey, n, percent)

    named = stored(_grouped(survey.drop(*SKETCH), stored(links.union(more), "links")), "named")
    names = named.where("n > 0").groupBy("group").agg(F.min("id").alias("component_id"))
    joined = named.join(names, "group", "left")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id"))
    return joined.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"))
