"""Remove passages that an earlier document holds too: suffix sorting of shards that together hold all repeats."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payflow.llm.common import mix, powers, stored, utf8
from payflow.llm.induced_sort import sort_suffixes

#: Stands between segments; UTF-8 text never holds it.
GAP = 254


def _digests(text: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of the n bytes from each position."""
    power, inverse = powers(len(text) + 1)
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum((text.astype(np.uint64) + np.uint64(1)) * power[:-1], out=sums[1:])
    return mix((sums[n:] - sums[:-n]) * inverse[: len(text) - n + 1])


def _hashes(text: np.ndarray, n: int) -> np.ndarray:
    """A 32-bit hash, never 0, of the n bytes from each position."""
    return np.maximum((_digests(text, n) >> np.uint64(32)).astype(np.uint32), np.uint32(1))


def _span_digests(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of bytes."""
    power, inverse = powers(len(text) + 1)
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum((text.astype(np.uint64) + np.uint64(1)) * power[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each range, one after another."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


class Segments(NamedTuple):
    """Runs of window starts whose windows share their least hash: what can repeat a window has that hash too."""

    start: np.ndarray  # first window's first byte
    windows: np.ndarray
    least: np.ndarray
    document: np.ndarray  # number within the chunk


def segments(text: np.ndarray, offsets: np.ndarray, window: int, gram: int) -> Segments:
    """Segments of all windows of `window` bytes that lie inside a document."""
    if len(text) < window:
        return Segments(*(np.zeros(0, np.int64) for _ in range(4)))
    least, covered, needed = _hashes(text, gram), 1, window - gram + 1
    while covered < needed:  # least hash over twice as many positions, then over all of a window's
        step = min(covered, needed - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    lengths = np.diff(offsets)
    own = np.flatnonzero(lengths >= window)
    fresh = np.append(True, least[1:] != least[:-1])
    fresh[offsets[own]] = True
    edges = np.zeros(len(least) + 1, np.int8)
    np.add.at(edges, offsets[own], 1)
    np.add.at(edges, offsets[own] + lengths[own] - window + 1, -1)
    inside = np.cumsum(edges)[:-1] > 0
    fresh[1:] |= inside[1:] != inside[:-1]
    bounds = np.append(np.flatnonzero(fresh), len(least))
    real = inside[bounds[:-1]]
    start, windows = bounds[:-1][real], np.diff(bounds)[real]
    return Segments(start, windows, least[start], np.searchsorted(offsets, start, "right") - 1)


class Chunk(NamedTuple):
    """Some whole documents, and the distinct contents of their segments."""

    ids: np.ndarray
    text: np.ndarray
    offsets: np.ndarray
    parts: Segments
    content: np.ndarray  # for each segment, the number of its content
    first: np.ndarray  # for each content, a segment in the document with the smallest id
    digest: np.ndarray  # for each content, 64 bits that stand for it


def read_chunk(row: dict, window: int, gram: int) -> Chunk:
    ids, offsets = (np.frombuffer(row[k], np.int64) for k in ("ids", "offsets"))
    text = np.frombuffer(zstandard.decompress(row["text"]), np.uint8)
    parts = segments(text, offsets, window, gram)
    ends = parts.start + parts.windows + window - 1
    digest = _span_digests(text, parts.start, ends) + parts.windows.astype(np.uint64)
    order = np.lexsort((ids[parts.document], digest))
    fresh = np.append(True, digest[order][1:] != digest[order][:-1])[: len(order)]
    content = np.empty(len(order), np.int64)
    content[order] = np.cumsum(fresh) - 1
    return Chunk(ids, text, offsets, parts, content, order[fresh], digest[order[fresh]])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One row at a time, as each may hold megabytes."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def anchors(chunk: Chunk, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed strings around the least grams of each content, and the content's number.

    A window holds the gram with its least hash, and `(window - gram) // 2` more bytes before or after it. So
    contents that share a window share one of these longer strings.
    """
    parts, text = chunk.parts, chunk.text
    if not len(parts.start):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    side, covered, needed = (window - gram) // 2, 1, window - gram + 1
    numbered = (parts.least.astype(np.uint64) << np.uint64(32)) | np.arange(len(parts.start), dtype=np.uint64)
    top = np.zeros(len(text), np.uint64)
    top[_ranges(parts.start, parts.windows)] = np.repeat(numbered, parts.windows)
    while covered < needed:  # the greatest least hash of all windows that hold the gram: its own, or it is least in none
        step = min(covered, needed - covered)
        top[step:] = np.maximum(top[step:], top[:-step])
        covered += step
    grams = _hashes(text, gram)
    at = np.flatnonzero((top[: len(grams)] >> np.uint64(32)) == grams)
    segment = (top[at] & np.uint64(2**32 - 1)).astype(np.int64)
    content = chunk.content[segment]
    own = chunk.first[content] == segment
    at, segment, content = at[own], segment[own], content[own]
    begin = np.concatenate([at - side, at])
    segment, content = np.tile(segment, 2), np.tile(content, 2)
    start = parts.start[segment]
    fits = (begin >= start) & (begin + gram + side <= start + parts.windows[segment] + window - 1)
    return _span_digests(text, begin[fits], begin[fits] + gram + side), content[fits]


def _announce(parts: int, window: int, gram: int):
    """Send the hashed strings of a chunk's contents, each once, to the part of their hash.

    Contents that share a string within the chunk are `known` to need a closer look.
    """

    def announce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            key, content = anchors(read_chunk(row, window, gram), window, gram)
            order = np.argsort(key)
            key, content = key[order], content[order]
            fresh = np.append(True, key[1:] != key[:-1])[: len(key)]
            holder = content[fresh][np.cumsum(fresh) - 1]
            known = np.union1d(content[content != holder], holder[content != holder]).astype(np.uint32).tobytes()
            key, content = key[fresh], content[fresh]
            part = ((key >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
            cuts = np.append(np.flatnonzero(np.append(True, part[1:] != part[:-1])[: len(part)]), len(part))
            rows = []
            for a, b in zip(cuts, cuts[1:]):
                order = a + np.argsort(content[a:b])
                rows.append({"part": int(part[a]), "chunk": row["chunk"], "n": int(b - a), "known": known if a == 0 else None,
                             "keys": zstandard.compress(content[order].astype(np.uint32).tobytes() + key[order].astype(np.uint32).tobytes(), 1)})
            if rows:
                yield pa.RecordBatch.from_pylist(rows, _ANNOUNCED)

    return announce


def _meet(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The contents of each chunk whose strings another chunk holds too."""
    chunks, contents, keys = [], [], []
    for row in _rows(batches):
        if row["known"]:
            yield pa.RecordBatch.from_pylist([{"chunk": row["chunk"], "contents": row["known"]}])
        numbers = np.frombuffer(zstandard.decompress(row["keys"]), np.uint32)
        chunks.append(np.full(row["n"], row["chunk"]))
        contents.append(numbers[: row["n"]])
        keys.append(numbers[row["n"] :])
    chunk, content, hashed = map(np.concatenate, (chunks, contents, keys))
    order = np.argsort(hashed)
    same = hashed[order][1:] == hashed[order][:-1]
    shared = np.zeros(len(hashed), bool)
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    chunk, content = chunk[shared], content[shared]  # chunks still follow one another
    cuts = np.append(np.flatnonzero(np.append(True, chunk[1:] != chunk[:-1])[: len(chunk)]), len(chunk))
    for a, b in zip(cuts, cuts[1:]):
        yield pa.RecordBatch.from_pylist([{"chunk": int(chunk[a]), "contents": content[a:b].tobytes()}])


def _chunks(documents: DataFrame, size: int) -> DataFrame:
    """Documents gathered into rows of about `size` bytes of text; a longer document has its own."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting, total = TaskContext.get().partitionId() << 32, [], 0

        def row() -> pa.RecordBatch:
            nonlocal number, waiting, total
            ids, texts = zip(*waiting)
            text = zstandard.compress(b"".join(texts), 3)
            values = [number, np.array(ids, np.int64).tobytes(), np.cumsum([0, *map(len, texts)], dtype=np.int64).tobytes(), text, total]
            number, waiting, total = number + 1, [], 0
            return pa.RecordBatch.from_pylist([dict(zip(("chunk", "ids", "offsets", "text", "bytes"), values))])

        for batch in batches:
            data, offsets = utf8(batch.column(1))
            for i, doc_id in enumerate(batch.column(0).to_pylist()):
                text = data[offsets[i] : offsets[i + 1]].tobytes()
                if waiting and total + len(text) > size:
                    yield row()
                waiting.append((doc_id, text))
                total += len(text)
        if waiting:
            yield row()

    return documents.mapInArrow(gather, "chunk long, ids binary, offsets binary, text binary, bytes long")


def _deal(shards: int, window: int, gram: int):
    """Send each distinct segment of a chunk that may share a window, once, to the shard of its least hash."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            chunk = read_chunk(row, window, gram)
            wanted = np.unique(np.frombuffer(b"".join(row["contents"]), np.uint32))
            shard = chunk.parts.least[chunk.first[wanted]].astype(np.int64) * 2654435761 % 2**32 * shards >> 32
            order = np.argsort(shard, kind="stable")
            shard, wanted = shard[order], wanted[order]
            cuts = np.append(np.flatnonzero(np.append(True, np.diff(shard) > 0)[: len(order)]), len(order))
            rows = []
            for a, b in zip(cuts, cuts[1:]):
                contents = wanted[a:b]
                own = chunk.first[contents]
                starts, windows = chunk.parts.start[own], chunk.parts.windows[own]
                packed = [contents, windows.astype(np.uint32), chunk.parts.least[own], chunk.ids[chunk.parts.document[own]], chunk.digest[contents]]
                text = chunk.text[_ranges(starts, windows + window - 1)]
                rows.append({"shard": int(shard[a]), "chunk": row["chunk"], "n": int(b - a), "bytes": len(text),
                             "numbers": zstandard.compress(b"".join(p.tobytes() for p in packed), 1), "text": zstandard.compress(text.tobytes(), 3)})
            if rows:
                yield pa.RecordBatch.from_pylist(rows, pa.schema([("shard", pa.int64()), *_DEALT]))

    return deal


def _unpack(row: dict) -> tuple[np.ndarray, ...]:
    """Content numbers, windows, least hashes, document ids and digests of dealt segments, and their text."""
    n, raw = row["n"], zstandard.decompress(row["numbers"])
    columns = [np.frombuffer(raw, kind, n, at * n) for kind, at in zip((np.uint32, np.uint32, np.uint32, np.int64, np.uint64), (0, 4, 8, 12, 20))]
    return *columns, np.frombuffer(zstandard.decompress(row["text"]), np.uint8)


def _may_repeat(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray, least: np.ndarray, gram: int, side: int) -> np.ndarray:
    """Segments that may share a window with another one; the others need no sorting.

    A shared window holds the gram with the least hash, and `side` more bytes before or after it. So one
    of these two longer strings must occur in another segment too.
    """
    keys, owners = [], []
    bounds = np.append(np.searchsorted(starts, np.arange(0, len(text), 2_000_000)), len(starts))
    for a, b in zip(bounds, bounds[1:]):
        if a == b:
            continue
        base, end = starts[a], starts[b - 1] + lengths[b - 1]
        part = text[base:end]
        grams, owner = _hashes(part, gram), np.repeat(np.arange(a, b), lengths[a:b])
        at = np.flatnonzero(grams == least[owner[: len(grams)]])
        longer = _hashes(part, gram + side)
        for first in (at - side, at):
            who = owner[at]
            fits = (first + base >= starts[who]) & (first + base + gram + side <= starts[who] + lengths[who])
            keys.append((least[who[fits]].astype(np.uint64) << np.uint64(32)) | longer[first[fits]])
            owners.append(who[fits])
    key, owner = np.concatenate(keys), np.concatenate(owners)
    ordered = np.sort(key)
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    may = np.zeros(len(starts), bool)
    if len(repeated):
        may[owner[repeated[np.minimum(np.searchsorted(repeated, key), len(repeated) - 1)] == key]] = True
    return may


def _equal_neighbours(text: np.ndarray, suffixes: np.ndarray, window: int) -> np.ndarray:
    """For each sorted suffix but the first: whether it begins with the same `window` bytes as the one before."""
    eight = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    same = np.ones(max(0, len(suffixes) - 1), bool)
    for k in [*range(0, window - 8, 8), window - 8]:
        word = eight[suffixes + k]
        same &= word[1:] == word[:-1]
    return same


def _earlier_windows(text: np.ndarray, windows: np.ndarray, least: np.ndarray, ids: np.ndarray, chosen: np.ndarray, window: int, gram: int):
    """Ranges of windows that a chosen segment with a smaller id holds too: number in `chosen`, first window and end."""
    lengths = windows + window - 1
    starts = (np.cumsum(lengths) - lengths)[chosen]
    windows, lengths, least, ids = windows[chosen], lengths[chosen], least[chosen], ids[chosen]
    packed = text[_ranges(starts, lengths)]
    starts = np.cumsum(lengths) - lengths
    may = np.flatnonzero(_may_repeat(packed, starts, lengths, least, gram, (window - gram) // 2))
    if not len(may):
        return may, may, may
    lengths, windows = lengths[may], windows[may]
    begins = np.cumsum(lengths + 1) - lengths - 1
    gapped = np.full(lengths.sum() + len(may), GAP, np.uint8)
    gapped[_ranges(begins, lengths)] = packed[_ranges(starts[may], lengths)]
    owner = np.full(len(gapped), -1, np.int32)
    owner[_ranges(begins, windows)] = np.repeat(np.arange(len(may), dtype=np.int32), windows)
    suffixes = sort_suffixes(gapped, window)
    suffixes = suffixes[owner[suffixes] >= 0]
    groups = np.flatnonzero(np.append(True, ~_equal_neighbours(gapped, suffixes, window)))
    own = ids[may][owner[suffixes]]
    smallest = np.repeat(np.minimum.reduceat(own, groups), np.diff(np.append(groups, len(own))))
    earlier = np.zeros(len(gapped) + 1, bool)
    earlier[suffixes[smallest < own]] = True
    edges = np.flatnonzero(np.diff(earlier, prepend=False))
    segment = owner[edges[::2]]
    return may[segment], edges[::2] - begins[segment], edges[1::2] - begins[segment]


def _search(window: int, gram: int, most_bytes: int):
    """In a shard, find the windows that a document with a smaller id holds too.

    A shard of more than `most_bytes` of text is passed on as it is, with nothing found.
    """

    def search(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            rows += batch.to_pylist()
            size += sum(batch.column("bytes").to_pylist())
            if size > most_bytes:
                yield pa.RecordBatch.from_pylist(rows, _FOUND)
                rows = []
        if not rows:
            return
        chunk = np.repeat([r["chunk"] for r in rows], [r["n"] for r in rows])
        content, windows, least, ids, digest, text = map(np.concatenate, zip(*map(_unpack, rows)))
        rows.clear()
        windows = windows.astype(np.int64)
        # equal segments of several chunks are searched once, as that of the smallest id
        order = np.lexsort((ids, digest))
        fresh = np.append(True, digest[order][1:] != digest[order][:-1])
        first, kind = order[fresh], np.cumsum(fresh) - 1
        copy = ids[order] > ids[first][kind]
        copies, order, kind = order[copy], order[~copy], kind[~copy]
        which, low, high = _earlier_windows(text, windows, least, ids, first, window, gram)
        begin, end = (np.searchsorted(kind, which, side) for side in ("left", "right"))
        at, many = order[_ranges(begin, end - begin)], end - begin
        found = np.stack([content[np.append(copies, at)], np.append(np.zeros_like(copies), np.repeat(low, many)),
                          np.append(windows[copies], np.repeat(high, many))], 1).astype(np.uint32)
        of_chunk = chunk[np.append(copies, at)]
        order = np.argsort(of_chunk, kind="stable")
        found, of_chunk = found[order], of_chunk[order]
        cuts = np.append(np.flatnonzero(np.append(True, of_chunk[1:] != of_chunk[:-1])[: len(of_chunk)]), len(of_chunk))
        yield pa.RecordBatch.from_pylist([{"chunk": int(of_chunk[a]), "found": found[a:b].tobytes()} for a, b in zip(cuts, cuts[1:])], _FOUND)

    return search


def _search_apart(large: DataFrame, window: int, tasks: int) -> DataFrame:
    """The same as `_search` for shards that are too large for a task: window by window, over `tasks` tasks or more."""

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                content, windows, _, ids, _, text = _unpack(row)
                windows = windows.astype(np.int64)
                lengths = windows + window - 1
                digest = _digests(text, window)[_ranges(np.cumsum(lengths) - lengths, windows)]
                columns = [np.full(len(digest), row["chunk"]), digest.view(np.int64), np.repeat(ids, windows),
                           np.repeat(content.astype(np.int64), windows), _ranges(np.zeros_like(windows), windows)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["chunk", "digest", "id", "content", "at"])

    def pack(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content, at = (batch.column(c).to_numpy() for c in ("content", "at"))
            found = np.stack([content, at, at + 1], 1).astype(np.uint32).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([found], pa.binary())], ["chunk", "found"])

    windows = large.repartition(tasks).mapInArrow(single, "chunk long, digest long, id long, content long, at long")
    first = windows.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    later = windows.join(first, "digest").where("id > first").select("chunk", "content", "at")
    return later.groupBy("chunk").applyInArrow(pack, "chunk long, found binary")


def _cut(window: int, gram: int):
    """Remove from each document what its chunk or the shards found in an earlier one."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            ids, text, offsets, parts, content, first, _ = read_chunk(row, window, gram)
            covered = np.zeros(len(text) + 1, np.int32)
            own, earliest = ids[parts.document], ids[parts.document[first]][content]
            later = own > earliest
            np.add.at(covered, parts.start[later], 1)
            np.add.at(covered, parts.start[later] + parts.windows[later] + window - 1, -1)
            found = np.frombuffer(b"".join(row["found"] or ()), np.uint32).reshape(-1, 3).astype(np.int64)
            if len(found):
                # a content found in an earlier chunk: for all its segments in the documents that came first here
                order = np.argsort(content, kind="stable")
                low, high = (np.searchsorted(content[order], found[:, 0], side) for side in ("left", "right"))
                at, many = order[_ranges(low, high - low)], high - low
                np.add.at(covered, parts.start[at] + np.repeat(found[:, 1], many), 1)
                np.add.at(covered, parts.start[at] + np.repeat(found[:, 2], many) + window - 1, -1)
            removed = np.cumsum(covered)[:-1] > 0
            rows = []
            for i, doc_id in enumerate(ids.tolist()):
                a, b = offsets[i], offsets[i + 1]
                flags = removed[a:b]
                edges = np.flatnonzero(np.diff(flags, prepend=False, append=False)).tolist()
                spans = [{"start": s, "end": e} for s, e in zip(edges[::2], edges[1::2])]
                rows.append({"doc_id": doc_id, "n_bytes": int(b - a), "spans": spans, "kept": (text[a:b][~flags] if spans else text[a:b]).tobytes()})
            yield pa.RecordBatch.from_pylist(rows, _RESULT)

    return cut


_DEALT = [("chunk", pa.int64()), ("n", pa.int64()), ("bytes", pa.int64()), ("numbers", pa.binary()), ("text", pa.binary())]
_ANNOUNCED = pa.schema([("part", pa.int64()), ("chunk", pa.int64()), ("n", pa.int64()), ("known", pa.binary()), ("keys", pa.binary())])
_FOUND = pa.schema([*_DEALT, ("found", pa.binary())])
_RESULT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())])


def remove_repeats(documents: DataFrame, window: int = 50, gram: int = 16, chunk_bytes: int = 2_000_000, shard_bytes: int = 8_000_000,
                   most_bytes: int = 64_000_000) -> DataFrame:
    """Cut every byte covered by a string of `window` bytes that also starts in a document with a smaller id.

    Takes `doc_id` and `text`; returns one row per document: `doc_id`, `n_bytes` of its UTF-8 text, the
    removed `spans` (byte ranges) and the `kept` bytes. Matches lie within documents, and overlaps count.
    Null and empty texts keep nothing. A document without id is never cut and cuts no other; rows that
    repeat an id are kept and don't cut each other. Other columns are left out.

    Windows are dealt to shards by the least hash of the `gram`-byte strings in them, so equal windows meet.
    Neighbouring windows travel as one segment, and a chunk of documents sends each distinct segment once. First
    only hashes of the strings around their least grams meet; segments that share none stay where they are.
    Each shard sorts the suffixes of its segments and reports to the chunks which windows an earlier document
    holds. Segments with the same least hash can't be dealt to several shards, and a passage in very many
    documents has another segment at its edges in each. So a shard with more than `most_bytes` of segments is
    dealt again by single windows. Contents are told apart by 64-bit digests within a chunk, and so are the
    windows of such large shards.
    """
    known = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    chunks = stored(_chunks(known, chunk_bytes), "chunks")
    shards = 1 + (chunks.agg(F.sum("bytes")).first()[0] or 0) // shard_bytes
    packed = "chunk long, n long, bytes long, numbers binary, text binary"
    announced = chunks.mapInArrow(_announce(shards, window, gram), "part long, chunk long, n long, known binary, keys binary")
    wanted = announced.groupBy("part").applyInArrow(_meet, "chunk long, contents binary").groupBy("chunk").agg(F.collect_list("contents").alias("contents"))
    dealt = chunks.join(wanted, "chunk").mapInArrow(_deal(shards, window, gram), f"shard long, {packed}")
    searched = stored(dealt.groupBy("shard").applyInArrow(_search(window, gram, most_bytes), f"{packed}, found binary"), "repeats")
    found, large = searched.where("found is not null").select("chunk", "found"), searched.where("found is null")
    if size := large.agg(F.sum("bytes")).first()[0]:
        found = found.union(_search_apart(large, window, 1 + size // shard_bytes))
    by_chunk = found.groupBy("chunk").agg(F.collect_list("found").alias("found"))
    result = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    cut = chunks.join(by_chunk, "chunk", "left").mapInArrow(_cut(window, gram), result)
    text = F.coalesce(F.col("text"), F.lit(""))
    unknown = documents.where("doc_id is null").select(
        F.col("doc_id").cast("long"), F.octet_length(text).cast("long"), F.array().cast("array<struct<start: long, end: long>>"), F.encode(text, "UTF-8"))
    return cut.union(unknown)
