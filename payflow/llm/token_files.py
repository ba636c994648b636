"""Token ids on disk as directly addressable codes: any token can be read without decoding those around it.

A file cuts its ids into chunks of eight bits. The first level holds the lowest chunk of every id, the next
level the second chunk of the ids that need one, and so on. A bitmap beside each level marks the ids that
go on, and a directory counts the marks before every block of 512, so that the place of an id's next chunk
is one look-up away. Frequent tokens have small ids and take one byte.

Layout, all numbers little-endian: the magic, then 64-bit counts of levels and of chunks per level; for each
level its chunks, its bitmap (filled up to whole blocks) and its directory of 64-bit counts.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from payflow.llm.common import shared_folder, stored

MAGIC = b"TOKCODE1"
BLOCK = 512
INDEX = "doc_id long, part int, number int, file string, first long, n_tokens long"
#: Ids that are decoded at once when a long document is read.
READ_IDS = 1 << 20


def encode(ids: np.ndarray) -> Iterator[bytes]:
    """The bytes of a token file that holds `ids` (unsigned, up to 32 bits)."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        more = rest > 255
        levels.append(((rest & 255).astype(np.uint8), more))
        if not more.any():
            break
        rest = rest[more] >> 8
    yield MAGIC + np.array([len(levels), *(len(chunks) for chunks, _ in levels)], "<u8").tobytes()
    for chunks, more in levels:
        marks = np.zeros(-(-len(more) // BLOCK) * BLOCK, bool)
        marks[: len(more)] = more
        counts = marks.reshape(-1, BLOCK).sum(axis=1)
        yield chunks.tobytes()
        yield np.packbits(marks, bitorder="little").tobytes()
        yield (np.cumsum(counts) - counts).astype("<u8").tobytes()


class TokenFile:
    """Random access to the ids of one file; only the bytes asked for are read."""

    def __init__(self, path: str) -> None:
        system, name = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(name)
        head = self.file.read_at(16, 0)
        if head[:8] != MAGIC:
            raise ValueError(f"{path} is no token file")
        levels = int.from_bytes(head[8:], "little")
        self.sizes = np.frombuffer(self.file.read_at(8 * levels, 16), "<u8").astype(int).tolist()
        self.places, at = [], 16 + 8 * levels
        for size in self.sizes:
            blocks = -(-size // BLOCK)
            self.places.append((at, at + size, at + size + blocks * BLOCK // 8))
            at += size + blocks * (BLOCK // 8 + 8)

    def __len__(self) -> int:
        return self.sizes[0]

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < len(self):
            raise IndexError(i)
        return int(self.read(i, i + 1)[0])

    def close(self) -> None:
        self.file.close()

    def _marks(self, level: int, start: int, stop: int) -> tuple[np.ndarray, int]:
        """Which ids from `start` to `stop` go on, and how many before them do."""
        _, bitmap, directory = self.places[level]
        block = start // BLOCK
        first = block * BLOCK // 8
        raw = np.frombuffer(self.file.read_at(-(-stop // 8) - first, bitmap + first), np.uint8)
        bits = np.unpackbits(raw, bitorder="little").view(bool)
        before = int.from_bytes(self.file.read_at(8, directory + 8 * block), "little")
        skip = start - block * BLOCK
        return bits[skip : skip + stop - start], before + int(bits[:skip].sum())

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from `start` to `stop`, which must lie in the file."""
        ids = np.zeros(stop - start, np.uint32)
        going_on, level = np.arange(stop - start), 0
        while len(going_on):
            chunks = np.frombuffer(self.file.read_at(stop - start, self.places[level][0] + start), np.uint8)
            ids[going_on] |= chunks.astype(np.uint32) << np.uint32(8 * level)
            marks, before = self._marks(level, start, stop)
            going_on = going_on[marks]
            start, stop, level = before, before + len(going_on), level + 1
        return ids


class WordIds:
    """Ids of texts by a tokenizer that drops white space and case, so that a text is the sum of its words.

    Each distinct word is looked up once and remembered, unless it is very long. Words that differ only in
    closing punctuation or, in ASCII, in case are encoded together.
    """

    def __init__(self, path: str, most_words: int = 1_000_000, longest: int = 100) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.known = Tokenizer.from_file(path), {}
        self.most_words, self.longest = most_words, longest

    @staticmethod
    def _parts(word: str) -> tuple[str, str]:
        """A word without its closing punctuation, and that. They are separate tokens if a letter stands between."""
        if "|" in word:  # may be a special token
            return word, ""
        stem = word.rstrip(punctuation)
        if not stem[-1:].isalpha():
            stem = word
        return stem.lower() if stem.isascii() else stem, word[len(stem):]

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        """Ids of new words."""
        parts = [self._parts(word) for word in words]
        new = list({part for pair in parts for part in pair if part not in self.known})
        found = self.tokenizer.encode(new, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(found.ids, "<u4").tobytes()
        cuts = (4 * np.searchsorted(np.array(found.word_ids, int), np.arange(len(new) + 1))).tolist()
        learned = {part: ids[a:b] for part, a, b in zip(new, cuts, cuts[1:])}
        self.known.update((part, i) for part, i in learned.items() if len(part) <= self.longest)
        return {word: b"".join([learned[p] if p in learned else self.known[p] for p in pair]) for word, pair in zip(words, parts)}

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit numbers."""
        words, known = text.replace("\n", " ").split(" "), self.known
        if new := set(words).difference(known):
            if len(known) > self.most_words:
                known.clear()
                new = set(words)
            learned = self._learn(list(new))
            if max(map(len, new)) > self.longest:
                known.update((w, ids) for w, ids in learned.items() if len(w) <= self.longest)
                return b"".join([known[w] if w in known else learned[w] for w in words])
            known.update(learned)
        return b"".join(map(known.__getitem__, words))


_encoders: dict[str, WordIds] = {}


def _encoder(path: str) -> WordIds:
    """One encoder for each tokenizer file and Python worker, so that later tasks know the words of earlier ones."""
    if path not in _encoders:
        _encoders[path] = WordIds(path)
    return _encoders[path]


def write_token_files(documents: DataFrame, tokenizer: str, end_id: int, folder: str | None = None, most_ids: int = 1 << 23) -> DataFrame:
    """Write the ids of all texts, in the order of doc_id, and return the index of the files.

    Each document's ids end with `end_id`; a null or empty text gives that id alone. `tokenizer` is the path
    of a tokenizer file on every machine; it must drop white space. Files lie in `folder`, or else in a new
    shared one. A file is closed once it holds `most_ids` ids, so a task's memory is bounded by that and the
    longest document. Documents without an id come first; those with equal ids follow each other.

    The index has one row per document: doc_id, `part` and `number` (which order the files), `file`, `first`
    (its first id's place there) and `n_tokens`. Names are never reused, so files of a task that failed are
    not in the index. An empty table gives an empty index.
    """
    folder = folder or shared_folder(documents.sparkSession, "token-files")
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = _encoder(tokenizer), TaskContext.get().partitionId(), 0
        system, base = fs.FileSystem.from_uri(folder)
        rows, held, size = [], [], 0

        def close() -> pa.RecordBatch:
            name = f"{part:06d}-{number:06d}-{uuid.uuid4().hex[:8]}.tok"
            system.create_dir(base, recursive=True)
            with system.open_output_stream(f"{base}/{name}") as out:
                for piece in encode(np.frombuffer(b"".join(held), "<u4")):
                    out.write(piece)
            ids, firsts, counts = zip(*rows)
            n = len(rows)
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([part] * n, pa.int32()), pa.array([number] * n, pa.int32()),
                 pa.array([f"{folder}/{name}"] * n), pa.array(firsts, pa.int64()), pa.array(counts, pa.int64())],
                ["doc_id", "part", "number", "file", "first", "n_tokens"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                rows.append((doc_id, size, len(ids) // 4))
                held.append(ids)
                size += len(ids) // 4
                if size >= most_ids:
                    yield close()
                    rows, held, size, number = [], [], 0, number + 1
        if rows:
            yield close()

    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, INDEX), "token-index")


def read_token_files(index: DataFrame) -> DataFrame:
    """What the files of an index hold for each document: doc_id, `start` (ids of all documents before it),
    `n_tokens` and `ids_crc32` (of its ids as little-endian 32-bit numbers)."""
    sizes = index.groupBy("part", "number", "file").agg(F.sum("n_tokens").alias("size"))
    # One row per file; a file holds millions of ids, so the files of a large corpus still fit one window.
    before = F.sum("size").over(Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("file", F.coalesce(before, F.lit(0)).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, name = None, None
        for batch in batches:
            sums = []
            for file, first, n in zip(*(batch.column(c).to_pylist() for c in ("file", "first", "n_tokens"))):
                if file != name:
                    if opened:
                        opened.close()
                    opened, name = TokenFile(file), file
                crc = 0
                for at in range(first, first + n, READ_IDS):
                    crc = zlib.crc32(opened.read(at, min(at + READ_IDS, first + n)).astype("<u4"), crc)
                sums.append(crc)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), pa.array(sums, pa.int64())],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])

    placed = index.join(starts, "file").select("doc_id", "file", "first", (F.col("before") + F.col("first")).alias("start"), "n_tokens")
    dealt = placed.repartition("file").sortWithinPartitions("file", "first")
    return dealt.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
