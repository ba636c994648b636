"""Helpers shared by the corpus operators: shared storage, Arrow batches, fast word hashing."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of text that one numpy pass works on; longer documents form a pass of their own.
PASS_BYTES = 2_000_000

_ASCII_LOWER = np.arange(256, dtype=np.uint8)
_ASCII_LOWER[65:91] += 32


def byte_class(pattern_bytes: Iterator[int]) -> np.ndarray:
    """Table of 256 flags that is true for the given byte values."""
    table = np.zeros(256, dtype=bool)
    table[list(pattern_bytes)] = True
    return table


#: Letters, digits and everything beyond ASCII.
ALPHANUMERIC = byte_class([*range(48, 58), *range(97, 123), *range(128, 256), *range(65, 91)])
#: Everything but ASCII white space.
NOT_SPACE = ~byte_class([32, *range(9, 14)])


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder below the session's checkpoint folder, which all machines can reach.

    A session without one (a local test) gets a temporary folder.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="checkpoints-"))
    return f"{context.getCheckpointDir().rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written once as Parquet to shared storage and read back, so that lost executors cost no recomputation."""
    path = shared_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession) -> None:
    """Bound the rows of an Arrow batch, as single documents may be very long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all strings of an Arrow column, back to back, and the offsets between them; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def passes(offsets: np.ndarray, most: int = PASS_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive documents with at most `most` bytes, or with one document."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, min(last, n)
        first = last


_BASE = 0x9E3779B97F4A7C15 | 1
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base modulo 2**64, and of its inverse."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, PASS_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a new array)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def word_spans(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of each word: a longest run of `letters` bytes that never crosses documents."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = letters[data]
    edge = np.empty(len(data) + 1, bool)
    edge[0] = edge[-1] = True
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[offsets] = True
    edges = np.flatnonzero(edge)
    is_word = inside[edges[:-1]]
    return edges[:-1][is_word], edges[1:][is_word]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, ASCII letters lower-cased."""
    power, inverse = powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_ASCII_LOWER[data].astype(np.uint64) + np.uint64(1)) * power, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word and the offsets between the documents' words."""
    starts, ends = word_spans(data, offsets, letters)
    return span_hashes(data, starts, ends) if len(starts) else np.zeros(0, np.uint64), np.searchsorted(starts, offsets)


def maybe_in(column: Column, members: DataFrame, bits: int = 23) -> Column:
    """True for every value of `column` that the one column of `members` holds, and for few others.

    Before a join on few keys, this spares the other rows the exchange. Hashed values are marked in a
    bitmap of 2**bits bits, built by the executors, so what is broadcast never grows.
    """
    spark, size = members.sparkSession, 2**bits
    position = F.pmod(F.xxhash64(members.columns[0]), F.lit(size)) + 1  # SQL's bitmaps count from 1
    maps = members.select(position.alias("p")).groupBy(F.expr("bitmap_bucket_number(p)").alias("bucket")).agg(
        F.expr("bitmap_construct_agg(bitmap_bit_position(p))").alias("bitmap"))
    marks = np.zeros(size // 8, np.uint8)
    for row in maps.collect():
        part = np.frombuffer(row["bitmap"], np.uint8)
        marks[(row["bucket"] - 1) * len(part) : row["bucket"] * len(part)] = part
    shared = spark.sparkContext.broadcast(marks)

    @F.arrow_udf("boolean")
    def marked(positions: pa.Array) -> pa.Array:
        at = positions.to_numpy(zero_copy_only=False)
        return pa.array((shared.value[at // 8] >> (at % 8).astype(np.uint8)) & 1 == 1)

    return marked(F.pmod(F.xxhash64(column), F.lit(size)))
