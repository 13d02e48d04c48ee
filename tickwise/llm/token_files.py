"""Token ids in directly addressable codes.

An id is split into 8-bit chunks, lowest first.  Level 0 holds the first
chunk of every id, level 1 the second chunk of those that have one, and so
on; a bitmap per level says which ids go on, and a rank directory (ones before
every 512th bit) leads to their place in the next level.  Any token, or any
run of tokens, is read without decoding what stands before it.

The ids lie in segments, rows of a Parquet table in ascending ``doc_id``
order, so that Spark writes, retries and reads them on any shared storage.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickwise.llm.tokens import encoded
from tickwise.session import materialize

RANK_EVERY = 512
SEGMENT_SCHEMA = "part int, segment int, doc_ids array<bigint>, ends array<bigint>, payload binary"


def pack_ids(ids: np.ndarray) -> bytes:
    """The directly addressable form of unsigned 32-bit ``ids``."""
    levels, rest = [], np.asarray(ids, np.uint32)
    while True:
        more = rest > 0xFF
        ones = np.concatenate([[0], np.cumsum(more)]).astype("<u4")
        levels.append(np.array([len(rest)], "<u4").tobytes() + (rest & 0xFF).astype(np.uint8).tobytes() + np.packbits(more, bitorder="little").tobytes()
                      + ones[::RANK_EVERY].tobytes())
        rest = rest[more] >> 8
        if not len(rest):
            return np.array([len(levels)], "<u4").tobytes() + b"".join(levels)


class PackedIds:
    """Random access to packed ids."""

    def __init__(self, data: bytes):
        self._levels, at = [], 4
        for _ in range(int(np.frombuffer(data, "<u4", 1)[0])):
            n = int(np.frombuffer(data, "<u4", 1, at)[0])
            bitmap, ranks = at + 4 + n, at + 4 + n + (n + 7) // 8
            count = n // RANK_EVERY + 1
            self._levels.append((np.frombuffer(data, np.uint8, n, at + 4),
                                 np.frombuffer(data, np.uint8, (n + 7) // 8, bitmap),
                                 np.frombuffer(data, "<u4", count, ranks)))
            at = ranks + 4 * count

    def __len__(self) -> int:
        return len(self._levels[0][0])

    def _rank(self, level: int, at: int) -> int:
        """Ones before bit ``at``."""
        _, bitmap, ranks = self._levels[level]
        block = at // RANK_EVERY
        bits = np.unpackbits(bitmap[block * RANK_EVERY // 8:(at + 7) // 8], bitorder="little")
        return int(ranks[block]) + int(bits[:at - block * RANK_EVERY].sum())

    def slice(self, start: int, stop: int) -> np.ndarray:
        ids, where = np.zeros(stop - start, "<u4"), np.arange(stop - start)
        for level, (chunks, bitmap, _) in enumerate(self._levels):
            if start == stop:
                break
            ids[where] |= chunks[start:stop].astype("<u4") << (8 * level)
            bits = np.unpackbits(bitmap[start // 8:(stop + 7) // 8], bitorder="little")[start % 8:]
            where = where[bits[:stop - start].astype(bool)]
            start = self._rank(level, start)
            stop = start + len(where)
        return ids

    def __getitem__(self, at: int) -> int:
        return int(self.slice(at, at + 1)[0])


def write_token_files(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode ``docs`` (doc_id, text), write the segments, and return the written table.

    NULL and empty texts hold only the end id.  Rows with equal ids stay
    separate documents, next to each other; a NULL id comes first.
    """
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for n, (doc_ids, ids, ends) in enumerate(encoded(batches, vocabulary)):
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([n], pa.int32()), pa.array([doc_ids], pa.list_(pa.int64())),
                 pa.array([ends], pa.list_(pa.int64())), pa.array([pack_ids(ids)], pa.binary())],
                ["part", "segment", "doc_ids", "ends", "payload"])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return materialize(ordered.mapInArrow(segments, SEGMENT_SCHEMA), "token-files")


def read_documents(files: DataFrame) -> DataFrame:
    """One row per stored document: doc_id, start (ids before it), n_tokens, ids_crc32."""
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, starts = PackedIds(row["payload"]), [0, *row["ends"][:-1]]
                sums = [zlib.crc32(ids.slice(a, b).tobytes()) for a, b in zip(starts, row["ends"])]
                n = len(starts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * n, pa.int32()), pa.array([row["segment"]] * n, pa.int32()),
                     pa.array(row["doc_ids"], pa.int64()), pa.array(starts, pa.int64()),
                     pa.array(np.subtract(row["ends"], starts), pa.int64()), pa.array(sums, pa.int64())],
                    ["part", "segment", "doc_id", "inside", "n_tokens", "ids_crc32"])

    sizes = files.select("part", "segment", F.element_at("ends", -1).alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))

    def earlier(w: WindowSpec) -> Column:
        return F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    parts = parts.select("part", earlier(Window.orderBy("part")).alias("parts_before"))
    starts = (sizes.withColumn("segments_before", earlier(Window.partitionBy("part").orderBy("segment")))
              .join(parts, "part").drop("n"))
    rows = files.mapInArrow(documents, "part int, segment int, doc_id bigint, inside bigint, n_tokens bigint, "
                                       "ids_crc32 bigint")
    return rows.join(starts, ["part", "segment"]).select(
        "doc_id", (F.col("parts_before") + F.col("segments_before") + F.col("inside")).alias("start"),
        "n_tokens", "ids_crc32")
