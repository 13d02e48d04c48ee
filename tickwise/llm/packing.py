"""Training sequences of at most 4096 tokens, packed by multiway differencing.

Documents are packed in batches, inside the task that reads them.  Full
sequences are cut off long documents first.  The rest goes through
Karmarkar-Karp differencing: every document starts as a partial partition of
the windows, and the two partial partitions with the largest imbalance are
merged so that the heavy windows of one meet the light windows of the other.
The windows come out near equal; what still exceeds the capacity is cut off
and moved to windows with room, and the window count rises with the total.
The few tokens beyond the last full window become sequences whose lengths are
powers of two, which need no padding.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tickwise.llm.tokens import encoded

CAPACITY = 4096
PIECE_SCHEMA = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
                "sequence_id bigint, offset bigint")

Piece = tuple[int, int, int]  # document in the batch, start, length


def difference(sizes: list[int], k: int) -> list[list[int]]:
    """Item numbers in ``k`` groups of near-equal total size."""
    left, right = [0], [0]  # group 0 is empty; negative numbers are items
    heap = []
    for i, size in enumerate(sizes):
        sums, groups = np.zeros(k, np.int64), np.zeros(k, np.int64)
        sums[0], groups[0] = size, -i - 1
        heap.append((-size, i, sums, groups))
    heapq.heapify(heap)
    turn = len(sizes)
    while len(heap) > 1:
        _, _, a, a_groups = heapq.heappop(heap)
        _, _, b, b_groups = heapq.heappop(heap)
        sums, other = a + b[::-1], b_groups[::-1]
        groups = np.where(a_groups == 0, other, a_groups)
        for at in np.flatnonzero((a_groups != 0) & (other != 0)):
            left.append(int(a_groups[at]))
            right.append(int(other[at]))
            groups[at] = len(left) - 1
        order = np.argsort(-sums, kind="stable")
        sums, groups = sums[order], groups[order]
        sums -= sums[-1]
        turn += 1
        heapq.heappush(heap, (-int(sums[0]), turn, sums, groups))
    found = []
    for group in heap[0][3].tolist() if heap else [0] * k:
        items, open_groups = [], [group]
        while open_groups:
            g = open_groups.pop()
            if g < 0:
                items.append(-g - 1)
            elif g:
                open_groups += [left[g], right[g]]
        found.append(items)
    return found


def _level(windows: list[list[Piece]], capacity: int) -> None:
    """Cut what exceeds ``capacity`` and move it to windows with room."""
    spare: list[Piece] = []
    for window in windows:
        over = sum(p[2] for p in window) - capacity
        while over > 0:
            doc, start, length = window.pop()
            cut = min(over, length)
            if cut < length:
                window.append((doc, start, length - cut))
            spare.append((doc, start + length - cut, cut))
            over -= cut
    for window in windows:
        room = capacity - sum(p[2] for p in window)
        while room > 0 and spare:
            doc, start, length = spare.pop()
            window.append((doc, start, min(room, length)))
            if length > room:
                spare.append((doc, start + room, length - room))
            room -= min(room, length)


def pack(sizes: list[int], capacity: int = CAPACITY) -> list[list[Piece]]:
    """Sequences of pieces that hold every token of documents with these ``sizes`` once."""
    sequences, rest = [], []
    for doc, size in enumerate(sizes):
        whole = size - size % capacity
        sequences += [[(doc, at, capacity)] for at in range(0, whole, capacity)]
        if size > whole:
            rest.append((doc, whole, size - whole))
    extra = sum(p[2] for p in rest) % capacity
    tail: list[Piece] = []
    while extra:
        doc, start, length = rest.pop()
        cut = min(extra, length)
        if cut < length:
            rest.append((doc, start, length - cut))
        tail.append((doc, start + length - cut, cut))
        extra -= cut
    power = 1 << (capacity.bit_length() - 1)
    left = sum(p[2] for p in tail)
    while left:
        while power > left:
            power //= 2
        sequence, need = [], power
        while need:
            doc, start, length = tail.pop()
            sequence.append((doc, start, min(need, length)))
            if length > need:
                tail.append((doc, start + need, length - need))
            need -= sequence[-1][2]
        sequences.append(sequence)
        left -= power
    if rest:
        k = sum(p[2] for p in rest) // capacity
        windows = [[rest[i] for i in group] for group in difference([p[2] for p in rest], k)]
        _level(windows, capacity)
        sequences += windows
    return sequences


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack ``docs`` (doc_id, text): one row per piece, with its place in its document and sequence.

    NULL and empty texts hold only the end id.  Rows with equal ids are packed
    separately.  An empty table gives no pieces.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 36
        for doc_ids, ids, ends in encoded(batches, vocabulary):
            starts = np.concatenate([[0], ends[:-1]])
            sizes, rows = (ends - starts).tolist(), []
            for packed in pack(sizes, capacity):
                offset = 0
                for doc, start, length in packed:
                    at = starts[doc] + start
                    rows.append((doc_ids[doc], start, length, zlib.crc32(ids[at:at + length].tobytes()), sizes[doc],
                                 sequence, offset))
                    offset += length
                sequence += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                             [f.split()[0] for f in PIECE_SCHEMA.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECE_SCHEMA)
