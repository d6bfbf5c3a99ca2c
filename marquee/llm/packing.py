"""Packing of tokenised documents into windows of a fixed length by best-fit decreasing.

Documents longer than a window are cut into full windows and a rest. The rests of a partition are
packed from the longest to the shortest, each into the open window that it fills best; a segment tree
over the remaining capacities finds that window. Partitions are packed side by side without a
shuffle, and every window belongs to one of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.bpe import codec
from marquee.llm.common import in_small_batches

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class OpenWindows:
    """Open windows by remaining capacity, in a segment tree that counts them."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.counts[node] += by
            node //= 2

    def add(self, window: int, room: int) -> None:
        self.windows[room].append(window)
        self._change(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return a window with the least room of at least ``length``, and that room."""
        node = self.leaves + length
        if not self.counts[node]:
            # Climb to the nearest subtree on the right that holds a window, then go down its left side.
            while node > 1 and (node % 2 or not self.counts[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return self.windows[room].pop(), room


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """The window and the offset in it of each length; equal lengths keep their order."""
    out: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    free, used = OpenWindows(capacity), 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = free.take_tightest(lengths[i])
        window, room = found or (used, capacity)
        used += found is None
        out[i] = window, capacity - room
        if room > lengths[i]:
            free.add(window, room - lengths[i])
    return out


def pack_documents(docs: DataFrame, key: str, text: str, vocabulary: str, window: int = 1024, end_id: int = 0,
                   open_rests: int = 16_384) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens: a row for each piece.

    Each document's ids are followed by ``end_id``; null and empty texts are that id alone. A piece has
    its document's key and number of tokens, the place of its first token there (``start``), its
    packed ids, and its sequence and offset. The rests of ``open_rests`` documents are packed at a time.
    Rows that repeat a key are packed as documents of their own.
    """
    closing = end_id.to_bytes(4, "little")

    def pack(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Numbers of different partitions can't meet: each has room for 2**40 sequences.
        sequence = TaskContext.get().partitionId() << 40
        rests: list[tuple] = []

        def packed_rests() -> list[tuple]:
            places = best_fit_decreasing([r[2] for r in rests], window)
            return [(*r, sequence + own, offset) for r, (own, offset) in zip(rests, places)]

        for part in parts:
            rows: list[tuple] = []
            for own, ids in zip(part["doc_id"], codec(vocabulary).encode(part["text"].tolist())):
                ids += closing
                total = len(ids) // 4
                full = total // window * window
                for start in range(0, full, window):
                    rows.append((own, start, window, ids[4 * start:4 * (start + window)], total, sequence, 0))
                    sequence += 1
                if total > full:
                    rests.append((own, full, total - full, ids[4 * full:], total))
                if len(rests) >= open_rests:
                    rows += packed_rests()
                    sequence = max(r[5] for r in rows) + 1
                    rests.clear()
            yield pd.DataFrame(rows, columns=COLUMNS).astype({"doc_id": "Int64"})
        yield pd.DataFrame(packed_rests(), columns=COLUMNS).astype({"doc_id": "Int64"})

    return in_small_batches(docs).select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInPandas(pack, SCHEMA)


COLUMNS = [field.split()[0] for field in SCHEMA.split(", ")]
