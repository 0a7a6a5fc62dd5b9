"""Pack documents into training sequences of several permitted lengths.

Best fit decreasing with bins of variable capacity: each piece goes to the
open sequence that it fills best; where none has room, a new one is opened at
the length that costs least for each word it can expect to hold. At the end
every sequence shrinks to the shortest permitted length that holds its
contents, so the lengths are chosen jointly by what is left over. A document
longer than the longest sequence is cut into pieces of that length and a rest.

Each task packs the rows of its own input split, a bounded number at a time;
only sizes and ids leave the scan and nothing is shuffled.

Defined results: a document without words (null or empty text) takes no room
and gets one row without a sequence; repeated rows are packed each on their
own; other columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewatch.llm.text import word_count


@dataclass(frozen=True)
class Lengths:
    """Permitted sequence lengths in words, ascending. A sequence of length n
    costs `overhead + n + n * n / attention`; `rows` bounds how many pieces a
    task packs at once."""

    permitted: tuple[int, ...] = (512, 1024, 2048, 4096)
    overhead: float = 16.0
    attention: float = 65536.0
    rows: int = 100_000

    def cost(self, length: int) -> float:
        return self.overhead + length + length * length / self.attention


def _opened(size: int, waiting: int, lengths: Lengths) -> int:
    """The length whose cost for each word is least, if `waiting` more words
    can fill what the piece leaves free."""
    return min((n for n in lengths.permitted if n >= size),
               key=lambda n: lengths.cost(n) / min(n, size + waiting))


def best_fit(sizes: list[int], lengths: Lengths) -> list[tuple[int, int]]:
    """For each piece (none longer than the longest sequence) the number of its
    sequence and its offset there."""
    room: list[int] = []  # distinct free spaces of open sequences, ascending
    open_by_room: dict[int, list[int]] = {}
    used: list[int] = []
    placed: list[tuple[int, int]] = [(0, 0)] * len(sizes)
    waiting = sum(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size = sizes[i]
        waiting -= size
        at = bisect_left(room, size)
        if at < len(room):
            free = room[at]
            own = open_by_room[free]
            number = own.pop()
            if not own:
                del open_by_room[free], room[at]
        else:
            number, free = len(used), _opened(size, waiting, lengths)
            used.append(0)
        placed[i] = (number, used[number])
        used[number] += size
        if free > size:
            left = free - size
            if left not in open_by_room:
                room.insert(bisect_left(room, left), left)
                open_by_room[left] = []
            open_by_room[left].append(number)
    return placed


def pack(documents: DataFrame, lengths: Lengths = Lengths(), size: F.Column | None = None) -> DataFrame:
    """One row for each piece: doc_id, `piece`, `start` and `length` in the
    document, `sequence`, `offset` there, and `capacity`, the sequence's final
    length."""
    size = word_count(F.col("text")) if size is None else size
    rows = documents.select("doc_id", size.cast("long").alias("size"), F.spark_partition_id().alias("task"))
    most = lengths.permitted[-1]

    def windows(batches: Iterator[pa.RecordBatch]):
        held = []
        for b in batches:
            for doc_id, n, task in zip(*(b.column(c).to_pylist() for c in ("doc_id", "size", "task"))):
                starts = list(range(0, n, most)) or [None]
                held += [(doc_id, k, s, 0 if s is None else min(most, n - s), task) for k, s in enumerate(starts)]
                if len(held) >= lengths.rows:
                    yield held
                    held = []
        if held:
            yield held

    def run(batches: Iterator[pa.RecordBatch]):
        batches = iter(batches)
        first = next(batches, None)
        if first is None:
            return
        kind = first.schema.field("doc_id").type

        def every():
            yield first
            yield from batches

        for w, held in enumerate(windows(every())):
            full = [h for h in held if h[3]]
            placed = best_fit([h[3] for h in full], lengths)
            used: dict[int, int] = {}
            for (number, _), h in zip(placed, full):
                used[number] = used.get(number, 0) + h[3]
            final = {k: lengths.permitted[bisect_left(lengths.permitted, u)] for k, u in used.items()}
            out = [(*h[:4], f"{h[4]}-{w}-{number}", offset, final[number])
                   for h, (number, offset) in zip(full, placed)]
            out += [(*h[:2], 0, 0, None, None, None) for h in held if not h[3]]
            for start in range(0, len(out), 20_000):
                columns = list(zip(*out[start:start + 20_000]))
                types = [kind, pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], PACKED)

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, "
                                "sequence string, offset long, capacity long")


PACKED = ["doc_id", "piece", "start", "length", "sequence", "offset", "capacity"]
