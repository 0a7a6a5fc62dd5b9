"""Rearrange texts for fill-in-middle training.

A text is cut into prefix, middle and suffix between units: a unit is a word with
the white space before it, or the white space at the end of a text. Which units a
text is cut at, and whether it is rearranged at all, follows from a hash of its id.

Texts are read in fixed blocks of UTF-8 bytes. A Fenwick tree holds how many units
end in each block and how many code points start there. A binary descent finds the
block of a cut, and only that block is searched for the exact place.

Defined results: a null text is read as empty; an empty text, and one that holds a
marker, stays as it is; rows that repeat an id are cut by the same hash; a null id
is hashed as empty text; other columns are ignored; an empty table gives an empty
result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewatch.llm.shingles import SPACES
from pagewatch.llm.text import small_batches


@dataclass(frozen=True)
class Layout:
    """`rate` percent of the texts are rearranged, `suffix_first` percent of
    those with the suffix in front (spm), the others with the prefix (psm)."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"
    rate: int = 50
    suffix_first: int = 80
    seed: int = 42
    block: int = 4096


class Blocks:
    """A text's bytes in fixed blocks with a Fenwick tree of two sums: units that
    end in a block, and code points that start in it."""

    def __init__(self, data: bytes, size: int) -> None:
        self.data, self.size = np.frombuffer(data, np.uint8), size
        counts = [(len(ends), int((part & 0xC0 != 0x80).sum())) for part, ends in map(self._unit_ends, range(
            0, len(data), size))]
        self.tree = np.array([(0, 0), *counts], np.int64)
        for i in range(1, len(self.tree)):
            above = i + (i & -i)
            if above < len(self.tree):
                self.tree[above] += self.tree[i]
        self.units = sum(n for n, _ in counts)

    def _unit_ends(self, start: int) -> tuple[np.ndarray, np.ndarray]:
        """A block, and the offsets in it behind which a unit ends."""
        part = self.data[start:start + self.size]
        space = SPACES[self.data[start:start + self.size + 1]]
        after = space[1:] if len(space) > len(part) else np.append(space[1:], True)
        ends = np.flatnonzero(~space[:len(part)] & after)
        last = start + len(part) == len(self.data)
        return part, np.append(ends, len(part) - 1) if last and len(part) and space[len(part) - 1] else ends

    def cut(self, units: int) -> tuple[int, int]:
        """Bytes and code points that the first `units` units take."""
        if not units:
            return 0, 0
        block, left, points = 0, units, 0
        step = 1 << (len(self.tree) - 1).bit_length()
        while step:
            if block + step < len(self.tree) and self.tree[block + step, 0] < left:
                block += step
                left -= int(self.tree[block, 0])
                points += int(self.tree[block, 1])
            step >>= 1
        part, ends = self._unit_ends(block * self.size)
        end = int(ends[left - 1]) + 1
        return block * self.size + end, points + int((part[:end] & 0xC0 != 0x80).sum())


def rearrange(text: str, draws: tuple[int, int, int, int], layout: Layout) -> tuple:
    """Number of units, form, output, and code points of prefix and middle."""
    data = text.encode("utf-8", "replace")
    blocks = Blocks(data, layout.block)
    n = blocks.units
    marks = [m.encode() for m in (layout.prefix, layout.suffix, layout.middle)]
    if not n or any(m in data for m in marks) or draws[2] % 100 >= layout.rate:
        return n, "plain", text, None, None
    (a, a_points), (b, b_points) = (blocks.cut(k) for k in sorted(d % (n + 1) for d in draws[:2]))
    prefix, middle, suffix = data[:a], data[a:b], data[b:]
    spm = draws[3] % 100 < layout.suffix_first
    parts = [marks[1], suffix, marks[0], prefix] if spm else [marks[0], prefix, marks[1], suffix]
    return n, "spm" if spm else "psm", b"".join([*parts, marks[2], middle]).decode(), a_points, b_points - a_points


def fill_in_middle(documents: DataFrame, layout: Layout = Layout()) -> DataFrame:
    """doc_id, `n` units, `form` (plain, psm or spm), `output`, `prefix_chars` and
    `middle_chars` of every text."""
    digest = F.sha2(F.concat(F.lit(f"{layout.seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *draws)
    small_batches(documents.sparkSession)

    def run(batches):
        for b in batches:
            draws = zip(*(b.column(f"draw{i}").to_pylist() for i in range(4)))
            made = [rearrange(t.as_py(), d, layout) for t, d in zip(b.column("text"), draws)]
            columns = zip(*made) if made else [[]] * 5
            kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["doc_id", "n", "form", "output", "prefix_chars", "middle_chars"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n long, form string, output string, prefix_chars long, middle_chars long")


def restored(output: Column, form: Column, layout: Layout = Layout()) -> Column:
    """The text that an output was made from. No text that is rearranged holds a marker."""
    part = lambda i: F.get(F.split(output, "|".join((layout.prefix, layout.suffix, layout.middle))), F.lit(i))
    return F.when(form == "psm", F.concat(part(1), part(3), part(2))) \
        .when(form == "spm", F.concat(part(2), part(3), part(1))).otherwise(output)
