"""Packing of documents into training sequences of a fixed number of tokens.

Only the lengths decide which documents share a sequence, and there are at
most as many different lengths as a sequence has tokens.  So the documents are
counted by length, the packing is found on those counts, and every document
then takes a place from its length and its rank among equally long ones.  The
search is the same for a thousand documents as for a billion.

The search completes one sequence after another: around the largest document
left it enumerates fillings that no exchange of one document improves, and
backtracks.  A branch is cut when it has wasted more tokens than a packing
with one sequence less than the best known may waste.  The first best known
packing is that of best-fit decreasing.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, chain
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotally.llm.common import settled, written
from geotally.llm.tokens import TextIds
from geotally.tasks import ship_by_value

ship_by_value(__name__)

#: A packing: (how many sequences, the lengths in each of them).
Packing = list[tuple[int, tuple[int, ...]]]

#: Bytes of token ids that a task hands over at a time.
BATCH_BYTES = 4_000_000
#: Steps the search may take after its first complete or abandoned packing.
SEARCH_STEPS = 5_000


def best_fit(counts: dict[int, int], room: int) -> Packing:
    """Best-fit decreasing: the longest first, each where the least room is left."""
    open_by_room: dict[int, list[tuple[int, tuple[int, ...]]]] = {}
    rooms: list[int] = []
    packed: Packing = []

    def put(times: int, lengths: tuple[int, ...], left: int) -> None:
        if not times:
            return
        if not left:
            packed.append((times, lengths))
            return
        if left not in open_by_room:
            insort(rooms, left)
        open_by_room.setdefault(left, []).append((times, lengths))

    for length in sorted(counts, reverse=True):
        n = counts[length]
        while n:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                left = rooms[at]
                times, lengths = open_by_room[left].pop()
                if not open_by_room[left]:
                    del open_by_room[left], rooms[at]
            else:
                left, times, lengths = room, n, ()
            each = min(left // length, n)
            filled = min(times, n // each)
            put(filled, lengths + (length,) * each, left - each * length)
            if lengths:
                put(times - filled, lengths, left)
            n -= filled * each
    return packed + [x for same in open_by_room.values() for x in same]


class _Lengths:
    """Counts of the lengths not yet packed, with the largest that fits a room."""

    def __init__(self, counts: dict[int, int], room: int):
        self.n = np.zeros(room + 1, np.int64)
        for length, n in counts.items():
            self.n[length] = n
        self.stale = True

    def change(self, lengths: tuple[int, ...], times: int) -> None:
        for length, each in Counter(lengths).items():
            was = self.n[length] > 1, self.n[length] > 0
            self.n[length] += times * each
            self.stale |= was != (self.n[length] > 1, self.n[length] > 0)

    def fits(self) -> np.ndarray:
        if self.stale:
            self.largest = np.maximum.accumulate(np.where(self.n > 0, np.arange(len(self.n)), 0))
            self.stale = False
        return self.largest

    def fillings(self, room: int, most: int) -> list[tuple[int, ...]]:
        """Up to ``most`` fillings of ``room``, the least waste and largest
        documents first."""
        fits, start = self.fits(), []
        used: Counter[int] = Counter()
        # Far from full, the largest documents go in; the last three are chosen.
        while (top := int(fits[room])) and room > 3 * top:
            each = min(int(self.n[top]) - used[top], room // top - 2)
            if each < 1:
                break
            start += [top] * each
            used[top] += each
            room -= top * each
            if used[top] == self.n[top]:
                break
        found: dict[tuple[int, ...], int] = {}
        one = int(fits[room])
        if not one or (one == room and used[one] < self.n[one]):
            return [tuple(start + [one] * bool(one))]
        firsts = [()] + [(int(x),) for x in np.flatnonzero(self.n[:one + 1])[::-1][:most]]
        for first in firsts:
            left = room - sum(first)
            x = np.flatnonzero(self.n[:min(left, first[0] if first else left) + 1])[::-1]
            if not len(x):
                found[first] = left
                continue
            y = fits[np.minimum(left - x, x)]
            waste = left - x - y
            for i in np.argsort(waste, kind="stable")[:most]:
                lengths = first + (int(x[i]),) + ((int(y[i]),) if y[i] else ())
                need = Counter(lengths) + used
                if all(self.n[k] >= v for k, v in need.items()):
                    found.setdefault(lengths, int(waste[i]))
            if found and min(found.values()) == 0:
                break
        single = (one,) if used[one] < self.n[one] else ()
        found.setdefault(single, room - sum(single))
        undominated = [f for f, waste in sorted(found.items(), key=lambda x: (x[1], [-v for v in x[0]]))
                       if not self._improves(f, waste, used)]
        return [tuple(start) + f for f in (undominated or [single])[:most]]

    def _improves(self, filling: tuple[int, ...], waste: int, used: Counter) -> bool:
        """Whether exchanging or adding one unused document would waste less."""
        have = Counter(filling) + used
        for length in {0, *filling}:
            larger = int(self.fits()[min(length + waste, len(self.n) - 1)])
            if larger > length and self.n[larger] > have[larger]:
                return True
        return False


def pack_lengths(counts: dict[int, int], room: int, branches: int = 3,
                 steps: int = SEARCH_STEPS) -> Packing:
    """A packing of all documents counted in ``counts`` (length to number,
    lengths from 1 to ``room``) into as few sequences of ``room`` as found."""
    counts = {k: v for k, v in counts.items() if v}
    best = best_fit(counts, room)
    total = sum(k * v for k, v in counts.items())
    fewest, bins = -(-total // room), sum(n for n, _ in best)
    left = _Lengths(counts, room)
    path: list[list] = []  # [fillings still to try, times, lengths]
    wasted = used = 0
    first_way = True
    while bins > fewest and steps > 0:
        steps -= not first_way
        largest = int(left.fits()[room])
        allowed = (bins - 1) * room - total
        if largest and wasted <= allowed:
            left.change((largest,), -1)
            ways = [(largest, *f) for f in left.fillings(room - largest, branches)]
            left.change((largest,), 1)
            path.append([ways, 0, ()])
        elif not largest and used < bins:
            best, bins = [(n, lengths) for _, n, lengths in path], used
        while path:
            ways, times, lengths = path[-1]
            left.change(lengths, times)
            used -= times
            wasted -= times * (room - sum(lengths)) if times else 0
            if ways:
                lengths = ways.pop(0)
                possible = min(int(left.n[k]) // v for k, v in Counter(lengths).items())
                # Most of many equal sequences at once, the last ones singly.
                times = max(1, possible - possible // 8) if possible >= 8 else 1
                left.change(lengths, -times)
                path[-1][1:] = times, lengths
                used += times
                wasted += times * (room - sum(lengths))
                break
            path.pop()
            first_way = False
        if not path:
            break
    return best


class Places(NamedTuple):
    """Where documents go: those of a length with ranks from ``first`` on take
    ``offset`` in the sequences from ``sequence`` on.  Sorted by ``first``,
    which has the length in its upper bits."""

    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


RANK_BITS = 48


def places(packing: Packing) -> Places:
    ranks: Counter[int] = Counter()
    rows, sequence = [], 0
    for times, lengths in packing:
        for length, offset in zip(lengths, accumulate(chain([0], lengths))):
            rows.append(((length << RANK_BITS) + ranks[length], sequence, offset))
            ranks[length] += times
        sequence += times
    return Places(*np.array(sorted(rows), np.int64).reshape(-1, 3).T)


def token_pieces(docs: DataFrame, tokenizer_json: str, key: str = "doc_id", text: str = "text",
                 room: int = 4096, end_id: int = 1, with_ids: bool = True) -> DataFrame:
    """The token ids of every text, followed by ``end_id``, in pieces of at
    most ``room``: (key, piece, start, length, ids_crc32[, ids]).

    A null or empty text gives one piece that holds only ``end_id``."""
    from pyspark.sql.pandas.types import to_arrow_schema

    ids_of = docs.sparkSession.sparkContext.broadcast(TextIds(tokenizer_json))
    end = np.array([end_id], "<u4").tobytes()
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), T.StructField("piece", T.IntegerType()),
                           *(T.StructField(name, T.LongType()) for name in ("start", "length", "ids_crc32"))]
                          + [T.StructField("ids", T.ArrayType(T.IntegerType()))] * with_ids)
    arrow = to_arrow_schema(schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[int, int]] = []  # row in the batch, piece
            pieces: list[bytes] = []
            size = 0

            def made() -> pa.RecordBatch:
                row, number = np.array(rows, np.int64).T
                sizes = np.array([len(p) // 4 for p in pieces], np.int64)
                columns = [batch.column(0).take(pa.array(row)), number.astype(np.int32), number * room, sizes,
                           pa.array(map(crc32, pieces), pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32),
                                                            np.frombuffer(b"".join(pieces), "<i4")))
                return pa.RecordBatch.from_arrays([pa.array(c, f.type) if isinstance(c, np.ndarray) else c.cast(f.type)
                                                   for c, f in zip(columns, arrow)], schema=arrow)

            for row, value in enumerate(batch.column(1)):
                ids = ids_of.value(value.as_py()) + end
                for number, at in enumerate(range(0, len(ids), 4 * room)):
                    rows.append((row, number))
                    pieces.append(ids[at:at + 4 * room])
                size += len(ids)
                if size > BATCH_BYTES:
                    yield made()
                    rows, pieces, size = [], [], 0
            if rows:
                yield made()

    return docs.select(key, text).mapInArrow(cut, schema)


def ranked(pieces: DataFrame, order: list[str], chunk_rows: int = 250_000) -> DataFrame:
    """``pieces`` with ``rank``, numbering the rows of each length from 0.

    Rows of one length are dealt into chunks, numbered in their chunk, and
    moved on by the rows in earlier chunks, so that a length of very many
    documents is no single task's work."""
    chunks = 16 + pieces.count() // chunk_rows
    dealt = pieces.withColumn("chunk", F.pmod(F.xxhash64(*order), F.lit(chunks)))
    before = (dealt.groupBy("length", "chunk").agg(F.count("*").alias("n"))
                   .select("length", "chunk",
                           (F.sum("n").over(Window.partitionBy("length").orderBy("chunk")) - F.col("n")).alias("before")))
    inside = F.row_number().over(Window.partitionBy("length", "chunk").orderBy(*order)) - 1
    return (dealt.withColumn("inside", inside).join(before, ["length", "chunk"])
                 .withColumn("rank", F.col("inside") + F.col("before")).drop("inside", "before", "chunk"))


def packed(docs: DataFrame, tokenizer_json: str, key: str = "doc_id", text: str = "text", room: int = 4096,
           end_id: int = 1, with_ids: bool = True) -> DataFrame:
    """Every piece of every text with its place: the columns of
    :func:`token_pieces`, ``sequence_id`` and ``offset``.

    Texts longer than ``room`` are cut, all others stay whole.  A sequence's
    pieces follow one another without gaps.  Repeated rows and rows with a
    null key are packed like any others; an empty table gives no rows."""
    cut = token_pieces(docs, tokenizer_json, key, text, room, end_id, with_ids)
    pieces = written(cut, "token-pieces") if with_ids else settled(cut)
    # One row for each length, at most ``room`` of them.
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    where = docs.sparkSession.sparkContext.broadcast(places(pack_lengths(counts, room)))

    # Only two numbers a row leave the JVM, not the token ids.
    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        first, sequence, offset = where.value
        wanted = (length.to_numpy(np.int64) << RANK_BITS) + rank.to_numpy(np.int64)
        row = np.searchsorted(first, wanted, "right") - 1
        return pd.DataFrame({"sequence_id": sequence[row] + wanted - first[row], "offset": offset[row]})

    numbered = ranked(pieces, [key, "piece", "ids_crc32"])
    return (numbered.select(*pieces.columns, place.asNondeterministic()("length", "rank").alias("place"))
                    .select(*pieces.columns, "place.*"))
