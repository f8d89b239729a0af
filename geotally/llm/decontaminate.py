"""Benchmark decontamination with a generalised suffix automaton.

The automaton holds every run of words of the test items.  A document's words
are streamed through it once, which gives at each word the length of the
longest run ending there that also occurs in an item.  Where that length
reaches the window, the words of the window are marked; an item shorter than
the window counts when it occurs whole.

Words are runs of digits, lower-cased A-Z and all characters beyond ASCII.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotally.llm.common import free_name, written
from geotally.tasks import ship_by_value

ship_by_value(__name__)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Lower-cases A-Z and turns every byte that is in no word into a space.
_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
               for c in range(256))
#: Item words in one automaton, about 100 MB in a task.  More items make more
#: automata, and all documents pass one after the other.
BLOCK_WORDS = 200_000


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_BYTES).split()


class ItemAutomaton:
    """All runs of words of the given items, with the items that each window
    (``window`` words, or a shorter whole item) belongs to."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.names = [name for name, _ in items]
        coded = [[self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words] for _, words in items]
        for words in coded:
            last = 0
            for word in words:
                last = self._extend(last, word)
        #: Items of the window that ends a match in this state; by state.
        self.windows: dict[int, set[int]] = {}
        #: Whole short items that end a match in this state: (words, item); by state.
        self.wholes: dict[int, list[tuple[int, int]]] = {}
        self.shortest = min((min(len(w), window) for w in coded if w), default=window)
        for item, words in enumerate(coded):
            state = 0
            for n, word in enumerate(words, 1):
                state = self.next[state][word]
                if n >= window:
                    self.windows.setdefault(self._at_window(state), set()).add(item)
            if 0 < len(words) < window:
                self.wholes.setdefault(state, []).append((len(words), item))

    def _new(self, length: int, link: int, follows: dict[int, int]) -> int:
        self.next.append(follows)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _extend(self, last: int, word: int) -> int:
        """The state of the item read so far with ``word`` added."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        state = None if known is not None else self._new(self.length[last] + 1, 0, {})
        at = last
        while state is not None and at >= 0 and word not in self.next[at]:
            self.next[at][word] = state
            at = self.link[at]
        if at < 0:
            return state
        other = self.next[at][word]
        if self.length[other] != self.length[at] + 1:
            split = self._new(self.length[at] + 1, self.link[other], dict(self.next[other]))
            self.link[other] = split
            while at >= 0 and self.next[at].get(word) == other:
                self.next[at][word] = split
                at = self.link[at]
            other = split
        if state is None:
            return other
        self.link[state] = other
        return state

    def _at_window(self, state: int) -> int:
        """The state of the last ``window`` words of a match in ``state``."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Marked stretches of words (from, to), merged, and the items found."""
        codes = np.array([self.vocabulary.get(w, -1) for w in words], np.int64)
        # A word of no item ends every match, so only long enough stretches are streamed.
        edges = np.flatnonzero(np.diff(np.concatenate(([0], codes >= 0, [0]))))
        spans: list[tuple[int, int]] = []
        items: set[int] = set()
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if end - start >= self.shortest:
                self._stream(codes[start:end].tolist(), start, spans, items)
        merged: list[tuple[int, int]] = []
        for start, end in sorted(spans):
            if merged and start <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
            else:
                merged.append((start, end))
        return merged, items

    def _stream(self, codes: list[int], start: int, spans: list, items: set) -> None:
        follows, link, length, window = self.next, self.link, self.length, self.window
        state = matched = 0
        for end, word in enumerate(codes, start + 1):
            to = follows[state].get(word)
            while to is None and state:
                state = link[state]
                matched = length[state]
                to = follows[state].get(word)
            if to is None:
                continue
            state, matched = to, matched + 1
            if matched >= window:
                items |= self.windows[self._at_window(state)]
                spans.append((end - window, end))
            at = state if self.wholes else 0
            while at:
                for n, item in self.wholes.get(at, ()):
                    if n <= matched:
                        items.add(item)
                        spans.append((end - n, end))
                at = link[at]


def automata(items: DataFrame, item_key: str, text: str, window: int,
             block_words: int = BLOCK_WORDS) -> Iterator[ItemAutomaton]:
    """Automata of at most ``block_words`` words (or one item) each.  Items
    come to the driver one partition at a time."""
    block, size = [], 0
    for name, content in items.select(F.col(item_key).cast("string"), text).toLocalIterator():
        words = words_of(content)
        if block and size + len(words) > block_words:
            yield ItemAutomaton(block, window)
            block, size = [], 0
        block.append((name, words))
        size += len(words)
    yield ItemAutomaton(block, window)


def _with_matches(docs: DataFrame, text: str, column: str, found: Iterator[ItemAutomaton],
                  cut: bool = False) -> DataFrame:
    """``docs`` with the struct ``column``: n_words, spans, items and, if
    ``cut``, the text ``left`` without the spans, null where there are none.

    No task or driver holds more than two automata: where the items make
    several, the documents are stored after each and read again for the next."""
    automaton = next(found)
    while (following := next(found, None)) is not None:
        docs = written(_matched(docs, text, column, automaton, False), "benchmark-matches")
        automaton = following
    return _matched(docs, text, column, automaton, cut)


def _matched(docs: DataFrame, text: str, column: str, automaton: ItemAutomaton, cut: bool) -> DataFrame:
    """``docs`` with the matches of one automaton added to those already in ``column``."""
    spans = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
    kind = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("spans", spans),
                         T.StructField("items", T.ArrayType(T.StringType())), T.StructField("left", T.StringType())])
    arrow = pa.struct([("n_words", pa.int64()),
                       ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                       ("items", pa.list_(pa.string())), ("left", pa.string())])

    @F.arrow_udf(kind)
    def matched(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        rows = []
        for value, known in zip(texts, earlier):
            words, before = words_of(value.as_py()), known.as_py() or {"spans": [], "items": []}
            found, ids = automaton.scan(words)
            spans = [(s["start"], s["end"]) for s in before["spans"]] + found
            items = {automaton.names[i] for i in ids if automaton.names[i] is not None}.union(before["items"])
            rows.append({"n_words": len(words), "spans": [{"start": a, "end": b} for a, b in spans],
                         "items": sorted(items), "left": cut_words(value.as_py(), spans) if cut and spans else None})
        return pa.array(rows, arrow)

    earlier = F.col(column) if column in docs.columns else F.lit(None).cast(kind)
    return docs.withColumn(column, matched.asNondeterministic()(F.col(text), earlier))


def contamination(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                  item_key: str = "item_id", item_text: str = "text", window: int = 13) -> DataFrame:
    """One row per row of ``docs``: (key, n_words, spans, n_hit, items).

    ``spans`` are stretches of words [start, end) that occur in items,
    ``n_hit`` the words inside any of them, ``items`` the sorted ids, as
    strings, of the items found.  A null or empty text has no words and no
    hits; so has every text if there are no items.  An item without an id
    marks words but is not named."""
    found = automata(items, item_key, item_text, window)
    name = free_name(docs, "match")
    matched = _with_matches(docs.select(key, text), text, name, found)
    return matched.select(key, f"{name}.n_words", f"{name}.spans",
                          covered(F.col(f"{name}.spans")).alias("n_hit"), f"{name}.items")


def covered(spans):
    """Words inside any of the spans, which may overlap: a sum over the spans
    in order of what each adds beyond the furthest end before it."""
    start = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).alias("reach"))
    return F.aggregate(
        F.array_sort(spans), start,
        lambda acc, s: F.struct(
            (acc["total"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], acc["reach"]))).alias("total"),
            F.greatest(acc["reach"], s["end"]).alias("reach")),
        lambda acc: acc["total"])


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the given stretches of words; what stands between the
    words of a stretch goes with them."""
    places = [m.span() for m in WORD.finditer(text)]
    parts, at = [], 0
    for start, end in sorted(spans):
        first, last = places[start][0], places[end - 1][1]
        if first > at:
            parts.append(text[at:first])
        at = max(at, last)
    return "".join(parts) + text[at:]


def decontaminated(docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id",
                   item_text: str = "text", window: int = 13, max_share: float = 0.05) -> DataFrame:
    """``docs`` without test items: a document with at least ``max_share`` of
    its words inside items is left out, from the others the marked words are cut."""
    found = automata(items, item_key, item_text, window)
    name = free_name(docs, "match")
    matched = _with_matches(docs, text, name, found, cut=True)
    hits = covered(F.col(f"{name}.spans"))
    kept = matched.where((hits == 0) | (hits < F.lit(max_share) * F.col(f"{name}.n_words")))
    return kept.withColumn(text, F.coalesce(f"{name}.left", text)).select(docs.columns)
