"""Language identification by prediction with partial matching.

For every language a context tree predicts the next byte from the bytes before
it.  Where a context has not seen a byte, the model pays for an escape to the
next shorter context, down to 8 bits for any byte.  The language whose tree
needs the fewest bits for the whole text wins.

The trees are frozen after training, so the bits that a byte costs after a
context are computed once and looked up.  The languages share one tree of
contexts with a column of costs each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotally.tasks import ship_by_value

ship_by_value(__name__)

#: Bytes before the predicted one.
ORDER = 3
#: Texts of each language that the trees are counted on, about; chosen by hash.
TRAINING_TEXTS = 2_000
#: Texts are scored in stretches of this many bytes, which bounds the memory.
STRETCH = 1 << 18
UNDETERMINED = "und"


def grams(text: bytes) -> np.ndarray:
    """For each byte, it and the ORDER bytes before it as one number; zero
    bytes stand before the text."""
    padded = np.frombuffer(bytes(ORDER) + text, np.uint8).astype(np.uint32)
    found = np.zeros(len(text), np.uint32)
    for n in range(ORDER + 1):
        found = (found << np.uint32(8)) | padded[n:n + len(text)]
    return found


def gram_counts(texts: DataFrame, text: str, language: str) -> DataFrame:
    """(gram, language, n) over all ``texts``."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for name, rows in frame.groupby("language"):
                found = [np.unique(grams(t.encode("utf-8", "surrogatepass")), return_counts=True) for t in rows["text"]]
                counts = pd.Series(np.concatenate([n for _, n in found])).groupby(np.concatenate([g for g, _ in found])).sum()
                yield pd.DataFrame({"gram": counts.index.astype(np.int64), "language": name, "n": counts.to_numpy()})

    rows = texts.select(F.col(text).alias("text"), F.col(language).alias("language")).dropna()
    return (rows.mapInPandas(count, "gram long, language string, n long")
                .groupBy("gram", "language").agg(F.sum("n").alias("n")))


class ContextTrees:
    """The frozen trees.  Node 0 stands for strings never seen, node 1 for the
    empty one; ``child[node, byte]`` continues a string of at most ORDER bytes."""

    def __init__(self, counts: pd.DataFrame):
        self.languages = sorted(counts["language"].unique())
        column = np.searchsorted(self.languages, counts["language"].to_numpy(str)) if len(counts) else []
        keys, row = np.unique(counts["gram"].to_numpy(np.int64), return_inverse=True)
        seen = np.zeros((len(keys), len(self.languages)))
        np.add.at(seen, (row, column), counts["n"].to_numpy(float))

        # Strings of each length: those that end somewhere, and the starts of longer ones.
        strings: list[np.ndarray] = [np.zeros(1, np.int64)] + [keys] * (ORDER + 1)
        for size in range(ORDER, 0, -1):
            strings[size] = np.unique(np.concatenate([keys & ((1 << 8 * size) - 1), strings[size + 1] >> 8]))
        first = np.cumsum([1] + [len(s) for s in strings])
        self.child = np.zeros((first[ORDER + 1], 256), np.int32)
        #: Bits of a string's last byte after its others; of leaving a context.
        self.bits = np.zeros((first[-1], len(self.languages)), np.float32)
        self.escape = np.zeros((first[ORDER + 1], len(self.languages)), np.float32)
        self.bits[1] = 8
        for size in range(1, ORDER + 2):
            own = strings[size]
            counted = np.zeros((len(own), len(self.languages)))
            np.add.at(counted, np.searchsorted(own, keys & ((1 << 8 * size) - 1)), seen)
            context = np.searchsorted(strings[size - 1], own >> 8)
            total, kinds = (np.zeros((len(strings[size - 1]), len(self.languages))) for _ in range(2))
            np.add.at(total, context, counted)
            np.add.at(kinds, context, counted > 0)
            known = slice(first[size - 1], first[size])
            self.escape[known] = np.log2(np.maximum(total + kinds, 1) / np.maximum(kinds, 1))
            shorter = first[size - 1] + np.searchsorted(strings[size - 1], own & ((1 << 8 * (size - 1)) - 1))
            after = (total + kinds)[context]
            self.bits[first[size]:first[size + 1]] = np.where(
                counted > 0, np.log2(np.maximum(after, 1) / np.maximum(counted, 1)),
                self.escape[first[size - 1] + context] + self.bits[shorter])
            self.child[first[size - 1] + context, own & 255] = first[size] + np.arange(len(own))

    def code_length(self, text: bytes) -> np.ndarray:
        """Bits that each language needs for the text."""
        total = np.zeros(len(self.languages))
        for at in range(0, len(text), STRETCH):
            before = text[max(0, at - ORDER):at].rjust(ORDER, b"\0")
            total += self._stretch(np.frombuffer(before + text[at:at + STRETCH], np.uint8))
        return total

    def _stretch(self, text: np.ndarray) -> np.ndarray:
        """``text`` starts with ORDER bytes that are only context."""
        nodes = [np.ones(len(text), np.int32)]
        for size in range(ORDER + 1):  # the strings one byte longer, by their last byte
            nodes.append(self.child[np.concatenate(([size == 0], nodes[-1][:-1])), text])
        total = np.zeros(len(self.languages))
        left = np.arange(ORDER, len(text))
        for size in range(ORDER + 1, -1, -1):
            node = nodes[size][left]
            found = node > 0
            total += self._sum(self.bits, node[found])
            left = left[~found]
            if not len(left):
                break
            total += self._sum(self.escape, nodes[size - 1][left - 1])
        return total

    @staticmethod
    def _sum(table: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return table[rows].sum(axis=0, dtype=np.float64)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its share of the probability over all languages."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        bits = self.code_length(text.encode("utf-8", "surrogatepass"))
        best = int(np.argmin(bits))
        return self.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


def train(labelled: DataFrame, text: str = "text", language: str = "lang",
          texts: int = TRAINING_TEXTS) -> ContextTrees:
    """Trees counted on about ``texts`` whole texts of each language.  Rows
    without text or language are not used; without any rows, no language is known."""
    usable = labelled.select(text, language).dropna()
    sizes = usable.groupBy(language).count().collect()  # one row for each language
    draw = F.pmod(F.xxhash64(text), F.lit(1 << 30))
    share = F.lit(0).cast("long")
    for row in sizes:
        share = F.when(F.col(language) == row[language], F.lit(round((1 << 30) * min(1, texts / row["count"])))).otherwise(share)
    return ContextTrees(gram_counts(usable.where(draw < share), text, language).toPandas())


def language(text: Column, trees: ContextTrees) -> Column:
    """A struct of ``lang_pred`` and ``score`` (0 to 1) for each whole text.
    Null, empty and letterless texts are ``und`` with score 0."""

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([trees.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predicted.asNondeterministic()(text)
