"""The main text of web pages, separated from boilerplate by a minimum cut.

A page is read as a row of text blocks with their place in the document tree.
A classifier gives each block the cost of calling it content and of calling it
boilerplate; these are the capacities to the two terminals.  Blocks that follow
each other or share a parent are joined by edges that cost something to cut, so
that a doubtful block goes with its surroundings.  The cheapest labelling is
the minimum cut of this graph.

The classifier adds two parts.  What elements and class names mean (menus,
footers, comments, an article) is stated in :mod:`html_blocks`.  How length, links and
punctuation speak for content is counted on pages that mark their article.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict, deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotally.llm.html_blocks import Block, blocks_of
from geotally.tasks import ship_by_value

ship_by_value(__name__)

#: Fixed costs, as log-odds: for content elements, and against boilerplate.
CONTENT, BOILERPLATE = 6.0, 12.0
#: The counted part moves a block by at most this.
COUNTED_LIMIT = 3.0
#: Cost of labelling apart: neighbours in reading order, and blocks of one parent.
NEIGHBOURS, SIBLINGS = 0.5, 0.5
#: Pages the counted part is learned from, about; chosen by hash.
TRAINING_PAGES = 5_000

#: What is known of each trait before any page is counted: its share of content blocks, and of boilerplate.
PRIOR = {
    "length 1": (0.01, 0.05), "length 2": (0.01, 0.07), "length 3": (0.02, 0.16), "length 4": (0.03, 0.20),
    "length 5": (0.05, 0.20), "length 6": (0.10, 0.14), "length 7": (0.18, 0.09), "length 8": (0.25, 0.05),
    "length 9": (0.20, 0.02), "length 10": (0.15, 0.02),
    "links 0": (0.90, 0.35), "links 1": (0.06, 0.05), "links 2": (0.02, 0.05), "links 3": (0.01, 0.05), "links 4": (0.01, 0.50),
    "sentence True": (0.80, 0.25), "sentence False": (0.20, 0.75),
}
#: Blocks of each kind that this knowledge counts as.
PRIOR_BLOCKS = 20


def traits(block: Block) -> tuple[str, ...]:
    """What the counted part looks at."""
    size = len(block.text)
    return (f"length {min(size.bit_length(), 10)}", f"links {4 * block.linked // size}",
            f"sentence {block.text[-1] in '.!?:;…\"”»'}")


def trait_odds(pages: DataFrame, text: str = "html", sample: int = TRAINING_PAGES) -> dict[str, float]:
    """Log-odds for content of every trait, counted on pages that have an
    article: blocks inside are content, blocks outside are boilerplate.  The
    fewer such pages there are, the more :data:`PRIOR` decides."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found: Counter[tuple[str, bool]] = Counter()
            for page in frame["page"]:
                blocks = blocks_of(page)
                if any(b.content for b in blocks):
                    found.update((t, b.content and not b.boilerplate) for b in blocks for t in traits(b))
            yield pd.DataFrame([(t, c, n) for (t, c), n in found.items()], columns=["trait", "content", "n"])

    total = max(1, pages.count())
    some = pages.select(F.col(text).alias("page")).dropna() \
        .where(F.pmod(F.xxhash64("page"), F.lit(1 << 30)) < round((1 << 30) * min(1, sample / total)))
    rows = (some.mapInPandas(count, "trait string, content boolean, n long")
                .groupBy("trait", "content").agg(F.sum("n").alias("n")).collect())  # a few dozen traits
    seen = {(r["trait"], r["content"]): r["n"] for r in rows}
    sums = Counter()
    for (_, content), n in seen.items():
        sums[content] += n
    def share(trait: str, content: bool) -> float:
        return (seen.get((trait, content), 0) + PRIOR_BLOCKS * PRIOR[trait][not content]) / (sums[content] + PRIOR_BLOCKS)

    return {trait: math.log(share(trait, True) / share(trait, False)) for trait in PRIOR}


def smallest_cut(odds: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """True for the nodes on the content side of the minimum cut.  ``odds`` is
    what labelling a node boilerplate costs more than labelling it content.

    A node whose odds outweigh all its edges keeps its label in every minimum
    cut; its edges then become odds of its neighbours.  The others are found by
    augmenting paths.  A node both labels cost the same for is boilerplate."""
    flow: list[dict[int, float]] = [{} for _ in odds]
    for (a, b), weight in edges.items():
        flow[a][b] = flow[b][a] = flow[a].get(b, 0.0) + weight
    odds, label = list(odds), [None] * len(odds)
    waiting = deque(range(len(odds)))
    while waiting:
        node = waiting.popleft()
        if label[node] is None and abs(odds[node]) > sum(flow[node].values()):
            label[node] = odds[node] > 0
            for other, weight in flow[node].items():
                odds[other] += weight if label[node] else -weight
                del flow[other][node]
                waiting.append(other)
            flow[node] = {}

    def path_from(start: int) -> tuple[list[int], set[int]]:
        came, queue = {start: start}, deque([start])
        while queue:
            node = queue.popleft()
            if odds[node] < -1e-9:
                path = [node]
                while path[-1] != start:
                    path.append(came[path[-1]])
                return path[::-1], set()
            for other, room in flow[node].items():
                if room > 1e-9 and other not in came:
                    came[other] = node
                    queue.append(other)
        return [], set(came)

    for start in range(len(odds)):
        while label[start] is None and odds[start] > 1e-9:
            path, reached = path_from(start)
            if not path:
                for node in reached:  # nothing beyond can take more: all on the content side
                    label[node] = True if label[node] is None else label[node]
                break
            sent = min([odds[start], -odds[path[-1]], *(flow[a][b] for a, b in zip(path, path[1:]))])
            odds[start] -= sent
            odds[path[-1]] += sent
            for a, b in zip(path, path[1:]):
                flow[a][b] -= sent
                flow[b][a] += sent
    return [bool(x) for x in label]


def main_text(page: str | None, odds: dict[str, float]) -> str:
    """The content blocks of the page in order, joined by one space."""
    blocks = blocks_of(page)
    costs, edges, last = [], defaultdict(float), {}
    for i, block in enumerate(blocks):
        counted = sum(odds.get(t, 0.0) for t in traits(block))
        costs.append(max(-COUNTED_LIMIT, min(COUNTED_LIMIT, counted))
                     + CONTENT * block.content - BOILERPLATE * block.boilerplate)
        if i:
            edges[i - 1, i] += NEIGHBOURS
        if block.parent in last:
            edges[last[block.parent], i] += SIBLINGS
        last[block.parent] = i
    return " ".join(b.text for b, kept in zip(blocks, smallest_cut(costs, edges)) if kept)


def extracted(page: Column, odds: dict[str, float]) -> Column:
    """The main text of each page; empty for null, empty and textless pages."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, odds) for p in pages], dtype=object)

    return extract.asNondeterministic()(page)
