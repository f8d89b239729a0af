"""Near duplicates by SimHash, joined with the generalised pigeonhole principle.

A text's fingerprint has 64 bits; two texts are linked if their fingerprints
differ in at most ``max_bits``.  Comparing all pairs is out of the question,
so the bits are cut into m parts with thresholds t_1..t_m that sum to
``max_bits - m + 1``: two fingerprints within ``max_bits`` then agree up to
t_i bits in at least one part i.  Every fingerprint looks up the values within
t_i of its own in part i and each pair met is verified on all 64 bits.

The parts and thresholds are fitted to the data: bits that tend to agree are
put into one part, which leaves the other parts selective, and dynamic
programming gives each part the threshold with the smallest estimated number
of lookups and candidate pairs.  The estimates come from a bounded sample and
affect only speed.  Where too many fingerprints share a value of a part, their
pairs are not listed: see :func:`star_links`.
"""

from __future__ import annotations

from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotally.llm.common import free_name, settled
from geotally.operators.graph import connected_components
from geotally.tasks import ship_by_value

ship_by_value(__name__)

BITS = 64
#: Fingerprints read to fit the parts; estimates only, results do not depend on it.
SAMPLE = 16_384
#: A value of a part shared by more fingerprints than this is linked by stars.
CROWD = 64


class Part(NamedTuple):
    bits: tuple[int, ...]
    threshold: int


def simhash(text: str | None, shingle_words: int) -> int:
    """Unsigned 64-bit SimHash of the word shingles of ``text``, repeats included.

    A-Z are lower-cased, words are split at space and U+0009 to U+000D, a text
    of fewer words is one shingle, and a text without words has fingerprint 0.
    A bit is set if it is set in more than half of the shingles' XXH64 (seed 42)."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42)
                          for s in map(b" ".join, zip(*(words[i:] for i in range(n))))), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 15):
        block = hashes[at:at + (1 << 15)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The SimHash of each text as a signed long with the same 64 bits."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts],
                                  np.uint64).astype(np.int64))

    return hashed.asNondeterministic()(text)


def correlated_groups(sample: np.ndarray, parts: int) -> list[tuple[int, ...]]:
    """The 64 bits in ``parts`` groups of nearly equal size, each grown from
    the bit most correlated with the rest by adding the bit closest to it."""
    table = (sample[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)
    table = table.astype(np.float64) - table.mean(axis=0)
    norm = np.sqrt((table ** 2).sum(axis=0)) + 1e-9
    near = np.abs(table.T @ table) / np.outer(norm, norm)
    free, groups = set(range(BITS)), []
    for size in [BITS // parts + (i < BITS % parts) for i in range(parts)]:
        group = [max(free, key=lambda b: (near[b, sorted(free)].sum(), -b))]
        free.discard(group[0])
        while len(group) < size:
            group.append(max(free, key=lambda b: (near[b, group].sum(), -b)))
            free.discard(group[-1])
        groups.append(tuple(sorted(group)))
    return groups


def share_within(sample: np.ndarray, group: tuple[int, ...], limit: int) -> list[float]:
    """Estimated share of pairs that differ in at most 0..limit bits of the
    group: counted on sampled pairs, and at least that of independent bits."""
    rng = np.random.default_rng(len(group))
    a, b = (sample[rng.integers(0, len(sample), 200_000)] for _ in range(2))
    mask = np.uint64(sum(1 << bit for bit in group))
    differ = np.bitwise_count((a ^ b) & mask)[a != b]
    even = np.cumsum([comb(len(group), t) for t in range(limit + 1)]) / 2.0 ** len(group)
    return [max(float((differ <= t).mean()) if len(differ) else 0.0, float(even[t]))
            for t in range(limit + 1)]


def fit_parts(sample: np.ndarray, total: int, max_bits: int) -> list[Part]:
    """The cheapest parts and thresholds for ``total`` distinct fingerprints.

    A threshold of -1 leaves a part out.  The cost of a part is its lookups
    plus the candidate pairs it is estimated to make."""
    best: tuple[float, list[Part]] = (float("inf"), [])
    for m in range(1, max_bits + 2):
        groups = correlated_groups(sample, m)
        # cheapest[s]: (cost, thresholds) of the parts so far with sum s
        cheapest: dict[int, tuple[float, tuple[int, ...]]] = {0: (0.0, ())}
        for group in groups:
            share = share_within(sample, group, max_bits)
            costs = {-1: 0.0} | {
                t: total * sum(comb(len(group), k) for k in range(t + 1)) + total ** 2 / 2 * share[t]
                for t in range(max_bits + 1)}
            grown: dict[int, tuple[float, tuple[int, ...]]] = {}
            for s, (cost, chosen) in cheapest.items():
                for t, more in costs.items():
                    if s + t not in grown or cost + more < grown[s + t][0]:
                        grown[s + t] = (cost + more, (*chosen, t))
            cheapest = grown
        cost, thresholds = cheapest[max_bits - m + 1]
        if cost < best[0]:
            best = (cost, [Part(g, t) for g, t in zip(groups, thresholds) if t >= 0])
    return best[1]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _flips(bits: tuple[int, ...], most: int) -> list[int]:
    """Masks that flip at most ``most`` of the bits, as signed longs."""
    return [_signed(sum(1 << b for b in chosen))
            for k in range(most + 1) for chosen in combinations(bits, k)]


def star_links(fps: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all ``fp`` within ``max_bits`` of each other,
    without listing their pairs.

    Each fingerprint joins the groups of all values half of ``max_bits`` away
    (and, for an odd limit, of each one more bit left open).  Two fingerprints
    within the limit meet in a group, and any two of a group are within it, so
    linking every member to the group's smallest connects the same ones."""
    balls = F.array(*[F.lit(m) for m in _flips(tuple(range(BITS)), max_bits // 2)])
    met = fps.select("fp", F.explode(balls).alias("flip")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("centre"), F.lit(-1).alias("open"))
    if max_bits % 2:
        met = met.select("fp", "centre", F.explode(F.sequence(F.lit(0), F.lit(BITS - 1))).alias("open"))
        met = met.withColumn("centre", F.expr("centre & ~shiftleft(1L, open)"))
    first = met.groupBy("centre", "open").agg(F.min("fp").alias("a"), F.max("fp").alias("last"))
    crowded = first.where("a < last").drop("last")
    return met.join(crowded, ["centre", "open"]).where("a < fp").select("a", F.col("fp").alias("b"))


def close_links(fps: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) among the distinct longs ``fp`` that connect exactly the
    fingerprints within ``max_bits`` bits of each other, directly or in steps."""
    total = fps.count()
    if total < 2:
        return fps.select(F.col("fp").alias("a"), F.col("fp").alias("b")).where("a < b")
    slot = F.pmod(F.xxhash64("fp"), F.lit(1 << 20))
    some = fps.where(slot < F.lit(max(1, round((1 << 20) * min(1.0, SAMPLE / total))))).toPandas()
    sample = some["fp"].to_numpy(np.int64).view(np.uint64)
    if len(sample) < 2:
        sample = np.array([0, (1 << 64) - 1], np.uint64)
    parts = fit_parts(sample, total, max_bits)

    def mask(part: Part) -> Column:
        return F.lit(_signed(sum(1 << b for b in part.bits)))

    own = F.array(*[F.struct(F.lit(i).alias("part"), F.col("fp").bitwiseAND(mask(p)).alias("value"))
                    for i, p in enumerate(parts)])
    stored = fps.select("fp", F.inline(own))
    def nearby(number: int, part: Part) -> Column:
        flips = F.array(*[F.lit(m) for m in _flips(part.bits, part.threshold)])
        value = F.col("fp").bitwiseAND(mask(part))
        return F.transform(flips, lambda flip: F.struct(F.lit(number).alias("part"),
                                                        value.bitwiseXOR(flip).alias("value")))

    near = F.concat(*[nearby(i, p) for i, p in enumerate(parts)])
    lookups = fps.select("fp", F.inline(near))

    crowds = stored.groupBy("part", "value").count().where(F.col("count") > CROWD) \
        .select("part", "value", F.lit(True).alias("crowd"))
    quiet = stored.join(crowds, ["part", "value"], "left_anti")
    pairs = (lookups.withColumnRenamed("fp", "a").join(quiet.withColumnRenamed("fp", "b"), ["part", "value"])
                    .where((F.col("a") != F.col("b"))
                           & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
                    .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))
    in_crowds = lookups.join(crowds, ["part", "value"], "left_semi").select("fp").distinct()
    return pairs.union(star_links(in_crowds, max_bits)).distinct()


def _components(prints: DataFrame, max_bits: int) -> DataFrame:
    """(fp, component) for every distinct ``fp``, where a component is named by
    one of its fingerprints."""
    nodes = settled(prints.select("fp").distinct())  # copies are folded before anything is compared
    links = settled(close_links(nodes, max_bits))
    ends = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    labels = connected_components(prints.sparkSession, ends, links)
    return (nodes.join(labels.withColumnRenamed("node", "fp"), "fp", "left")
                 .select("fp", F.coalesce("component", "fp").alias("component")))


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(key, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest key reachable over links of at most
    ``max_bits`` differing bits.  Equal texts share a fingerprint and hence a
    component; texts without words are linked like any others.  Rows with a
    null key are kept; a component whose keys are all null has a null id."""
    prints = settled(docs.select(F.col(key).alias("key"), fingerprint(F.col(text), shingle_words).alias("fp")))
    first = prints.groupBy("fp").agg(F.min("key").alias("first_key"))
    grouped = settled(_components(prints, max_bits).join(first, "fp"))
    named = grouped.groupBy("component").agg(F.min("first_key").alias("component_id"))
    by_print = grouped.join(named, "component").select("fp", "component_id")
    return prints.join(by_print, "fp").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                            shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: that with the
    smallest key, null keys last, and among rows of that key with the smallest
    text hash.  Of rows equal in key and text, one stays.

    So a key that different texts share loses none of them to another's group."""
    row, stays = free_name(docs, "row"), free_name(docs, "stays")
    # Inside a struct a null key equals itself.
    told = docs.withColumn(row, F.struct(F.col(key).isNull().alias("no_key"), F.col(key).alias("key"),
                                         F.xxhash64(text).alias("hash")))
    prints = settled(told.select(F.col(row).alias("row"), fingerprint(F.col(text), shingle_words).alias("fp")))
    first = prints.groupBy("fp").agg(F.min("row").alias("row"))
    kept = _components(prints, max_bits).join(first, "fp").groupBy("component").agg(F.min("row").alias("row"))
    copies = prints.groupBy("row").agg(F.count(F.lit(1)).alias("n"))
    rows = settled(kept.join(copies, "row").select(F.col("row").alias(stays), (F.col("n") > 1).alias("repeated")))

    def matching(repeated: bool) -> DataFrame:
        wanted = rows.where(F.col("repeated") == repeated)
        return told.join(wanted, F.col(row) == F.col(stays), "left_semi")

    # Only rows that repeat are gathered by their key.
    return matching(False).unionByName(matching(True).dropDuplicates([row])).select(docs.columns)
