"""Allow and block rules for URLs, matched by a bit-parallel wildcard automaton.

Every rule becomes a glob over the canonical URL.  All globs together are one
non-deterministic automaton with a bit for each position, packed into 64-bit
words.  A character moves all of them at once: bits shift on where the next
character fits (Shift-And), and bits at a wildcard stay.  A batch of URLs is
read character by character, all URLs side by side.

Globs: ``*`` stands for any characters but ``/``, ``**`` for any characters,
everything else for itself.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotally.llm.common import free_name
from geotally.tasks import ship_by_value

ship_by_value(__name__)

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    """``verdict`` for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        """Over the canonical URL, which starts with a dot before the host."""
        return f"*.{self.host}{self.path}**"


class GlobAutomaton:
    """All globs at once.  ``moves[c]`` holds the positions that character c
    leads to, ``stays[c]`` those where a wildcard takes it."""

    def __init__(self, globs: list[str]):
        pieces = [re.findall(r"\*\*|\*|[^*]", glob) for glob in globs]
        size = sum(1 + len("".join(p for p in glob if p[0] != "*").encode()) for glob in pieces)
        self.words = max(1, -(-size // 64))
        moves = np.zeros((256, self.words * 64), bool)
        stays = np.zeros_like(moves)
        start = np.zeros(self.words * 64, bool)
        self.ends, at = [], 0
        for glob in pieces:
            start[at] = True
            for piece in glob:
                if piece[0] == "*":
                    stays[:, at] = True
                    stays[ord("/"), at] &= piece == "**"
                    continue
                for byte in piece.encode():
                    at += 1
                    moves[byte, at] = True
            self.ends.append((at // 64, np.uint64(1 << at % 64)))
            at += 1
        self.moves, self.stays, self.start = (
            np.packbits(bits, axis=-1, bitorder="little").view("<u8").astype(np.uint64) for bits in (moves, stays, start))

    def run(self, urls: list[bytes]) -> np.ndarray:
        """The positions reached at the end of each URL, a row of words each."""
        sizes = np.array([len(u) for u in urls], np.int64)
        text = np.frombuffer(b"".join(urls), np.uint8)
        order = np.argsort(-sizes, kind="stable")
        starts = (np.cumsum(sizes) - sizes)[order]
        # After n characters, the URLs longer than n are a prefix of the order.
        longer = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), "left")
        state = np.repeat(self.start[None, :], len(urls), axis=0)
        for n, active in enumerate(longer.tolist()):
            char, now = text[starts[:active] + n], state[:active]
            shifted = now << np.uint64(1)
            shifted[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:active] = (shifted & self.moves[char]) | (now & self.stays[char])
        out = np.empty_like(state)
        out[order] = state
        return out


def host_of(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the
    end, with A-Z lower-cased; empty for null and where there is no ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), CAPITALS, SMALL)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judged(pages: DataFrame, rules: list[UrlRule], url: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` with host, path, rule and verdict (columns already called so
    are replaced).

    The longest fitting rule decides, of equally long ones the first listed.
    Where none fits, ``rule`` is null and the verdict ``otherwise``; this
    includes null URLs and those without a host."""
    automaton = GlobAutomaton([r.glob for r in rules])
    by_length = sorted(range(len(rules)), key=lambda i: (len(rules[i].name), -i))
    names = np.array([*[r.name for r in rules], None], object)
    verdicts = np.array([*[r.verdict for r in rules], otherwise], object)

    @F.pandas_udf("rule string, verdict string")
    def judge(urls: pd.Series) -> pd.DataFrame:
        reached = automaton.run([u.encode("utf-8", "surrogatepass") for u in urls])
        best = np.full(len(urls), len(rules))
        for i in by_length:
            word, bit = automaton.ends[i]
            best[(reached[:, word] & bit) != 0] = i
        return pd.DataFrame({"rule": names[best], "verdict": verdicts[best]})

    name = free_name(pages, "judged")
    source = pages.withColumn(name, F.struct(host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path")))
    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    canonical = F.concat(F.lit("."), F.col(f"{name}.host"), F.col(f"{name}.path"))
    return (source.select(*kept, f"{name}.host", f"{name}.path", judge(canonical).alias(name))
                  .select(*kept, "host", "path", f"{name}.rule", f"{name}.verdict"))
