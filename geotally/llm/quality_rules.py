"""Quality rules kept as a ledger of failure bits.

Every text is measured once.  Each rule is a condition on the measurements
and owns one bit of ``fail_bits``, so the ledger records for every document
all the rules it fails, together with the numbers behind them.  A policy is a
versioned choice of rules: applying one, comparing two, or asking what
leaving a rule out would change reads only the ledger, never the texts.

Words are runs of characters other than space and U+0009 to U+000D.  Capitals and
small letters are A-Z and a-z; letters beyond them are counted apart, as capitals
or as others, which are small or of a script without capitals.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotally.llm.common import free_name
from geotally.tasks import ship_by_value

ship_by_value(__name__)

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
_BEYOND_ASCII = re.compile(r"[^\x00-\x7f]+")


class Rule(NamedTuple):
    """A document fails the rule where ``fails``, SQL over the measurements, is true."""

    name: str
    fails: str


class Policy(NamedTuple):
    """A version of the acceptance policy: a document failing any of ``rules`` is rejected."""

    version: str
    rules: tuple[str, ...]


#: The position of a rule is its bit: append new rules, never reorder them.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    # Scripts that put no spaces between words have long runs in any text.
    Rule("word_length", "word_chars < 2 * n_words OR "
                        "(word_chars > 15 * n_words AND n_capitals + n_small_letters >= n_other_letters)"),
    Rule("many_symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule("mostly_capitals", "n_capitals + n_other_capitals > n_small_letters + n_other_letters"),
)

BASE_POLICY = Policy("base", ("few_words", "repeated_words"))
STANDARD_POLICY = Policy("standard", tuple(r.name for r in RULES))

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
            "n_capitals", "n_small_letters", "n_other_capitals", "n_other_letters")


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words inside windows of ``window`` words that occur at least twice."""
    windows = list(zip(*(words[i:] for i in range(window))))
    if len(set(windows)) == len(windows):
        return 0
    found = Counter(windows)
    covered = end = 0
    for i, w in enumerate(windows):
        if found[w] > 1:
            covered += i + window - max(i, end)
            end = i + window
    return covered


def other_letters(text: str) -> tuple[int, int]:
    """Capitals, and all other letters, beyond A-Z and a-z."""
    if text.isascii():
        return 0, 0
    found = Counter("".join(_BEYOND_ASCII.findall(text)))
    capitals = sum(n for c, n in found.items() if c.isupper())
    return capitals, sum(n for c, n in found.items() if c.isalpha() and not c.isupper())


def measure_text(text: str | None) -> tuple[int, ...]:
    """The values of :data:`MEASURES`; null counts as empty."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    letters = np.frombuffer(raw, np.uint8)
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), repeated_words(words),
            int(np.count_nonzero((letters >= 65) & (letters <= 90))),
            int(np.count_nonzero((letters >= 97) & (letters <= 122))), *other_letters(text))


def measures(text: Column) -> Column:
    """A struct of :data:`MEASURES` for each text."""

    @F.pandas_udf(", ".join(f"{name} long" for name in MEASURES))
    def measured(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure_text(t) for t in texts], columns=list(MEASURES))

    # Not to be repeated by the optimizer for each rule that reads it.
    return measured.asNondeterministic()(text)


def fail_bits(rules: tuple[Rule, ...] = RULES, of: str = "") -> Column:
    """The rules' bits; ``of`` names the struct holding the measurements, if not columns."""
    def bit(i: int, rule: Rule) -> Column:
        condition = re.sub(rf"\b({'|'.join(MEASURES)})\b", rf"`{of}`.\1", rule.fails) if of else rule.fails
        return F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")

    return reduce(lambda a, b: a.bitwiseOR(b), (bit(i, r) for i, r in enumerate(rules)))


def policy_mask(policy: Policy, rules: tuple[Rule, ...] = RULES) -> int:
    names = [r.name for r in rules]
    return sum(1 << names.index(name) for name in set(policy.rules))


def rule_ledger(docs: DataFrame, key: str = "doc_id", text: str = "text",
                rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per row of ``docs``: ``key``, the measurements and ``fail_bits``.

    Repeated rows stay repeated, null keys stay null, other columns are not
    carried.  A null text is measured as an empty one."""
    measured = docs.select(F.col(key), measures(F.col(text)).alias("m"))
    return measured.select(key, "m.*").withColumn("fail_bits", fail_bits(rules))


def passes(policy: Policy, bits: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """True where a document fails none of the policy's rules."""
    return bits.bitwiseAND(F.lit(policy_mask(policy, rules)).cast("long")) == 0


def accepted(docs: DataFrame, policy: Policy = STANDARD_POLICY, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that the policy accepts, with their own columns."""
    name = free_name(docs, "measured")
    return (docs.withColumn(name, measures(F.col(text)))
                .where(passes(policy, fail_bits(of=name))).drop(name))


def ablations(ledger: DataFrame, policy: Policy, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """What each rule of the policy does: (version, rule, failing, only_this),
    where ``only_this`` documents would be accepted if the rule were left out.

    The ledger is first counted by its masked bits, at most two to the power
    of the number of rules, and each rule is judged on those counts."""
    mask = policy_mask(policy, rules)
    counts = (ledger.groupBy(F.col("fail_bits").bitwiseAND(F.lit(mask).cast("long")).alias("bits"))
                    .agg(F.count("*").alias("n")))
    own = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                    for i, r in enumerate(rules) if r.name in policy.rules])
    return (counts.select("bits", "n", F.explode(own).alias("r"))
                  .groupBy(F.lit(policy.version).alias("version"), F.col("r.rule").alias("rule"))
                  .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n"))
                              .otherwise(0)).alias("failing"),
                       F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))
                              .otherwise(0)).alias("only_this")))
