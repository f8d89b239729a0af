"""Scan for credentials, with a random forest that removes false positives.

A broad pattern finds candidates: long runs of the characters that keys and
tokens are made of, and values of any length and characters that are assigned to
a credential name or are the password of a URL.  Most long runs elsewhere are
long words, digests or paths.  The forest tells them apart by their length, their character
transitions, how much of them dictionary words cover, the path of the text and
the words around them.  It is trained on labelled findings.

Where nobody has labelled findings yet, :func:`labelled_by_context` makes
labels from the clearest cases: a quoted literal with letters and digits assigned
to a credential name is a secret, and so is such a password of a URL.  Training also sees each finding without its
surroundings, so that a secret is recognised where it stands alone.

All steps are DataFrame expressions and MLlib.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotally.llm.common import free_name, settled

#: Whole names, or their last parts: ``db_password`` and ``apiToken2``, but not ``author`` or ``tokenizer``.
CREDENTIAL_NAMES = ("tokens?|secrets?|passw(?:or)?ds?|passw|passphrase|pwd|api[_-]?keys?|access[_-]?keys?|private[_-]?keys?|"
                    "credentials?|auth|bearer")
#: What may follow such a name within a longer one.
NAME_ENDINGS = "key|id|token|secret|value|string|hash|code|base64|prod|dev|test|live|[0-9]{1,4}"
DIGEST_NAMES = "sha\\d*|md5|commit|revision|checksum|digest|hash|uuid|etag|integrity"
SAMPLE_PATHS = "test|example|sample|fixture|mock|docs?/"

_NAME = f"(?i:(?:{CREDENTIAL_NAMES}){f'(?:[_-]?(?:{NAME_ENDINGS}))?' * 2})"
_ASSIGNED = rf"{_NAME}[\"'`]?[ \t]{{0,3}}[:=]{{1,2}}>?[ \t]{{0,3}}"
_LONG = "[A-Za-z0-9_+/=-]"
#: The short look-behinds come first: they spare most places the long ones.
CANDIDATE = "|".join((
    # A quoted value of a credential name, up to the same quote.
    rf"(?<=[\"'`])(?<={_ASSIGNED}[\"'`])(?:" + "|".join(
        rf"(?<={quote})(?!{quote})[^\r\n]+?(?=(?<!\\){quote})" for quote in "\"'`") + ")",
    # One without quotes, less the punctuation after it.
    rf"(?<=[:=>][ \t]{{0,3}})(?![:=>])(?<={_ASSIGNED})[^\s\"'`]*[^\s\"'`.,;:!?)\]}}>]",
    # The password of a URL.
    r"(?<=:)(?<=://[^\s/:@]{0,64}:)[^\s/\"'`<>]+(?=@)",
    # A long run, which ends where a value of a credential name begins.
    rf"(?<!{_LONG})(?={_LONG}{{20}})(?:[A-Za-z0-9_+/-]++|=(?![A-Za-z0-9_+/-])|(?<!{_NAME})=)++(?<={_LONG}{{20}})",
))

#: Findings the forest is trained on at most.
TRAINING_FINDINGS = 20_000
#: Most frequent words used as the dictionary.
DICTIONARY_WORDS = 1_000

FEATURES = ("length", "digits", "capitals", "marks", "class_changes", "consonant_runs", "distinct_letters",
            "dictionary", "path_depth", "sample_path", "credential_name", "digest_name", "assigned", "quoted")
#: Features of the surroundings, and so absent where a finding stands alone.
AROUND = ("credential_name", "digest_name", "assigned", "quoted")


def frequent_words(docs: DataFrame, text: str = "text", size: int = DICTIONARY_WORDS) -> list[str]:
    """The most frequent words of 4 to 10 letters over all texts, ties by word."""
    words = docs.select(F.explode(F.split(F.lower(F.col(text)), r"[^\p{L}]+")).alias("word"))
    counted = words.where("length(word) BETWEEN 4 AND 10").groupBy("word").count()
    return [r["word"] for r in counted.orderBy(F.desc("count"), "word").limit(size).collect()]


def findings(docs: DataFrame, key: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """(key, path, position, candidate, before, after): every candidate of
    every text, numbered from 0, with up to 48 characters on either side."""
    # The lambda argument keeps each text's matches from being searched again for each of them.
    matches = F.array(F.struct(F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("found"),
                               F.split(F.col(text), CANDIDATE).alias("between")))
    each = F.flatten(F.transform(matches, lambda m: F.transform(
        m["found"], lambda candidate, i: F.struct(
            i.alias("position"), candidate.alias("candidate"),
            F.right(F.concat(F.coalesce(F.get(m["found"], i - 1), F.lit("")), F.get(m["between"], i)),
                    F.lit(48)).alias("before"),
            F.left(F.get(m["between"], i + 1), F.lit(48)).alias("after")))))
    return (docs.select(F.col(key).alias("key"), F.col(path).cast("string").alias("path"), text)
                .where(F.col(text).rlike(CANDIDATE))
                .select("key", "path", F.inline(each)))


def _share(pattern: str) -> Column:
    return F.regexp_count("candidate", F.lit(pattern)) / F.length("candidate")


def described(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """The findings with :data:`FEATURES`."""
    words = "|".join(sorted(dictionary, key=lambda w: (-len(w), w)))
    left = F.regexp_replace(F.lower("candidate"), words, "") if words else F.lower("candidate")
    before, path = F.lower("before"), F.lower(F.coalesce("path", F.lit("")))
    in_url = before.rlike("://[^\\s/:@]*:$") & F.col("after").startswith("@")
    flag = {
        "sample_path": path.rlike(SAMPLE_PATHS),
        "credential_name": before.rlike(rf"{_NAME}\W*$") | in_url,
        "digest_name": before.rlike(f"({DIGEST_NAMES})\\W*$"),
        "assigned": before.rlike("[=:]\\s*[\"'`]?$"),
        "quoted": before.rlike("[\"'`]$") & F.col("after").rlike("^[\"'`]") | in_url,
    }
    return found.withColumns({
        "length": F.length("candidate").cast("double"),
        "digits": _share("[0-9]"), "capitals": _share("[A-Z]"), "marks": _share("[_+/=-]"),
        "class_changes": _share("(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[a-z])(?=[A-Z])"),
        "consonant_runs": _share("(?i)[b-df-hj-np-tv-xz]{4,}"),
        "distinct_letters": F.size(F.array_distinct(F.split("candidate", ""))) / F.length("candidate"),
        "dictionary": 1 - F.length(left) / F.length("candidate"),
        "path_depth": F.regexp_count(path, F.lit("/")).cast("double"),
    } | {name: F.coalesce(value, F.lit(False)).cast("double") for name, value in flag.items()})


def labelled_by_context(seen: DataFrame) -> DataFrame:
    """``seen`` (described findings) with ``is_secret`` for the clear cases:
    true for a quoted literal with letters and digits assigned to a credential
    name and for such a password of a URL, false for a named digest and for
    letters or digits alone that are neither, else null."""
    named = F.col("credential_name") + F.col("assigned") + F.col("quoted") == 3
    mixed = (F.col("digits") > 0) & (F.col("digits") < 1)
    return seen.withColumn("is_secret", F.when(mixed & named, True)
                                         .when((~mixed & ~named) | (F.col("digest_name") == 1), False))


def train(labelled: DataFrame, trees: int = 20, depth: int = 6, seed: int = 7) -> PipelineModel | None:
    """A forest from described findings with a boolean ``is_secret``; those
    where it is null are not used.

    At most half of :data:`TRAINING_FINDINGS` are used of each kind, chosen by
    hash, so that rare secrets are learned however many other findings there
    are.  Named digests look like secrets without their names and are learned
    only with them.  None if the findings aren't of both kinds."""
    secrets, others = (labelled.where(kind)
                               .orderBy(F.xxhash64("candidate", "key", "position"), "key", "position")
                               .limit(TRAINING_FINDINGS // 2)
                               .select(F.col("is_secret").cast("double").alias("label"), *FEATURES)
                       for kind in ("is_secret", "NOT is_secret"))
    some = secrets.union(others)
    alone = some.where("digest_name = 0").withColumns({name: F.lit(0.0) for name in AROUND})
    rows = settled(some.union(alone))
    if rows.select("label").distinct().count() < 2:
        return None
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird")
    return PipelineModel([assembler, forest.fit(assembler.transform(rows))])


class SecretModel(NamedTuple):
    """What a scan has learned.  Used for later tables, it gives one text the same verdict in all of them."""

    dictionary: list[str]
    forest: PipelineModel | None


def fit(docs: DataFrame, labelled: DataFrame | None = None, key: str = "doc_id", text: str = "text",
        path: str = "source") -> SecretModel:
    """A model from ``labelled`` findings (the columns of :func:`findings` and a
    boolean ``is_secret``), or from the clear cases in ``docs``; the dictionary
    is that of ``docs``."""
    dictionary = frequent_words(docs, text)
    if labelled is None:
        return SecretModel(dictionary, train(labelled_by_context(described(findings(docs, key, text, path), dictionary))))
    return SecretModel(dictionary, train(described(labelled, dictionary)))


def scan(docs: DataFrame, labelled: DataFrame | None = None, key: str = "doc_id", text: str = "text",
         path: str = "source", threshold: float = 0.5, model: SecretModel | None = None) -> DataFrame:
    """(key, path, position, candidate, before, after, score, is_secret) for
    every candidate of every text.

    Without a ``model`` one is fitted first, as by :func:`fit`.  If all labels
    are alike there is nothing to learn, and the score is 1 or 0 by the context
    that labels would come from.  Null and empty texts have no candidates."""
    dictionary = model.dictionary if model else frequent_words(docs, text)
    seen = settled(described(findings(docs, key, text, path), dictionary))
    forest = model.forest if model else train(
        labelled_by_context(seen) if labelled is None else described(labelled, dictionary))
    if forest is None:
        scored = labelled_by_context(seen).withColumn("score", F.coalesce("is_secret", F.lit(False)).cast("double"))
    else:
        scored = forest.transform(seen).withColumn("score", F.get(vector_to_array("probability"), F.lit(1)))
    return scored.select(F.col("key").alias(key), F.col("path"), "position", "candidate", "before", "after", "score",
                         (F.col("score") >= threshold).alias("is_secret"))


def redacted(docs: DataFrame, key: str = "doc_id", text: str = "text", path: str = "source",
             mask: str = "[secret]", model: SecretModel | None = None) -> DataFrame:
    """``docs`` with every secret in its texts replaced by ``mask``.

    Rows that share a key are matched by their text's hash too; a null key is
    matched like a value.  No row is dropped."""
    name, verdicts = free_name(docs, "id"), free_name(docs, "verdicts")
    told = docs.withColumn(name, F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("hash")))
    found = scan(told, None, name, text, path, model=model).where("is_secret")
    # The verdicts of one text: no longer than the text itself.
    by_text = found.groupBy(name).agg(F.collect_set("candidate").alias(verdicts))
    parts = F.array(F.struct(F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("found"),
                             F.split(F.col(text), CANDIDATE).alias("between")))
    cleaned = F.element_at(F.transform(parts, lambda m: F.concat(
        F.array_join(F.zip_with(
            F.slice(m["between"], F.lit(1), F.size(m["found"])), m["found"],
            lambda gap, candidate: F.concat(gap, F.when(F.array_contains(verdicts, candidate), F.lit(mask))
                                            .otherwise(candidate))), ""),
        F.element_at(m["between"], -1))), 1)
    joined = told.join(by_text.withColumnRenamed(name, "told"), F.col(name).eqNullSafe(F.col("told")), "left")
    return joined.withColumn(text, F.when(F.col(verdicts).isNull(), F.col(text)).otherwise(cleaned)).select(docs.columns)
