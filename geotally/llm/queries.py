"""The corpus operators applied to whole tables: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.llm import (decontaminate, language_id, license_scan, main_text, merkle, near_duplicates, packing,
                          quality_rules, secret_scan, sharding, term_search, url_filter)
from geotally.sources.tables import read_table

SHARDS = 40

URL_RULES = [
    url_filter.UrlRule("block", "net", "/"),
    url_filter.UrlRule("allow", "example.net", "/en/"),
    url_filter.UrlRule("block", "example.com", "/de/"),
    url_filter.UrlRule("allow", "org", "/fr/"),
]


def tokenizer_json(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """The contents of a tokenizer file in ``folder``, by default TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every possible credential in the documents, with the forest's score and verdict."""
    return secret_scan.scan(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return packing.packed(read_table(spark, tables_dir, "documents"), tokenizer_json(), with_ids=False)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document occurs in benchmark items, and in which.  A
    document with at least a twentieth of its words in items is contaminated."""
    found = decontaminate.contamination(read_table(spark, tables_dir, "documents"),
                                        read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))


def shuffled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents in random order over 40 shards of equal row counts."""
    docs = read_table(spark, tables_dir, "documents")
    size = sharding.text_size(F.col("text"))
    placed = sharding.shuffled_shards(docs, "doc_id", SHARDS, size)
    return placed.select("doc_id", size.alias("size"),
                         F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                         F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule ledger of all documents with the verdict of the standard policy."""
    ledger = quality_rules.rule_ledger(read_table(spark, tables_dir, "documents"))
    base_failed = ~quality_rules.passes(quality_rules.BASE_POLICY, F.col("fail_bits"))
    kept = quality_rules.passes(quality_rules.STANDARD_POLICY, F.col("fail_bits"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return ledger.select(*first, base_failed.alias("base_failed"), kept.alias("kept"),
                         *(c for c in ledger.columns if c not in first))


def quality_rule_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each rule of the standard policy, how many documents fail it and how
    many would be accepted if it were left out."""
    ledger = quality_rules.rule_ledger(read_table(spark, tables_dir, "documents"))
    return quality_rules.ablations(ledger, quality_rules.STANDARD_POLICY)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash and its group of near duplicates."""
    return near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, tables_dir, "pages")
    text = main_text.extracted(F.col("html"), main_text.trait_odds(pages))
    return (pages.select("page_id", "url", text.alias("text"))
                 .withColumn("n_chars", F.length("text").cast("long")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, predicted by trees trained on three
    quarters of them; ``held_out`` marks the other quarter."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    trees = language_id.train(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"),
                       language_id.language(F.col("text"), trees).alias("found")) \
               .select("doc_id", "held_out", "found.*")


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.judged(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that share the most telling terms with each benchmark item."""
    found = term_search.best_documents(read_table(spark, tables_dir, "documents"),
                                       read_table(spark, tables_dir, "benchmark"))
    return found.select("item_id", "rank", "doc_id", "score")


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in the Merkle manifest of the table, and whether a
    received copy of it still proves to belong there.  In the copies of every
    second document, by a hash of its id, all line feeds have been lost."""
    docs = read_table(spark, tables_dir, "documents")
    lossy = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    received = F.when(lossy, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    columns = ["doc_id", "source", "lang", "n_chars"]
    proofs = merkle.manifest(docs, merkle.row_digest(*columns, "text"),
                             keep={"received": merkle.row_digest(*columns, received)})
    return (proofs.withColumn("folded_root", merkle.folded(F.col("received"), F.col("path")))
                  .select("doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("path")).alias("proof_sha256"),
                          "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document names: where the fixed phrases stand, and
    the labels of these and of the signature rules.  ``score`` is how telling
    the clearest statement is, 0 if there is none."""
    found = license_scan.scan(read_table(spark, tables_dir, "documents"))
    places, fixed = F.col("phrases.word"), F.col("phrases.label")

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id", "n_words", F.size(places).cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"), joined(fixed).alias("base_labels"),
        joined(F.concat(fixed, "detections.label")).alias("labels"),
        F.greatest(F.coalesce(F.array_max("detections.score"), F.lit(0.0)),
                   F.when(F.size(places) > 0, license_scan.NAMED).otherwise(0.0)).alias("score"))
