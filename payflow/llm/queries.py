"""The corpus operators applied to whole tables: each function takes (spark, folder of Parquet tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payflow.llm import cover_tree, decontaminate, jaccard_join, language_id, license_scan, packing, secret_scan, suffix_dedup, token_alignment, token_files, toxicity, url_filter
from payflow.llm.common import small_batches
from payflow.llm.url_filter import Rule

URL_RULES = [
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
]
#: Domains of known spam, gambling, tracking and adult sites.
LISTED_SITES = ["ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm"]
SITE_ENDINGS = ["example.com", "example.net", "example.org"]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    small_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(column: str, folds: int) -> Column:
    """A stable number from 0 to folds - 1 for an id."""
    return F.crc32(F.col(column).cast("string")) % folds


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages may be crawled: host and path rules, then a list of unwanted sites."""
    listed = [Rule(f"{site}.{ending}", "", "block", named=False) for site in LISTED_SITES for ending in SITE_ENDINGS]
    return url_filter.judge_urls(table(spark, folder, "pages"), URL_RULES + listed)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and of which."""
    marked = decontaminate.mark(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    report = marked.select("doc_id", "contamination")
    items = F.col("contamination.items")
    return report.select("doc_id", "contamination.n_words", "contamination.n_hit", F.size(items).cast("long").alias("n_items"),
                         F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), (F.col("contamination.n_hit") > 0).alias("contaminated"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens go in training sequences of 2048."""
    return packing.pack(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document."""
    documents = table(spark, folder, "documents")
    model = secret_scan.train(secret_scan.pattern_findings(documents))
    found = documents.select("doc_id", secret_scan.finder(spark, model)("text").alias("found")).select("doc_id", "found.spans")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"] != "model")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two of three folds."""
    documents = table(spark, folder, "documents")
    held_out = F.coalesce(_fold("doc_id", 3) == 1, F.lit(False))
    identify = language_id.identifier(spark, language_id.learn_profiles(documents.where(~held_out)))
    found = documents.select("doc_id", held_out.alias("held_out"), identify("text").alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from four of five folds of the labels."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.coalesce(_fold("doc_id", 5) == 0, F.lit(False))
    score = toxicity.scorer(spark, toxicity.train(documents, labels.where(~held_out)))
    scored = documents.select("doc_id", held_out.alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    return license_scan.scan(table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return jaccard_join.similar_groups(table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings that nearly repeat another of their label."""
    return cover_tree.near_duplicates(table(spark, folder, "embeddings"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 50 bytes or more that an earlier one holds."""
    cut = suffix_dedup.remove_repeats(table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to files and read each document's ids back."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_files.read_token_files(token_files.write_token_files(table(spark, folder, "documents"), tokenizer, end_id=1))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document."""
    tokenizers = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return token_alignment.align(table(spark, folder, "documents"), *tokenizers)
