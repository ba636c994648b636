"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, folder of tables) and works on all documents that the one before it kept.
All but the last return the columns of `documents`. Rows that repeat an id stay or go together; documents
without id are kept unless a stage rejects their text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payflow.llm import decontaminate, jaccard_join, packing, secret_scan, toxicity
from payflow.llm.common import stored
from payflow.llm.queries import table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, trained on the labels, doesn't take for toxic."""
    score = toxicity.scorer(spark, toxicity.train(docs, table(spark, folder, "labels")))
    return docs.where(score("text") < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group that shares 80 % of its five-word shingles."""
    groups = jaccard_join.similar_groups(docs, n=5, percent=80)
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of test items; those that are mostly such passages go."""
    return decontaminate.remove(docs, table(spark, folder, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with credentials masked."""
    return secret_scan.mask(docs, secret_scan.train(secret_scan.pattern_findings(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each document's tokens go in training sequences of 2048."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to `documents`; each one's result is stored and read by the next."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
