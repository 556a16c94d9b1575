"""Turn raw documents into packed training sequences.

The stages drop documents of poor quality, first by a fitted network and then by
weighted rules; remove passages that occurred before; keep one document of each
group of near duplicates; and pack what is left. ``sf_dir`` is the folder of the
tables ``documents`` and ``labels``. Each stage takes the documents that the stage
before has written, and all but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplycat.llm import line_windows, near_duplicates, packing, quality_network, quality_votes
from supplycat.session import settle


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality network accepts."""
    network = quality_network.learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = quality_network.add_scores(docs, F.struct("*").alias("row"), network)
    return scored.filter(F.col("score") >= quality_network.ACCEPTED).select("row.*")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the weighted quality rules keep."""
    return quality_votes.keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages seen before; those of which nothing is left go, and ``n_chars``, if there, follows the text."""
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("others")
    cut = line_windows.remove_repeated_lines(docs.select("doc_id", "text", others))
    left = cut.filter((F.col("removed_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    own = {c: F.col("others").getField(c) for c in docs.columns if c != "text"} | {"text": F.col("text")}
    if "n_chars" in own:
        own["n_chars"] = F.when(F.col("removed_lines") > 0, F.length("text").cast("long")).otherwise(own["n_chars"])
    return left.select(*(own[c].alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % or more of its five-word runs; of repeated rows, one."""
    kept = near_duplicates.group_near_duplicates(docs).filter("kept").select("document").distinct()
    rows = docs.select(near_duplicates.document_key(docs).alias("document"), F.struct("*").alias("row"))
    return rows.join(kept, "document", "left_semi").dropDuplicates(["document"]).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of the documents in sequences of 4096 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("quality rules", apply_quality_rules),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; the result holds the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = settle(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
