"""Suggest commodity codes for items that lack one, learned from items that have one.

A Spark ML pipeline: description words (Unicode letter or digit runs,
upper-cased), the leading one- and two-word phrase (the product noun, which
carries most of the signal; repeated so that attribute words and reference
numbers do not drown it) and a manufacturer token are hashed into term
counts and fed to a multinomial naive Bayes classifier. Training is one distributed
aggregation of word counts per code, and scoring is a per-row map, so both
scale with the item table. The suggestion's confidence is the model's
posterior probability of the chosen code.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplycat.plans.matching import description_words
from supplycat.sources.tables import Catalog


# How many times the leading phrase tokens count against one ordinary word.
HEAD_WEIGHT = 8


def _item_features(t: Catalog) -> DataFrame:
    """One row per item pair with its code (NULL when unlabelled) and its feature tokens."""
    items = t.item.where(F.col("descr").isNotNull()).groupBy("item_id", "item_idb").agg(
        F.max("descr").alias("descr"), F.max("comdty_cd").alias("comdty_cd"), F.max("mfr_id").alias("mfr_id")
    )
    words = F.split(F.trim(F.regexp_replace(F.upper("descr"), r"[^\p{L}\p{N}]+", " ")), " ")
    head1 = F.concat(F.lit("~H1 "), words[0])
    head2 = F.concat(F.lit("~H2 "), F.concat_ws(" ", F.slice(words, 1, 2)))
    mfr_token = F.concat(F.lit("~MFR"), F.coalesce(F.col("mfr_id").cast("string"), F.lit("")))
    heads = F.array_repeat(head1, HEAD_WEIGHT)
    heads2 = F.array_repeat(head2, HEAD_WEIGHT)
    return items.select(
        "item_id", "item_idb", "comdty_cd",
        F.concat(description_words("descr"), heads, heads2, F.array(mfr_token)).alias("tokens"),
    )


def train_commodity_model(labelled: DataFrame, smoothing: float = 0.5) -> tuple[list[str], PipelineModel]:
    """Fit on rows with ``comdty_cd`` and ``tokens``; returns the code list and the scoring pipeline."""
    indexer = StringIndexer(inputCol="comdty_cd", outputCol="label").fit(labelled)
    scorer = Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 18),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
    ]).fit(indexer.transform(labelled))
    return list(indexer.labels), scorer


def _suggest(model: tuple[list[str], PipelineModel], rows: DataFrame) -> DataFrame:
    labels, scorer = model
    scored = scorer.transform(rows)
    to_code = IndexToString(inputCol="prediction", outputCol="suggested_cd", labels=labels)
    return to_code.transform(scored).withColumn(
        "confidence", F.array_max(vector_to_array("probability"))
    )


def commodity_code_model(t: Catalog) -> DataFrame:
    """A suggested code and its confidence for every item with a description but no code."""
    feats = _item_features(t)
    model = train_commodity_model(feats.where(F.col("comdty_cd").isNotNull()))
    unlabelled = feats.where(F.col("comdty_cd").isNull())
    return _suggest(model, unlabelled).select(
        "item_id", "item_idb", "suggested_cd", F.col("confidence").cast("double").alias("confidence")
    )


def held_out_accuracy(t: Catalog, train_fraction: float = 0.8, seed: int = 7) -> DataFrame:
    """Accuracy on a random held-out share of labelled items, as a one-row DataFrame."""
    labelled = _item_features(t).where(F.col("comdty_cd").isNotNull())
    train, test = labelled.randomSplit([train_fraction, 1 - train_fraction], seed=seed)
    model = train_commodity_model(train)
    scored = _suggest(model, test)
    return scored.agg(
        F.count(F.lit(1)).alias("held_out"),
        F.avg((F.col("suggested_cd") == F.col("comdty_cd")).cast("double")).alias("accuracy"),
    )
