"""A text classifier trained on lexicon labels, to score posts beyond exact word-list hits.

The lexicon class of each post's latest collection is the training label. Features are the
hashed presence of the same tokens the lexicon scorer uses. The default model is naive Bayes
from Spark MLlib: training is a single distributed aggregation of token counts per class,
and prediction is a per-row expression, so both scale with the cluster. ``model="logistic"``
trains a multinomial logistic regression instead, which agrees better with the lexicon on
held-out posts but makes one distributed pass per optimiser iteration. A deterministic hash
of post_id holds out a fraction of posts to measure agreement with the lexicon on posts the
model has not seen.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollpulse.functions.text import non_empty_tokens_of
from pollpulse.operators import latest
from pollpulse.operators.sentiment import score_posts
from pollpulse.plans.sentiment import table_scorer
from pollpulse.sources.tables import read_table

NUM_FEATURES = 1 << 18


def _is_holdout(post_id: F.Column, holdout_percent: int) -> F.Column:
    return F.pmod(F.xxhash64(post_id), F.lit(100)) < holdout_percent


def sentiment_text_classifier(spark: SparkSession, tables_dir: str, holdout_percent: int = 20,
                              model: str = "naive_bayes", smoothing: float = 0.1,
                              max_iter: int = 50) -> DataFrame:
    """Per latest post: lexicon class, predicted class, the predicted class's probability and
    whether the post was held out of training."""
    snaps = latest.latest_post_snapshots(read_table(spark, tables_dir, "posts"))
    scored = score_posts(snaps, table_scorer(spark, tables_dir)).select(
        "post_id", "account_id", "text", F.col("sentiment").alias("lexicon_sentiment"))
    featurised = HashingTF(inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES,
                           binary=True).transform(
        scored.withColumn("tokens", non_empty_tokens_of("text"))
              .withColumn("label", (F.col("lexicon_sentiment") + 1).cast("double"))
              .withColumn("held_out", _is_holdout(F.col("post_id"), holdout_percent)))
    if model == "naive_bayes":
        estimator = NaiveBayes(modelType="multinomial", smoothing=smoothing)
    elif model == "logistic":
        estimator = LogisticRegression(maxIter=max_iter, regParam=1e-4, family="multinomial")
    else:
        raise ValueError(f"model must be 'naive_bayes' or 'logistic', not {model!r}")
    fitted = estimator.fit(featurised.where(~F.col("held_out")))
    predicted = fitted.transform(featurised)
    return predicted.select(
        "post_id", "account_id", "lexicon_sentiment",
        (F.col("prediction") - 1).cast("int").alias("predicted_sentiment"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
        "held_out")


def holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Share of held-out posts whose predicted class equals the lexicon class."""
    return (predictions.where(F.col("held_out"))
            .agg(F.avg((F.col("predicted_sentiment") == F.col("lexicon_sentiment")).cast("double"))
                 .alias("accuracy"), F.count(F.lit(1)).alias("n_held_out")))
