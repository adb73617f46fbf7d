"""The text classifier agrees with the lexicon on posts held out of training."""

from pyspark.sql import functions as F

from pollpulse.plans.classifier import holdout_accuracy, sentiment_text_classifier


def test_held_out_accuracy_beats_majority_class(spark, sf001):
    predictions = sentiment_text_classifier(spark, sf001).cache()
    held = predictions.where(F.col("held_out"))
    majority = held.groupBy("lexicon_sentiment").count().agg(F.max("count")).collect()[0][0] / held.count()
    accuracy = holdout_accuracy(predictions).collect()[0].accuracy
    assert accuracy > majority
    assert predictions.count() == predictions.select("post_id").distinct().count()


def test_logistic_option_also_beats_majority(spark, sf001):
    predictions = sentiment_text_classifier(spark, sf001, model="logistic", max_iter=20).cache()
    held = predictions.where(F.col("held_out"))
    majority = held.groupBy("lexicon_sentiment").count().agg(F.max("count")).collect()[0][0] / held.count()
    assert holdout_accuracy(predictions).collect()[0].accuracy > majority
