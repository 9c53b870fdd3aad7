"""A learned review sentiment classifier, as an alternative to the keyword rule.

The rule's labels are the training target (the reviews carry no other
sentiment label).  Features are hashed term frequencies of the same tokens
the rule sees, with stop words removed and IDF weighting; the model is a
logistic regression.  Rows are split into training and held-out sets by a
hash of ``id_review``, so every copy of a review falls in the same set and the
held-out accuracy is honest.  All stages are Spark ML, trained and applied
on executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinora.functions.text import SEPARATOR_CLASS, default_stop_words
from kinora.operators.reviews import positive_review
from kinora.session import stored
from kinora.sources import feeds

HELD_OUT_PERCENT = 20
FEATURES = 1 << 16


def sentiment_pipeline(features: int = FEATURES) -> Pipeline:
    """Tokens -> stop-word removal -> hashed term frequencies -> IDF -> logistic regression."""
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="words", pattern=SEPARATOR_CLASS, gaps=True, toLowercase=True),
            StopWordsRemover(inputCol="words", outputCol="terms"),
            HashingTF(inputCol="terms", outputCol="tf", numFeatures=features),
            IDF(inputCol="tf", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.001),
        ]
    )


def split_reviews(reviews: DataFrame, held_out_percent: int = HELD_OUT_PERCENT) -> DataFrame:
    """Reviews with ``text``, rule ``label`` and ``split`` (train or test, by id hash)."""
    words = default_stop_words()
    label = positive_review("review_str", stop_words=words)
    bucket = F.pmod(F.xxhash64("id_review"), F.lit(100))
    return reviews.select(
        "cid",
        "id_review",
        label.alias("positive_review"),
        F.coalesce("review_str", F.lit("")).alias("text"),
        label.cast("double").alias("label"),
        F.when(bucket < held_out_percent, "test").otherwise("train").alias("split"),
    )


def train_and_score(reviews: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Fit on the training split; score every row with the predicted label and probability."""
    data = stored(split_reviews(reviews), "split-reviews")
    model = sentiment_pipeline().fit(data.where(F.col("split") == "train"))
    scored = model.transform(data).select(
        "cid",
        "id_review",
        "positive_review",
        "split",
        F.col("prediction").cast("int").alias("predicted"),
        vector_to_array("probability")[1].alias("probability"),
    )
    return model, scored


def classifier_metrics(scored: DataFrame) -> DataFrame:
    """Confusion counts, accuracy, precision and recall of the predictions in each split.

    A share whose divisor is 0 is NULL.
    """
    counts = {
        "true_positives": (1, 1), "false_positives": (1, 0), "true_negatives": (0, 0), "false_negatives": (0, 1),
    }
    found = scored.groupBy("split").agg(
        *[
            F.count_if((F.col("predicted") == guess) & (F.col("positive_review") == truth)).alias(name)
            for name, (guess, truth) in counts.items()
        ]
    )
    right = F.col("true_positives") + F.col("true_negatives")
    return found.select(
        "*",
        F.try_divide(right, right + F.col("false_positives") + F.col("false_negatives")).alias("accuracy"),
        F.try_divide("true_positives", F.col("true_positives") + F.col("false_positives")).alias("precision"),
        F.try_divide("true_positives", F.col("true_positives") + F.col("false_negatives")).alias("recall"),
    )


def review_sentiment_model_metrics_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the model agrees with the rule, on the reviews it learned from and on held-out ones."""
    _, scored = train_and_score(feeds.read_review_rows(spark, tables_dir))
    return classifier_metrics(scored)


def review_sentiment_model_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every review row by a model trained on the rule's labels."""
    _, scored = train_and_score(feeds.read_review_rows(spark, tables_dir))
    return scored
