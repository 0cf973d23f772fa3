"""Predict from review text alone whether the reviewer recommends the game.

A Spark ML pipeline: the cleaned text (non-word characters are already spaces) is lower-cased
and split into words, hashed with word pairs into a fixed-width term vector, weighted by IDF
and fed to a logistic regression. Every stage is distributed; the feature width is fixed, so
model size does not grow with the data. Rows are split deterministically by the first hex
digit of their review key, so the split is stable across runs and scale factors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, IDF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelens.functions import surrogate_key
from gamelens.session import scratch_path

TRAIN_PREFIXES = tuple("0123456789ab")


def labelled_reviews(staged: DataFrame) -> DataFrame:
    """(unique_key, text, label, is_train) for staged reviews with a vote."""
    rows = staged.where(F.col("voted_up").isNotNull())
    key = surrogate_key("steamid", "appid")
    return rows.select(
        key.alias("unique_key"),
        F.coalesce(F.col("review"), F.lit("")).alias("text"),
        F.col("voted_up").alias("label"),
        F.substring(key, 1, 1).isin(*TRAIN_PREFIXES).alias("is_train"))


def sentiment_pipeline(num_features: int = 1 << 18, reg: float = 0.02) -> Pipeline:
    return Pipeline(stages=[
        SQLTransformer(statement="SELECT *, CAST(label AS DOUBLE) AS target FROM __THIS__"),
        RegexTokenizer(inputCol="text", outputCol="words", pattern="\\s+", toLowercase=True),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"),
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="target", regParam=reg,
                           elasticNetParam=0.0, maxIter=60),
    ])


def train_sentiment(train: DataFrame) -> PipelineModel:
    """Fit the pipeline; the texts are read and split into terms once, whatever is fitted on them."""
    *steps, idf, classifier = sentiment_pipeline().getStages()
    path = scratch_path(train.sparkSession, "sentiment-terms")
    PipelineModel(steps).transform(train).select("target", "tf").write.parquet(path)
    terms = train.sparkSession.read.parquet(path)
    weights = idf.fit(terms)
    return PipelineModel([*steps, weights, classifier.fit(weights.transform(terms))])


def score_sentiment(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """unique_key, label and p_good, the predicted probability of a recommendation."""
    scored = model.transform(rows)
    return scored.select("unique_key", "label",
                         vector_to_array("probability")[1].alias("p_good"))


def area_under_roc(scored: DataFrame) -> float:
    """Exact AUC of p_good against label."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="p_good", labelCol="target",
                                              metricName="areaUnderROC", numBins=0)
    return evaluator.evaluate(scored.select("p_good", F.col("label").cast("double").alias("target")))
