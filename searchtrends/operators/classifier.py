"""A three-class sentiment classifier learned from human labels.

Labels are resolved per post by majority of distinct annotators (ties left
out); a keyed 80/20 hold-out decides which posts train.  The model is an MLlib
pipeline - letter tokens, hashed term counts, multinomial naive Bayes - so
fitting aggregates counts on the executors and scoring is a per-row transform
that works the same on a batch or on a stream.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.keyed import keyed_uniform
from ..functions.labels import NEGATIVE, NEUTRAL, POSITIVE

CLASSES = (NEGATIVE, NEUTRAL, POSITIVE)
HOLDOUT_SALT, HOLDOUT_SHARE = "holdout", 0.2
NUM_FEATURES = 1 << 18


def resolve_labels(labels: DataFrame) -> DataFrame:
    """(post_id, label): the label most distinct annotators gave; tied posts dropped."""
    votes = (labels.select("post_id", "annotator", "label").dropDuplicates()
             .groupBy("post_id", "label").agg(F.count(F.lit(1)).alias("_v")))
    w = Window.partitionBy("post_id")
    top = (votes.withColumn("_max", F.max("_v").over(w))
           .where(F.col("_v") == F.col("_max"))
           .withColumn("_k", F.count(F.lit(1)).over(w)))
    return top.where(F.col("_k") == 1).select("post_id", "label")


def with_holdout(df: DataFrame, share: float = HOLDOUT_SHARE, salt: str = HOLDOUT_SALT) -> DataFrame:
    return df.withColumn("held_out", keyed_uniform(F.col("post_id"), salt) < F.lit(share))


def _label_index():
    return F.when(F.col("label") == NEGATIVE, 0.0).when(F.col("label") == NEUTRAL, 1.0) \
        .when(F.col("label") == POSITIVE, 2.0)


def build_pipeline() -> Pipeline:
    tok = RegexTokenizer(inputCol="text", outputCol="_tokens", pattern=r"\p{L}+", gaps=False,
                         toLowercase=True)
    tf = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=NUM_FEATURES)
    nb = NaiveBayes(featuresCol="_tf", labelCol="_y", predictionCol="_pred",
                    probabilityCol="_prob", rawPredictionCol="_raw",
                    smoothing=1.0, modelType="multinomial")
    return Pipeline(stages=[tok, tf, nb])


def fit_classifier(train_posts: DataFrame) -> PipelineModel:
    """Fits on (text, label) rows."""
    data = train_posts.select("text", _label_index().alias("_y"))
    return build_pipeline().fit(data)


def predict(model: PipelineModel, posts: DataFrame, out: str = "predicted") -> DataFrame:
    """Adds the predicted label; works on batch and streaming DataFrames."""
    scored = model.transform(posts)
    label = (F.when(F.col("_pred") == 0.0, F.lit(NEGATIVE))
             .when(F.col("_pred") == 1.0, F.lit(NEUTRAL)).otherwise(F.lit(POSITIVE)))
    return scored.withColumn(out, label).drop("_tokens", "_tf", "_raw", "_prob", "_pred")
