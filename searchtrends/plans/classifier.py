"""Learned sentiment classifier: fit on human labels, score posts."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import classifier as K
from ..operators import posts as P
from ..operators import sentiment as S
from ..session import job_dir
from ..sources.tables import read_table


def labelled_posts(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """(post_id, text, label, held_out) for usable posts with a resolved label."""
    texts = S.valid_texts(P.distinct_posts(posts.select("post_id", "text")))
    return K.with_holdout(texts.join(K.resolve_labels(labels), "post_id"))


def fit_and_save(posts: DataFrame, labels: DataFrame, model_path: str) -> DataFrame | None:
    """Fits on the training posts, saves the model, returns labelled posts.

    Returns None, and saves nothing, when no post has a resolved training label.
    """
    data = labelled_posts(posts, labels)
    train = data.where(~F.col("held_out"))
    if train.isEmpty():
        return None
    model = K.fit_classifier(train)
    model.write().overwrite().save(model_path)
    return data


def sentiment_classifier_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """(post_id, label, predicted) for held-out posts with a resolved label."""
    model_path = f"{job_dir(spark, 'sentiment-model')}/model"
    data = fit_and_save(read_table(spark, base_dir, "social_posts"),
                        read_table(spark, base_dir, "sentiment_labels"), model_path)
    if data is None:
        return spark.createDataFrame([], "post_id long, label string, predicted string")
    model = PipelineModel.load(model_path)
    return K.predict(model, data.where(F.col("held_out"))).select("post_id", "label", "predicted")


def score_posts(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """(post_id, predicted) for every usable post, batch or stream."""
    usable = S.valid_texts(posts.select("post_id", "text"))
    return K.predict(model, usable).select("post_id", "predicted")


def sentiment_classifier_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels every usable post with the classifier learned from the human labels."""
    posts = read_table(spark, base_dir, "social_posts")
    model_path = f"{job_dir(spark, 'sentiment-model')}/model"
    if fit_and_save(posts, read_table(spark, base_dir, "sentiment_labels"), model_path) is None:
        return spark.createDataFrame([], "post_id long, predicted string")
    return score_posts(PipelineModel.load(model_path), P.distinct_posts(posts.select("post_id", "text")))
