"""Whole model jobs: the points regression and rating recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corvid.operators import ratings as rating_ops
from corvid.operators import recommend as rec
from corvid.operators import regression as reg
from corvid.session import run_dir
from corvid.sources.tables import read_table


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    # Columns are read by name with the label first, then the feature.
    return read_table(spark, data_dir, "points").select("point_id", "label", "x")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.split_halves(_points(spark, data_dir))


def regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.fit(reg.train_half(_points(spark, data_dir)))


def regression_fit_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the even half, then score the odd half with the fitted line."""
    points = _points(spark, data_dir)
    model = reg.fit(reg.train_half(points)).first()
    return reg.predict(reg.test_half(points), model["slope"], model["intercept"])


def als_model_fit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the factor model on all ratings, save it, and return both factor matrices."""
    out_dir = out_dir or run_dir(spark, "als_model_fit")
    model = rec.fit_als(read_table(spark, data_dir, "ratings"))
    model.save(f"{out_dir}/model")
    return rec.factors(model)


def als_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    model = rec.fit_als(read_table(spark, data_dir, "ratings"))
    titles = rating_ops.title_lookup(read_table(spark, data_dir, "titles"))
    return rec.recommend(model, titles, k)


def recommend_for_users(
    spark: SparkSession, data_dir: str, users: tuple[int, ...] = (1,), k: int = 10
) -> DataFrame:
    """Fit the factor model on all ratings, then score the catalogue for the chosen users only."""
    model = rec.fit_als(read_table(spark, data_dir, "ratings"))
    titles = rating_ops.title_lookup(read_table(spark, data_dir, "titles"))
    chosen = spark.createDataFrame([(user,) for user in users], "user_id bigint")
    return rec.recommend(model, titles, k, chosen)


def recommender_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rating model's error at three regularization strengths on each user's latest ratings."""
    return rec.tune(read_table(spark, data_dir, "ratings"))


def regression_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five regularization strengths by five-fold cross-validation with a constant guess."""
    return reg.tune(_points(spark, data_dir))
