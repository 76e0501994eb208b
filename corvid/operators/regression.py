"""Elastic-net linear regression of a label on one feature.

With one feature, penalties on standardised feature and label, and an
intercept, the elastic-net optimum has a closed form in the training
half's means, population standard deviations and correlation. It is
computed here in a single aggregate pass (partial sums per task, merged
once), which gives the exact optimum; :func:`fit_elastic_net` runs MLlib's
iterative solver on the same problem for callers who want its model object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def labelled(points: DataFrame) -> DataFrame:
    """Points with both a label and a feature."""
    return points.filter(F.col("label").isNotNull() & F.col("x").isNotNull())


def split_halves(points: DataFrame, key: str = "point_id") -> DataFrame:
    """Valid points with ``side``: ``train`` for an even key, ``test`` for an odd one.

    A split on the key is reproducible and does not depend on partitioning,
    unlike a seeded random split.
    """
    side = F.when(F.pmod(F.col(key), F.lit(2)) == 0, F.lit("train")).otherwise(F.lit("test"))
    return labelled(points).select(key, "label", "x", side.alias("side"))


def random_halves(points: DataFrame, train: float = 0.5, seed: int | None = None) -> tuple[DataFrame, DataFrame]:
    """A seeded random ``(train, test)`` split of the valid points.

    The draw depends on the input's partitioning as well as the seed; use
    :func:`split_halves` when the split must be reproducible.
    """
    first, second = labelled(points).randomSplit([train, 1.0 - train], seed)
    return first, second


def train_half(points: DataFrame) -> DataFrame:
    return split_halves(points).filter(F.col("side") == "train")


def test_half(points: DataFrame) -> DataFrame:
    return split_halves(points).filter(F.col("side") == "test")


def fit(train: DataFrame, reg_param: float = 0.3, elastic_net: float = 0.8) -> DataFrame:
    """One row: ``slope``, ``intercept`` and ``n_train`` of the elastic-net optimum.

    slope = sign(r) * max(|r| - a*l/sy, 0) / (1 + (1 - a)*l/sy) * sy/sx and
    intercept = mean(y) - slope * mean(x), with population deviations. If all
    labels or all features are equal, the line is flat at the mean label.
    """
    return _optimum(train.agg(*_moments()), F.lit(float(reg_param)), elastic_net)


def _moments() -> list[Column]:
    return [
        F.avg("x").alias("mx"),
        F.avg("label").alias("my"),
        F.stddev_pop("x").alias("sx"),
        F.stddev_pop("label").alias("sy"),
        F.covar_pop("x", "label").alias("cov"),
        F.count(F.lit(1)).alias("n_train"),
    ]


def _optimum(stats: DataFrame, lam: Column, elastic_net: float, *keep: str) -> DataFrame:
    """The fitted line for each row of moments."""
    alpha = F.lit(float(elastic_net))
    sx, sy = F.nullif("sx", F.lit(0.0)), F.nullif("sy", F.lit(0.0))
    r = F.col("cov") / (sx * sy)
    shrunk = F.when(r.isNotNull(), F.greatest(F.abs(r) - alpha * lam / sy, F.lit(0.0)))
    slope = F.signum(r) * shrunk / (F.lit(1.0) + (F.lit(1.0) - alpha) * lam / sy) * sy / sx
    slope = F.coalesce(slope, F.when(F.col("n_train") > 0, F.lit(0.0)))
    return stats.withColumn("slope", slope).select(
        *keep, "slope", (F.col("my") - F.col("slope") * F.col("mx")).alias("intercept"), "n_train"
    )


def tune(
    points: DataFrame,
    reg_params: tuple[float, ...] = (0.0, 0.01, 0.1, 0.3, 1.0),
    folds: int = 5,
    elastic_net: float = 0.8,
) -> DataFrame:
    """The regression's error on points that it wasn't fitted on, for each regularization strength.

    A point's fold is its id modulo ``folds``; each fold is predicted by the line fitted on the others, all of
    which come from one aggregate. ``baseline_rmse`` is the error of guessing the mean training label. ``best``
    marks the smallest error at nine decimals, on a tie the smaller strength; without points none is best.
    """
    finite = [F.abs(c) < float("inf") for c in ("label", "x")]  # also false for null; NaN counts as larger
    known = points.filter(finite[0] & finite[1]).select(F.pmod("point_id", F.lit(folds)).alias("fold"), "label", "x")
    others = F.filter(F.sequence(F.lit(0), F.lit(folds - 1)), lambda f: f != F.col("fold"))
    stats = known.select(F.explode(others).alias("held_out"), "label", "x").groupBy("held_out").agg(*_moments())
    strengths = F.explode(F.array(*map(F.lit, sorted(set(reg_params))))).alias("reg_param")
    lines = _optimum(stats.select("*", strengths), F.col("reg_param"), elastic_net, "held_out", "reg_param", "my")
    # One line for each fold and strength.
    tried = known.join(F.broadcast(lines), F.col("fold") == F.col("held_out"))
    off = F.col("label") - F.col("intercept") - F.col("slope") * F.col("x")
    errors = tried.groupBy("reg_param").agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(off**2)).alias("rmse"), F.sqrt(F.avg((F.col("label") - F.col("my")) ** 2)).alias("baseline_rmse")
    )
    every = points.sparkSession.range(1).select(strengths).join(errors, "reg_param", "left").fillna(0, "n")
    order = Window.orderBy(F.round("rmse", 9).asc_nulls_last(), "reg_param")
    best = F.col("rmse").isNotNull() & (F.row_number().over(order) == 1)
    return every.select("reg_param", "n", "rmse", "baseline_rmse", best.alias("best"))


def predict(test: DataFrame, slope: float, intercept: float) -> DataFrame:
    """``(point_id, label, prediction)`` for held-out rows."""
    prediction: Column = F.lit(intercept) + F.lit(slope) * F.col("x")
    return test.select("point_id", "label", prediction.alias("prediction"))


def fit_elastic_net(train: DataFrame, reg_param: float = 0.3, elastic_net: float = 0.8, max_iter: int = 100,
                    tol: float = 1e-6):
    """MLlib's elastic-net ``LinearRegressionModel`` on the same problem."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    features = VectorAssembler(inputCols=["x"], outputCol="features").transform(train)
    model = LinearRegression(
        featuresCol="features",
        labelCol="label",
        regParam=reg_param,
        elasticNetParam=elastic_net,
        maxIter=max_iter,
        tol=tol,
        fitIntercept=True,
        standardization=True,
    )
    return model.fit(features)


# Reference SQL (DuckDB) for the regression queries.
TRAIN_TEST_SPLIT_SQL = """
SELECT point_id, label, x, CASE WHEN point_id % 2 = 0 THEN 'train' ELSE 'test' END AS side
FROM points WHERE label IS NOT NULL AND x IS NOT NULL
"""

_FIT = """
SELECT sign(r) * greatest(abs(r) - 0.8 * 0.3 / sy, 0) / (1 + 0.2 * 0.3 / sy) * sy / sx AS slope,
       my - sign(r) * greatest(abs(r) - 0.8 * 0.3 / sy, 0) / (1 + 0.2 * 0.3 / sy) * sy / sx * mx AS intercept,
       n_train
FROM (SELECT avg(x) AS mx, avg(label) AS my, stddev_pop(x) AS sx, stddev_pop(label) AS sy,
             corr(x, label) AS r, count(*) AS n_train
      FROM points WHERE label IS NOT NULL AND x IS NOT NULL AND point_id % 2 = 0)
"""

REGRESSION_FIT_SQL = _FIT

REGRESSION_FIT_PREDICT_SQL = f"""
SELECT p.point_id, p.label, f.intercept + f.slope * p.x AS prediction
FROM points p, ({_FIT}) f
WHERE p.label IS NOT NULL AND p.x IS NOT NULL AND p.point_id % 2 = 1
"""

REGRESSION_TUNING_SQL = """
WITH known AS (
  SELECT ((point_id % 5) + 5) % 5 AS fold, label, x FROM points WHERE isfinite(label) AND isfinite(x)),
stats AS (
  SELECT f.fold, avg(x) AS mx, avg(label) AS my, stddev_pop(x) AS sx, stddev_pop(label) AS sy, corr(x, label) AS r
  FROM range(5) f(fold) JOIN known k ON k.fold <> f.fold GROUP BY f.fold),
lines AS (
  SELECT *, CASE WHEN sx = 0 OR sy = 0 THEN 0
            ELSE sign(r) * greatest(abs(r) - 0.8 * l / sy, 0) / (1 + 0.2 * l / sy) * sy / sx END AS slope
  FROM stats, (SELECT unnest([0, 0.01, 0.1, 0.3, 1]::DOUBLE[]) AS l)),
errors AS (
  SELECT l AS reg_param, count(*) AS n, sqrt(avg((label - my - slope * (x - mx)) ** 2)) AS rmse,
         sqrt(avg((label - my) ** 2)) AS baseline_rmse
  FROM known JOIN lines USING (fold) GROUP BY l)
SELECT *, row_number() OVER (ORDER BY round(rmse, 9), reg_param) = 1 AS best FROM errors
"""
