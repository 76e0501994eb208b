"""Regression against its closed form and MLlib; ALS against its invariants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from corvid.operators import recommend as rec
from corvid.operators import regression as reg
from corvid.plans import ml as jobs
from corvid.sources.tables import read_table
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.train_test_split, reg.TRAIN_TEST_SPLIT_SQL),
        (jobs.regression_fit, reg.REGRESSION_FIT_SQL),
        (jobs.regression_fit_predict, reg.REGRESSION_FIT_PREDICT_SQL),
    ],
)
def test_regression_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_closed_form_agrees_with_mllib(spark, sf001):
    train = reg.train_half(read_table(spark, sf001, "points"))
    exact = reg.fit(train).first()
    model = reg.fit_elastic_net(train)
    assert model.coefficients[0] == pytest.approx(exact.slope, rel=1e-5)
    assert model.intercept == pytest.approx(exact.intercept, rel=1e-5, abs=1e-6)


def test_weak_correlation_gives_flat_line(spark):
    # Made-up points with unit variance and near-zero correlation.
    rows = [(i, float(v), float(u)) for i, (u, v) in enumerate([(1, 1), (-1, 1), (1, -1), (-1, -1), (1, 0.2)])]
    pts = spark.createDataFrame(rows, "point_id bigint, label double, x double")
    fitted = reg.fit(pts).first()
    assert fitted.slope == 0.0
    mean = sum(r[1] for r in rows) / len(rows)
    assert fitted.intercept == pytest.approx(mean)


def test_split_is_disjoint_and_complete(spark, odd):
    points = read_table(spark, odd, "points")
    split = reg.split_halves(points)
    valid = points.filter(F.col("label").isNotNull() & F.col("x").isNotNull()).count()
    assert split.count() == valid
    assert split.select("point_id").distinct().count() == valid


def test_recommendations_invariants(spark, sf0001):
    ratings = read_table(spark, sf0001, "ratings")
    model = rec.fit_als(ratings)
    titles = read_table(spark, sf0001, "titles").select("item_id", "title")
    recs = rec.recommend(model, titles, 10).toPandas()
    users = rec.training_rows(ratings).select("user_id").distinct().count()
    items = rec.training_rows(ratings).select("item_id").distinct().count()
    assert recs.user_id.nunique() == users
    per_user = recs.groupby("user_id")
    assert (per_user.size() == min(10, items)).all()
    assert (per_user.item_id.nunique() == per_user.size()).all()
    for _, g in per_user:
        g = g.sort_values("rank")
        assert list(g["rank"]) == list(range(1, len(g) + 1))
        assert (g.score.diff().dropna() <= 1e-6).all()
    stats = rec.training_rows(ratings).agg(F.stddev_pop("rating")).first()[0]
    assert rec.training_rmse(model, ratings) < stats


def test_unknown_user_gets_nothing(spark, sf0001):
    ratings = read_table(spark, sf0001, "ratings")
    model = rec.fit_als(ratings)
    stranger = spark.createDataFrame([(2**31 - 5,)], "user_id int")
    assert model.recommendForUserSubset(stranger, 10).count() == 0


def test_factor_model_is_kept_and_reloads(spark, sf0001):
    import tempfile

    from pyspark.ml.recommendation import ALSModel

    out = tempfile.mkdtemp(prefix="als-fit-") + "/run"
    factors = jobs.als_model_fit(spark, sf0001, out_dir=out).toPandas()
    train = rec.training_rows(read_table(spark, sf0001, "ratings"))
    assert (factors.side == "user").sum() == train.select("user_id").distinct().count()
    assert (factors.side == "item").sum() == train.select("item_id").distinct().count()
    assert factors.features.map(len).eq(10).all()
    model = ALSModel.load(f"{out}/model")
    scored = model.transform(train.limit(50)).toPandas()
    users = factors[factors.side == "user"].set_index("id").features
    items = factors[factors.side == "item"].set_index("id").features
    for r in scored.itertuples():
        expected = sum(a * b for a, b in zip(users[r.user_id], items[r.item_id]))
        assert r.prediction == pytest.approx(expected, rel=1e-4, abs=1e-4)
