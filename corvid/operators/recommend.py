"""Matrix-factorisation recommendations with MLlib's alternating least squares.

ALS partitions users and items into blocks and exchanges factor blocks, so
no rating row meets every other; a heavily rated item is one item block
column, not one task. Recommending for every user scores user and item
factor blocks against each other and keeps a bounded top-k per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.session import cut_lineage


def training_rows(ratings: DataFrame) -> DataFrame:
    """Ratings with a value, ids as 32-bit ints as ALS requires, repeats kept."""
    return ratings.filter(F.col("rating").isNotNull()).select(
        F.col("user_id").cast("int").alias("user_id"),
        F.col("item_id").cast("int").alias("item_id"),
        F.col("rating").cast("float").alias("rating"),
    )


def fit_als(ratings: DataFrame, rank: int = 10, max_iter: int = 5, reg_param: float = 0.01, seed: int = 0):
    """Explicit-feedback ALS on every rated row, in as many blocks as the session runs tasks at once."""
    from pyspark.ml.recommendation import ALS

    blocks = max(10, ratings.sparkSession.sparkContext.defaultParallelism)
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg_param,
        implicitPrefs=False,
        userCol="user_id",
        itemCol="item_id",
        ratingCol="rating",
        seed=seed,
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        coldStartStrategy="drop",
    )
    return als.fit(training_rows(ratings))


def factors(model) -> DataFrame:
    """Both factor matrices as ``(side, id, features)`` rows."""
    users = model.userFactors.select(F.lit("user").alias("side"), F.col("id").cast("bigint"), "features")
    items = model.itemFactors.select(F.lit("item").alias("side"), F.col("id").cast("bigint"), "features")
    return users.unionByName(items)


def recommend(model, titles: DataFrame, k: int = 10, users: DataFrame | None = None) -> DataFrame:
    """Top ``k`` items per trained user by predicted rating, ranked, with titles.

    ``users`` (a ``user_id`` column) restricts the work to some users; those that weren't trained get no rows.
    Items the user already rated are not excluded.
    """
    if users is None:
        best = model.recommendForAllUsers(k)
    else:
        best = model.recommendForUserSubset(users.select(F.col("user_id").cast("int")).distinct(), k)
    recs = best.select(
        F.col("user_id").cast("bigint").alias("user_id"),
        F.posexplode("recommendations").alias("pos", "rec"),
    )
    ranked = recs.select(
        "user_id",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("rec.item_id").cast("bigint").alias("item_id"),
        F.col("rec.rating").cast("float").alias("score"),
    )
    named = ranked.join(titles.select("item_id", "title"), "item_id", "left")
    return named.select("user_id", "rank", "item_id", "title", "score")


def training_rmse(model, ratings: DataFrame) -> float:
    """Root-mean-square error of the model on its own training rows."""
    scored = model.transform(training_rows(ratings))
    return scored.agg(F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2))).first()[0]


def hold_out_latest(ratings: DataFrame) -> DataFrame:
    """Rated rows with ``held_out``: true for each user's rows at the latest time among them.

    The latest times come from an aggregate, so a very active user's rows never gather in one task.
    """
    rows = ratings.filter(F.col("rating").isNotNull()).select("user_id", "item_id", "rating", "rated_at")
    latest = rows.groupBy("user_id").agg(F.max("rated_at").alias("latest"))
    return rows.join(latest, "user_id").select("user_id", "item_id", "rating", (F.col("rated_at") == F.col("latest")).alias("held_out"))


def tune(ratings: DataFrame, reg_params: tuple[float, ...] = (0.01, 0.1, 0.3)) -> DataFrame:
    """The factor model's error on each user's latest ratings, for each regularization strength.

    Held-out rows are scored only if their user and item occur in the training rows. ``baseline_rmse`` is the
    error of guessing the mean training rating for them. ``best`` marks the smallest error, on a tie the smaller
    strength; without scored rows the errors are null and none is best.
    """
    rows = cut_lineage(hold_out_latest(ratings))
    train, test = rows.filter("not held_out"), rows.filter("held_out")
    training = F.when(~F.col("held_out"), F.col("rating"))
    n, n_train, mean = rows.agg(F.count("*"), F.count(training), F.avg(training)).first()
    errors = {}
    for reg_param in sorted(set(reg_params)):
        errors[reg_param] = (0, None, None)
        if n_train:
            scored = fit_als(train, reg_param=reg_param).transform(training_rows(test))
            off = [F.sqrt(F.avg((F.col("rating") - guess) ** 2)) for guess in (F.col("prediction"), F.lit(mean))]
            errors[reg_param] = tuple(scored.agg(F.count("*"), *off).first())
    best = min(((rmse, p) for p, (_, rmse, _) in errors.items() if rmse is not None), default=(None, None))[1]
    return ratings.sparkSession.createDataFrame(
        [(p, n_train, n - n_train, *found, p == best) for p, found in errors.items()],
        "reg_param double, n_train long, n_test long, n_scored long, rmse double, baseline_rmse double, best boolean",
    )
