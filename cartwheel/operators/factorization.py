"""Collaborative filtering: rating matrix, ALS training, scoring and evaluation.

Everything downstream of training takes plain factor tables
``(id, features array<double>)``, so scoring and ranking can be checked
exactly against fixed factors and reused with any trained model.
"""

from __future__ import annotations

from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions.vectors import dot
from cartwheel.operators.nearest import all_pair_scores, top_k_matches
from cartwheel.operators.ranking import global_row_number

SPLITS = ("train", "validation", "test")
# The block count decides in which order factors are summed and started: it must not depend on the cluster.
# A factor goes to every block that rates it, in every iteration, so blocks are as few as memory allows.
MIN_ALS_BLOCKS, RATINGS_PER_BLOCK = 8, 8_000_000
# Settings of a grid search that train at the same time.
TRIALS_AT_ONCE = 4


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows with a positive score (zero, negative and NULL scores are invalid)."""
    return ratings.where(F.col("score") > 0)


def index_ids(ratings: DataFrame, user_col: str = "user_id", product_col: str = "product_id") -> DataFrame:
    """Dense 0-based int indexes of the users and products, in ascending id order.

    Returns ``kind`` ('user' or 'product'), ``id`` (as text) and ``idx``.
    """
    ids = (ratings.select(F.lit("user").alias("kind"), F.col(user_col).cast("string").alias("id"))
           .unionByName(ratings.select(F.lit("product").alias("kind"), F.col(product_col).cast("string").alias("id")))
           .where(F.col("id").isNotNull()).distinct())
    # Both kinds are numbered in one pass; each kind then starts again from 0.
    numbered = global_row_number(ids, ["kind", "id"], "_rn")
    first = numbered.groupBy("kind").agg(F.min("_rn").alias("_first"))
    # ``first`` has one row per kind (two rows), so the broadcast is bounded.
    return (numbered.join(F.broadcast(first), "kind")
            .select("kind", "id", (F.col("_rn") - F.col("_first")).cast("int").alias("idx")))


def rating_stats(ratings: DataFrame) -> DataFrame:
    """Number of ratings, distinct users and distinct products."""
    return ratings.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("product_id").alias("n_products"),
    )


def rating_split(ratings: DataFrame, seed: int = 42, weights=(8, 1, 1), check: bool = True) -> DataFrame:
    """Disjoint train/validation/test parts from a hash of (seed, user, product).

    A repeated pair always lands in one part.  With ``check`` the parts are
    counted and an empty part raises.
    """
    total = sum(weights)
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("user_id"), F.col("product_id")), F.lit(1000 * total))
    cut1, cut2 = 1000 * weights[0], 1000 * (weights[0] + weights[1])
    out = ratings.withColumn(
        "split",
        F.when(bucket < cut1, F.lit("train")).when(bucket < cut2, F.lit("validation")).otherwise(F.lit("test")),
    )
    if check:
        present = {r["split"]: r["n"] for r in out.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
        empty = [s for s in SPLITS if not present.get(s)]
        if empty:
            raise ValueError(f"rating split has empty parts: {empty}")
    return out


@dataclass
class FactorModel:
    """A trained factorisation: factor tables keyed by the original ids."""

    user_factors: DataFrame
    product_factors: DataFrame
    als_model: object | None = None

    def predict(self, pairs: DataFrame) -> DataFrame:
        return predict_pairs(self.user_factors, self.product_factors, pairs)


def _index_ratings(ratings: DataFrame, maps: DataFrame) -> DataFrame:
    umap = maps.where(F.col("kind") == "user").select(F.col("id").alias("_u"), F.col("idx").alias("user"))
    pmap = maps.where(F.col("kind") == "product").select(F.col("id").alias("_p"), F.col("idx").alias("item"))
    return (ratings.withColumn("_u", F.col("user_id").cast("string")).withColumn("_p", F.col("product_id").cast("string"))
            .join(umap, "_u").join(pmap, "_p")
            .select("user", "item", F.col("score").cast("float").alias("rating")))


def _factors_back(factors: DataFrame, maps: DataFrame, kind: str, id_type: T.DataType) -> DataFrame:
    m = maps.where(F.col("kind") == kind).select(F.col("idx").alias("id"), F.col("id").alias("orig"))
    return factors.join(m, "id").select(
        F.col("orig").cast(id_type).alias("id"),
        F.transform("features", lambda x: x.cast("double")).alias("features"))


def als_blocks(ratings: DataFrame) -> int:
    """Into how many blocks the users are dealt for training."""
    return max(MIN_ALS_BLOCKS, -(-ratings.count() // RATINGS_PER_BLOCK))


def als_train(ratings: DataFrame, rank: int = 12, max_iter: int = 20, reg: float = 0.1, seed: int = 42,
              implicit: bool = False, alpha: float = 1.0, maps: DataFrame | None = None,
              store: str | None = None, num_blocks: int | None = None, item_blocks: int | None = None,
              indexed: DataFrame | None = None) -> FactorModel:
    """Alternating least squares on (user_id, product_id, score) with any id type.

    Ids are indexed densely (``index_ids``) because ALS needs int ids.  With
    ``store`` the id maps and both factor tables are written there and read
    back, which also cuts the lineage of the training job.  ``indexed`` has the
    ratings with the indexes of ``maps``, when several trainings share them.
    ``num_blocks`` shapes the start of the training, ``item_blocks`` only its tasks.
    """
    spark = ratings.sparkSession
    id_types = {f.name: f.dataType for f in ratings.schema.fields}
    if maps is None:
        maps = index_ids(ratings)
    if store:
        maps.write.mode("overwrite").parquet(f"{store}/id_maps")
        maps = spark.read.parquet(f"{store}/id_maps")
    if indexed is None:
        indexed = _index_ratings(ratings, maps)
    blocks = num_blocks or als_blocks(ratings)
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, seed=seed, implicitPrefs=implicit, alpha=alpha,
              userCol="user", itemCol="item", ratingCol="rating", coldStartStrategy="drop",
              numUserBlocks=blocks, numItemBlocks=item_blocks or blocks)
    model = als.fit(indexed)
    users = _factors_back(model.userFactors, maps, "user", id_types["user_id"])
    products = _factors_back(model.itemFactors, maps, "product", id_types["product_id"])
    if store:
        users.write.mode("overwrite").parquet(f"{store}/user_factors")
        products.write.mode("overwrite").parquet(f"{store}/product_factors")
        users = spark.read.parquet(f"{store}/user_factors")
        products = spark.read.parquet(f"{store}/product_factors")
    return FactorModel(users, products, model)


def predict_pairs(user_factors: DataFrame, product_factors: DataFrame, pairs: DataFrame) -> DataFrame:
    """Dot-product score of given (user_id, product_id) pairs; unseen ids give no row."""
    u = user_factors.select(F.col("id").alias("user_id"), F.col("features").alias("_uf"))
    p = product_factors.select(F.col("id").alias("product_id"), F.col("features").alias("_pf"))
    return (pairs.select("user_id", "product_id").join(u, "user_id").join(p, "product_id")
            .select("user_id", "product_id", dot(F.col("_uf"), F.col("_pf")).alias("score")))


def score_all_pairs(user_factors: DataFrame, product_factors: DataFrame) -> DataFrame:
    """Score of every user against every product, unclipped, rated pairs included."""
    u = user_factors.select(F.col("id").alias("user_id"), "features")
    p = product_factors.select(F.col("id").alias("product_id"), "features")
    return all_pair_scores(u, p, left_key="user_id", right_key="product_id", vector="features")


def top_products_per_user(user_factors: DataFrame, product_factors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best products of every user; ties by product id ascending."""
    u = user_factors.select(F.col("id").alias("user_id"), "features")
    p = product_factors.select(F.col("id").alias("product_id"), "features")
    out = top_k_matches(u, p, left_key="user_id", right_key="product_id", vector="features", k=k)
    return out.select("user_id", "rank", "product_id", "score")


def top_users_per_product(user_factors: DataFrame, product_factors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best users of every product; ties by user id ascending."""
    out = top_products_per_user(product_factors, user_factors, k)
    return out.select(F.col("user_id").alias("product_id"), "rank", F.col("product_id").alias("user_id"), "score")


def recommend_for_subset(user_factors: DataFrame, product_factors: DataFrame, users: DataFrame,
                         candidates: DataFrame, k: int = 10) -> DataFrame:
    """Best ``k`` candidates for chosen users; rated items stay eligible."""
    uf = user_factors.join(users.select(F.col("user_id").alias("id")), "id", "left_semi")
    pf = product_factors.join(candidates.select(F.col("product_id").alias("id")), "id", "left_semi")
    return top_products_per_user(uf, pf, k)


def rating_rmse(predictions: DataFrame, actual: DataFrame, denominator: str = "scored") -> DataFrame:
    """RMSE of predictions against actual ratings, with scored and total row counts.

    Each actual row matches its pair's prediction once.  ``denominator='all'``
    divides by every actual row instead, which understates the error.
    """
    pred = predictions.select("user_id", "product_id", F.col("score").alias("_pred"))
    joined = actual.select("user_id", "product_id", "score").join(pred, ["user_id", "product_id"], "left")
    sums = joined.agg(
        F.sum((F.col("_pred") - F.col("score")) * (F.col("_pred") - F.col("score"))).alias("_sq"),
        F.count("_pred").alias("n_scored"),
        F.count(F.lit(1)).alias("n_total"),
    )
    denom = F.col("n_scored") if denominator == "scored" else F.col("n_total")
    return sums.select(
        F.when(denom > 0, F.sqrt(F.col("_sq") / denom)).alias("rmse"),
        F.col("n_scored").cast("long").alias("n_scored"), F.col("n_total").cast("long").alias("n_total"))


def baseline_improvement(train_and_validation: DataFrame, test: DataFrame, model_rmse: float | None) -> DataFrame:
    """Compare a model's RMSE with always predicting the training mean, in percent."""
    mean = train_and_validation.agg(F.avg("score")).scalar()
    base = (test.withColumn("mean", mean)
            .agg(F.first("mean").alias("mean"),
                 F.sqrt(F.avg((F.col("mean") - F.col("score")) * (F.col("mean") - F.col("score")))).alias("baseline_rmse")))
    model = F.lit(model_rmse).cast("double")
    return base.select(
        "mean", "baseline_rmse", model.alias("model_rmse"),
        ((F.col("baseline_rmse") - model) / F.col("baseline_rmse") * F.lit(100.0)).alias("improvement_pct"))


DEFAULT_GRID = [(rank, reg, iters) for rank in (8, 12) for reg in (0.1, 10.0) for iters in (10, 20)]


def als_grid_search(spark: SparkSession, split_ratings: DataFrame, grid=DEFAULT_GRID, seed: int = 42,
                    store: str | None = None) -> tuple[DataFrame, FactorModel, float | None]:
    """Try each (rank, reg, iterations); the lowest validation RMSE wins, the earliest on a tie.

    ``split_ratings`` carries a ``split`` column.  Ratings are indexed once for all
    trials and the parts are persisted across them.  Several trials train at once
    and keep all cores busy, so each can do with a quarter of the blocks of products, and
    moves each user's factors to fewer places.  Returns the trial table,
    the best model and its test RMSE (over scored rows).
    """
    parts = split_ratings.persist()
    maps = index_ids(parts)
    if store:
        maps.write.mode("overwrite").parquet(f"{store}/id_maps")
        maps = spark.read.parquet(f"{store}/id_maps")
    train = parts.where(F.col("split") == "train")
    indexed = _index_ratings(train, maps).persist()
    validation = parts.where(F.col("split") == "validation").persist()
    test = parts.where(F.col("split") == "test").persist()
    blocks = als_blocks(indexed)

    def trial(setting: tuple) -> tuple[float | None, FactorModel]:
        rank, reg, iters = setting
        model = als_train(train, rank=rank, max_iter=iters, reg=reg, seed=seed, maps=maps, indexed=indexed,
                          num_blocks=blocks, item_blocks=-(-blocks // 4))
        return rating_rmse(model.predict(validation), validation).first()["rmse"], model

    with ThreadPool(TRIALS_AT_ONCE) as pool:
        results = pool.map(inheritable_thread_target(spark)(trial), grid, chunksize=1)
    trials, best = [], None
    for (rank, reg, iters), (rmse, model) in zip(grid, results):
        trials.append((rank, float(reg), iters, rmse))
        if rmse is not None and (best is None or rmse < best[0]):
            best = (rmse, len(trials) - 1, model)
    best_idx = best[1] if best else None
    test_rmse = rating_rmse(best[2].predict(test), test).first()["rmse"] if best else None
    rows = [(r, g, i, v, idx == best_idx, test_rmse if idx == best_idx else None)
            for idx, (r, g, i, v) in enumerate(trials)]
    for frame in (indexed, validation, test, parts):
        frame.unpersist()
    schema = "rank int, reg double, iterations int, validation_rmse double, best boolean, test_rmse double"
    table = spark.createDataFrame(rows, schema)
    return table, (best[2] if best else None), test_rmse
