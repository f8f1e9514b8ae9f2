"""Replaying the recommender at a past day against what was bought afterwards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.behaviour import daily_scores, decayed_ratings, purchased_products, scored_interactions, time_range_scan
from cartwheel.operators.catalog import drop_purchased
from cartwheel.operators.factorization import als_train
from cartwheel.operators.nearest import top_k_matches
from cartwheel.operators.reports import log_popularity
from cartwheel.session import stored_once


def list_hits(users: DataFrame, products: DataFrame, bought: DataFrame, k: int) -> DataFrame:
    """The ``bought`` pairs that lie in the user's list: the ``k`` products with the highest dot product.

    ``users`` has ``user_id, features, owned``; owned products take no place in
    the list.  Equal scores go by product id.
    """
    lists = top_k_matches(users, products, left_key="user_id", right_key="product_id", vector="features", k=k,
                          exclude="owned", exclude_item="product_id")
    return bought.join(lists.select("user_id", "product_id"), ["user_id", "product_id"])


def recommendation_backtest(actions: DataFrame, order_lines: DataFrame, goods: DataFrame, cut: dt.date, end: dt.date,
                            k: int = 20, days: int = 90, **training) -> DataFrame:
    """How many first purchases of ``(cut, end]`` the lists of the day ``cut`` would have named.

    Two lists per buyer, of products that were rated at the cut: by a model
    trained then, and by plain popularity.  One row; only actions up to the cut
    shape a list.  ``training`` goes to :func:`als_train`.
    """
    before = actions.where(F.col("dt") <= F.lit(cut))
    after = time_range_scan(actions, "dt", as_of=end, days=(end - cut).days)
    window = stored_once(daily_scores(scored_interactions(
        time_range_scan(before, "dt", as_of=cut, days=days), order_lines, goods)), "backtest-scores")
    ratings = stored_once(decayed_ratings(window, cut, days).where(F.col("score").isNotNull()), "backtest-ratings")
    owned = stored_once(purchased_products(before, order_lines, goods), "backtest-owned")
    bought = stored_once(drop_purchased(purchased_products(after, order_lines, goods), owned)
                         .join(ratings.select("user_id").distinct(), "user_id", "left_semi"), "backtest-bought")
    buyers = (bought.select("user_id").distinct()
              .join(owned.groupBy("user_id").agg(F.collect_set("product_id").alias("owned")), "user_id", "left"))
    rated = ratings.select("product_id").distinct()

    # Popularity as a model with one factor, so that both kinds of list are made alike.
    popularity = log_popularity(before, order_lines, goods, cut - dt.timedelta(days), cut).join(rated, "product_id")
    popular = list_hits(buyers.withColumn("features", F.array(F.lit(1.0))),
                        popularity.select("product_id", F.array(F.col("score").cast("double")).alias("features")), bought, k)
    if ratings.isEmpty():
        model = popular
    else:
        trained = als_train(ratings, **training)
        model = list_hits(buyers.join(trained.user_factors.withColumnRenamed("id", "user_id"), "user_id"),
                          trained.product_factors.withColumnRenamed("id", "product_id"), bought, k)
    found = (bought.withColumn("kind", F.lit("bought")).unionByName(popular.withColumn("kind", F.lit("popular")))
             .unionByName(model.withColumn("kind", F.lit("model"))))
    of = lambda kind: F.count_if(F.col("kind") == kind)
    counts = found.agg(F.count_distinct("user_id").alias("n_users"), of("bought").alias("n_bought"),
                       of("popular").alias("popular_hits"), of("model").alias("model_hits"))
    recall = lambda hits: F.when(F.col("n_bought") > 0, F.col(hits) / F.col("n_bought"))
    return counts.select("n_users", "n_bought", "popular_hits", recall("popular_hits").alias("popular_recall"),
                         "model_hits", recall("model_hits").alias("model_recall"))
