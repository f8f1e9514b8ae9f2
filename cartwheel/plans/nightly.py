"""The nightly job: from the action log to the three published serving tables.

One session and one lazy plan per stage; the stages that later stages
re-read are materialised to the shared work folder (daily scores, ratings,
purchase history, id maps, factors), which also cuts lineage so a lost
executor only recomputes from the last stored table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import behaviour as B
from cartwheel.operators import catalog as C
from cartwheel.operators import factorization as E
from cartwheel.operators import reports as R
from cartwheel.operators.recommend import filter_audit, user_recommendation_lists
from cartwheel.plans.behaviour import DECAYED_RATINGS_SQL, PURCHASED_PRODUCTS_SQL, daily
from cartwheel.plans.catalogue import BANDS_SQL, SELLABLE_SQL, SOLD_OUT_LISTINGS_SQL
from cartwheel.plans.defaults import AS_OF, LIST_LENGTH, RATING_DAYS, RUN_TIME, SEED
from cartwheel.plans.models import stored_ratings
from cartwheel.session import work_dir
from cartwheel.sources.serving import ServingTable
from cartwheel.sources.store import partition_overwrite, table_overwrite
from cartwheel.sources.tables import Tables



def list_preference():
    """Which of two lists sharing a row id is kept (the id omits the identity kind)."""
    return [F.col("account_id").desc(), F.col("device_id").desc(), F.col("goods_codes").desc()]


def catalog_preference(with_business: bool = False):
    return [F.col("goods_code").desc(), *([F.col("business").desc_nulls_last()] if with_business else [])]


def _popularity_start(as_of: dt.date, days: int) -> dt.date:
    return as_of - dt.timedelta(days=days)


def personal_lists(t: Tables, ratings: DataFrame, purchased: DataFrame, run_time: int, k: int = LIST_LENGTH,
                   store: str | None = None, seed: int = SEED) -> DataFrame:
    """Train on the ratings and build the personal lists (not yet published)."""
    model = E.als_train(ratings, rank=12, max_iter=20, reg=0.1, seed=seed, store=store)
    return user_recommendation_lists(model.user_factors, model.product_factors, purchased,
                                     C.in_stock_listings(t.goods, t.platforms, t.stock),
                                     C.resolve_identity(t.users), run_time, k)


def publish_popular_goods(spark: SparkSession, tables_dir: str, root: str, as_of=AS_OF, run_time: int = RUN_TIME,
                          days: int = RATING_DAYS) -> DataFrame:
    """Compute popular goods for ``as_of`` and publish them by merge and expiry (empty refused)."""
    t = Tables(spark, tables_dir)
    popularity = R.log_popularity(t.actions, t.order_lines, t.goods, _popularity_start(as_of, days), as_of)
    table_overwrite(popularity, f"{root}/popularity/as_of={as_of.isoformat()}")
    popularity = spark.read.parquet(f"{root}/popularity/as_of={as_of.isoformat()}")
    rows = C.popular_goods(popularity, C.in_stock_listings(t.goods, t.platforms, t.stock), t.products, run_time)
    return ServingTable(spark, f"{root}/serving/top_goods").publish(rows, run_time)


def publish_catalog(spark: SparkSession, tables_dir: str, root: str, run_time: int = RUN_TIME,
                    with_business: bool = False, goods: DataFrame | None = None) -> DataFrame:
    """Publish the goods catalogue by merge and expiry."""
    t = Tables(spark, tables_dir)
    rows = C.goods_catalog(goods if goods is not None else t.goods, t.products, t.platforms, run_time, with_business)
    return ServingTable(spark, f"{root}/serving/goods").publish(rows, run_time, prefer=catalog_preference(with_business))


def nightly_refresh(spark: SparkSession, tables_dir: str, root: str, as_of=AS_OF, run_time: int = RUN_TIME,
                    days: int = RATING_DAYS, k: int = LIST_LENGTH, backfill: bool = True) -> dict[str, DataFrame]:
    """Run the whole nightly chain and return the three published tables and the candidate audit.

    Daily scores are stored per day under ``root/daily_scores``; only the
    ``as_of`` day is rescored unless ``backfill``, which rescored the whole
    rating window (use it on a fresh store).
    """
    t = Tables(spark, tables_dir)
    store = f"{root}/daily_scores"
    first = _popularity_start(as_of, days) if backfill else as_of
    partition_overwrite(B.time_range_scan(daily(t), "dt", start=first, end=as_of), store, first, as_of)
    stored = spark.read.parquet(store)

    ratings = B.decayed_ratings(stored, as_of, days).where(F.col("score").isNotNull())
    table_overwrite(ratings, f"{root}/ratings")
    ratings = spark.read.parquet(f"{root}/ratings")
    table_overwrite(B.purchased_products(t.actions, t.order_lines, t.goods), f"{root}/purchased_products")
    purchased = spark.read.parquet(f"{root}/purchased_products")

    table_overwrite(personal_lists(t, ratings, purchased, run_time, k, store=f"{root}/model"), f"{root}/lists")
    lists = spark.read.parquet(f"{root}/lists")
    published = {
        "user_lists": ServingTable(spark, f"{root}/serving/user_lists").publish(lists, run_time, prefer=list_preference()),
    }
    popularity = R.product_popularity(stored, _popularity_start(as_of, days), as_of)
    top = C.popular_goods(popularity, C.in_stock_listings(t.goods, t.platforms, t.stock), t.products, run_time)
    published["top_goods"] = ServingTable(spark, f"{root}/serving/top_goods").publish(top, run_time)
    published["goods"] = publish_catalog(spark, tables_dir, root, run_time)
    published["audit"] = filter_audit(ratings.select("user_id"), ratings.select("product_id"), purchased,
                                      C.eligible_goods(t.goods, "sellable"), t.platforms, t.users, t.stock)
    return published


def run_nightly_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nightly job on a fresh work folder; returns the published personal lists."""
    return nightly_refresh(spark, tables_dir, work_dir(spark, "nightly"))["user_lists"]


def run_user_recommendation_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the personal lists and publish them (upsert, then expiry) to a fresh serving table."""
    t = Tables(spark, tables_dir)
    root = work_dir(spark, "user_lists")
    ratings = stored_ratings(t, root)
    purchased = B.purchased_products(t.actions, t.order_lines, t.goods)
    lists = personal_lists(t, ratings, purchased, RUN_TIME, LIST_LENGTH, store=f"{root}/model")
    table_overwrite(lists, f"{root}/lists")
    lists = spark.read.parquet(f"{root}/lists")
    ServingTable(spark, f"{root}/serving").publish(lists, RUN_TIME, prefer=list_preference())
    return lists


def run_served_list_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocked (test or gift) SKU codes found inside freshly built personal lists."""
    t = Tables(spark, tables_dir)
    root = work_dir(spark, "list_audit")
    ratings = stored_ratings(t, root)
    purchased = B.purchased_products(t.actions, t.order_lines, t.goods)
    lists = personal_lists(t, ratings, purchased, RUN_TIME, LIST_LENGTH, store=f"{root}/model")
    return C.served_list_audit(lists, t.goods)


def run_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of personal-list candidate rows by identity kind and by the filter dropping them."""
    t = Tables(spark, tables_dir)
    ratings = stored_ratings(t, work_dir(spark, "filter_audit"))
    purchased = B.purchased_products(t.actions, t.order_lines, t.goods)
    return filter_audit(ratings.select("user_id"), ratings.select("product_id"), purchased,
                        C.eligible_goods(t.goods, "sellable"), t.platforms, t.users, t.stock)


# --- DuckDB statement of the audit, enumerating the candidates ----------------

FILTER_AUDIT_SQL = f"""
WITH r AS (SELECT * FROM ({DECAYED_RATINGS_SQL}) x WHERE score IS NOT NULL),
ru AS (SELECT DISTINCT user_id FROM r), rp AS (SELECT DISTINCT product_id FROM r),
pp AS ({PURCHASED_PRODUCTS_SQL}),
so AS ({SOLD_OUT_LISTINGS_SQL}),
c AS (SELECT ru.user_id, s.goods_code, p.platform_type
      FROM ru CROSS JOIN rp JOIN ({SELLABLE_SQL}) s ON s.product_id = rp.product_id
      JOIN platforms p ON p.platform_id = s.platform_id
      WHERE p.platform_type IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM pp WHERE pp.user_id = ru.user_id AND pp.product_id = rp.product_id)),
cu AS (SELECT c.*, u.account_id, u.device_id,
         ({BANDS_SQL.format(t='c.platform_type')} IS NULL OR contains(CAST(c.platform_type AS VARCHAR), '0')) AS ph,
         EXISTS (SELECT 1 FROM so WHERE so.goods_code = c.goods_code AND so.platform_type = c.platform_type) AS sold
       FROM c JOIN users u ON u.user_id = c.user_id)
SELECT COUNT(account_id) AS n_account, COUNT(device_id) AS n_device,
       COUNT(*) FILTER (WHERE ph) AS n_placeholder, COUNT(*) FILTER (WHERE NOT ph AND sold) AS n_sold_out
FROM cu
"""
