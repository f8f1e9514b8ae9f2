"""The shop's tables as Parquet, one folder or file per table under a root.

``Tables`` loads each table lazily on first use, so a job only scans what it
touches, and Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.parse import parse_double, parse_int

RETAIL_TABLES = (
    "actions", "order_lines", "goods", "products", "platforms", "users", "stock",
    "product_vectors", "visitor_prefs", "ratings", "pings", "towers",
)

GOODS_FLAGS = ("sale_type", "marketable", "is_gift", "is_test")


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """``root/name.parquet`` when present on the root's file system, else ``root/name`` (a table folder)."""
    folder = f"{root.rstrip('/')}/{name}"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}.parquet")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)
    return f"{folder}.parquet" if found else folder


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(spark, root, name))


def typed_goods(goods: DataFrame) -> DataFrame:
    """Type the goods flags as int and the price as double, once, on load.

    Flags and price arrive as text ("0", " 1", "", "N/A", NULL ...).  A value
    is NULL exactly when its text does not parse; the SKU code stays text so
    leading zeros survive.
    """
    typed = goods
    for flag in GOODS_FLAGS:
        if dict(goods.dtypes)[flag] == "string":
            typed = typed.withColumn(flag, parse_int(F.col(flag)))
    if dict(goods.dtypes)["price"] == "string":
        typed = typed.withColumn("price", parse_double(F.col("price")))
    return typed.select(
        "goods_id", "product_id", "platform_id", "goods_code", "sale_type", "price",
        "marketable", "is_gift", "is_test", "created_at",
    )


class Tables:
    """Lazily loaded tables under one root; ``goods`` comes typed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "root"):
            raise AttributeError(name)
        if name not in self._cache:
            if name == "goods":
                self._cache[name] = typed_goods(read_table(self.spark, self.root, "goods"))
            elif name == "raw_goods":
                self._cache[name] = read_table(self.spark, self.root, "goods")
            else:
                self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
