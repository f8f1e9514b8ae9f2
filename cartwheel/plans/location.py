"""Location jobs: towers, trajectories, stationary handsets and stay points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import trajectory as H
from cartwheel.operators.places import dwell_places
from cartwheel.session import work_dir
from cartwheel.sources.tables import Tables


def hops(t: Tables) -> DataFrame:
    return H.hop_distances(H.trajectories(t.pings, H.tower_locations(t.towers)))


def run_tower_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cell positions parsed from raw tower survey lines."""
    return H.tower_locations(Tables(spark, tables_dir).towers)


def run_trajectories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geocoded, time-ordered pings of usable handsets."""
    t = Tables(spark, tables_dir)
    return H.trajectories(t.pings, H.tower_locations(t.towers))


def run_hop_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole kilometres from each trajectory point to the previous one."""
    return hops(Tables(spark, tables_dir))


def run_stationary_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Handsets with at least 80% of points under a kilometre from the previous one."""
    return H.stationary_users(hops(Tables(spark, tables_dir)))


def run_stay_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct still locations of stationary handsets with two or more of them."""
    h = hops(Tables(spark, tables_dir)).checkpoint()
    return H.stay_points(h, H.stationary_users(h))


def run_ping_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pings per handset with its position by count."""
    return H.ping_counts(Tables(spark, tables_dir).pings)


def stay_point_mining(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Whole job: write stationary handsets and their stay points under ``root``; return the stay points."""
    h = hops(Tables(spark, tables_dir))
    h.write.mode("overwrite").parquet(f"{root}/hops")
    h = spark.read.parquet(f"{root}/hops")
    stationary = H.stationary_users(h)
    stationary.write.mode("overwrite").parquet(f"{root}/stationary_users")
    H.stay_points(h, spark.read.parquet(f"{root}/stationary_users")).write.mode("overwrite").parquet(f"{root}/stay_points")
    return spark.read.parquet(f"{root}/stay_points")


def run_stay_point_mining(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole location job, writing stationary handsets and stay points."""
    return stay_point_mining(spark, tables_dir, work_dir(spark, "stay_points"))


def run_dwell_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places where at least three handsets dwell, whatever their shape or size."""
    return dwell_places(hops(Tables(spark, tables_dir)))


# --- DuckDB statements of the same results, over the tables as views ----------

TOWER_LOCATIONS_SQL = r"""
WITH f AS (SELECT string_split(line, ',') AS f FROM towers),
p AS (SELECT f[2] || '_' || f[3] AS cell_id,
        CASE WHEN regexp_matches(f[17], '^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(f[17]) AS DOUBLE) END AS lat,
        CASE WHEN regexp_matches(f[18], '^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(f[18]) AS DOUBLE) END AS lng
      FROM f WHERE len(f) > 18)
SELECT cell_id, arg_max(lat, (lat, lng)) AS lat, arg_max(lng, (lat, lng)) AS lng
FROM p WHERE lat IS NOT NULL AND lng IS NOT NULL GROUP BY cell_id
"""

TRAJECTORIES_SQL = f"""
WITH t AS ({TOWER_LOCATIONS_SQL}),
p AS (SELECT x.user_id, x.ts, x.cell_id, t.lat, t.lng FROM pings x LEFT JOIN t ON t.cell_id = x.cell_id
      WHERE x.user_id <> '2' AND x.cell_id IS NOT NULL AND x.cell_id <> ''),
ok AS (SELECT user_id FROM p GROUP BY user_id HAVING COUNT(*) >= 2 AND COUNT(*) = COUNT(lat))
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY ts, cell_id) AS INTEGER) AS seq, ts, cell_id, lat, lng
FROM p WHERE user_id IN (SELECT user_id FROM ok)
"""

HOP_DISTANCES_SQL = f"""
WITH t AS ({TRAJECTORIES_SQL}),
h AS (SELECT *, lag(lat) OVER (PARTITION BY user_id ORDER BY seq) AS plat,
             lag(lng) OVER (PARTITION BY user_id ORDER BY seq) AS plng FROM t),
d AS (SELECT *, pow(sin(radians(lat - plat) / 2), 2) + cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(lng - plng) / 2), 2) AS a FROM h)
SELECT user_id, seq, ts, lat, lng,
  CAST(CASE WHEN plat IS NULL THEN 0 ELSE round(2 * 6371.0 * atan2(sqrt(a), sqrt(1 - a))) END AS BIGINT) AS km
FROM d
"""

STATIONARY_USERS_SQL = f"""
SELECT user_id, COUNT(*) AS n_points, COUNT(*) FILTER (WHERE km < 1) AS n_still
FROM ({HOP_DISTANCES_SQL}) h GROUP BY user_id
HAVING 100 * COUNT(*) FILTER (WHERE km < 1) >= 80 * COUNT(*)
"""

STAY_POINTS_SQL = f"""
WITH h AS ({HOP_DISTANCES_SQL}),
s AS (SELECT DISTINCT user_id, lat, lng FROM h WHERE km < 1
      AND user_id IN (SELECT user_id FROM ({STATIONARY_USERS_SQL}) su))
SELECT * FROM s WHERE user_id IN (SELECT user_id FROM s GROUP BY user_id HAVING COUNT(*) >= 2)
"""

STAY_POINT_MINING_SQL = STAY_POINTS_SQL

PING_COUNTS_SQL = """
SELECT user_id, COUNT(*) AS n, CAST(row_number() OVER (ORDER BY COUNT(*) DESC, user_id) AS INTEGER) AS rank
FROM pings GROUP BY user_id
"""
