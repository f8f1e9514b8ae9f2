"""Trajectory mining: cell-tower positions, handset trajectories and stay points.

Per-handset ordering uses a distributed global numbering instead of a window
over each handset, so one handset holding a large share of all pings is
still spread over many tasks; the hop to the previous point is an equi-join
on (user, seq), which has no hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.geo import haversine_km
from cartwheel.functions.parse import parse_double
from cartwheel.operators.ranking import global_row_number, salted_join

TEST_HANDSETS = ("2",)


def tower_locations(raw_towers: DataFrame, line_col: str = "line") -> DataFrame:
    """Cell positions from raw comma-separated survey lines with more than 18 fields.

    Key: zero-based fields 1 and 2 joined by '_'; position: fields 16 and 17.
    Lines whose position does not parse are dropped; a repeated cell takes the
    greatest (lat, lng).
    """
    f = F.split(F.col(line_col), ",", -1)
    parsed = raw_towers.select(
        F.size(f).alias("_n"),
        F.concat(F.get(f, 1), F.lit("_"), F.get(f, 2)).alias("cell_id"),
        parse_double(F.get(f, 16)).alias("lat"),
        parse_double(F.get(f, 17)).alias("lng"),
    ).where((F.col("_n") > 18) & F.col("lat").isNotNull() & F.col("lng").isNotNull())
    best = parsed.groupBy("cell_id").agg(F.max(F.struct("lat", "lng")).alias("_p"))
    return best.select("cell_id", F.col("_p.lat").alias("lat"), F.col("_p.lng").alias("lng"))


def trajectories(pings: DataFrame, towers: DataFrame, exclude_ids=TEST_HANDSETS) -> DataFrame:
    """Geocoded pings numbered per handset by time (ties by cell id).

    Drops excluded handsets and pings without a cell, then whole handsets that
    touch an unknown cell, then handsets left with fewer than two pings.
    """
    p = pings.where(~F.col("user_id").isin(list(exclude_ids)) & F.col("cell_id").isNotNull() & (F.col("cell_id") != ""))
    located = p.select("user_id", "ts", "cell_id").join(towers, "cell_id", "left")
    usable = (
        located.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.max(F.col("lat").isNull().cast("int")).alias("_unknown"))
        .where((F.col("_unknown") == 0) & (F.col("_n") >= 2))
        .select("user_id")
    )
    kept = salted_join(located, usable, "user_id", "ts", "left_semi")
    numbered = global_row_number(kept, ["user_id", "ts", "cell_id"], "_g")
    first = numbered.groupBy("user_id").agg(F.min("_g").alias("_first"))
    return salted_join(numbered, first, "user_id", "_g").select(
        "user_id", (F.col("_g") - F.col("_first") + 1).cast("int").alias("seq"), "ts", "cell_id", "lat", "lng")


def hop_distances(traj: DataFrame) -> DataFrame:
    """Whole kilometres (rounded half up) from each point to the previous one; 0 for the first."""
    prev = traj.select("user_id", (F.col("seq") + 1).alias("seq"), F.col("lat").alias("_plat"), F.col("lng").alias("_plng"))
    joined = traj.join(prev, ["user_id", "seq"], "left")
    km = F.when(F.col("_plat").isNull(), F.lit(0)).otherwise(
        F.round(haversine_km(F.col("_plat"), F.col("_plng"), F.col("lat"), F.col("lng")), 0))
    return joined.select("user_id", "seq", "ts", "lat", "lng", km.cast("long").alias("km"))


def stationary_users(hops: DataFrame, min_pct: int = 80) -> DataFrame:
    """Handsets with at least ``min_pct`` percent of points under 1 km from the previous one."""
    return (
        hops.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n_points"), F.count_if(F.col("km") < 1).alias("n_still"))
        .where(F.lit(100) * F.col("n_still") >= F.lit(min_pct) * F.col("n_points"))
        .select("user_id", F.col("n_points").cast("long"), F.col("n_still").cast("long"))
    )


def stay_points(hops: DataFrame, stationary: DataFrame, min_points: int = 2) -> DataFrame:
    """Distinct still locations of stationary handsets having at least ``min_points`` of them."""
    still = (hops.where(F.col("km") < 1).join(stationary.select("user_id"), "user_id", "left_semi")
             .select("user_id", "lat", "lng").distinct())
    enough = still.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_points)
    return still.join(enough.select("user_id"), "user_id", "left_semi")


def ping_counts(pings: DataFrame, exclude_prefix: str | None = None) -> DataFrame:
    """Records per handset with its position by count descending, then id."""
    p = pings if exclude_prefix is None else pings.where(~F.col("user_id").startswith(exclude_prefix))
    counts = p.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    ranked = global_row_number(counts, [F.col("n").desc(), F.col("user_id")], "rank")
    return ranked.select("user_id", F.col("n").cast("long"), F.col("rank").cast("int"))
