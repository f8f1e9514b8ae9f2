"""Near-duplicate vectors by cosine, within the cells of a spherical k-means.

Vectors are compared only when their labels are equal and not null.  Equal unit
vectors are folded first.  Centroids are fitted on a bounded sample; every
vector belongs to the cell of its nearest centroid and also visits the cells
whose border it lies close to, so that a pair on two sides of a border still
meets.  Within a cell, blocks of vectors are compared by one matrix product in
double precision; a large cell is dealt out as pairs of blocks, so a task's
memory is bounded.  Every reported link is exact.  A pair can be missed only if
both vectors lie deeper inside their cells than ``margin``.

Vectors that are null, zero or hold a null or non-finite component, and vectors
with a null label, link with nothing and are groups of their own.  Rows that
repeat an id count as vectors of their own in the link counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.llm.storage import stored
from cartwheel.operators.components import connected_components
from cartwheel.sources.tables import read_table

THRESHOLD = 0.93
MARGIN = 0.12
CELL_SIZE, MAX_CELLS, MAX_SAMPLE = 500, 2048, 40_000
BLOCK = 256


def unit_vectors(vectors: list[list[float] | None]) -> list[bytes | None]:
    """Each vector scaled to length one, as doubles in bytes; None where it can't be compared."""
    found = []
    for v in vectors:
        x = np.array(v if v is not None else [], np.float64)  # a null component becomes NaN
        length = np.sqrt((x * x).sum()) if len(x) and np.isfinite(x).all() else 0.0
        found.append((x / length).tobytes() if 0 < length < np.inf else None)
    return found


def fit_centroids(unit: np.ndarray, cells: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means from evenly spaced starting vectors; an empty cell keeps its centroid."""
    centroids = unit[np.linspace(0, len(unit) - 1, cells).astype(int)]
    for _ in range(rounds):
        home = (unit @ centroids.T).argmax(axis=1)
        order = np.argsort(home, kind="stable")
        filled, starts = np.unique(home[order], return_index=True)
        sums = np.add.reduceat(unit[order], starts, axis=0)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids[filled] = np.where(length > 0, sums / np.where(length > 0, length, 1), centroids[filled])
    return centroids


def nearest_cells(unit: np.ndarray, centroids: np.ndarray, margin: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own cell, and a matrix of the cells it visits: those whose border is within the margin."""
    near = unit @ centroids.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * centroids @ centroids.T, 1e-12))
    visits = near[np.arange(len(unit)), home][:, None] - near <= margin * apart[home]
    visits[np.arange(len(unit)), home] = False
    return home, visits


def _as_matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), np.float64).reshape(len(values), -1)


def _assign(centroids: np.ndarray, margin: float):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                if part.num_rows:
                    home, visits = nearest_cells(_as_matrix(part["unit"]), centroids, margin)
                    guest, cell = np.nonzero(visits)
                    rows = part.take(pa.array(np.append(np.arange(len(home)), guest)))
                    own = np.append(np.ones(len(home), bool), np.zeros(len(guest), bool))
                    yield pa.RecordBatch.from_arrays(
                        [*rows.columns, pa.array(np.append(home, cell).astype(np.int32)), pa.array(own)],
                        [*rows.schema.names, "cell", "own"])

    return assign


def _groups_of(linked: np.ndarray, rows: np.ndarray, cols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links ``(id, smallest id)`` that join the same ids as all true entries of the matrix."""
    keep_rows, keep_cols = linked.any(axis=1), linked.any(axis=0)
    linked, rows, cols = linked[keep_rows][:, keep_cols], rows[keep_rows], cols[keep_cols]
    of_row, before, most = rows.copy(), None, np.iinfo(np.int64).max
    while linked.size and (before is None or (of_row != before).any()):
        before = of_row
        of_col = np.minimum(cols, np.where(linked, of_row[:, None], most).min(axis=0))
        of_row = np.minimum(of_row, np.where(linked, of_col[None, :], most).min(axis=1))
    if not linked.size:
        return rows, rows
    return np.append(rows, cols), np.append(of_row, np.where(linked, of_row[:, None], most).min(axis=0))


def _compare(centroids: np.ndarray, margin: float, threshold: float):
    """Link counts and links of one pair of blocks: own vectors on the left, own ones and guests on the right."""

    def compare(table: pa.Table) -> pa.Table:
        unit, ids, copies = _as_matrix(table["unit"]), table["id"].to_numpy(), table["copies"].to_numpy()
        own, left, right = (table[c].to_numpy() for c in ("own", "left", "right"))
        a, b = np.flatnonzero(left), np.flatnonzero(right)
        linked = (unit[a] @ unit[b].T >= threshold) & (ids[a][:, None] != ids[b][None, :])
        guests = ~own[b]
        if guests.any() and linked.any():
            # A guest's pair may meet in the guest's own cell as well; then it counts in the lower cell only.
            cell = table["cell"][0].as_py()
            _, visits = nearest_cells(unit[a], centroids, margin)
            home, _ = nearest_cells(unit[b], centroids, margin)
            linked &= ~(guests & (home < cell))[None, :] | ~visits[:, home]
        counts = [linked @ copies[b], copies[a] @ (linked & guests[None, :])]
        node, smallest = _groups_of(linked, ids[a], ids[b])
        n = len(a) + len(b)
        return pa.table({
            "id": pa.array(np.concatenate([ids[a], ids[b], node])),
            "links": pa.array(np.concatenate([*counts, np.zeros(len(node), np.int64)]).astype(np.int64)),
            "other": pa.array(np.append(np.zeros(n, np.int64), smallest), mask=np.arange(n + len(node)) < n)})

    return compare


def near_duplicate_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", threshold: float = THRESHOLD, margin: float = MARGIN,
                           cell_size: int = CELL_SIZE) -> DataFrame:
    """``id_col, n_links, component_id, kept`` per row; the id is a whole number.

    ``component_id`` is the smallest id reachable by links, and that row is kept.
    """
    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(unit_vectors(batch["vector"].to_pylist()), pa.binary())],
                ["id", "label", "unit"])

    kind = df.schema[label_col].dataType.simpleString()
    # Vectors of different length never meet: the length is part of the label.
    rows = stored(
        df.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
        .mapInArrow(normalise, f"id long, label {kind}, unit binary")
        .withColumn("unit", F.when(F.col("label").isNotNull() & F.col("id").isNotNull(), F.col("unit")))
        .withColumn("dims", F.length("unit")).withColumn("same", F.xxhash64("label", "unit")), "unit-vectors")
    distinct = stored(rows.where("unit IS NOT NULL").groupBy("label", "dims", "unit")
                      .agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    found = [_links_of_size(distinct.where(F.col("dims") == r["dims"]), r["n"], threshold, margin, cell_size)
             for r in distinct.groupBy("dims").agg(F.count("*").alias("n")).collect()]
    links = found[0] if found else distinct.select("id", F.lit(0).cast("long").alias("links"), F.col("id").alias("other"))
    for more in found[1:]:
        links = links.unionByName(more)
    components = connected_components(links.where("other IS NOT NULL"), "id", "other")
    classes = stored(
        distinct.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(components, F.col("id") == F.col("node"), "left")
        .select("label", "unit", F.xxhash64("label", "unit").alias("same"), F.coalesce("component", "id").alias("component_id"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "vector-classes")
    return (rows.join(classes, ["same", "label", "unit"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))


def _links_of_size(distinct: DataFrame, n: int, threshold: float, margin: float, cell_size: int) -> DataFrame:
    """Link counts and links among distinct vectors of one length."""
    sample = distinct.orderBy(F.xxhash64("unit"), "id").limit(MAX_SAMPLE).select("unit").collect()
    sample = np.frombuffer(b"".join(r["unit"] for r in sample), np.float64).reshape(len(sample), -1)
    centroids = fit_centroids(sample, max(1, min(MAX_CELLS, n // cell_size, len(sample) // 10)))
    rows = distinct.select("id", "label", "copies", "unit")
    placed = stored(rows.mapInArrow(_assign(centroids, margin), T.StructType(
        [*rows.schema, T.StructField("cell", T.IntegerType()), T.StructField("own", T.BooleanType())])), "vector-cells")
    blocks = placed.groupBy("label", "cell").agg(
        F.greatest(F.lit(1), F.ceil(F.count_if("own") / BLOCK)).cast("int").alias("lefts"),
        F.ceil(F.count("*") / (2 * BLOCK)).cast("int").alias("rights"))
    blocks = stored(blocks.where("lefts > 1 OR rights > 1"), "large-cells")
    one = F.lit(1)
    dealt = (placed.join(blocks, ["label", "cell"], "left")
             .withColumns({"lefts": F.coalesce("lefts", one), "rights": F.coalesce("rights", one)})
             .withColumns({"i": F.pmod(F.xxhash64("id"), F.col("lefts")), "j": F.pmod(F.xxhash64("id", one), F.col("rights"))})
             .withColumn("p", F.explode(F.sequence(F.lit(0), F.col("lefts") * F.col("rights") - 1)))
             .withColumns({"left": F.col("own") & (F.floor(F.col("p") / F.col("rights")) == F.col("i")),
                           "right": F.col("p") % F.col("rights") == F.col("j")})
             .where("left OR right"))
    return stored(dealt.select("id", "copies", "unit", "label", "cell", "p", "own", "left", "right")
                  .groupBy("label", "cell", "p").applyInArrow(
                      _compare(centroids, margin, threshold), "id long, links long, other long"), "vector-links")


def run_near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector with its link count and near-duplicate group."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
