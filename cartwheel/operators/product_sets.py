"""Sets of products that are bought together in many orders.

A set is listed when enough orders contain it and no further product occurs in
all of these orders (a closed set), so one large common basket gives one set and
not all its parts.

The products of an order are lined up from the most to the least frequent one.
Each product then gets what stands before it in every order; equal lines are
folded first.  That deals the work out by product: the sets whose rarest product
it is can be found from these lines alone.  A product in very many orders has few
others before it, so its lines fold into few.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.baskets import range_baskets
from cartwheel.operators.ranking import salted_join
from cartwheel.session import stored_once

# Ship this module's task code by value, so Python workers need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def closed_sets(lines: Sequence[frozenset], counts: Sequence[int], least: int) -> Iterator[tuple[frozenset, int]]:
    """Every set that ``least`` lines contain and that no further item extends without losing lines, with their number.

    ``counts`` says how often each line occurs.  A set grows only by items behind
    the one it grew by last; what then occurs in all its lines joins it.  If that
    includes an earlier item, the set was found before.  So each is found once.
    """
    def common(rows: list[int]) -> tuple[Counter, int]:
        found: Counter = Counter()
        for row in rows:
            for item in lines[row]:
                found[item] += counts[row]
        return found, sum(counts[row] for row in rows)

    everywhere, total = common(range(len(lines)))
    if total < least:
        return
    first = frozenset(x for x, n in everywhere.items() if n == total)
    if first:
        yield first, total
    waiting = [(first, None, list(range(len(lines))), everywhere)]
    while waiting:
        own, grown_by, rows, found = waiting.pop()
        for item, n in found.items():
            if n < least or item in own or (grown_by is not None and item <= grown_by):
                continue
            inside = [row for row in rows if item in lines[row]]
            within, total = common(inside)
            larger = frozenset(x for x, m in within.items() if m == total)
            if all(x >= item for x in larger - own):
                yield larger, total
                waiting.append((larger, item, inside, within))


def frequent_product_sets(baskets: DataFrame, start=None, end=None, least_orders: int = 3, least_share: int = 10_000,
                          least_products: int = 3) -> DataFrame:
    """Closed sets of at least ``least_products`` (two or more) products that ``least_orders`` orders contain.

    That must also be one in ``least_share`` of all orders.  Columns:
    ``product_ids`` (ascending, joined by commas), ``n_products``, ``n_orders``
    and ``support``, the share of all orders.
    """
    rows = stored_once(range_baskets(baskets, start, end), "set-baskets")
    orders = rows.select("order_id").distinct().count()
    least = max(least_orders, -(-orders // least_share))
    frequent = rows.groupBy("product_id").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    lines = (
        salted_join(rows, frequent, "product_id", "order_id")
        .groupBy("order_id").agg(F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("n"), "product_id"))).alias("items"))
        .groupBy(F.col("items.product_id").alias("items")).agg(F.count("*").alias("n"))
        .where(F.size("items") >= least_products)
        .select("n", "items", F.explode(F.sequence(F.lit(least_products), F.size("items"))).alias("at"))
        .groupBy(F.element_at("items", F.col("at")).alias("last"), F.slice("items", F.lit(1), F.col("at") - 1).alias("before"))
        .agg(F.sum("n").alias("n"))
    )

    def mine(group: pa.Table) -> pa.Table:
        last = group["last"][0].as_py()
        found = [(sorted(items), n) for items, n in
                 closed_sets([frozenset(x) for x in group["before"].to_pylist()], group["n"].to_pylist(), least)
                 if len(items) >= least_products - 1]
        return pa.table({"without_last": pa.array([items for items, _ in found], pa.list_(pa.string())),
                         "last": pa.array([last] * len(found), pa.string()), "n": pa.array([n for _, n in found], pa.int64())})

    found = stored_once(lines.groupBy("last").applyInArrow(mine, "without_last array<string>, last string, n long"), "product-sets")
    sets = found.select(F.array_sort(F.array_append("without_last", F.col("last"))).alias("items"), "n")
    # A rarer product may still be in all orders of a set; then the set with it was found too, as often.
    extended = found.select(F.col("without_last").alias("items"), "n").distinct()
    return sets.join(extended, ["items", "n"], "left_anti").select(
        F.array_join("items", ",").alias("product_ids"), F.size("items").alias("n_products"),
        F.col("n").alias("n_orders"), (F.col("n") / F.lit(orders)).alias("support"))
