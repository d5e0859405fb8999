"""Graph algorithms over an item-basket incidence table (basket, item), without pairs.

Two items are linked when some basket holds both.  Expanding every basket into
its item pairs is quadratic in the basket size, so both algorithms here work on
the incidence rows directly: a basket passes values between all its items at
once through one aggregate per basket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import remove_made_here, write_and_read


class _Iterates:
    """Writes each iterate as a table in the checkpoint folder and reads it back.

    Every round reads the previous iterate more than once, so the plan would
    double per round; a written table also survives the loss of executors, and
    unlike ``checkpoint()`` it starts the next round with size statistics taken
    from its files instead of join estimates compounded over all rounds.  Once a
    new iterate is written, the one before the previous is no longer read and
    its folder is removed.
    """

    def __init__(self, spark):
        self.spark = spark
        self.paths: list[str] = []

    def cut(self, df: DataFrame) -> DataFrame:
        out, path = write_and_read(df)
        self.paths.append(path)
        while len(self.paths) > 2:
            remove_made_here(self.spark, self.paths.pop(0))
        return out


def with_least(rows: DataFrame, key: str, other: str, known: DataFrame) -> DataFrame:
    """``rows`` with ``least``: the smallest value that ``known`` (key, value) has for the row's key.

    One key may hold a large share of the rows, so the rows of a key are dealt over salts by
    their column ``other``, and the least value goes once to each salt in use.
    """
    salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    name, value = known.columns
    dealt = rows.withColumn("_salt", F.pmod(F.xxhash64(other), F.lit(salts)))
    asked = dealt.select(F.col(key).alias("_key"), "_salt", F.lit(None).cast(known.schema[value].dataType).alias("least"))
    told = known.select(F.col(name).alias("_key"), F.lit(None).cast("bigint").alias("_salt"), F.col(value).alias("least"))
    found = (asked.unionByName(told).groupBy("_key", "_salt").agg(F.min("least").alias("least"))
             .groupBy("_key").agg(F.min("least").alias("least"), F.collect_list("_salt").alias("_salts"))
             .select("_key", "least", F.explode("_salts").alias("_at")))
    return dealt.join(found, (F.col(key) == F.col("_key")) & (F.col("_salt") == F.col("_at")), "left").drop(
        "_salt", "_key", "_at")


def _are_stars(edges: DataFrame) -> bool:
    """True when every node has one parent, and no parent has a parent itself."""
    ends = edges.select(F.col("node").alias("v"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("parent", F.lit(0), F.lit(1)))
    tangled = ends.groupBy("v").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where(
        (F.col("up") > 1) | ((F.col("up") > 0) & (F.col("down") > 0)))
    return tangled.isEmpty()


def linked_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node that a link (a, b) joins to another one; the component
    is named by its smallest node.

    Star contraction: edges run from a node to a smaller one, its parent.  A large-star step
    moves each edge up to the parent's own least parent; a small-star step ties a node and all
    its parents to the least of them.  Both keep what is connected, and a number of rounds
    that grows with the logarithm of the nodes leaves one star per component.
    """
    iterates = _Iterates(links.sparkSession)
    edges = iterates.cut(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("parent")).distinct())
    while not _are_stars(edges):
        risen = with_least(edges, "parent", "node", edges.select("node", "parent")).select(
            "node", F.coalesce("least", "parent").alias("parent")).distinct()
        tied = with_least(risen, "node", "parent", risen.select("node", "parent")).select(
            F.inline(F.array(F.struct("node", F.col("least").alias("parent")),
                             F.struct(F.col("parent").alias("node"), F.col("least").alias("parent")))))
        edges = iterates.cut(tied.where(F.col("node") != F.col("parent")).distinct())
    centres = edges.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    return edges.select("node", F.col("parent").alias("component")).union(centres)


def connected_components(incidence: DataFrame, basket: str, item: str) -> DataFrame:
    """(item, component): the smallest item id of the item's component.

    Links every item to the smallest one of each of its baskets, which connects the same items
    as all pairs would.
    """
    inc = incidence.select(F.col(basket).alias("b"), F.col(item).alias("v")).distinct()
    found = linked_components(with_least(inc, "b", "v", inc.select("b", "v")), "v", "least")
    return inc.select("v").distinct().join(found, F.col("v") == F.col("node"), "left").select(
        F.col("v").alias(item), F.coalesce("component", "v").alias("component"))


def _linked_members(inc: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The baskets of two or more items, with numbers in place of ids: (b, i) for each item of a
    basket, and (v, i, W, nb) for each item ``v``: its number, link weight and baskets."""
    spark = inc.sparkSession
    size = inc.groupBy("b").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") > 1)
    # Numbers are drawn once and written, so that later reads see the same ones.
    baskets, baskets_at = write_and_read(size.withColumn("basket", F.monotonically_increasing_id()))
    named, named_at = write_and_read(inc.join(baskets, "b").select("basket", "v", "k"))
    items, _ = write_and_read(named.groupBy("v").agg(F.sum(F.col("k") - 1).alias("W"), F.count(F.lit(1)).alias("nb"))
                              .withColumn("i", F.monotonically_increasing_id()))
    members, _ = write_and_read(named.join(items, "v").select(F.col("basket").alias("b"), "i"))
    remove_made_here(spark, baskets_at)
    remove_made_here(spark, named_at)
    return members, items


def basket_pagerank(incidence: DataFrame, basket: str, item: str, damping: float = 0.85,
                    tolerance: float = 1e-5) -> DataFrame:
    """(item, rank): PageRank of the item graph whose link weight w(i, j) counts the baskets
    holding both i and j; items without links spread their rank evenly over all items.

    All items without links have the same rank, so ranks are counted in units of it: an
    item's z is 1 plus ``damping`` times what walks to it from its links, and the z of m linked
    items add up to m / (1 - damping).  Only linked items take part in the rounds.

    With x_j = z_j / W_j (W_j = total link weight of j), the walk term of i is
    sum over baskets b holding i of (S_b - x_i), where S_b sums x over b's items:
    one aggregate per basket, no pairs.  Links weigh the same both ways, so the walk has real
    eigenvalues and Chebyshev's weights for the last two iterates apply; they need about a third
    of the rounds of plain iteration.  Ends when no z differs from its equation by more than
    ``tolerance``, relatively.
    """
    inc = incidence.select(F.col(basket).alias("b"), F.col(item).alias("v")).where(
        F.col("b").isNotNull() & F.col("v").isNotNull()).distinct()
    nodes, _ = write_and_read(inc.select("v").distinct())
    members, items = _linked_members(inc)
    n = nodes.count()
    m, weight = items.agg(F.count(F.lit(1)), F.sum("W")).first()
    # A walk without restarts visits items in proportion to their link weight.
    visits = damping / (1.0 - damping) * m / (weight or 1)
    iterates = _Iterates(incidence.sparkSession)
    ranks = iterates.cut(items.select("i", "W", "nb", F.lit(0.0).alias("old"), (1.0 + visits * F.col("W")).alias("z")))
    omega, rounds, gap = 1.0, 0, None
    while m and (gap is None or gap >= tolerance):
        x = ranks.select("i", (F.col("z") / F.col("W")).alias("x"))
        s_b = members.join(x, "i").groupBy("b").agg(F.sum("x").alias("S"))
        walk = members.join(s_b, "b").groupBy("i").agg(F.sum("S").alias("sum_s"))
        step = 1.0 + damping * (F.col("sum_s") - F.col("nb") * F.col("z") / F.col("W"))
        ranks = iterates.cut(ranks.join(walk, "i").withColumn("step", step).select(
            "i", "W", "nb", F.col("z").alias("old"), (F.col("old") + omega * (F.col("step") - F.col("old"))).alias("z"),
            (F.abs(F.col("step") - F.col("z")) / F.greatest("step", F.lit(1.0))).alias("gap")))
        gap = ranks.agg(F.max("gap")).first()[0]
        rounds += 1
        omega = 1.0 / (1.0 - damping ** 2 * (0.5 if rounds == 1 else omega / 4))
    unit = 1.0 / max(1.0, n - m + m / (1.0 - damping))
    found = items.select("v", "i").join(ranks.select("i", "z"), "i").select("v", "z")
    return nodes.join(found, "v", "left").select(
        F.col("v").alias(item), (unit * F.coalesce("z", F.lit(1.0))).alias("rank"))


def pair_counts(incidence: DataFrame, basket: str, item: str, min_baskets: int) -> DataFrame:
    """(item_a, item_b, baskets) for item pairs (a < b) held together by at least
    ``min_baskets`` baskets.

    A pair can only reach the threshold if both items do, so items in fewer
    baskets are removed before the baskets are expanded into pairs.  A basket
    with very many such items is one hot key of the self-join; AQE's skew-join
    handling splits it over several tasks, and the pair counts are combined
    map-side before their shuffle.
    """
    inc = incidence.select(F.col(basket).alias("b"), F.col(item).alias("v")).distinct()
    frequent = inc.groupBy("v").agg(F.count(F.lit(1)).alias("c")).where(F.col("c") >= min_baskets)
    kept = inc.join(frequent.select("v"), "v")
    multi = kept.groupBy("b").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") > 1)
    kept = kept.join(multi.select("b"), "b")
    a, b = kept.alias("a"), kept.alias("c")
    pairs = a.join(b, (F.col("a.b") == F.col("c.b")) & (F.col("a.v") < F.col("c.v"))).select(
        F.col("a.v").alias("item_a"), F.col("c.v").alias("item_b"))
    return (pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("baskets"))
            .where(F.col("baskets") >= min_baskets))
