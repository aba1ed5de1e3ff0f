"""Groups of linked rows: connected components, and links found through shared buckets.

Nothing here gathers a bucket or a component in one task or on the driver, and no step
emits all pairs of a bucket whose members turn out to belong together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearcast.operators.common import join_dimension, stable_store


def _state(edges: DataFrame) -> tuple:
    """Row count and order-free fingerprint of an edge table."""
    row = edges.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node", "parent")).alias("x")).first()
    return row["n"], row["x"]


def _lowest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.least(F.min("parent"), F.col("node")).alias("lowest"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected ``edges`` (columns a, b; longs).

    The component is the smallest node reachable.  Alternates the large-star and small-star
    steps of Kiveris et al. (2014), which shorten all paths to the smallest node in a
    logarithmic number of rounds; each round is written to the checkpoint folder, so a lost
    executor costs one round at most.  Null ends and self-links are ignored; an empty
    table gives an empty result.
    """
    pairs = edges.where(F.col("a") != F.col("b"))
    current = stable_store(pairs.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent"))
                           .distinct())
    state = _state(current)
    while state[0]:
        both = current.union(current.select(F.col("parent"), F.col("node")))
        large = (both.join(_lowest_neighbour(both), "node").where(F.col("parent") > F.col("node"))
                 .select(F.col("parent").alias("node"), F.col("lowest").alias("parent"))
                 .where(F.col("node") != F.col("parent")).distinct())
        lowest = _lowest_neighbour(large)
        small = (large.join(lowest, "node").select(F.col("parent").alias("node"), F.col("lowest").alias("parent"))
                 .union(lowest.select("node", F.col("lowest").alias("parent")))
                 .where(F.col("node") != F.col("parent")).distinct())
        current = stable_store(small)
        before, state = state, _state(current)
        if state == before:
            break
    roots = current.select(F.col("parent").alias("node")).distinct()
    return current.select("node", F.col("parent").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))


def link_through_buckets(members: DataFrame, verify: Callable[[DataFrame], DataFrame],
                         sketches: Callable[[DataFrame], DataFrame] | None = None,
                         near: Callable[[Column, Column], Column] | None = None) -> DataFrame:
    """(node, component) of rows linked by ``verify`` among those that share a bucket.

    ``members`` has a row (bucket, id) for each row and bucket; ``verify`` takes candidate
    pairs (a, b), a < b, and returns those that are links.  Two passes find the same
    components as a check of every pair within each bucket:

    1. each member is checked against one hub of its bucket; links merge components;
    2. only buckets that still hold several components are looked at again, and only
       pairs from different components are checked.

    ``sketches`` gives (id, sketch) for a table of ids; with ``near``, a condition on two sketches
    that every link meets, it keeps unrelated rows of a bucket from becoming candidate pairs.
    A bucket of n similar rows thus costs n checks instead of n squared.  Rows without a
    link are absent from the result.
    """
    bucket = Window.partitionBy("bucket")
    shared = stable_store(members.select("bucket", "id", F.count("*").over(bucket).alias("n")).where("n > 1"))
    # A text that others were made from shares more than they do with each other, so the
    # hub of a bucket is the member that meets most rows over all its buckets.
    met = shared.groupBy("id").agg(F.sum("n").alias("met"))
    ranked = shared.join(met, "id")
    hubs = ranked.groupBy("bucket").agg(F.max(F.struct("met", (-F.col("id")).alias("low"))).alias("top"))
    hub = -F.col("top.low")
    tried = (shared.join(hubs, "bucket").where(F.col("id") != hub)
             .select(F.least("id", hub).alias("a"), F.greatest("id", hub).alias("b")).distinct())
    if sketches is not None and near is not None:
        sketched = stable_store(sketches(met.select("id")))
        tried = (tried.join(sketched.toDF("a", "of_a"), "a").join(sketched.toDF("b", "of_b"), "b")
                 .where(near(F.col("of_a"), F.col("of_b"))).select("a", "b"))
    tried = stable_store(tried)
    links = stable_store(verify(tried))
    components = stable_store(connected_components(links))

    placed = shared.join(components.withColumnRenamed("node", "id"), "id", "left").select(
        "bucket", "id", F.coalesce("component", "id").alias("component"))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                         F.count("*").alias("n")).where("low < high and n > 2")
    open_rows = stable_store(placed.join(mixed.select("bucket"), "bucket"))
    alike = F.lit(True)
    if sketches is not None and near is not None:
        open_rows = open_rows.join(sketched, "id")
        alike = near(F.col("l.sketch"), F.col("r.sketch"))
    left, right = open_rows.alias("l"), open_rows.alias("r")
    rest = (left.join(right, (F.col("l.bucket") == F.col("r.bucket"))
                      & (F.col("l.component") < F.col("r.component")) & alike)
            .select(F.least("l.id", "r.id").alias("a"), F.greatest("l.id", "r.id").alias("b")).distinct()
            .join(tried, ["a", "b"], "left_anti"))
    more = stable_store(verify(rest))
    if more.isEmpty():
        return components
    return connected_components(links.union(more))


def link_marked_rows(members: DataFrame, verify: Callable[[DataFrame], DataFrame],
                     agree: Callable[[Column, Column], Column],
                     sift: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(node, component) as ``link_through_buckets`` gives them, for rows that carry a mark of their content.

    ``members`` is (bucket, id, mark) and ``agree`` a condition on two marks.  Marks are compared where
    a bucket's rows already lie together, so unrelated rows, nearly all in a large table, are neither
    stored nor joined as pairs.  ``sift`` drops further pairs that can't be links; it is only
    used in the second pass, where buckets of many unlike rows give the most pairs.
    """
    bucket = Window.partitionBy("bucket")
    row = F.struct("id", "mark")
    counted = members.select("bucket", "id", "mark", F.count("*").over(bucket).alias("n"),
                             F.min(row).over(bucket).alias("low"), F.max(row).over(bucket).alias("high"))
    # Most shared buckets hold two rows, and these are settled at once.
    shared = stable_store(counted.where((F.col("n") > 2) | (
        (F.col("n") == 2) & agree(F.col("low.mark"), F.col("high.mark")))).drop("low", "high"))
    # The hub of a bucket is the member that meets most rows over all its buckets, as above.
    met = stable_store(shared.groupBy("id").agg(F.sum("n").alias("met")))
    top = F.max(F.struct("met", (-F.col("id")).alias("low"), "mark")).over(bucket)
    ranked = join_dimension(shared, met, "id", "inner").select("id", "mark", top.alias("top"))
    hub = -F.col("top.low")
    tried = stable_store(ranked.where((F.col("id") != hub) & agree(F.col("mark"), F.col("top.mark")))
                         .select(F.least("id", hub).alias("a"), F.greatest("id", hub).alias("b")).distinct())
    links = stable_store(verify(tried))
    components = stable_store(connected_components(links))

    placed = join_dimension(shared.where("n > 2"), components.toDF("id", "component"), "id").select(
        "bucket", "id", "mark", F.coalesce("component", "id").alias("component"))
    mixed = placed.select("*", F.min("component").over(bucket).alias("low"),
                          F.max("component").over(bucket).alias("high"))
    open_rows = mixed.where("low < high").drop("low", "high")
    left, right = open_rows.alias("l"), open_rows.alias("r")
    rest = (left.join(right, (F.col("l.bucket") == F.col("r.bucket"))
                      & (F.col("l.component") < F.col("r.component")) & agree(F.col("l.mark"), F.col("r.mark")))
            .select(F.least("l.id", "r.id").alias("a"), F.greatest("l.id", "r.id").alias("b")).distinct()
            .join(tried, ["a", "b"], "left_anti"))
    more = stable_store(verify(sift(stable_store(rest))))
    if more.isEmpty():
        return components
    return connected_components(links.union(more))
