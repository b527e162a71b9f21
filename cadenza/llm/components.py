"""Candidate pairs from shared buckets, and distributed union-find over verified links.

Everything here is DataFrame code. Buckets and components may hold any share of all
rows: groups are only aggregated or joined, never gathered.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.session import work_root
from cadenza.sources import fs

Keep = Callable[[DataFrame], DataFrame]
#: Buckets up to this size compare their members directly where leaders leave them divided.
SMALL = 8
#: Members of a key that one part of a join holds.
PART = 1024


def keeper(spark: SparkSession, folder: str) -> Keep:
    """Stores tables below ``folder`` and reads them back, which cuts their plans short.

    A checkpoint would pass on what the optimizer knows of a table. That knowledge grows
    with every step of a loop until the driver runs out of memory.
    """
    number = count()

    def keep(rows: DataFrame) -> DataFrame:
        path = f"{folder}/{next(number)}"
        rows.write.parquet(path, compression="zstd")
        return spark.read.schema(rows.schema).parquet(path)

    return keep


def leader_pairs(members: DataFrame, keep: Keep) -> DataFrame:
    """Pair every member of a bucket with the bucket's leader: ``a`` leads, ``b`` follows.

    ``members`` is a stored table of ``bucket``, its ``size`` and ``node``. The leader is the
    member that shares its buckets with most others. It lies in the middle of its family,
    so it is similar to most of it and leads most of the family's buckets. Pairs grow with
    the members, not with their square.
    """
    met = members.select("bucket", "node", F.sum("size").over(Window.partitionBy("node")).alias("met"))
    leaders = keep(met.groupBy("bucket").agg(F.max(F.struct("met", "node")).alias("lead"))
                   .select("bucket", F.col("lead.node").alias("a")))
    return (members.join(leaders, "bucket").where(F.col("a") != F.col("node"))
            .select("a", F.col("node").alias("b")).distinct())


def rare_keys(items: DataFrame, threshold: float) -> DataFrame:
    """Keys under which linked nodes meet: ``bucket`` (an item), ``node`` and what may be shared from there on.

    ``items`` holds each ``node``'s distinct items, their ``weight``, and the node's
    ``all_weight`` and ``all_n``. Take the rarest item that two linked nodes have in
    common: all they share comes from there on in either's order from rare to common. So
    an item is a key only if at least ``threshold`` of its node's weight, or of its items,
    is left there (``weight``, ``n``). Nodes made up of rare items meet nobody, however
    common the rest of them is.
    """
    spread = items.groupBy("item").agg(F.count("*").alias("spread")).where("spread > 1")
    onward = Window.partitionBy("node").orderBy(F.desc("spread"), "item").rowsBetween(Window.unboundedPreceding, 0)
    least = threshold - 1e-6
    return (items.join(spread, "item")
            .select("node", "item", "all_weight", "all_n", F.sum("weight").over(onward).alias("weight"), F.count("*").over(onward).alias("n"))
            .where((F.col("weight") >= least * F.col("all_weight")) | (F.col("n") >= least * F.col("all_n")))
            .withColumnRenamed("item", "bucket"))


def _divided(members: DataFrame, roots: DataFrame, keep: Keep) -> DataFrame:
    """Members of the buckets that hold several groups, with their ``root`` and the bucket's ``size``."""
    labelled = keep(members.drop("size").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    divided = keep(labelled.groupBy("bucket").agg(F.count("*").alias("size"), F.min("root").alias("low"), F.max("root").alias("high"))
                   .where("low < high").select("bucket", "size"))
    return keep(labelled.join(divided, "bucket"))


def _across(members: DataFrame, possible: Column | None = None) -> DataFrame:
    """Pairs of a bucket's members from different groups; large buckets are dealt out in parts.

    ``possible`` is a condition on the members' other columns, as those of ``l`` and ``r``.
    """
    parts = F.ceil(F.col("size") / PART).cast("int")
    left = members.withColumn("part", F.pmod(F.xxhash64("node"), parts).cast("int")).alias("l")
    right = members.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).alias("r")
    meet = ((F.col("l.bucket") == F.col("r.bucket")) & (F.col("l.part") == F.col("r.part"))
            & (F.col("l.root") != F.col("r.root")) & (F.col("l.node") < F.col("r.node")))
    return (left.join(right, meet if possible is None else meet & possible)
            .select(F.col("l.node").alias("a"), F.col("r.node").alias("b")).distinct())


def _may_link(threshold: float) -> Column:
    """Whether what two nodes can share from a common key on suffices for a link."""
    def enough(rest: str, whole: str) -> Column:
        shared = F.least(f"l.{rest}", f"r.{rest}")
        return shared >= (threshold - 1e-6) * (F.col(f"l.{whole}") + F.col(f"r.{whole}") - shared)
    return enough("weight", "all_weight") | enough("n", "all_n")


def linked_groups(members: DataFrame, verify: Callable[[DataFrame], DataFrame], store: Callable[[DataFrame], None],
                  contents: Callable[[DataFrame], DataFrame], threshold: float) -> DataFrame:
    """Join nodes that share a bucket and pass ``verify``; return ``node`` and ``root``.

    ``store`` first gets the nodes that share a bucket, to lay their contents aside.
    ``verify`` takes pairs (``a``, ``b``) and returns those that are links: similar by
    ``threshold`` over the items that ``contents`` lists for given nodes (``node``,
    ``item``, ``weight``, and the node's ``all_weight`` and ``all_n``). Leaders are
    compared with their buckets first, which settles most. In buckets whose members still
    belong to different groups, every possible link between these is looked at: directly
    in buckets of up to ``SMALL`` members, by rare common items in larger ones.
    """
    spark = members.sparkSession
    folder = work_root(spark, "linked-groups")
    keep = keeper(spark, folder)
    shared = keep(members.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("size"))
                  .where("low < high").select("bucket", "size"))
    members = keep(members.join(shared, "bucket").select("bucket", "size", "node").distinct())
    store(members.select("node").distinct())
    seen = keep(leader_pairs(members, keep))
    links = keep(verify(seen))
    roots = _components(links, keep)
    divided = _divided(members, roots, keep)
    pairs = _across(divided.where(F.col("size") <= SMALL))
    large = keep(divided.where(F.col("size") > SMALL).select("node").distinct())
    if not large.isEmpty():
        keys = _divided(rare_keys(contents(large), threshold), roots, keep)
        pairs = pairs.union(_across(keys, _may_link(threshold))).distinct()
    either = seen.union(seen.select("b", "a"))
    found = verify(keep(pairs.join(either, ["a", "b"], "left_anti")))
    # Known groups stand for their links from here on.
    links = keep(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(found))
    roots = _components(links, keep).checkpoint()
    fs.delete_tree(spark, folder)
    return roots


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Move each node's larger (or smaller) neighbours to the smallest node next to it."""
    ends = edges.select(F.col("high").alias("u"), F.col("low").alias("v"))
    if larger:
        ends = ends.union(edges.select("low", "high"))
    lowest = ends.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    joined = ends.join(lowest, "u")
    moved = joined.where("v > u").select(F.col("v").alias("high"), F.col("m").alias("low"))
    if not larger:
        moved = joined.where("v > m").select(F.col("v").alias("high"), F.col("m").alias("low")).union(lowest.select("u", "m"))
    return moved.where("high > low").distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every node hangs on one root, and no root on another node."""
    ends = edges.select(F.col("high").alias("node"), "low").union(edges.select("low", "low"))
    open_nodes = ends.groupBy("node").agg(F.min("low").alias("least"), F.max("low").alias("most")).where("least < most")
    return open_nodes.count() == 0


def _components(links: DataFrame, keep: Keep) -> DataFrame:
    edges = keep(links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    while not _settled(edges):
        edges = keep(_star(keep(_star(edges, True)), False))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: columns ``node`` and ``root``.

    Links have columns ``a`` and ``b``. Alternating star steps shorten every path until
    all nodes hang on their root; the number of steps grows with the logarithm of the
    component size. Roots themselves are not listed.
    """
    spark = links.sparkSession
    folder = work_root(spark, "components")
    roots = _components(links, keeper(spark, folder)).checkpoint()
    fs.delete_tree(spark, folder)
    return roots
