"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from romiflow.session import output_root


def _stored(table: DataFrame) -> DataFrame:
    """Writes a table to the shared folder and reads it back, so that Spark knows its real size.

    A checkpoint keeps the size that was estimated for its plan. A join's estimate is the product of its
    inputs, so over many rounds the number itself grows until it fills the driver's memory.
    """
    path = f"{output_root(table.sparkSession)}/components/{uuid.uuid4().hex}"
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (two columns); a component is named by one of its nodes.

    Every round points each node to the neighbour that comes first in a random order,
    follows these pointers three steps, merges nodes into where they lead, and goes
    on with the links between merged nodes. A group whose members are mostly linked to
    each other takes one or two rounds. Links stay distributed; every round writes its own.
    """
    links, merged = links.toDF("a", "b").where("a <> b"), None
    while merged is None or not links.isEmpty():
        both = links.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        order = F.least(*(F.struct(F.xxhash64(c).alias("order"), F.col(c).alias("node")) for c in "ab"))
        parents = first = both.groupBy("a").agg(F.min(order)["node"].alias("parent"))
        for _ in range(2):
            parents = parents.join(first.toDF("parent", "next"), "parent").select("a", F.col("next").alias("parent"))
        parents = _stored(parents)
        merged = parents.toDF("node", "component") if merged is None else _renamed(merged, parents)
        links = links.join(parents, "a").select(F.col("parent").alias("c"), F.col("b").alias("a")).join(parents, "a")
        links = _stored(links.select(F.col("c").alias("a"), F.col("parent").alias("b")).where("a <> b").distinct())
    return _stored(merged)


def joined_components(found: DataFrame, links: DataFrame) -> DataFrame:
    """`found` (node, component) after new links between its components, or nodes that had no link before.

    Only the new links are followed, so the work does not repeat what led to `found`.
    """
    names = connected_components(links)
    new = names.join(found.select(F.col("component").alias("node")).distinct(), "node", "left_anti")
    return _stored(_renamed(found, names).unionByName(new))


def _renamed(merged: DataFrame, names: DataFrame) -> DataFrame:
    both = merged.join(names.toDF("component", "next"), "component", "left")
    return both.select("node", F.coalesce("next", "component").alias("component"))
