"""Connected components of a link table, without gathering links in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.llm.common import Workspace, staged


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (columns ``a`` and ``b``) by component: ``node``, ``root``.

    In each round every node joins its smallest smaller neighbour, and the links between
    what remains are kept. At least half of a component's nodes go per round, or all but
    the neighbours of one hub, so there are few rounds. Null ends are ignored.
    """
    def narrowed(links: DataFrame) -> DataFrame:
        return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

    with Workspace(links.sparkSession, "components") as work:
        links = work.staged(narrowed(links), "links")
        labels = links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("root", F.col("node"))
        while not links.isEmpty():
            parents = work.staged(links.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("parent")), "parents")
            labels = _moved(labels, parents, "root")
            links = work.staged(narrowed(_moved(_moved(links, parents, "a"), parents, "b")), "links")
        return staged(labels, "labels")


def _moved(rows: DataFrame, parents: DataFrame, column: str) -> DataFrame:
    """``rows`` with each node in ``column`` replaced by its parent, if it has one."""
    parents = parents.select(F.col("node").alias(column), "parent")
    return rows.join(parents, column, "left").withColumn(column, F.coalesce("parent", column)).drop("parent").select(*rows.columns)
