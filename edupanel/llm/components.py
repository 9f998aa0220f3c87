"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edupanel.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """For every node in ``links`` (columns a and b, long), the smallest node it can reach.

    Columns: node, root. Each round passes the smallest label to the neighbours and then
    replaces every label by its own label, so labels travel along doubling distances. Each
    round's labels are written to shared storage.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = staged(both.where("a != b").distinct(), "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("root"))
    labels = staged(labels, "components")
    while True:
        near = both.join(labels.select(F.col("node").alias("b"), "root"), "b") \
            .groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        passed = labels.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        above = labels.select(F.col("node").alias("root"), F.col("root").alias("top"))
        jumped = staged(passed.join(above, "root").select("node", "old", F.least("root", "top").alias("root")),
                        "components")
        labels = jumped.select("node", "root")
        if jumped.where("old != root").isEmpty():
            return labels
