"""Connected components of a graph given as a table of edges, by iterative label propagation.

Every node starts with the smallest id among itself and its neighbours; each round it takes the
smallest label among its neighbours', and then the label of its label (pointer jumping), until no
label changes. A node that finds a smaller label tells the node that its old one names, from which all
others of that label get it: parts that meet at one place only become one as a whole, not node by node.
Labels only ever decrease and always name a node of the same component, so the result is each
component's smallest node; the jumping lets labels travel along long chains in few rounds. Minima are taken within tasks before the shuffle. All joins are between tables that the
join itself shuffles, so that the adaptive planner can split the rows of a hot node, or of the
label that one giant component shares, over several tasks; none is broadcast, so Spark's driver
never holds the labels. Labels are written each round: lineage stays short, and a lost executor
recomputes one round only.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.hashtags import distinct_tags
from rivulet.plans.workspace import materialize_turn, new_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node in the two columns of ``edges``: the smallest node it is linked to.

    The ids may be of any type with an order. Edges need one direction only; repeated edges and
    edges to oneself do no harm; an edge with a null end is ignored.
    """
    one, other = edges.columns
    plain = edges.select(F.col(one).alias("src"), F.col(other).alias("dst")).dropna()
    both = plain.unionByName(plain.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).checkpoint()
    labels = (both.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("least"))
              .select("node", F.col("node").alias("old"), F.least("node", "least").alias("label")))
    path = new_folder(edges.sparkSession, "labels")
    labels = materialize_turn(labels, path, 0)
    for turn in count(1):
        met = both.join(labels.select(F.col("node").alias("src"), "label").hint("merge"), "src").select(F.col("dst").alias("node"), "label")
        told = labels.select(F.col("old").alias("node"), "label")
        offered = met.unionByName(told).groupBy("node").agg(F.min("label").alias("offer"))
        spread = labels.drop("old").join(offered.hint("merge"), "node").select(
            "node", F.col("label").alias("old"), F.least("label", "offer").alias("label"))
        further = labels.select(F.col("node").alias("label"), F.col("label").alias("via"))
        labels = materialize_turn(spread.join(further.hint("merge"), "label").select(
            "node", "old", F.least("label", "via").alias("label")), path, turn)
        if labels.where("label != old").isEmpty():
            return labels.select("node", F.col("label").alias("component"))


def tag_edges(docs: DataFrame) -> DataFrame:
    """Edges linking every hashtag of a document to the document's smallest one.

    A star per document connects the same hashtags as all its pairs, with one edge per
    hashtag instead of one per pair. A lone hashtag is linked to itself.
    """
    tags = docs.select(F.array_sort(distinct_tags()).alias("tags"))
    return tags.select(F.explode("tags").alias("tag"), F.col("tags")[0].alias("hub")).distinct()


def components(docs: DataFrame) -> DataFrame:
    """``hashtag, component, size``: component is the smallest hashtag of the cluster."""
    labels = connected_components(tag_edges(docs))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("hashtag"), "component", "size")
