"""Accounts weighed by their place in the mention network: PageRank over distinct mentions.

Accounts that mention nobody spread their weight evenly, which gives every account the same share. So the
iteration leaves that share out and scales the result in the end: it then only follows mentions, and ends
as soon as these lead no further. Accounts and links meet in joins that shuffle both: were either broadcast, each
step would pass it through Spark's driver again.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet import schemas
from rivulet.functions import records as R
from rivulet.operators.records import with_computed
from rivulet.plans.workspace import materialize_turn, new_folder

DAMPING = 0.85
STEPS = 4  # between two looks at how much still changes


def _name(field: Column) -> Column:
    """A JSON text that isn't empty, in lower case; null for anything else."""
    return F.when(F.schema_of_variant(field) == "STRING", F.nullif(F.lower(R.text_of(field)), F.lit("")))


def mention_links(envelopes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``account`` of every author and mentioned account, and ``author, account`` of who mentions whom; each once."""
    found = with_computed(envelopes, [], message=R.one_object(R.as_text("value"), schemas.MENTIONS))
    mentioned = F.transform(F.coalesce("message.entities.user_mentions", F.array()), lambda m: _name(m["screen_name"]))
    named = found.select(_name(F.col("message.user.screen_name")).alias("author"), mentioned.alias("mentioned")).where("author is not null")
    links = named.select("author", F.explode(F.array_distinct(F.array_append("mentioned", F.col("author")))).alias("account")).where(
        "account is not null").distinct().checkpoint()
    return links.select("account").distinct(), links.where("author != account")


def account_influence(envelopes: DataFrame, damping: float = DAMPING, accuracy: float = 0.0003) -> DataFrame:
    """``account, n_mentioned_by, influence``; influences sum to 1, each within twice ``accuracy`` of the solution, relatively."""
    accounts, links = mention_links(envelopes)
    out = links.groupBy("author").agg(F.count(F.lit(1)).alias("n_links"))
    shares = links.join(out.hint("merge"), "author").select("author", "account", (damping / F.col("n_links")).alias("share")).checkpoint()
    path = new_folder(envelopes.sparkSession, "weights")
    weights = materialize_turn(accounts.withColumn("weight", F.lit(1.0)).withColumn("old", F.lit(0.0)), path, 0)
    # If no weight grew by more than this in the last step, none will grow by more than this part of itself in all further ones.
    for turn in count(1):
        if weights.where(F.col("weight") - F.col("old") > accuracy).isEmpty():
            break
        for _ in range(STEPS):
            given = shares.join(weights.select(F.col("account").alias("author"), "weight").hint("merge"), "author").groupBy("account").agg(
                F.sum(F.col("share") * F.col("weight")).alias("given"))
            weights = weights.select("account", F.col("weight").alias("old")).join(given.hint("merge"), "account", "left").select(
                "account", (1 + F.coalesce("given", F.lit(0.0))).alias("weight"), "old")
        weights = materialize_turn(weights, path, turn)
    total = weights.agg(F.sum("weight")).first()[0]
    mentioned_by = links.groupBy("account").agg(F.count(F.lit(1)).alias("n_mentioned_by"))
    return weights.join(mentioned_by.hint("merge"), "account", "left").select(
        "account", F.coalesce("n_mentioned_by", F.lit(0)).cast("long").alias("n_mentioned_by"), (F.col("weight") / F.lit(total)).alias("influence"))
