"""Approximate and iterative reports checked against brute force on the same rows."""

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rivulet.operators import quality as Q
from rivulet.plans import store_runs as store
from rivulet.plans import topic_runs as topic


@pytest.fixture(scope="module")
def docs(medium):
    return pq.read_table(f"{medium}/stored_tweets.parquet").to_pylist()


def test_approx_top_hashtags_within_bounds(spark, medium, docs):
    n = len(docs)
    true = Counter(t for d in docs for t in set(x for x in (d["hashtags"] or []) if x is not None))
    kth = sorted(true.values(), reverse=True)[min(9, len(true) - 1)]
    rows = store.approx_top_hashtags(spark, medium).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, min(10, len(true)) + 1))
    assert len({r["hashtag"] for r in rows}) == len(rows)
    for r in rows:
        assert abs(r["est_tweets"] - true[r["hashtag"]]) <= 0.001 * n
        assert true[r["hashtag"]] >= kth - 0.002 * n


def test_approx_distinct_hashtags_daily(spark, medium, docs):
    per_day = defaultdict(set)
    n_docs = Counter()
    for d in docs:
        if d["timestamp"] is None:
            continue
        day = d["timestamp"].date()
        n_docs[day] += 1
        per_day[day].update(x for x in (d["hashtags"] or []) if x is not None)
    rows = {r["day"]: r for r in store.approx_distinct_hashtags_daily(spark, medium).collect()}
    assert set(rows) == set(n_docs)
    for day, r in rows.items():
        exact = len(per_day[day])
        assert r["n_tweets"] == n_docs[day]
        if exact < 100:
            assert r["n_hashtags"] == exact
        else:
            assert abs(r["n_hashtags"] - exact) <= 0.05 * exact


def test_approx_distinct_authors_daily(spark, medium):
    ids = Q.identities(spark.read.parquet(f"{medium}/raw_records.parquet")).where("user_id is not null")
    day = F.expr("date_from_unix_date(cast(floor(unix_micros(timestamp) / 86400000000) as int))")
    truth = {r["day"]: r for r in ids.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("d")).collect()}
    rows = {r["day"]: r for r in topic.approx_distinct_authors_daily(spark, medium).collect()}
    assert set(rows) == set(truth)
    for d, r in rows.items():
        assert r["n_messages"] == truth[d]["n"]
        exact = truth[d]["d"]
        if exact < 100:
            assert r["n_authors"] == exact
        else:
            assert abs(r["n_authors"] - exact) <= 0.05 * exact


def test_delay_quantiles_rank_error(spark, medium):
    delays = defaultdict(list)
    for r in Q.ingest_delays(
            spark.read.parquet(f"{medium}/raw_records.parquet")).selectExpr(
            "date_from_unix_date(cast(floor(unix_micros(created) / 86400000000) as int)) as day",
            "delay_seconds").collect():
        delays[r["day"]].append(r["delay_seconds"])
    rows = {r["day"]: r for r in topic.ingest_delay_quantiles(spark, medium).collect()}
    assert set(rows) == set(delays)
    for day, r in rows.items():
        values = sorted(delays[day])
        n = len(values)
        assert r["n_messages"] == n
        slack = max(1, 0.01 * n)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            want = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks and min(abs(k - want) for k in ranks) <= slack, (day, col)


def test_clusters_of_a_long_chain(spark):
    from rivulet.operators import graph
    # A chain t00-t01-...-t39 in one cluster (each document links two neighbours) and a pair.
    tags = [f"t{i:02d}" for i in range(40)]
    docs = [([tags[i], tags[i + 1]],) for i in range(39)] + [(["z1", "z2", None],), (["solo"],)]
    df = spark.createDataFrame(docs, "hashtags array<string>")
    got = {r["hashtag"]: (r["component"], r["size"]) for r in graph.components(df).collect()}
    assert got == {**{t: ("t00", 40) for t in tags}, "z1": ("z1", 2), "z2": ("z1", 2), "solo": ("solo", 1)}
