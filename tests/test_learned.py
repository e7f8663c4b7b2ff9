"""What is learned from tweets or kept between runs, against plain restatements over the small tables."""

import itertools
import json
import math
import re
import sys
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer

from rivulet import schemas
from rivulet.operators import abbreviations, influence
from rivulet.operators.bursts import best_periods
from rivulet.operators.field_profile import field_profile, fields_of
from rivulet.operators.lookups import text_terms
from rivulet.operators.dictionaries import load_lemma_dictionary
from rivulet.operators.text_pipeline import text_pipeline
from rivulet.plans import enrichment_runs, store_runs, stream_runs, topic_runs
from rivulet.plans.tables import Tables
from rivulet.sinks.store import read_store


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_chain_combines_with_other_stages(spark, small, tmp_path):
    t = Tables(spark, small)
    docs = t.stored_tweets.select("_id", "text")
    chain = text_pipeline(t.lemma_lines, t.lexicon_lines, tie="neutral").fit(docs)
    both = PipelineModel([chain, SQLTransformer(statement="SELECT _id, size(lemma) AS n, sentimentScore FROM __THIS__")])
    both.save(str(tmp_path / "both"))
    loaded = PipelineModel.load(str(tmp_path / "both"))
    assert sorted(loaded.transform(docs).collect()) == sorted(both.transform(docs).collect())
    assert isinstance(Pipeline(stages=[chain]).fit(docs), PipelineModel)
    want = t.model(tie="neutral").with_sentiment(docs, "text", "s")
    assert {r["_id"]: r["s"] for r in want.collect()} == {r["_id"]: r["sentimentScore"] for r in loaded.transform(docs).collect()}


def plain_abbreviations(texts):
    letter = {chr(c) for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)).startswith("L")}
    f, g = Counter(), Counter()
    for text in texts:
        for piece in re.split(r"[ \t\r\n]+", text or ""):
            word = piece.removesuffix(".")
            if word and all(part and set(part) <= letter for part in word.split(".")):
                (f if piece.endswith(".") else g)[word.lower()] += 1
    p = f.total() / (f.total() + g.total())
    found = set()
    for word in f | g:
        k, q = len(word.replace(".", "")), word.count(".")
        score = 2 * (f[word] * math.log(0.99 / p) + g[word] * math.log(0.01 / (1 - p))) * math.exp(-k) * (q + 1) * float(k) ** -g[word]
        found |= {word} if score >= 0.3 else set()
    return found


def test_abbreviations_end_no_sentence(spark, tables):
    # Made-up sentences with abbreviations.
    made_up = ["Dr. Oke left. She ran", "Ask dr. Oke", "DR. Oke!", "the u.s. army", "in the U.S. of old.\nNo. Yes", "Dr.\nOke", "Dr.  Oke. Dr.", None, ""] * 3
    docs = Tables(spark, tables).stored_tweets.select("_id", "text").unionByName(
        spark.createDataFrame([(f"made-up {i}", text) for i, text in enumerate(made_up)], "_id string, text string"))
    texts = {r["_id"]: r["text"] for r in docs.collect()}
    known = plain_abbreviations(texts.values())
    assert "dr" in known and {r.word for r in abbreviations.learned_abbreviations(docs).collect()} == known

    def sentences(text):
        if text is None:
            return None
        held = re.sub(r"(?<![^ \t\r\n])[^ \t\r\n]+\.(?=[ \t]+[^ \t\r\n])", lambda m: m[0][:-1] + "\x00" if m[0][:-1].lower() in known else m[0], text)
        pieces = [piece.strip(" \t\r\n").replace("\x00", ".") for piece in re.split(r"[.!?]+(?:[ \t\r\n]+|\Z)|[\r\n]+", held)]
        return [piece for piece in pieces if piece]

    got = {r["_id"]: r["sentences"] for r in abbreviations.abbreviation_aware_sentences(docs).collect()}
    assert got["made-up 0"] == ["Dr. Oke left", "She ran"] and got["made-up 5"] == ["Dr", "Oke"]
    assert got == {i: sentences(text) for i, text in texts.items()}


def weight(counts, n_hours, first, last):
    return sum(counts.get(h, 0) * math.log(2) - sum(counts.values()) / n_hours for h in range(first, last + 1)) - math.log(n_hours)


def test_bursts_have_the_largest_weight_of_all_sets(spark, medium):
    import random

    rng = random.Random(6)
    for _ in range(40):
        counts = {h: rng.choice([1, 2, 9]) for h in rng.sample(range(7), rng.randint(1, 5))}
        spans = [(a, b) for a in range(7) for b in range(a, 7)]
        sets = (s for n in range(4) for s in itertools.combinations(spans, n) if all(x[1] < y[0] for x, y in zip(s, s[1:], strict=False)))
        best = max(sets, key=lambda s: sum(weight(counts, 7, *span) for span in s))
        got = best_periods(sorted(counts), [counts[h] for h in sorted(counts)], 7)
        assert math.isclose(sum(w for *_, w in got), sum(weight(counts, 7, *span) for span in best), abs_tol=1e-9)
        assert all(math.isclose(w, weight(counts, 7, a, b), abs_tol=1e-9) and n == sum(counts.get(h, 0) for h in range(a, b + 1)) for a, b, n, w in got)
    rows = store_runs.hashtag_bursts(spark, medium).collect()
    assert rows and all(r.weight > 0 and r.start_hour <= r.end_hour for r in rows)


def test_influence_solves_its_equation(spark, tables):
    links, accounts = defaultdict(set), set()
    for r in Tables(spark, tables).raw_records.select("value").collect():
        try:
            found = json.loads(bytes(r.value or b"").decode())
            author = found["user"]["screen_name"]
        except (ValueError, TypeError, KeyError):
            continue
        if not isinstance(author, str) or not author:
            continue
        author, entities = author.lower(), found.get("entities")
        mentions = entities.get("user_mentions") if isinstance(entities, dict) else None
        names = {m["screen_name"].lower() for m in mentions or [] if isinstance(m, dict) and isinstance(m.get("screen_name"), str) and m["screen_name"]}
        accounts |= {author} | names
        links[author] |= names - {author}
    weights = dict.fromkeys(accounts, 1 / len(accounts))
    for _ in range(200):
        lost = sum(w for a, w in weights.items() if not links.get(a))
        new = dict.fromkeys(accounts, 0.15 / len(accounts) + 0.85 * lost / len(accounts))
        for author, names in links.items():
            for name in names:
                new[name] += 0.85 * weights[author] / len(names)
        weights = new
    got = {r.account: r for r in topic_runs.account_influence(spark, tables).collect()}
    assert got.keys() == accounts
    assert all(math.isclose(got[a].influence, w, rel_tol=1e-3) for a, w in weights.items())
    assert {a: r.n_mentioned_by for a, r in got.items()} == {a: sum(a in names for names in links.values()) for a in accounts}


def test_influence_sends_no_table_through_the_driver(spark, monkeypatch, capsys):
    """Made-up tweets: a mentions b, b mentions c, c mentions nobody."""
    rows = [(json.dumps({"user": {"screen_name": author}, "entities": {"user_mentions": [{"screen_name": name} for name in names]}}).encode(),)
            for author, names in (("a", "b"), ("b", "c"), ("c", ""))]
    plain = influence.materialize_turn

    def explained(weights, path, turn):
        weights.collect()
        weights.explain()
        return plain(weights, path, turn)

    monkeypatch.setattr(influence, "materialize_turn", explained)
    got = influence.account_influence(spark.createDataFrame(rows, "value binary"))
    assert [r.account for r in sorted(got.collect(), key=lambda r: -r.influence)] == ["c", "b", "a"]
    got.explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans


def test_field_profile(spark, tables):
    # Made-up lines, some of which aren't exactly one JSON object.
    lines = ['{"a":[1,"x",{"b":null}],"a b":{}}', '{"a":[2,3]}', '{"a":1} x', '{"a":NaN}', "[]", "", None, '{"text":true}', '{"n":%s}' % ("9" * 5000)]
    got = field_profile(spark.createDataFrame([(v,) for v in lines], "value string"), schemas.RAW_TWEET)
    assert {tuple(r) for r in got.collect()} == {
        ("a", "array", 2, False), ("a[]", "number", 2, False), ("a[]", "string", 1, False), ("a[]", "object", 1, False), ("a[].b", "null", 1, False),
        ("a b", "object", 1, False), ("text", "boolean", 1, True), ("n", "number", 1, False)}
    want = Counter(f for r in Tables(spark, tables).tweet_lines.collect() for f in fields_of(r.value or ""))
    assert {(r.path, r.type): r.n_lines for r in enrichment_runs.dump_field_profile(spark, tables).collect()} == want
    assert {r.path for r in enrichment_runs.dump_field_profile(spark, tables).where("in_schema").collect()} >= {"text", "geo.coordinates[]"}


def test_alerts_come_once_per_busy_cell_and_hour(spark, tables):
    rows = topic_runs.store_job_rows(spark, tables).join(Tables(spark, tables).processed_records.select("partition", "offset", "value"), ["partition", "offset"])
    spots = defaultdict(set)
    for r in rows.where("timestamp is not null").collect():
        c = r.geo.coordinates if r.geo else None
        if c and len(c) == 2 and None not in c and abs(c[0]) <= 90 and abs(c[1]) <= 180 and any(c):
            spots[r.timestamp.replace(minute=0, second=0, microsecond=0), math.floor(c[0] * 100), math.floor(c[1] * 100)].add(bytes(r.value))
    got = [tuple(r) for r in stream_runs.stream_incident_alerts(spark, tables).collect()]
    assert sorted(got) == sorted(spot for spot, values in spots.items() if len(values) >= 3)
