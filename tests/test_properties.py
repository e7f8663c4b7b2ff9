"""Properties over generated rows: tokenizer, scoring, routing and the JSON round trip.

Each example is a whole batch of generated rows, so one Spark job checks many inputs.
"""

import datetime as dt

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet import schemas
from rivulet.functions import text as X
from rivulet.operators import dictionaries as D
from rivulet.operators import records as RC
from rivulet.operators import tweets as TW
from rivulet.operators.text_model import SentimentModel

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))

PIECES = ["a", "B", "é", "ß", "Ω", "ж", "7", "_", " ", "  ", "\t", "\n", "\r\n", ".", "..", "!", "?",
          "?!", "'", "’", "-", "#", "@", "http://x.y/z", "https://t.example/a1.", ",", ";",
          " ", "\U0001F30A", "é", "don't", "well-known", "Flood"]

SENTENCE = regex.compile(r"[.!?]+(?:[ \t\r\n]+|\Z)|[\r\n]+")
TOKEN = regex.compile(r"https?://[^ \t\r\n]*[^ \t\r\n.!?]|[#@]?[\p{L}\p{M}\p{N}_]+(?:['’-][\p{L}\p{M}\p{N}_]+)*")


def python_tokens(text):
    sentences = [s.strip(" \t\r\n") for s in SENTENCE.split(text)]
    return [t for s in sentences if s for t in TOKEN.findall(s)]


texts = st.lists(st.lists(st.sampled_from(PIECES), max_size=25).map("".join), min_size=40, max_size=40)


@SETTINGS
@given(texts)
def test_tokenizer_matches_independent_implementation(spark, batch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "id int, text string")
    got = {r["id"]: r["tokens"] for r in df.select("id", X.tokenize_text(F.col("text")).alias("tokens")).collect()}
    for i, t in enumerate(batch):
        assert got[i] == python_tokens(t), repr(t)


VOCAB = ["good", "bad", "not", "very", "barely", "all", "clear", "wash", "washed", "out", "x", "y"]
LEXICON = {"good": "positive", "bad": "negative", "not": "revert", "very": "increment",
           "barely": "decrement", "all clear": "positive", "wash out": "negative", "clear": "negative"}
LEMMAS = {"washed": "wash"}


def brute_force_score(words):
    lemmas = [LEMMAS.get(w.lower(), w.lower()) for w in words]
    if not lemmas:
        return None
    counts = dict.fromkeys(["positive", "negative", "increment", "decrement", "revert"], 0)
    for term, cls in LEXICON.items():
        parts = term.split(" ")
        for i in range(len(lemmas) - len(parts) + 1):
            if lemmas[i:i + len(parts)] == parts:
                counts[cls] += 1
    return ((counts["positive"] - counts["negative"]) * 2.0 ** (counts["increment"] - counts["decrement"])
            * (-1.0) ** counts["revert"]) + 0.0


@SETTINGS
@given(st.lists(st.lists(st.sampled_from(VOCAB + [w.upper() for w in VOCAB]), max_size=12),
                min_size=30, max_size=30))
def test_scores_match_brute_force_in_both_strategies(spark, batch):
    def lines(vals):
        return spark.createDataFrame(list(enumerate(vals)), "line_no long, value string")

    lem = D.load_lemma_dictionary(lines([f"{v} -> {k}" for k, v in LEMMAS.items()]))
    lex = D.load_sentiment_lexicon(lines([f"{k},{v}" for k, v in LEXICON.items()]))
    df = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(batch)], "id int, text string") \
        .withColumn("tokens", X.tokenize_text(F.col("text")))
    for lookup in ("broadcast", "join"):
        model = SentimentModel(spark, lem, lex, lookup=lookup)
        got = {r["id"]: r["score"] for r in model.with_score(df, id_cols=["id"]).collect()}
        for i, words in enumerate(batch):
            assert got[i] == brute_force_score(words), (model.strategy, words)


coords = st.one_of(st.none(), st.lists(st.one_of(st.none(), st.floats(-200, 200, allow_nan=False)), max_size=3))
geo = st.one_of(st.none(), st.builds(lambda t, c: {"type": t, "coordinates": c},
                                     st.one_of(st.none(), st.sampled_from(["Point", "point"])), coords))
rows = st.lists(st.tuples(
    st.one_of(st.none(), st.text(max_size=30)),
    st.one_of(st.none(), st.datetimes(dt.datetime(2000, 1, 1), dt.datetime(2040, 1, 1)).map(
        lambda d: d.replace(microsecond=(d.microsecond // 1000) * 1000))),
    geo,
    st.one_of(st.none(), st.lists(st.one_of(st.none(), st.text(max_size=8)), max_size=4)),
    st.one_of(st.none(), st.sampled_from([-1, 0, 1]))), min_size=30, max_size=30)


@SETTINGS
@given(rows)
def test_encode_decode_round_trip_and_routing(spark, batch):
    schema = T.StructType([T.StructField("id", T.IntegerType())] + list(schemas.PROCESSED_TWEET.fields))
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(batch)], schema)
    encoded = RC.encode_key_value(TW.route_key(df), keep=["id"])
    back = RC.decode_records(encoded.select("id", F.col("key").cast("binary"), F.col("value").cast("binary")),
                             schemas.PROCESSED_TWEET, ["id"])
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
    keys = {r["id"]: r["key"] for r in encoded.collect()}
    geo_ids = {r["id"] for r in TW.filter_geo(df).collect()}
    non_geo_ids = {r["id"] for r in TW.filter_non_geo(df).collect()}
    assert geo_ids.isdisjoint(non_geo_ids) and geo_ids | non_geo_ids == set(keys)
    assert all((keys[i] == "geo_tweets") == (i in geo_ids) for i in keys)


MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]
DAYS = ["MON", "TUE", "WED", "THU", "FRI", "SAT", "SUN"]
SHAPE = regex.compile(r"([A-Za-z]{3}) ([A-Za-z]{3}) ([0-9]{1,2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) "
                      r"([+-])([0-9]{2})([0-9]{2}) ([0-9]{4})")


def python_created(text):
    m = SHAPE.fullmatch(text)
    if not m:
        return None
    wd, mon, d, hh, mi, ss, sign, oh, om, y = m.groups()
    if mon.upper() not in MONTHS or int(oh) > 18 or int(om) > 59 or (int(oh) == 18 and int(om) > 0):
        return None
    try:
        local = dt.datetime(int(y), MONTHS.index(mon.upper()) + 1, int(d), int(hh), int(mi), int(ss))
    except ValueError:
        return None
    if DAYS[local.weekday()] != wd.upper():
        return None
    offset = dt.timedelta(hours=int(oh), minutes=int(om))
    return local - offset if sign == "+" else local + offset


def created_text(draw):
    day = draw(st.dates(dt.date(1950, 1, 1), dt.date(2090, 12, 31)))
    wd = DAYS[day.weekday()] if draw(st.booleans()) else draw(st.sampled_from(DAYS))
    month = MONTHS[day.month - 1]
    dom = day.day if draw(st.integers(0, 9)) else draw(st.integers(0, 35))
    case = draw(st.sampled_from([str.title, str.lower, str.upper]))
    dom_text = str(dom) if draw(st.booleans()) else f"{dom:02d}"
    time_text = f"{draw(st.integers(0, 25)):02d}:{draw(st.integers(0, 61)):02d}:{draw(st.integers(0, 59)):02d}"
    offset = f"{draw(st.sampled_from('+-'))}{draw(st.integers(0, 19)):02d}{draw(st.sampled_from([0, 30, 45, 75])):02d}"
    text = f"{case(wd)} {case(month)} {dom_text} {time_text} {offset} {day.year}"
    return text + draw(st.sampled_from(["", "", "", " ", "x", "\n"]))


@SETTINGS
@given(st.lists(st.composite(created_text)(), min_size=60, max_size=60))
def test_created_at_matches_independent_parser(spark, batch):
    from rivulet.functions.times import parse_created_at
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "id int, c string")
    got = {r["id"]: r["t"] for r in df.select("id", parse_created_at(F.col("c")).alias("t")).collect()}
    for i, text in enumerate(batch):
        assert got[i] == python_created(text), repr(text)


LEMMA_PIECES = ["flood", "Wash", "ÉTÉ", "a b", " ", "  ", "\t", "->", " -> ", "\r", "#", "x", ""]
LEXICON_PIECES = ["good", "All  Clear", " bad ", ",", ";", "positive", "NEGATIVE", " revert",
                  "increment", "decrement", "odd", "\t", "\r", ""]
CLASS_NAMES = {"positive", "negative", "increment", "decrement", "revert"}
EDGE = " \t\r\n"


def python_lemmas(lines):
    pairs, rejects = {}, {}
    for no, line in lines:
        if "->" not in line:
            rejects[no] = "no_arrow"
            continue
        left, right = line.split("->", 1)
        lemma = left.strip(EDGE).lower()
        forms = [f.strip(EDGE).lower() for f in right.split("\t")]
        forms = [f for f in forms if f]
        if not lemma:
            rejects[no] = "empty_lemma"
        elif not forms:
            rejects[no] = "no_forms"
        else:
            for f in forms:
                pairs[f] = min(pairs.get(f, lemma), lemma)
    return pairs, rejects


def python_lexicon(lines):
    terms, rejects = {}, {}
    for no, line in lines:
        fields = line.split(",")
        if len(fields) != 2:
            rejects[no] = "field_count"
            continue
        term = regex.sub(r"[ \t\n\x0B\f\r]+", " ", fields[0].strip(EDGE).lower())
        cls = fields[1].strip(EDGE).lower()
        if not term or not cls:
            rejects[no] = "empty_field"
        elif cls not in CLASS_NAMES:
            rejects[no] = "unknown_class"
        else:
            terms[term] = min(terms.get(term, cls), cls)
    return terms, rejects


def line_lists(pieces):
    return st.lists(st.lists(st.sampled_from(pieces), max_size=7).map("".join), min_size=40, max_size=40)


@SETTINGS
@given(line_lists(LEMMA_PIECES), line_lists(LEXICON_PIECES))
def test_dictionary_loading_matches_independent_rules(spark, lemma_values, lexicon_values):
    lemma_lines = [(i + 1, v) for i, v in enumerate(lemma_values)]
    lexicon_lines = [(i + 1, v) for i, v in enumerate(lexicon_values)]
    lem_df = spark.createDataFrame(lemma_lines, "line_no long, value string")
    lex_df = spark.createDataFrame(lexicon_lines, "line_no long, value string")
    want_pairs, want_lemma_rejects = python_lemmas(lemma_lines)
    want_terms, want_lexicon_rejects = python_lexicon(lexicon_lines)
    assert {r["form"]: r["lemma"] for r in D.load_lemma_dictionary(lem_df).collect()} == want_pairs
    assert {r["term"]: r["class"] for r in D.load_sentiment_lexicon(lex_df).collect()} == want_terms
    rejects = D.line_rejects(lem_df, lex_df).collect()
    assert {r["line_no"]: r["reason"] for r in rejects if r["file"] == "lemma"} == want_lemma_rejects
    assert {r["line_no"]: r["reason"] for r in rejects if r["file"] == "lexicon"} == want_lexicon_rejects
