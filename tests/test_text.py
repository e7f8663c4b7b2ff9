"""Sentences, tokens, dictionaries and sentiment scoring with small test dictionaries."""

import pytest
from pyspark.sql import functions as F

from rivulet.functions import text as X
from rivulet.operators import dictionaries as D
from rivulet.operators import lookups as L
from rivulet.operators.text_model import SentimentModel

LEMMA_LINES = [
    "flood -> floods\tflooded\tflooding",
    "damage -> damages\tdamaged",
    "help -> helps\thelped\thelping",
    "love -> loves\tloved",
    "rescue -> rescued",
    "storm -> storms",
    "thank -> thanks",
    "wash -> washed",
    "bad -> worse\tworst",
    "good -> better\tbest",
]

LEXICON_LINES = [
    "good,positive", "safe,positive", "help,positive", "love,positive", "rescue,positive",
    "thank,positive", "all clear,positive", "bad,negative", "flood,negative", "damage,negative",
    "storm,negative", "wash out,negative", "very,increment", "barely,decrement", "not,revert",
    "never,revert",
]

# text, score, sentimentScore with tie 'positive', with tie 'neutral'
SENTIMENT = [
    ("Good help", 2.0, 1, 1),
    ("Roads FLOODED.", -1.0, -1, -1),
    ("not good", -1.0, -1, -1),
    ("very bad", -2.0, -1, -1),
    ("barely safe", 0.5, 1, 1),
    ("Bridge washed out", -1.0, -1, -1),
    ("Good crew. Not today", -1.0, -1, -1),
    ("good and bad", 0.0, 1, 0),
    ("#flood http://t.example/bad", 0.0, 1, 0),
    ("...", None, 0, 0),
    ("", None, 0, 0),
    (None, None, 0, 0),
]


def lines(spark, values):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "line_no long, value string")


@pytest.fixture(scope="module")
def models(spark):
    lem = D.load_lemma_dictionary(lines(spark, LEMMA_LINES))
    lex = D.load_sentiment_lexicon(lines(spark, LEXICON_LINES))
    return {
        "positive": SentimentModel(spark, lem, lex, tie="positive"),
        "neutral": SentimentModel(spark, lem, lex, tie="neutral"),
        "join": SentimentModel(spark, lem, lex, tie="positive", lookup="join"),
    }


def texts(spark):
    return spark.createDataFrame([(i, t) for i, (t, *_) in enumerate(SENTIMENT)], "id int, text string")



@pytest.mark.parametrize("doc, expected", [
    ("Good crew. Not today", ["Good crew", "Not today"]),
    ("a.b", ["a.b"]),
    ("...", []),
    ("One!! Two?\nThree\r\n\r\nfour. ", ["One", "Two", "Three", "four"]),
    ("  spaced out  ", ["spaced out"]),
    (None, None),
])
def test_split_sentences(spark, doc, expected):
    df = spark.createDataFrame([(doc,)], "d string")
    assert df.select(X.split_sentences(F.col("d"))).first()[0] == expected


@pytest.mark.parametrize("text, expected", [
    ("don't well-known #RiverAlert @crew_1", ["don't", "well-known", "#RiverAlert", "@crew_1"]),
    ("See https://t.example/a1. Next", ["See", "https://t.example/a1", "Next"]),
    ("Wow!!! 😱 it’s fine?", ["Wow", "it’s", "fine"]),
    ("Zażółć gęślą jaźń", ["Zażółć", "gęślą", "jaźń"]),
    ("--- ... !!!", []),
    (None, None),
])
def test_tokenize(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(X.tokenize_text(F.col("t"))).first()[0] == expected


def test_scores_and_labels(spark, models):
    df = texts(spark).withColumn("tokens", X.tokenize_text(F.col("text")))
    for name in ("positive", "join"):
        got = {r["id"]: r["score"] for r in models[name].with_score(df, id_cols=["id"]).collect()}
        assert [got[i] for i in range(len(SENTIMENT))] == [s for _, s, _, _ in SENTIMENT], name


@pytest.mark.parametrize("tie, column", [("positive", 2), ("neutral", 3)])
def test_sentiment_score(spark, models, tie, column):
    got = {r["id"]: r["sentimentScore"] for r in models[tie].with_sentiment(texts(spark)).collect()}
    assert [got[i] for i in range(len(SENTIMENT))] == [row[column] for row in SENTIMENT]


def test_join_strategy_matches_broadcast(spark, models):
    df = texts(spark).withColumn("tokens", X.tokenize_text(F.col("text")))
    a = {r["id"]: r["lemmas"] for r in models["positive"].with_lemmas(df).collect()}
    b = {r["id"]: r["lemmas"] for r in models["join"].with_lemmas(df, id_cols=["id"]).collect()}
    assert a == b
    assert a[1] == ["roads", "flood"]
    s1 = {r["id"]: r["sentimentScore"] for r in models["join"].with_sentiment(texts(spark), id_cols=["id"]).collect()}
    assert [s1[i] for i in range(len(SENTIMENT))] == [row[2] for row in SENTIMENT]


def test_overlapping_multiword_matches(spark):
    lem = D.load_lemma_dictionary(lines(spark, ["go -> went"]))
    lex = D.load_sentiment_lexicon(lines(spark, ["a b,positive", "b c,positive", "b,negative"]))
    df = spark.createDataFrame([("A b c b",)], "text string").withColumn("tokens", X.tokenize_text(F.col("text")))
    # a b, b c and b twice: 2 positive, 2 negative
    assert SentimentModel(spark, lem, lex).with_score(df).first()["score"] == 0.0


def test_dictionary_loading_rules(spark):
    lem = lines(spark, [
        "# comment", "", "Flood -> Floods\tFLOODED\t", "  wash  ->  washed \r", "no arrow here",
        " -> orphan", "empty ->\t\t", "alpha -> shared", "beta -> shared", "two -> a b",
    ])
    loaded = {r["form"]: r["lemma"] for r in D.load_lemma_dictionary(lem).collect()}
    assert loaded == {"floods": "flood", "flooded": "flood", "washed": "wash", "shared": "alpha", "a b": "two"}
    rejects = {(r["line_no"], r["reason"]) for r in D.line_rejects(lem, lines(spark, [])).collect()}
    assert rejects == {(1, "no_arrow"), (2, "no_arrow"), (5, "no_arrow"), (6, "empty_lemma"), (7, "no_forms")}
    conflicts = [tuple(r) for r in D.lemma_conflicts(lem).collect()]
    assert conflicts == [("shared", ["alpha", "beta"], "alpha")]


def test_lexicon_loading_rules(spark):
    lex = lines(spark, [
        "term,class", "", " Good , Positive ", "all  clear,positive", "x,y,z", "bad;negative",
        ",positive", "odd,strange", "calm,positive", "calm,negative",
    ])
    loaded = {r["term"]: r["class"] for r in D.load_sentiment_lexicon(lex).collect()}
    assert loaded == {"good": "positive", "all clear": "positive", "calm": "negative"}
    rejects = {(r["line_no"], r["reason"]) for r in D.line_rejects(lines(spark, []), lex).collect()}
    assert rejects == {(1, "unknown_class"), (2, "field_count"), (5, "field_count"),
                       (6, "field_count"), (7, "empty_field"), (8, "unknown_class")}


def test_term_hits_agree_across_strategies(spark, models):
    docs = spark.createDataFrame(
        [(f"d{i}", t) for i, (t, *_) in enumerate(SENTIMENT)] + [("x", "Floods and RESCUED pets, all clear")],
        "_id string, text string")
    df = docs.withColumn("tokens", X.tokenize_text(F.col("text")))
    a = sorted(map(tuple, models["positive"].term_hits(df, "tokens", ["_id"]).collect()))
    b = sorted(map(tuple, models["join"].term_hits(df, "tokens", ["_id"]).collect()))
    assert a == b and ("all clear", 1, 1) in a and ("good", 4, 4) in a


def test_text_lookup_compares_lemmas(spark):
    forms = spark.createDataFrame([("flooding", "flood"), ("floods", "flood"), ("left", "leave"), ("leave", "permit")],
                                  "form string, lemma string")
    texts = ["FLOODS here", "a flood", "flooding", "#flood", "left", "leave", "permit it", "", None, "floodgate", "help"]
    docs = spark.createDataFrame(list(enumerate(texts)), "_id int, text string")

    def found(*terms):
        return sorted(r["_id"] for r in L.text_terms(docs, terms, forms).collect())

    # "#flood" is looked up as a whole token, so it is not the lemma "flood"
    assert found("Flood") == found("floods") == [0, 1, 2]
    # "leave" is a form of "permit", so only "left" has the lemma "leave"
    assert found("left") == [4] and found("leave") == [5, 6]
    assert found("Help left") == [4, 10] and found("absent") == found("") == found() == []


def test_oversized_dictionaries_are_refused_unless_joined(spark):
    lem, lex = D.load_lemma_dictionary(lines(spark, LEMMA_LINES)), D.load_sentiment_lexicon(lines(spark, LEXICON_LINES))
    with pytest.raises(ValueError, match="lookup='join'"):
        SentimentModel(spark, lem, lex, max_broadcast_entries=3)


def test_extreme_texts_keep_their_sign(spark):
    lem = D.load_lemma_dictionary(lines(spark, ["go -> went"]))
    lex = D.load_sentiment_lexicon(lines(spark, ["good,positive", "bad,negative", "very,increment", "hardly,decrement"]))
    docs = spark.createDataFrame([
        (0, "bad " + "very " * 2000), (1, "bad " + "hardly " * 2000), (2, "good " + "hardly " * 2000), (3, "good bad " + "very " * 2000),
    ], "id long, text string")
    for lookup in ("broadcast", "join"):
        scored = SentimentModel(spark, lem, lex, lookup=lookup).with_sentiment(docs, id_cols=["id"])
        assert [r["sentimentScore"] for r in scored.orderBy("id").collect()] == [-1, -1, 1, 1], lookup


def test_automaton_finds_every_term_wherever_it_stands():
    import random

    from rivulet.functions import sentiment as S
    from rivulet.operators.text_model import _match_classes, phrases

    rng = random.Random(1)
    for _ in range(300):
        terms = {" ".join(rng.choices("abc", k=rng.randint(1, 4))): rng.choice(S.CLASSES) for _ in range(rng.randint(0, 8))}
        words = rng.choices(["a", "b", "c", "d", None], k=rng.randint(0, 12))
        want = [(i, k, S.CLASSES.index(terms[term])) for i in range(len(words)) for k in range(1, 5)
                if i + k <= len(words) and None not in words[i: i + k] and (term := " ".join(words[i: i + k])) in terms]
        assert sorted(_match_classes(words, phrases(terms))) == sorted(want)
