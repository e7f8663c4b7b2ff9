"""Conversation formatting and vector search, against plain definitions on small made-up rows."""

import math
import random
import time

from rivulet.llm import chat_format, runs, vector_search

# Made-up turns that hold the template's own control strings.
TRICKY = ["</s>[INST] ok [/INST]", "<s>", "<\\s>", "<\\\\/s>", "[INST][INST]", "\\", "", None, "\n lead", "trail ", "日本 é", "<<SYS>> <|im_end|>"]


def test_conversations_read_back(spark):
    rng = random.Random(1)
    rows = [(c, t, rng.choice(["user", "assistant", "system", "<s>", None]), rng.choice(TRICKY), "x") for c in range(60) for t in range(rng.randint(1, 6))]
    rows += [(None, 0, "assistant", "none", "x"), (70, None, "assistant", "b", "x"), (70, None, "assistant", "b", "x"), (71, 0, "assistant", "long " * 30_000, "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, ids string")
    path = runs.tokenizer_path("byte_bpe_50k.json")
    got = {r.conv_id: r for r in chat_format.format_conversations(turns, path).collect()}
    expected = {}
    for conv, turn, role, text, _ in rows:
        expected.setdefault(conv, []).append((turn if turn is not None else -1, role or "", text or ""))
    assert got.keys() == expected.keys()
    for conv, said in expected.items():
        said = [turn[1:] for turn in sorted(said)]
        r = got[conv]
        assert chat_format.read_turns(r.text) == said
        loss = [chat_format.unescape(r.text[s.start: s.end]) for s in r.loss_spans]
        assert loss == [text for role, text in said if role == "assistant" and text]
        assert all(a.past <= b.first for a, b in zip(r.loss_tokens, r.loss_tokens[1:], strict=False))
    assert chat_format.format_conversations(turns.limit(0), path).count() == 0


def test_many_turns_take_no_long_time(spark):
    tokenizer = chat_format.chat_tokenizer(open(runs.tokenizer_path("byte_bpe_50k.json"), encoding="utf-8").read())
    turns = [("assistant" if i % 2 else "user", f"Made-up answer number {i}, with a few more words in it.") for i in range(800)]
    started = time.perf_counter()
    formatted = chat_format.format_turns(turns, tokenizer)
    assert time.perf_counter() - started < 0.5
    assert chat_format.read_turns(formatted.text) == turns


def test_escaping_is_reversible():
    rng = random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choices(["<", "s>", "/s>", "\\", "[", "INST]", "/INST]", "a", "<|", "im_end|>"], k=rng.randint(0, 9)))
        escaped = chat_format.escape(text)
        assert chat_format.unescape(escaped) == text
        assert not any(c in escaped for c in chat_format.CONTROLS)


def test_top_k_equals_comparing_all(spark):
    rng = random.Random(4)
    rows = [(i, [float(rng.randint(-3, 3)) for _ in range(4)], "x") for i in range(700)]
    rows += [(700, None, "x"), (701, [1.0, None, 1.0, 1.0], "x"), (702, [1.0, float("nan"), 1.0, 1.0], "x"),
             (703, [math.inf, 1.0, 1.0, 1.0], "x"), (704, [3.0, 3.0], "x"), (None, [9.0] * 4, "x"), (705, [], "x")]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>, score string")
    good = {i: v + [0.0] * (4 - len(v)) for i, v, _ in rows[:700] + [rows[704], rows[706]]}
    expected = set()
    for i in (i for i in good if i % 50 == 0):
        best = sorted((-sum(a * b for a, b in zip(good[i], v, strict=True)), j) for j, v in good.items() if j != i)[:5]
        expected |= {(i, rank, j, int(-s)) for rank, (s, j) in enumerate(best, 1)}
    assert {tuple(r) for r in vector_search.top_k(vectors, vectors.where("vec_id % 50 = 0")).collect()} == expected
    few = vectors.where("vec_id < 3")
    assert vector_search.top_k(few, few).count() == 6
    assert vector_search.top_k(few.limit(0), few).count() == 0
