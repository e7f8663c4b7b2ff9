"""Spelling variants, SimHash components and whitening, against plain definitions on small made-up rows."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from rivulet.llm import runs, simhash, spelling, whitening


def one_edit(a, b):
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected_variants(texts, dominance):
    uses = Counter(w for text in texts for w in "".join(c.lower() if c < "\x7f" else c for c in text or "").split() if len(w) >= 7)
    uses = {w: n for w, n in uses.items() if n >= 2}
    near = {w: [v for v in uses if one_edit(w, v)] for w in uses}
    best = {w: min(vs, key=lambda v: (-uses[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if uses[v] >= dominance * uses[w]}
    rows = set()
    for w, n in uses.items():
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, n, len(near[w]), uses[form[w]] if w in form else None))
    return rows


def test_spelling_variants_equal_comparing_all_words(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abé", k=rng.randint(6, 10))) for _ in range(150)] + ["aaaaaaa", "aaaaaaaa", "aaaaaaaaa"]
    words += ["x" * 3000 + "b" + "y" * 2000, "x" * 3000 + "y" * 2000, "x" * 3001 + "y" * 2000, "x" * 3000 + "c" + "y" * 2000]
    texts = [" ".join(rng.choices(words, weights=[1 + (i % 9) ** 3 for i in range(len(words))], k=60)) for _ in range(80)]
    texts += [None, "", " ", "ABBABBA abbabba " * 30, " ".join(words), " ".join(words)]
    texts += ["kkkkkkk " * 2 + "kkkkkkkm " * 8 + "kkkkkkkmm " * 40]  # forms that have forms themselves
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, word string, n int").repartition(3)
    got = [tuple(r) for r in spelling.spelling_variants(docs, dominance=2).collect()]
    expected = expected_variants(texts, 2)
    assert len(got) == len(expected) and set(got) == expected
    assert any(form and form != root for _, form, root, *_ in expected)
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_acceptor_shares_equal_endings():
    states, start = spelling.minimal_acceptor(["bat", "cat", "bats", "cats"])
    assert len(states) == 5 and set(states[start]) == {"b", "c"}


def plain_fingerprint(text):
    words = "".join(c.lower() if c < "\x7f" else c for c in text or "").encode().split()
    runs_ = [b" ".join(words[i: i + 3]) for i in range(len(words) - 2)] or [b" ".join(words)] * bool(words)
    hashes = [xxh64_intdigest(run, 42) for run in runs_]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def reachable(values, distance):
    """Smallest id that each id can reach over close values."""
    label = {i: i for i in values}
    changed = True
    while changed:
        changed = False
        for i, v in values.items():
            for j, w in values.items():
                if (v ^ w).bit_count() <= distance and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_fingerprints_and_components(spark, monkeypatch):
    rng = random.Random(5)
    base = [rng.choice(["red", "Green", "blue", "naïve", "日本"]) + str(rng.randrange(50)) for _ in range(300)]
    texts = [None, "", " \n\t", "one", "one two", "One TWO", "a b c", "x" * 4000]
    for _ in range(60):
        changed = base.copy()
        for _ in range(rng.randrange(4)):
            changed[rng.randrange(300)] = "changed"
        texts.append(" ".join(changed))
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)] + [(None, "alone here now", 1, "x")],
                                 "doc_id long, text string, component_id int, fingerprint string").repartition(3)
    monkeypatch.setattr(simhash, "PIECE_BYTES", 64)  # so that texts are read in several pieces
    got = {r.doc_id: r for r in simhash.similar_documents(docs).collect()}
    values = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint for i, r in got.items() if i is not None} == {i: f"{v:016x}" for i, v in values.items()}
    assert {i: r.component_id for i, r in got.items() if i is not None} == reachable(values, simhash.DISTANCE)
    assert got[None].component_id is None
    assert simhash.similar_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("distance", [1, 2, 3])
@pytest.mark.parametrize("crowd", [1, 1000])
def test_close_fingerprints_connect_as_all_pairs_do(spark, distance, crowd):
    """Both ways to compare, with fingerprints that share many blocks."""
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(8)]
    values += [rng.choice(values) ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for _ in range(150)]
    values = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = [tuple(r) for r in simhash.close_fingerprints(prints, distance, crowd).collect()]
    mask = (1 << 64) - 1
    assert all(((a ^ b) & mask).bit_count() <= distance for a, b in links)
    around = defaultdict(set)
    for a, b in links:
        around[a].add(b)
        around[b].add(a)
    label = {}
    for v in values:
        if v not in label:
            todo = [v]
            while todo:
                w = todo.pop()
                if w not in label:
                    label[w] = v
                    todo += around[w]
    expected = reachable({v: v & mask for v in values}, distance)
    assert label == expected


@pytest.mark.parametrize("values", [[9, 5, 1, 0.5], [4, 4 + 1e-9, 4 + 2e-9, 1], [7, 7, 7, 7], [1, 1e-4, 1e-8, 0], [0, 0, 0, 0], [1e6, 3, 3 + 1e-7, 1e-3]])
def test_refined_eigenvectors(values):
    """Single, nearly equal, equal and zero eigenvalues."""
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(4, 4)))[0]
    matrix = turn @ np.diag(values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.refined_eigenvectors(matrix)
    scale = max(values) or 1
    assert np.allclose(found, sorted(values, reverse=True), rtol=0, atol=1e-14 * scale * 4)
    assert np.abs(vectors.T @ vectors - np.eye(4)).max() < 1e-14 * 4
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-14 * scale * 4


def test_whitening(spark):
    rng = np.random.default_rng(2)
    matrix = np.floor(rng.normal(size=(400, 12)) @ rng.normal(size=(12, 12)) * 1000) + 100_000
    rows = [(i, v.tolist(), "x") for i, v in enumerate(matrix)]
    odd = [(500, None, "x"), (501, [1.0, None], "x"), (502, [math.nan] * 12, "x"), (503, [math.inf] * 12, "x"), (3, matrix[3].tolist(), "x"),
           (None, matrix[4].tolist(), "x"), (504, matrix[5].tolist()[:11], "x"), (505, [], "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, component string").repartition(4)
    got = runs.whitened_components(table).collect()
    used = np.vstack([matrix, matrix[3], matrix[4], np.append(matrix[5][:11], 0), np.zeros(12)])
    n, sums = len(used), used.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(used.T, bias=True))
    expected = ((used - sums / n) @ vectors / values ** 0.5)[:, ::-1][:, :8]
    assert len(got) == 8 * n and {r.n for r in got} == {n}
    whitened = np.zeros((400, 8))
    for r in got:
        if r.vec_id is not None and r.vec_id < 400:
            whitened[r.vec_id, r.component - 1] = r.whitened
            assert r.deviation == sum(int(n * x - s) ** 2 for x, s in zip(matrix[r.vec_id], sums, strict=True))
            assert math.isclose(r.explained, values[-r.component] / values.sum(), rel_tol=1e-9)
    signs = np.sign((whitened * expected[:400]).sum(axis=0))
    assert np.allclose(whitened * signs, expected[:400], atol=1e-7)
    assert got[0].identity_error < 1e-9
    assert runs.whitened_components(table.limit(0)).count() == 0
    alike = runs.whitened_components(spark.createDataFrame([(i, [1.0, 2.0]) for i in range(3)], "vec_id long, embedding array<double>")).collect()
    assert len(alike) == 6 and all(r.whitened == 0 and r.explained is None and r.deviation == 0 for r in alike)
