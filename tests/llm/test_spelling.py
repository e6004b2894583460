"""Spelling variants against a comparison of all pairs, on invented words."""

import random

import pytest

from fundflow.llm import spelling


@pytest.fixture(scope="module")
def counts():
    """Invented words over few letters, so that many are near each other, with odd ones."""
    rng = random.Random(3)
    words = {"".join(rng.choice("abcdé") for _ in range(rng.choice([2, 3, 7, 8, 9, 12]))) for _ in range(250)}
    for w in list(words):
        p = rng.randrange(len(w))
        words |= {w[:p] + w[p + 1:], w[:p] + "z" + w[p + 1:], w[:p] + rng.choice("abc") + w[p:]}
    words |= {"a" * k for k in range(1, 10)} | {"x" * 3000, "x" * 2999 + "y", "x" * 3001, "𝒳bcdefgh", "bcdefgh"}
    words.discard("")
    return {w: rng.choice([2, 3, 5, 40, 60, 900]) for w in words}


def near(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


@pytest.fixture(scope="module")
def neighbours(counts):
    return {a: [b for b in counts if abs(len(a) - len(b)) < 2 and min(len(a), len(b)) > 1 and near(a, b)] for a in counts}


@pytest.mark.parametrize("slab", [spelling.SLAB, 40])
def test_near_words_are_all_found_once(spark, counts, neighbours, slab):
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = sorted(tuple(r) for r in spelling.near_words(words, bucket=300, slab=slab).collect())
    assert found == sorted((a, b, counts[b]) for a in counts for b in neighbours[a])


def test_forms_and_roots(spark, counts, neighbours):
    form = {}
    for word, n in counts.items():
        best = min(neighbours[word], key=lambda b: (-counts[b], b), default=None)
        form[word] = best if best and counts[best] >= 10 * n else None

    def root(word):
        return root(form[word]) if form[word] else word

    words = spark.createDataFrame([(w, n, 1) for w, n in counts.items()], "word string, n long, near int")
    found = {tuple(r) for r in spelling.spelling_variants(words).collect()}
    assert found == {(w, form[w], root(w), n, len(neighbours[w]), counts[form[w]] if form[w] else None) for w, n in counts.items()}
    assert len({root(w) for w in counts if form[w] and form[form[w]]}) > 1


def test_vocabulary_counts_whole_runs(spark):
    texts = spark.createDataFrame([("Straßen-Bahnhof STRAßEN x1straßen",), ("ĀBahnhof bahnhofs",), ("",), (None,)], "text string")
    runs = texts.select(spelling.letter_runs(texts["text"], 7).alias("runs")).selectExpr("explode(runs) AS word")
    assert {tuple(r) for r in spelling.vocabulary(runs).collect()} == {("straßen", 3), ("bahnhof", 2)}
    assert spelling.spelling_variants(spelling.vocabulary(runs.limit(0))).count() == 0
