"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import pytest

from wearcast.llm import spelling


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    a, b = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def variants(words, ratio=10):
    n = {w: c for w, c in Counter(w for w in words if w).items() if len(w) >= 7 and c >= 2}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None
    rows = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (n[w], form[w], root, len(near[w]), n.get(form[w]))
    return rows


def damaged(rng, word):
    at = rng.randrange(len(word))
    return rng.choice((word[:at] + word[at + 1:], word[:at] + rng.choice("abé") + word[at:],
                       word[:at] + rng.choice("abé") + word[at + 1:]))


@pytest.mark.parametrize(("block", "tile_rows"), [(1000, 40_000), (7, 50)])
def test_matches_all_pairs(spark, monkeypatch, block, tile_rows):
    monkeypatch.setattr(spelling, "BLOCK", block)
    monkeypatch.setattr(spelling, "TILE_ROWS", tile_rows)
    rng = random.Random(5)
    # Made-up words of few letters, so that many are one or two edits apart.
    stems = ["".join(rng.choices("ab", k=rng.randint(7, 13))) for _ in range(40)] + ["aaaaaaaa", "éàéàéàéà"]
    words = [w for s in stems for w in [s] * rng.choice((2, 30, 400))]
    for stem in stems:
        for _ in range(12):
            typo = damaged(rng, stem)
            words += [typo] * rng.randint(1, 4) + [damaged(rng, typo)] * 2
    words += ["z" * 9000] * 30 + ["z" * 8999] * 2 + ["short"] * 9 + [None, ""]
    found = spelling.spelling_variants(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    assert {r.word: (r.n, r.form, r.root, r.n_near, r.form_n) for r in found} == variants(words)
    assert len(found) == len(variants(words))


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Hello, WORLD's Éclair x2y"), (2, None), (3, ""), (None, "naïve—Ünder")],
                                 "doc_id long, text string")
    assert [tuple(r) for r in spelling.word_runs(docs).collect()] == [
        (1, "hello"), (1, "world"), (1, "s"), (1, "Éclair"), (1, "x"), (1, "y"), (None, "naïve"), (None, "Ünder")]


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
