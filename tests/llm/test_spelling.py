"""Spelling variants against comparing all words with all."""

import random
from collections import Counter

import pytest

from starvote.llm import spelling


def apart_by_one(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def variants(words, shortest=6, fewest=5, ratio=5):
    counts = {w: n for w, n in Counter(words).items() if len(w) >= shortest and n >= fewest}
    near = {w: [v for v in counts if apart_by_one(w, v)] for w in counts}
    best = {w: min(found, key=lambda v: (-counts[v], v)) for w, found in near.items() if found}
    form = {w: v for w, v in best.items() if counts[v] >= ratio * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word
    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def made_up_words():
    """Few letters, so that many words are near each other, and chains of ever more frequent forms."""
    pick = random.Random(5)
    words = []
    for _ in range(300):
        words += ["".join(pick.choices("abÀ", k=pick.randint(4, 9)))] * pick.randint(1, 40)
    for k in range(5):
        words += ["tralala"[:6 - k] + "z" * k + "a"] * 5 ** (5 - k)
    return words + ["x" * 5000] * 6 + ["x" * 5001] * 40


@pytest.mark.parametrize("cell_letters", [1 << 16, 300])
def test_variants_match_all_pairs(spark, monkeypatch, cell_letters):
    monkeypatch.setattr(spelling, "CELL_LETTERS", cell_letters)  # small cells part words of one half
    words = made_up_words()
    found = spelling.spelling_variants(spark.createDataFrame([(w,) for w in words] + [(None,)], "word string"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(variants(words), key=str)


def test_pairs_one_letter_apart():
    asked = ["banana", "cabana"]
    words = ["banana", "bananas", "bbanana", "banxna", "bandana", "cabana", "xabana"]
    pairs = {(asked[a], words[b]) for a, b in zip(*spelling.one_letter_apart(asked, words))}
    assert pairs == {(a, w) for a in asked for w in words if apart_by_one(a, w)}


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "BANANAS, Éclairs! short 12bananas"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in spelling.text_words(docs).collect()] == [
        (1, "bananas"), (1, "Éclairs"), (1, "bananas")]
    assert spelling.spelling_variants(spelling.text_words(docs.where("false"))).count() == 0
