"""Exact copies, near copies and source mixing against brute force on small built rows."""

import hashlib
import random
import re

import numpy as np
import pytest

from starvote.llm import components, exact_dedup, mixing, near_dedup

DOCS = "doc_id bigint, text string, source string, id string, component_id int"


def documents(spark, rows):
    """Documents with two extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, s, "x", 7) for i, t, s in rows], DOCS)


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(4)
    rows = [(1, None, "a"), (2, "", None), (3, " \n", "a"), (4, "one", "b"), (5, "One", "b"), (6, "one two", None)]
    for family in range(12):
        base = [f"v{rng.randrange(400)}" for _ in range(rng.choice([8, 40, 120]))]
        rows += [(100 * family + 10 + k, edited(rng, base, rng.randrange(4)), rng.choice("abc")) for k in range(9)]
    rows += [(5000 + k, "the same text again and again", "c") for k in range(40)]
    rows.append((7000, " ".join(f"long{k % 30000}" for k in range(60000)), "b"))
    return rows


@pytest.mark.parametrize("keep,pick", [("smallest", min), ("largest", max)])
def test_exact_copies(spark, corpus, keep, pick):
    groups = {}
    for i, text, _ in corpus:
        groups.setdefault(text or "", []).append(i)
    got = {r.doc_id: tuple(r)[1:] for r in exact_dedup.exact_copies(documents(spark, corpus), keep=keep).collect()}
    assert got == {i: (pick(ids), len(ids), i == pick(ids), hashlib.sha256(text.encode()).hexdigest())
                   for text, ids in groups.items() for i in ids}
    left = exact_dedup.drop_exact_copies(documents(spark, corpus), keep=keep)
    assert sorted(r.doc_id for r in left.collect()) == sorted(map(pick, groups.values()))
    assert left.columns == ["doc_id", "text", "source", "id", "component_id"]


def test_rows_without_an_id_stand_alone(spark):
    docs = documents(spark, [(None, "a b c", "s"), (None, "a b c", "s"), (1, "a b c", "s"), (2, "a b c", "s")])
    assert sorted((str(r.doc_id), r.group_size, r.kept) for r in exact_dedup.exact_copies(docs).collect()) == [
        ("1", 2, True), ("2", 2, False), ("None", 1, True), ("None", 1, True)]
    assert sorted((str(r.doc_id), r.component_id, r.kept) for r in near_dedup.near_copies(docs).collect()) == [
        ("1", 1, True), ("2", 1, False), ("None", None, True), ("None", None, True)]


def brute_components(rows, width, percent):
    sets = {}
    for i, text, _ in rows:
        words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    low = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if a < b and low[a] != low[b] and sets[a] and (
                        100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])):
                    low[a] = low[b] = min(low[a], low[b])
                    changed = True
    return {i: (len(sets[i]), low[i], low[i] == i) for i in sets}


@pytest.mark.parametrize("width,percent", [(3, 85), (5, 80)])
def test_near_copies(spark, corpus, monkeypatch, width, percent):
    monkeypatch.setattr(near_dedup, "CELL_SHINGLES", 300)  # families span several cells
    found = near_dedup.near_copies(documents(spark, corpus), width=width, percent=percent).collect()
    assert {r.doc_id: tuple(r)[1:4] for r in found} == brute_components(corpus, width, percent)


def test_each_text_of_a_repeated_id_keeps_its_group(spark):
    one, two = (" ".join(f"{name}{k}" for k in range(60)) for name in "ab")
    rows = [(1, one, "s"), (1, two, "s"), (2, one + " end", "s"), (3, two + " end", "s"), (1, one + " last", "s"),
            (1, one, "t")]
    left = near_dedup.drop_near_copies(documents(spark, rows)).collect()
    assert {r.doc_id for r in left} == {1}
    assert sorted(r.text[0] for r in left if r.text != one) in (["a", "b"], ["b"])
    # One text of each group stays, with all rows that repeat it.
    assert len({r.text for r in left}) == 2


def test_components_of_a_star(spark):
    star = [(1000 + k, 999) for k in range(300)]
    found = components.connected_components(spark.createDataFrame(star, "a bigint, b bigint")).collect()
    assert {r.component for r in found} == {999} and len(found) == 301


def test_components_of_a_long_chain(spark):
    chain = list(range(60))
    random.Random(2).shuffle(chain)
    edges = [*zip(chain, chain[1:]), (100, 101), (101, 100), (5, 5), (None, 3)]
    found = components.connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert sorted(map(tuple, found)) == [*((i, 0) for i in range(60)), (100, 100), (101, 100)]


def test_empty_tables(spark):
    docs = documents(spark, [])
    assert exact_dedup.exact_copies(docs).count() == 0
    assert near_dedup.near_copies(docs).count() == 0
    assert mixing.mixed_words(docs).count() == 0


def brute_targets(sizes):
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, open_ = {}, set(sizes)
    while True:
        left = sum(sizes.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[t] for t in open_) for s in open_}
        over = {s for s in open_ if share[s] > 3 * sizes[s]}
        if not over:
            return target | share
        target |= {s: 3 * sizes[s] for s in over}
        open_ -= over


def test_mix_meets_its_targets(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(["w"] * rng.randrange(300)), rng.choice(["a", "b", "b", "b", "c", "d", "d", None]))
            for i in range(2000)] + [(9000, "w " * 700, "aa"), (9001, None, "aa")]
    found = mixing.mixed_words(documents(spark, rows))
    first = {r.doc_id: r for r in found.collect()}
    again = {r.doc_id: r for r in mixing.mixed_words(documents(spark, rows[::-1])).collect()}
    assert first == again
    sizes = {}
    for i, text, source in rows:
        size = len((text or "").split())
        assert first[i].size == size and first[i].taken <= 3 * size
        sizes[source] = sizes.get(source, 0) + size
    for source, target in brute_targets(sizes).items():
        own = [first[i] for i, _, s in rows if s == source]
        assert own[0].source_size == sizes[source] and own[0].target == pytest.approx(target)
        assert abs(sum(r.taken for r in own) - target) <= 0.02 * target + 2 * mixing.BLOCK_WORDS


def test_pairs_at_the_lowest_similarity_meet_in_a_band():
    rng = np.random.default_rng(5)
    sets = rng.integers(0, 2**63, (10_000, 100), dtype=np.uint64)
    one, other = (near_dedup.band_keys(part.ravel(), np.full(len(part), 90)) for part in (sets[:, :90], sets[:, 10:]))
    assert (one == other).any(axis=1).all()  # 80 of 100 values are shared
