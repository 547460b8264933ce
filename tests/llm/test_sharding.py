"""Shards: equal row counts, each row at home or at the next free slot clockwise."""

from collections import Counter, defaultdict

import pytest

from starvote.llm import sharding


def walked(places, points, shards):
    """Shards' row counts if overflowing rows walk the ring one by one to the next free slot."""
    size = 1 << sharding._place_bits(shards)
    total = sum(places.values())
    at = defaultdict(list)
    for shard, place in points:
        at[place].append(shard)
    home, owner = {}, None
    for place in reversed(range(2 * size)):
        owner = min(at[place % size]) if place % size in at else owner
        home[place % size] = owner
    own = Counter()
    for place, rows in places.items():
        own[home[place]] += rows
    capacity = {s: (total + shards - 1 - s) // shards for s in range(shards)}
    free = {}
    for shard in range(shards):
        mine = sorted(place for s, place in points if s == shard)
        left = max(capacity[shard] - own[shard], 0)
        for i, place in enumerate(mine):
            free[place, shard] = left * (i + 1) // len(mine) - left * i // len(mine)
    seen, moved = Counter(), Counter()
    for place in sorted(places):
        for _ in range(places[place]):
            shard = home[place]
            seen[shard] += 1
            if seen[shard] > capacity[shard]:
                step = place
                while not any(free[step % size, s] for s in at.get(step % size, ())):
                    step += 1
                target = next(s for s in sorted(at[step % size]) if free[step % size, s])
                free[step % size, target] -= 1
                moved[shard, target] += 1
    return home, moved


@pytest.mark.parametrize("rows, shards", [(3000, 7), (50, 40), (3, 5), (1, 1)])
def test_rows_go_home_or_to_the_next_free_slot(spark, rows, shards):
    docs = spark.range(rows).withColumnRenamed("id", "doc_id")
    placed = sharding.assign_shards(docs, shards).collect()
    assert sorted(r.doc_id for r in placed) == list(range(rows))
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    counts = [len(slots[s]) for s in range(shards)]
    assert max(counts) - min(counts) <= 1

    place = {r.doc_id: r.place for r in docs.select(
        "doc_id", sharding._place(shards, "doc_id").alias("place")).collect()}
    points = [(p.shard, p.place) for p in sharding.ring_points(spark, shards).collect()]
    home, moved = walked(Counter(place.values()), points, shards)
    found = Counter((home[place[r.doc_id]], r.shard) for r in placed if home[place[r.doc_id]] != r.shard)
    # Walking one by one, rows of one queue may trade slots, but as many leave and arrive everywhere.
    for end in (0, 1):
        assert (Counter(pair[end] for pair in found.elements())
                == Counter(pair[end] for pair in moved.elements()))


def test_few_rows_move_when_a_shard_is_added(spark):
    docs = spark.range(20000).withColumnRenamed("id", "doc_id")
    before, after = ({r.doc_id: r.shard for r in sharding.assign_shards(docs, n).collect()} for n in (20, 21))
    moved = sum(before[d] != after[d] for d in before) / len(before)
    assert moved < 0.3  # dealing by remainder moves 95 %


def test_odd_rows(spark):
    rows = [(None, "a", 1), (None, "a", 2), (5, None, 3), (5, None, 3), *[(7, "x", 4)] * 300]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    placed = sharding.assign_shards(docs, 4)
    assert placed.columns == ["doc_id", "text", "shard", "slot"]
    assert sorted(Counter(r.shard for r in placed.collect()).values()) == [76, 76, 76, 76]
    assert sharding.assign_shards(docs.where("false"), 4).count() == 0


def test_document_columns(spark, odd):
    from zlib import crc32

    texts = [(r.doc_id, (r.text or "").encode()) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    found = sharding.document_shards(spark, odd).collect()
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in found) == sorted(
        (i, len(text) + 16, crc32(text)) for i, text in texts)
    assert {(r.law, r.grown_shard) for r in found} == {("rows", None)}
