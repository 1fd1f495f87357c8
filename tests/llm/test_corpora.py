"""Operators that relate documents to each other, and the pipeline built from them."""

import random
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F


def groups_by_comparison(rows):
    """(id, set size, smallest linked id) by comparing every pair that shares a shingle."""
    sets = []
    for _, text in rows:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    parent = list(range(len(rows)))

    def root(a):
        while parent[a] != a:
            a = parent[a]
        return a

    seen = defaultdict(list)
    for a, s in enumerate(sets):
        for b, k in Counter(b for x in s for b in seen[x]).items():
            if 100 * k >= 80 * (len(s) + len(sets[b]) - k):
                parent[root(a)] = root(b)
        for x in s:
            seen[x].append(a)
    first = {}
    for a, (i, _) in enumerate(rows):
        first[root(a)] = min(i, first.get(root(a), i))
    return sorted((i, len(sets[a]), first[root(a)]) for a, (i, _) in enumerate(rows))


@pytest.mark.parametrize("block", [1 << 21, 3000])
def test_near_duplicates_lose_no_link(spark, monkeypatch, block):
    from tracklift.llm import near_duplicates

    monkeypatch.setattr(near_duplicates, "GROUP_SHINGLES", block)
    random.seed(block)
    word = lambda: "".join(random.choices("abcdefghij", k=4))
    texts = [None, "", " ", "a", "A", "a b", "a b c d", "a b c d e", "a b c d e f g h i", "a b c d e f g h i j"]
    for length in (8, 12, 30, 66, 68, 80, 130, 260, 700):
        base = [word() for _ in range(length)]
        for _ in range(22):        # copies on both sides of the threshold, each edited in a few places
            copy = list(base)
            for _ in range(random.randint(0, 2 + length // 35)):
                copy[random.randrange(len(copy))] = word()
            texts.append(" ".join(copy[:random.randint(length - length // 10, length)]))
    texts += [texts[20]] * 30
    rows = list(enumerate(texts))
    random.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("key", F.lit("x")).withColumn("n", F.lit("y"))
    found = near_duplicates.group_near_duplicates(docs).collect()
    assert sorted(map(tuple, found)) == groups_by_comparison(rows)
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, _, c in groups_by_comparison(rows)})


@pytest.mark.parametrize("copies", [2, 20])
def test_a_shared_phrase_makes_no_family(spark, monkeypatch, copies):
    from tracklift.llm import near_duplicates

    families, links = [], near_duplicates._links
    monkeypatch.setattr(near_duplicates, "_links", lambda rows, described, found: families.append(found) or links(rows, described, found))
    # Each text has a phrase in common with the next one, and copies with another last word.
    words = [[f"w{i}x{j}" for j in range(90)] for i in range(12)]
    for one, other in zip(words, words[1:]):
        other[:8] = one[40:48]
    rows = [(100 * i + c, " ".join([*w, f"end{c}"])) for i, w in enumerate(words) for c in range(copies)]
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i - i % 100 for i, _ in rows}
    assert [r["count"] for r in families[0].groupBy("group").count().collect()] == [copies] * 12


def test_near_copies_do_not_meet_in_pairs():
    from tracklift.llm.near_duplicates import similar_links

    rng = np.random.default_rng(5)
    sets = np.tile(rng.integers(1, 2**62, 150, dtype=np.uint64), (8000, 1))
    sets[np.arange(8000), rng.integers(0, 150, 8000)] = rng.integers(1, 2**62, 8000, dtype=np.uint64)
    began = time.process_time()
    left, _ = similar_links(np.arange(8000), sets.ravel(), np.arange(8001) * 150, np.zeros(8000, bool))
    assert len(left) == 7999
    assert time.process_time() - began < 10


def test_near_duplicates_of_nothing(spark):
    from tracklift.llm.near_duplicates import group_near_duplicates

    empty = spark.createDataFrame([], "doc_id long, text string")
    assert group_near_duplicates(empty).isEmpty()
    nulls = spark.createDataFrame([(None, "a b"), (None, "a b"), (4, "a b"), (5, None)], "doc_id long, text string")
    assert sorted((str(r.doc_id), r.component_id) for r in group_near_duplicates(nulls).collect()) == [("4", 4), ("5", 5), ("None", 4), ("None", 4)]


def test_mix_meets_its_targets(spark):
    from tracklift.llm.mixing import mix_documents, repeat_to_mix

    rows = [(i, "hot" if i % 3 == 0 else None if i % 31 == 1 else f"s{i % 7}", "w " * (i * 37 % 190)) for i in range(3000)] + [(7, "s0", None)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("target", F.lit("x"))
    mixed = mix_documents(docs, F.col("source"), F.coalesce(F.length("text") / 2, F.lit(0)).cast("long"), [F.col("doc_id")]).collect()
    assert len(mixed) == len(rows)
    size, target, taken = Counter(), {}, Counter()
    for r in mixed:
        assert 0 <= r.taken <= 2 * r.size
        size[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    # Share out by weight, again and again, until no source is above twice its size.
    names = sorted(size, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    want, left, free = {}, 1.5 * sum(size.values()), set(names)
    while True:
        over = {s for s in free if left * weight[s] / sum(weight[t] for t in free) > 2 * size[s]}
        if not over:
            break
        want |= {s: 2 * size[s] for s in over}
        left, free = left - sum(2 * size[s] for s in over), free - over
    want |= {s: left * weight[s] / sum(weight[t] for t in free) for s in free}
    for s in names:
        assert target[s] == pytest.approx(want[s])
        assert abs(taken[s] - target[s]) <= 0.01 * target[s] + 20
    times = Counter(r.doc_id for r in repeat_to_mix(docs).collect())
    assert max(times.values()) == 2 and repeat_to_mix(docs).columns == docs.columns
    assert repeat_to_mix(docs.limit(0)).isEmpty()


def test_other_points_give_another_sequence(spark, monkeypatch):
    from tracklift.llm import mixing

    docs = spark.range(600).select(F.col("id").alias("doc_id"), (F.col("id") % 3).cast("string").alias("source"), F.lit(10).cast("long").alias("n"))
    run = lambda: {r.doc_id: (r.slot, r.taken) for r in mixing.mix_documents(docs, F.col("source"), F.col("n"), [F.col("doc_id")], slots=200).collect()}
    golden = run()
    monkeypatch.setattr(mixing, "_GOLDEN", 0.41421356)
    other = run()
    assert {i: t for i, (_, t) in golden.items()} == {i: t for i, (_, t) in other.items()}
    assert sum(golden[i][0] != other[i][0] for i in golden) > 300


@pytest.mark.parametrize("slots", [16, 5000])
def test_small_sources_meet_their_targets_at_any_slot_length(spark, slots):
    from tracklift.llm.mixing import mix_documents, schedule, target_words

    rows = [(i, "hot" if i % 2 else f"s{int((i / 4000) ** 3 * 60)}", 1 + i * 37 % 190) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n long")
    taken, target = Counter(), {}
    mixed = mix_documents(docs, F.col("source"), F.col("n"), [F.col("doc_id")], slots=slots).collect()
    assert len(mixed) == len(rows)
    for r in mixed:
        assert 0 <= r.taken <= 2 * r.size and (r.slot is None) == (r.taken == 0)
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in target)
    sizes = docs.groupBy("source").agg(F.sum("n").alias("source_size"))
    parts = defaultdict(list)
    for r in schedule(target_words(sizes), slots).orderBy("slot").collect():
        assert 0 <= r.slot < slots
        parts[r.source].append((r.start, r.stop))
    # Documents stand in slots of their own source, spread over the whole mix.
    owner = defaultdict(set)
    for r in schedule(target_words(sizes), slots).collect():
        owner[r.slot].add(r.source)
    assert all(r.source in owner[r.slot] for r in mixed if r.taken)
    hot = sorted(r.slot for r in mixed if r.taken and r.source == "hot")
    reach = slots * min(1, sum(r.size for r in mixed if r.source == "hot") / taken["hot"])      # then the source starts over
    assert all(abs(hot[i * len(hot) // 4] - i * reach / 4) <= max(2, slots / 20) for i in (1, 2, 3))
    for source, p in parts.items():     # no gap and no overlap
        assert [a for a, _ in p] == [0, *(b for _, b in p[:-1])] and p[-1][1] == taken[source]


def test_shards_match_the_mixture(spark):
    from tracklift.llm.sharding import shard_documents

    rows = [(i % 900, "hot" if i % 3 else None if i % 5 == 0 else f"s{i % 4}") for i in range(2003)]
    docs = spark.createDataFrame(rows, "doc_id long, source string").withColumn("slot", F.lit("x"))
    found = shard_documents(docs, F.col("source"), [F.col("doc_id")]).collect()
    slots = defaultdict(list)
    sources = defaultdict(Counter)
    for r in found:
        slots[r.shard].append(r.slot)
        sources[r.shard][r.source] += 1
    assert sorted(slots) == list(range(8)) and sum(map(len, slots.values())) == len(rows)
    assert all(sorted(s) == list(range(len(s))) and len(s) in (250, 251) for s in slots.values())
    for source, n in Counter(s for _, s in rows).items():
        assert all(abs(c[source] - n / 8) <= 2 for c in sources.values())
    assert shard_documents(docs.limit(0), F.col("source"), [F.col("doc_id")]).isEmpty()


def test_shards_share_out_sources_of_one_row(spark):
    from tracklift.llm.sharding import shard_documents

    rows = [(i, f"site{i}" if i % 3 == 0 else "hot") for i in range(4800)]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    single = Counter(r.shard for r in shard_documents(docs, F.col("source"), [F.col("doc_id")]).collect() if r.source != "hot")
    assert all(abs(single[s] - 200) <= 60 for s in range(8))


def test_pipeline(spark, data_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    result = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert result.columns == [*docs.columns, "shard", "slot"]
    assert 0 < result.select("doc_id").distinct().count() < docs.count()
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), f"{data_dir}/sf0.001").isEmpty()
