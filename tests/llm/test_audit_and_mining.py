"""The filter audit and hard negatives against DuckDB, and the learned quality score against held-out texts."""

import random
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F


def duck(sql, **tables):
    con = duckdb.connect()
    for name, df in tables.items():
        con.register(name, df.toArrow())
    return sorted(con.execute(sql).fetchall(), key=repr)


def test_filter_audit_matches_sql(spark):
    from tracklift.llm.filter_audit import FILTER_AUDIT_SQL, FILTERS, ORDERS, audit_filters

    random.seed(3)
    plain = lambda n, words: " ".join(random.choices(words, k=n))
    kinds = [lambda: plain(250, [f"w{i}" for i in range(400)]), lambda: plain(300, ["a", "b", "C"]), lambda: plain(30, ["Big", "Words"]),
             lambda: plain(210, [f"x{i}" for i in range(900)]) + " | " + plain(5, ["A", "B"]), lambda: "", lambda: None]
    texts = [random.choice(kinds)() for _ in range(120)]
    texts += random.choices(texts, k=60) + ["same copy"] * 200 + ["long word " * 50_000]
    rows = [(i, t, random.choice(["a", "b", None, ""])) for i, t in enumerate(texts)]
    rows += rows[:3]        # repeated rows are no copies of themselves
    random.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns({"mask": F.lit("x"), "n": F.lit(1), "id": F.lit(2)})
    labels = spark.createDataFrame([(i, random.choice([0, 1, None]), random.choice([0, 1])) for i in range(0, 400, 2)] + [(4, 1, 1), (9_999, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    found = audit_filters(docs, labels)
    assert sorted(map(tuple, found.collect()), key=repr) == duck(FILTER_AUDIT_SQL, documents=docs, labels=labels)
    by_order = defaultdict(int)
    for r in found.collect():
        by_order[r.part, r.filter_order] += r.removed
    assert len(by_order) == 3 * len(ORDERS) and len(ORDERS) == 120 and len(FILTERS) == 5
    # Whatever the order, the filters remove the same documents together.
    assert all(len({n for (p, _), n in by_order.items() if p == part}) == 1 for part in ("a", "b", ""))


def test_filter_audit_of_nothing_and_of_rows_without_id(spark):
    from tracklift.llm.filter_audit import audit_filters

    docs = spark.createDataFrame([(None, "t", "a"), (None, "t", "a"), (1, "t", "a"), (2, "t", "a")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(docs.limit(0), labels).isEmpty()
    first = audit_filters(docs, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (first.removed, first.kept, first.good_lost) == (1, 3, 0)


@pytest.mark.parametrize("group", [1 << 18, 40])
def test_hard_negatives_match_full_comparison(spark, monkeypatch, group):
    from tracklift.llm import hard_negatives as mining

    monkeypatch.setattr(mining, "GROUP_ROWS", group)
    monkeypatch.setattr(mining, "_RUN", 16)
    rng = np.random.default_rng(group)
    centres = rng.normal(size=(10, 12))
    rows = []
    for i in range(700):
        label = int(rng.integers(10))
        v = centres[label] * rng.choice([0.2, 1.0]) + rng.normal(size=12) * 0.6
        rows.append((i * 5, label, (v / np.linalg.norm(v)).tolist()))
    rows += [(10_000 + i, 3, rows[0][2]) for i in range(150)]            # a vector with many copies
    rows += [(20_000, None, rows[1][2]), (20_050, 2, None), (20_100, 2, [float("nan")] * 12), (20_150, 2, [None] * 12), (20_200, 1, [0.0] * 12)]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").withColumn("id", F.lit("x")).withColumn("rank", F.lit(0))
    moved = vectors.withColumn("label", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")))
    found = mining.mine_hard_negatives(moved, F.col("vec_id") % 50 == 0)
    want = duck(mining.HARD_NEGATIVES_SQL, embeddings=vectors)
    assert want and sorted(map(tuple, found.collect()), key=repr) == want
    # Repeated rows and vectors of another length change nothing.
    more = moved.union(moved.limit(90)).union(spark.createDataFrame([(50_000, 1, [1.0], "x", 0), (None, 1, [1.0] * 12, "x", 0)], moved.schema))
    assert sorted(map(tuple, mining.mine_hard_negatives(more, F.col("vec_id") % 50 == 0).collect()), key=repr) == want
    assert mining.mine_hard_negatives(moved.limit(0), F.col("vec_id") % 50 == 0).isEmpty()


def test_index_stops_before_the_last_cell():
    """Clustered vectors let a search end early, with the same result as a full one."""
    from tracklift.llm.hard_negatives import MultiIndex, fit_codebooks

    rng = np.random.default_rng(1)
    vectors = np.floor(256 * (np.repeat(rng.normal(size=(40, 8)), 100, axis=0) + 0.02 * rng.normal(size=(4000, 8))))
    index = MultiIndex(vectors, fit_codebooks(vectors))
    bounds = [b for b, _, _ in index.cells(vectors[0])]
    assert bounds == sorted(bounds, reverse=True) and len(bounds) == 256
    scored = []
    keep = index._score
    index._score = lambda q, ranges, *rest: (scored.extend(ranges), keep(q, ranges, *rest))
    best = index.best(vectors[0], np.ones(4000, bool), index.order, [(-np.inf, np.inf)], 5)[0]
    scores = vectors @ vectors[0]
    assert best == [(int(scores[i]), int(i)) for i in np.lexsort((np.arange(4000), -scores))[:5]]
    assert sum(b - a for a, b in scored) < 2000


def invented_texts(n, seed):
    """Made-up labelled texts: good ones use common words, bad ones rare endings or stuck words."""
    rnd = random.Random(seed)
    stems = ["".join(rnd.choices("bcdfgklmnprst", k=2)) + rnd.choice("aeiou") for _ in range(60)]
    rows = []
    for i in range(n):
        good = rnd.random() < 0.7
        words = [rnd.choice(stems) + rnd.choice(["ing", "er", "ly"] if good else ["zzq", "xqj"]) for _ in range(rnd.randint(5, 80))]
        if not good and i % 2:
            words = [rnd.choice(stems) + "ing"] * 40
        rows.append((i, " ".join(words), int(good)))
    return rows


def test_quality_scores_of_held_out_texts(spark):
    from tracklift.llm.quality_model import score_quality, train_quality_model

    rows = invented_texts(900, 1)
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(None, "no id", "x"), (5000, None, "x"), (5001, "", "x"), (5002, "ab " * 400_000, "x"), (0, rows[0][1], "x")],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, g) for i, _, g in rows if i % 3] + [(5001, None), (77_777, 1)], "doc_id long, quality int")
    model = train_quality_model(docs, labels)
    found = score_quality(docs, model, keep={"third": F.col("doc_id") % 3 == 0}).collect()
    assert len(found) == docs.count() and all(0 <= r.score <= 1 for r in found)
    scores = {r.doc_id: r.score for r in found}
    held = [(scores[i] >= 0.5) == bool(g) for i, _, g in rows if i % 3 == 0]
    assert sum(held) >= 0.97 * len(held)
    assert scores[5000] == scores[5001]
    assert Counter(r.doc_id for r in found)[0] == 2
    assert score_quality(docs.limit(0), model).isEmpty()
    nothing = train_quality_model(docs, labels.limit(0))
    assert nothing is None and {r.score for r in score_quality(docs, nothing).collect()} == {0.5}


def test_quality_features_at_any_piece_size(monkeypatch):
    """Each word has its own bucket and one for each run of characters, blanks at the ends included."""
    from tracklift.llm import quality_model
    from tracklift.llm.words import distinct, split_words

    words = split_words(pa.array(["héllo ab a 😀x hello", None, "", "  zz hello  " + "q" * 90]))
    _, where = distinct(words.hash)
    want = [1 + sum(max(0, len(w.decode()) + 3 - n) for n in quality_model.CHARS) for w in words.strings(where)]
    seen = []
    for piece in (7, 1 << 20):
        monkeypatch.setattr(quality_model, "_PIECE", piece)
        found = defaultdict(list)
        for word, bucket in quality_model.word_features(words, where):
            for w, b in zip(word.tolist(), bucket.tolist()):
                found[w].append(b)
        assert [len(found[i]) for i in range(len(where))] == want
        seen.append({w: sorted(b) for w, b in found.items()})
    assert seen[0] == seen[1]
