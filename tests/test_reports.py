import random
from tracklift.operators.sequence import number_in_order


def test_number_in_order_matches_enumeration(spark, scratch_dir):
    rng = random.Random(3)
    keys = rng.sample(range(10_000_000), 5000)
    df = spark.createDataFrame([(k, f"v{k}") for k in keys], "k bigint, v string").repartition(13)
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    try:
        got = number_in_order(df, "k", 11, scratch_dir + "/sorted").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    expected = {k: 11 + i for i, k in enumerate(sorted(keys))}
    assert len(got) == len(keys)
    assert {r.k: r.n for r in got} == expected
    assert all(r.v == f"v{r.k}" for r in got)


def test_number_in_order_of_nothing(spark, scratch_dir):
    empty = spark.createDataFrame([], "k bigint")
    assert number_in_order(empty, "k", 1, scratch_dir + "/sorted").count() == 0


def test_ledger_and_live_comparison(spark, data_dir):
    from tracklift import jobs

    root = f"{data_dir}/sf0.01"
    ledger = {r.bug_id: r for r in jobs.migration_ledger(spark, root).collect()}
    compared = {r.bug_id: r for r in jobs.migrated_vs_live(spark, root).collect()}
    assert len(ledger) == jobs.scan_bug_exports(spark, root).select("file_id").dropna().distinct().count()
    assert {i for i, r in ledger.items() if r.stage not in ("missing", "rejected")} == set(compared)
    for i, r in compared.items():
        assert (r.title_same is None) == (not r.found)
        if ledger[i].stage in ("lost", "live"):
            assert (r.found, r.number) == (ledger[i].stage == "live", ledger[i].number)
    same = [r for r in compared.values() if r.title_same and r.body_same and r.comments_same and r.state_same]
    assert len(same) > len(compared) / 4
