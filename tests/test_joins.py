from tracklift.operators.lookup import fits_broadcast, lookup_join


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_lookup_join_fallback_matches_plain_join(spark):
    big = spark.createDataFrame(
        [(1, "a@x"), (2, None), (3, "b@x"), (4, None), (5, "A@x"), (6, "c@x"), (7, "a@x")],
        "bug_id bigint, assignee string")
    small = spark.createDataFrame([("a@x", "alice"), ("b@x", None), ("d@x", "dora")],
                                  "assignee string, target_login string")
    expected = _rows(big.join(small, "assignee", "left").select("bug_id", "assignee", "target_login"))
    for limit in (0, 100):
        got = lookup_join(big, small, "assignee", "left", limit=limit)
        assert _rows(got.select("bug_id", "assignee", "target_login")) == expected


def test_fits_broadcast_counts_rows_and_bytes(spark):
    small = spark.createDataFrame([("a" * 100,), ("b",), (None,)], "s string")
    assert fits_broadcast(small, limit=3)
    assert not fits_broadcast(small, limit=2)
    assert not fits_broadcast(small, limit=3, byte_limit=50)
    assert fits_broadcast(small, limit=3, byte_limit=101)
