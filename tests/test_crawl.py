import random

from tracklift.plans.crawl import crawled_ids, unfinished_ranges


def plain_ranges(done, first, last):
    """Runs of ids that are not done, found by walking the whole range."""
    runs = []
    for i in range(first, last + 1):
        if not done.get(i):
            if runs and runs[-1][1] == i - 1:
                runs[-1][1] = i
            else:
                runs.append([i, i, 0])
            runs[-1][2] += i in done
    return [tuple(r) for r in runs]


def test_ranges_match_a_walk_over_all_ids(spark, scratch_dir):
    rng = random.Random(4)
    for case, (first, last) in enumerate([(1, None), (40, 300), (1, 700), (9, 3)]):
        done = {i: rng.random() < 0.7 for i in rng.sample(range(1, 600), 350)}
        crawled = spark.createDataFrame(list(done.items()), "bug_id bigint, done boolean")
        got = unfinished_ranges(crawled, f"{scratch_dir}/{case}", first, last).collect()
        assert sorted(map(tuple, got)) == plain_ranges(done, first, last or max(done))


def test_ranges_without_files(spark, scratch_dir):
    none = spark.createDataFrame([], "bug_id bigint, done boolean")
    assert unfinished_ranges(none, f"{scratch_dir}/a").collect() == []
    assert [tuple(r) for r in unfinished_ranges(none, f"{scratch_dir}/b", 3, 10**15).collect()] == [(3, 10**15, 0)]


def test_which_files_count_as_done(spark):
    # Made-up exports, one for each way in which a fetch can end.
    top = '<bugzilla exporter="me@x" maintainer="m@x" urlbase="https://b/" version="5">'
    whole = top + "<bug><bug_id>1</bug_id><short_desc>s</short_desc></bug></bugzilla>"
    absent = top + '<bug error="NotFound"><bug_id>2</bug_id></bug></bugzilla>'
    rows = [(1, whole, 200), (2, absent, 200), (3, whole[:-20], 200), (4, "<html><body>down</body></html>", 200),
            (5, whole.replace('exporter="me@x" ', ""), 200), (6, whole, 500), (7, None, 200),
            (8, whole, 502), (8, whole, 200), (8, "", 200), (None, whole, 200)]
    raw = spark.createDataFrame(rows, "file_id bigint, xml string, status_code int")
    assert {r.bug_id: r.done for r in crawled_ids(raw).collect()} == {
        1: True, 2: True, 3: False, 4: False, 5: False, 6: False, 7: False, 8: True}
