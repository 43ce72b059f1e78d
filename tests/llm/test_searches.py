"""URL rules and nearest neighbours against brute force on made-up rows."""

import math
import random

import numpy as np
import pytest

from farebox.llm import neighbours, urls


@pytest.mark.parametrize("rows_per_sweep", [1_000_000, 3])
def test_longest_rule_wins(spark, rows_per_sweep):
    rng = random.Random(3)
    names, paths = ["a", "b", "net", "org"], ["", "/", "/x", "/x/", "/x/y", "/xy", "/z"]
    host = lambda: ".".join(rng.choice(names) for _ in range(rng.randint(1, 4)))
    rules = {host() + rng.choice(paths): rng.choice(["allow", "block"]) for _ in range(40)}
    links = [f"http://{host()}{rng.choice(paths)}{rng.choice(['', '?q', '#f'])}" for _ in range(300)]
    links += [None, "", "no scheme", "HTTP://A.NET/X", "x://", links[0]]

    def want(url):
        if not url or "://" not in url:
            return "", "", None
        rest = url.split("://", 1)[1]
        for mark in "#?":
            rest = rest.split(mark)[0]
        name, slash, path = rest.partition("/")
        name, path = name.lower(), slash + path
        fits = [r for r in rules if (f".{name}").endswith("." + r.partition("/")[0])
                and path.startswith("".join(r.partition("/")[1:]))]
        return name, path, max(fits, key=lambda r: (len(r), len(r.partition("/")[0])), default=None)

    pages = spark.createDataFrame([(i, u, "kept", "old") for i, u in enumerate(links)],
                                  "id long, url string, key string, verdict string")
    table = urls.url_rules(spark, [*rules.items(), (None, "block")])
    got = urls.judge_urls(pages, "url", table, rows_per_sweep=rows_per_sweep).collect()
    assert len(got) == len(links)
    for r in got:
        name, path, rule = want(links[r["id"]])
        assert (r["host"], r["path"], r["rule"], r["key"]) == (name, path, rule, "kept")
        assert r["verdict"] == rules.get(rule, "allow")
    assert urls.judge_urls(pages.limit(0), "url", table).count() == 0
    assert urls.judge_urls(pages, "url", table.limit(0)).where("verdict = 'block'").count() == 0


def test_neighbours_reach_the_recall(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(3000, 16)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [math.nan] * 16), (5060, [None] * 16), (5080, []), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd + rows[:1], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest_neighbours(table, "vec_id", "embedding", 20, block_rows=1000).orderBy("rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(found) == set(range(0, 3000, 20))
    hits = 0
    for query, near in found.items():
        scores = (vectors * vectors[query]).sum(axis=1)
        best = sorted((-s, i) for i, s in enumerate(scores.tolist()) if i != query)[:20]
        hits += len({i for _, i in best} & {i for i, _ in near})
        assert [(-s, i) for i, s in near] == sorted((-s, i) for i, s in near) and len(near) == 20
        assert all(s == pytest.approx(scores[i], abs=1e-12) for i, s in near)
    assert hits >= 0.9 * 20 * len(found)
    assert [r["vec_id"] for r in neighbours.nearest_neighbours(
        table.where("vec_id < 5"), "vec_id", "embedding", 20).orderBy("rank").collect()].__len__() == 4
    assert neighbours.nearest_neighbours(table.limit(0), "vec_id", "embedding", 20).count() == 0


def test_one_long_vector_hides_no_neighbour():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(4000, 384))
    vectors[0] *= 100
    lengths = (vectors ** 2).sum(axis=1)
    directions = np.random.default_rng(42).normal(size=(385, 12))
    projected = vectors @ directions[:-1] + np.outer(np.sqrt(lengths.max() - lengths), directions[-1])
    tree = neighbours.ProjectedTree(np.arange(4000), vectors, projected)
    for q in range(0, 4000, 400):
        ids, _ = tree.nearest(q, vectors[q], vectors[q] @ directions[:-1], 20, lengths.max() + lengths[q],
                              neighbours.chi_square_quantile(0.97, 12))
        scores = vectors @ vectors[q]
        scores[q] = -math.inf
        assert ids.tolist() == np.argsort(-scores)[:20].tolist()


def test_a_vector_cut_short_leaves_the_others_in(spark):
    # Made-up vectors; the first by id and a copy of another are cut short.
    rows = [(0, [1.0])] + [(i, [float(i), 1.0, 2.0]) for i in range(1, 7)] + [(2, [2.0, 1.0])]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id", "embedding", 2)
    near = {(r["query_id"], r["vec_id"]) for r in found.collect()}
    assert near == {(q, i) for q in (2, 4, 6) for i in range(1, 7) if i != q}


def test_a_popular_host_ending_is_swept_in_several_tasks(spark):
    # Made-up hosts, nearly all of them below one ending.
    links = [(i, f"http://h{i}.example.net/p{i % 7}", "own", "own") for i in range(4000)]
    pages = spark.createDataFrame(links, "id long, url string, hit string, _h string")
    rules = urls.url_rules(spark, [("net/", "block"), ("example.net/p3", "allow")])
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        judged = urls.judge_urls(pages, "url", rules, rows_per_sweep=200)
        plan = judged._jdf.queryExecution().executedPlan().toString()
        assert judged.where("hit = 'own' and _h = 'own'").groupBy("verdict").count().count() == 2
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    dealt = plan[plan.index("Window"):]
    assert "hashpartitioning(site" in dealt and "part" in dealt[dealt.index("hashpartitioning(site"):].split(")")[0]
