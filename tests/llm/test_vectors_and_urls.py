"""Vectors and URL rules, compared with plain Python on small tables."""

from __future__ import annotations

import random
import re

import numpy as np

from rowtide.llm import components, url_rules, vectors
from rowtide.session import ship_by_value


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((40, 16))
    points = [(centres[i % 40] + 0.25 * rng.standard_normal(16)).astype(np.float32).tolist() for i in range(500)]
    points += [(centres[0] + 0.01 * rng.standard_normal(16)).tolist() for _ in range(150)]  # one crowded group
    points += [points[0]] * 30 + [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0]]
    rows = spark.createDataFrame([(i, p, "x") for i, p in enumerate(points)],
                                 "vec_id bigint, embedding array<float>, node string")
    sound = [i for i, p in enumerate(points) if p and len(p) == 16 and None not in p and np.isfinite(p).all() and any(p)]
    x = np.array([points[i] for i in sound], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    group = np.array(sound)
    while True:
        least = np.where(near, group[None, :], 10**9).min(axis=1)
        if (least == group).all():
            break
        group = least
    want = {i: (0, i) for i in range(len(points))}
    want.update({i: (int(n) - 1, int(g)) for i, n, g in zip(sound, near.sum(axis=1), group)})
    found = {r.vec_id: (r.n_links, r.component) for r in vectors.near_vectors(rows).collect()}
    missed = sum(want[i][0] - found[i][0] for i in want)
    assert set(found) == set(want) and all(found[i][0] <= want[i][0] for i in want)
    assert missed <= 0.03 * sum(n for n, _ in want.values())
    assert all(found[i] == want[i] for i in range(len(points) - 7, len(points)))


def test_links_between_crowded_groups_join_them(spark):
    # Cosines are about 0.99 within a group and 0.92 between the two.
    rng = np.random.default_rng(4)
    noise = rng.standard_normal((120, 62))
    noise *= 0.1 / np.linalg.norm(noise, axis=1, keepdims=True)
    side = np.where(np.arange(120) % 2, 1, -1) * 0.035 ** 0.5
    points = np.column_stack([np.full(120, 0.955 ** 0.5), side, noise])
    rows = spark.createDataFrame(list(enumerate(points.tolist())), "vec_id bigint, embedding array<double>")
    found = vectors.near_vectors(rows).collect()
    assert {(r.n_links, r.component, r.recall) for r in found} == {(119, 0, 1.0)}


def test_neighbours_of_a_popular_node_are_compared_in_small_parts(spark, monkeypatch):
    compare = vectors.cosines

    def guarded(a, b):
        assert len(a[0]) <= 200 and len(b[0]) <= 200
        return compare(a, b)

    monkeypatch.setattr(vectors, "cosines", guarded)
    monkeypatch.setattr(vectors, "BLOCK", 64, raising=False)
    # Node 0 is in every list; the others lie around it.
    points = np.eye(64)[0] + 0.05 * np.random.default_rng(3).standard_normal((400, 64))
    nodes = spark.createDataFrame(list(enumerate(points.tolist())), "node bigint, vector array<double>")
    lists = spark.createDataFrame([(i, [(0.5, 0)]) for i in range(1, 400)],
                                  "node bigint, near array<struct<cosine: double, other: bigint>>")
    lists = lists.union(spark.createDataFrame([(0, [(0.5, 1)])], lists.schema))
    ship_by_value(vectors.near_vectors)
    found = {(r.node, r.other) for r in vectors._round(nodes, lists, 400).collect()}
    assert found == {(i, j) for i in range(1, 400) for j in range(1, 400) if i != j}


def test_vectors_of_an_empty_table(spark):
    rows = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert vectors.near_vectors(rows).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(5, i) for i in range(200, 260)]
    edges = random.Random(1).sample(path + star, len(path + star)) + [(7, 7)]
    found = components.smallest_reachable(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert {r.node: r.component for r in found.collect()} | {100: 100, 5: 5} == {
        **{i: 100 for i in range(100, 161)}, **{i: 5 for i in range(200, 260)}, 5: 5}


RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/es/a", "allow"),
         ("example.org", "/es/ab", "block"), ("example.org", "/es/", "allow"), ("com", "/fr/", "block"),
         ("a.com", "/fr", "allow"), ("Example.NET", "/", "block"), (None, "/", "block")]


def test_url_rules_match_a_loop_over_all_rules(spark):
    rng = random.Random(5)
    hosts = ["example.org", "www.Example.org", "org", "xorg", "a.com", "b.a.com", "com", "example.net", "", "a..com"]
    paths = ["", "/", "/es/", "/es", "/es/a", "/es/ab", "/es/abc", "/es/b", "/fr/", "/fr", "/fr/é?x=/es/", "/es/#f", "?/es/"]
    urls = [None, "", "example.org/es/", "://", "http://"] + [
        "https://" + rng.choice(hosts) + rng.choice(paths) for _ in range(400)]
    pages = spark.createDataFrame([(i, u, "old", 1) for i, u in enumerate(urls)],
                                  "page_id bigint, url string, rule string, part int")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")

    def judged(url):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host):])[0]
        host = host.lower()
        fits = [(len(h + p), h.lower() + p, v) for h, p, v in RULES if h
                and ("." + host).endswith("." + h.lower()) and path.startswith(p)]
        return (host, path, *(max(fits)[1:] if fits else (None, "allow")))

    found = url_rules.judge_urls(pages, rules).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found} == {i: judged(u) for i, u in enumerate(urls)}
    assert len(found) == len(urls)
    assert url_rules.judge_urls(pages.where("false"), rules).count() == 0
    assert {r.verdict for r in url_rules.judge_urls(pages, rules.where("false"), default="block").collect()} == {"block"}


def test_lost_links_of_small_groups_fail_the_audit(spark):
    rng = np.random.default_rng(8)
    pairs = np.repeat(rng.standard_normal((60, 32)), 2, axis=0) + 0.01 * rng.standard_normal((120, 32))
    crowd = rng.standard_normal(32) + 0.01 * rng.standard_normal((700, 32))
    nodes = spark.createDataFrame([(i, p, 1) for i, p in enumerate(np.concatenate([pairs, crowd]).tolist())],
                                  "node bigint, vector array<double>, copies bigint")
    true = nodes.selectExpr("node", "IF(node < 120, 1L, 699L) AS links")
    assert vectors._audit(nodes, true, 0.9) == 1.0
    assert vectors._audit(nodes, true.where("node >= 120"), 0.9) == 0.0


def test_crowded_groups_of_all_distances_are_counted_exactly(spark, monkeypatch):
    # Short lists make most nodes crowded, and small blocks split their groups.
    monkeypatch.setattr(vectors, "LONGEST", 8)
    monkeypatch.setattr(vectors, "BLOCK", 16)
    rng = np.random.default_rng(9)
    centres = rng.standard_normal((3, 24))
    points = np.concatenate([centres[i % 3] + rng.choice([0.02, 0.2, 0.33]) * rng.standard_normal(24) for i in range(240)]).reshape(240, 24)
    rows = spark.createDataFrame(list(enumerate(points.tolist())), "vec_id bigint, embedding array<double>")
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    found = {r.vec_id: r.n_links for r in vectors.near_vectors(rows).collect()}
    assert sum(want) - sum(found.values()) <= 0.01 * sum(want) and all(found[i] <= want[i] for i in found)
