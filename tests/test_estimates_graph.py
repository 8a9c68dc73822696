"""Approximate jobs and graph components against brute-force answers computed in Python."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from tierflow.operators.graph import component_sizes, connected_components
from tierflow.plans import estimate_jobs as est
from tierflow.plans import movie_jobs, rule_jobs

INT = re.compile(r"[+-]?[0-9]+")


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        self.parent[self.find(a)] = self.find(b)


def _rows(root, table):
    return pq.read_table(f"{root}/{table}.parquet").to_pylist()


def _int(text, bits=31):
    if text is None:
        return None
    text = text.strip(" ")
    if INT.fullmatch(text):
        v = int(text)
        return v if -(2**bits) <= v < 2**bits else None
    return None


def test_distinct_titles_per_folder_within_bounds(spark, odd_root):
    got = {r["file_year"]: r["approx_titles"] for r in est.approx_distinct_titles_per_folder(spark, odd_root).collect()}
    cleaned = {r["raw"]: (r["title_norm"], r["keep"]) for r in rule_jobs.title_cleanup(spark, odd_root).collect()}
    exact = {}
    for r in _rows(odd_root, "rating_merged"):
        norm, keep = cleaned[r["title"]]
        exact.setdefault(r["file_year"], set())
        if keep:
            exact[r["file_year"]].add(norm)
    assert set(got) == set(exact)
    for year, titles in exact.items():
        n = len(titles)
        assert got[year] == n if n < 20 else abs(got[year] - n) <= 0.05 * n


def test_distinct_people_per_role(spark, odd_root):
    got = {r["role"]: (r["approx_people"], r["credit_rows"]) for r in est.approx_distinct_people_per_role(spark, odd_root).collect()}
    exact = {}
    for r in _rows(odd_root, "catalog_credits"):
        role = (r["role"] or "").strip(" ").upper()
        if not role:
            continue
        people, rows = exact.setdefault(role, (set(), [0]))
        rows[0] += 1
        person = (r["person_id"] or "").strip(" ")
        if person:
            people.add(person)
    assert set(got) == set(exact)
    for role, (people, rows) in exact.items():
        approx, n = got[role]
        assert n == rows[0]
        assert approx == len(people) if len(people) < 20 else abs(approx - len(people)) <= 0.05 * len(people)


def test_runtime_quantiles_rank_bound(spark, odd_root):
    ratings = movie_jobs.ratings_plan(spark, odd_root).toPandas()
    for r in est.approx_runtime_quantiles(spark, odd_root).collect():
        group = ratings[(ratings.fileYear == r["fileYear"]) & ratings.runtimeMinutes.notna()]
        values = sorted(group.runtimeMinutes.astype(int).tolist())
        n = len(values)
        assert n == r["n"]
        assert r["p10"] <= r["p50"] <= r["p90"]
        for q, v in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            assert any(abs(i + 1 - q * n) <= 0.01 * n + 1 for i, x in enumerate(values) if x == v)


def test_heavy_titles_bounds(spark, odd_root):
    credits = _rows(odd_root, "catalog_credits")
    total = len(credits)
    counts = {}
    for r in credits:
        key = r["id"].strip(" ")
        counts[key] = counts.get(key, 0) + 1
    got = {r["id"]: r["approx_rows"] for r in est.approx_heavy_titles(spark, odd_root).collect()}
    assert {k for k, c in counts.items() if c >= 0.001 * total} <= set(got)
    assert not {k for k, c in counts.items() if c < 0.0005 * total} & set(got)
    assert all(counts[k] - 0.0005 * total <= v <= counts[k] for k, v in got.items())


def test_crew_components_match_union_find(spark, odd_root):
    uf, people = UnionFind(), set()
    for r in _rows(odd_root, "catalog_credits"):
        person = _int(r["person_id"], 63)
        if person is None:
            continue
        people.add(person)
        uf.union(("p", person), ("t", r["id"].strip(" ")))
    members = {}
    for p in people:
        members.setdefault(uf.find(("p", p)), []).append(p)
    expected = {p: (min(ms), len(ms)) for ms in members.values() for p in ms}
    got = {r["person_id"]: (r["component"], r["component_size"]) for r in est.crew_components(spark, odd_root).collect()}
    assert got == expected


def test_title_clusters_match_union_find(spark, odd_root):
    cleaned = {r["raw"]: (r["title_norm"], r["keep"]) for r in rule_jobs.title_cleanup(spark, odd_root).collect()}
    years = {(r["release_date"], r["year"]): r["releaseYear"] for r in rule_jobs.release_year_resolve(spark, odd_root).collect()}
    links = {r["raw"]: r["id"] for r in rule_jobs.link_ids(spark, odd_root).collect()}
    uf, nodes, by_key_cat, by_key_rat = UnionFind(), set(), {}, {}
    for r in _rows(odd_root, "catalog_titles"):
        c = ("catalog", r["id"].strip(" "))
        nodes.add(c)
        uf.find(c)
        rid = (r["imdb_id"] or "").strip(" ")
        if rid:
            nodes.add(("ratings", rid))
            uf.union(c, ("ratings", rid))
        norm, keep = cleaned[r["title"]]
        year = _int(r["release_year"])
        if keep and year is not None:
            by_key_cat.setdefault((norm, year), []).append(c)
    for r in _rows(odd_root, "rating_merged"):
        rid = links[r["movie_link"]]
        if rid:
            nodes.add(("ratings", rid))
            uf.find(("ratings", rid))
        norm, keep = cleaned[r["title"]]
        year = years[(r["release_date"], r["year"])]
        if rid and keep and year is not None:
            by_key_rat.setdefault((norm, year), []).append(("ratings", rid))
    for key, cats in by_key_cat.items():
        for rat in by_key_rat.get(key, []):
            for c in cats:
                uf.union(c, rat)
    comps = {}
    for n in nodes:
        comps.setdefault(uf.find(n), []).append(n)
    expected = {n: (min(t for _, t in ms), len(ms)) for ms in comps.values() for n in ms}
    got = {(r["kind"], r["node"]): (r["component"], r["component_size"]) for r in est.title_clusters(spark, odd_root).collect()}
    assert got == expected


def test_long_chain_converges(spark):
    # A path 0-1-2-...-199 needs many plain propagation rounds; label jumping shortens it.
    n = 200
    nodes = spark.createDataFrame([(i, i) for i in range(n)], "node long, seed long")
    edges = spark.createDataFrame([(i, i + 1) for i in range(n - 1)], "src long, dst long")
    labels = component_sizes(connected_components(nodes, edges), nodes).collect()
    assert {(r["label"], r["component_size"]) for r in labels} == {(0, n)}


@pytest.mark.parametrize("hot_share", [0.34])
def test_hot_title_joins_all_its_people(spark, hot_share):
    # Made-up credits: one hot title shared by many people, and 200 single-person titles.
    rows = [(str(i), "hot") for i in range(int(300 * hot_share))] + [(str(1000 + i), f"t{i}") for i in range(200)]
    df = spark.createDataFrame(rows, "person_id string, id string")
    got = est.crew_components_frame(df).collect()
    hot = [r for r in got if r["person_id"] < 1000]
    assert {(r["component"], r["component_size"]) for r in hot} == {(0, len(hot))}
    assert all(r["component_size"] == 1 for r in got if r["person_id"] >= 1000)


def test_component_rounds_handle_numbers_only(spark, monkeypatch):
    nodes = spark.createDataFrame([("a", "a"), ("b", "b"), ("c", "c"), ("x", None)], "node string, seed string")
    edges = spark.createDataFrame([("a", "x"), ("x", "c")], "src string, dst string")
    stored, store = [], type(nodes).checkpoint
    monkeypatch.setattr(type(nodes), "checkpoint", lambda table, *more: stored.append(table.dtypes) or store(table, *more))
    labels = {tuple(r) for r in connected_components(nodes, edges).collect()}
    assert labels == {("a", "a"), ("b", "b"), ("c", "a"), ("x", "a")}
    # The first table stored gives each node its number.
    assert len(stored) > 3 and {kind for table in stored[1:] for _, kind in table} == {"bigint"}
