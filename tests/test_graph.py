"""Hero-graph jobs against reference SQL, plus hand-made graphs for the search rules."""

from __future__ import annotations

import pytest

from corvid.operators import graph
from corvid.plans import graph as jobs
from tests.conftest import assert_matches_sql

CASES = {
    "ingest_hero_graph": (jobs.ingest_hero_graph, graph.INGEST_HERO_GRAPH_SQL),
    "hero_adjacency": (jobs.hero_adjacency, graph.HERO_ADJACENCY_SQL),
    "ingest_hero_names": (jobs.ingest_hero_names, graph.INGEST_HERO_NAMES_SQL),
    "hero_name_lookup": (jobs.hero_name_lookup, graph.HERO_NAME_LOOKUP_SQL),
    "hero_degree": (jobs.hero_degree, graph.HERO_DEGREE_SQL),
    "hero_token_count": (jobs.hero_token_count, graph.HERO_TOKEN_COUNT_SQL),
    "hero_degree_distribution": (jobs.hero_degree_distribution, graph.HERO_DEGREE_DISTRIBUTION_SQL),
    "most_connected_hero": (jobs.most_connected_hero, graph.MOST_CONNECTED_HERO_SQL),
    "most_connected_hero_by_tokens": (jobs.most_connected_hero_by_tokens, graph.MOST_CONNECTED_HERO_BY_TOKENS_SQL),
    "least_connected_heroes": (jobs.least_connected_heroes, graph.LEAST_CONNECTED_HEROES_SQL),
    "bfs_distances": (jobs.bfs_distances, graph.BFS_DISTANCES_SQL),
    "hero_reachability_counts": (jobs.hero_reachability_counts, graph.HERO_REACHABILITY_COUNTS_SQL),
    "degrees_of_separation": (jobs.degrees_of_separation, graph.DEGREES_OF_SEPARATION_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def _links(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")


def test_parsing_rules(spark):
    links = _links(spark, ["4  7\t9 ", "4", "", "x 1", "5 1 1", "99999999999999999999 1", " 6 2"])
    assert sorted(graph.edges(links).collect()) == sorted(
        [(4, 7), (4, 9), (5, 1), (5, 1), (6, 2)]
    )
    bad = sorted(r.line_id for r in graph.malformed_lines(links).collect())
    assert bad == [2, 3, 5]
    assert {r.hero_id: r.connections for r in graph.degrees(links).collect()} == {4: 2, 5: 2, 6: 1}


def test_degree_counts_disagree_as_documented(spark):
    links = _links(spark, ["1 2 3 4 5", "2 1", "2 3", "2 4", "6"])
    plain = {r.hero_id: r.connections for r in graph.degrees(links).collect()}
    tokens = {r.hero_id: r.connections for r in graph.degrees(links, count_self=True).collect()}
    assert plain == {1: 4, 2: 3, 6: 0}
    assert tokens == {1: 5, 2: 6, 6: 1}
    names = spark.createDataFrame([(1, "A"), (2, "B"), (6, None)], "hero_id bigint, name string")
    assert graph.most_connected(links, names).collect()[0].hero_id == 1
    assert graph.most_connected_by_tokens(links, names).collect()[0].hero_id == 2
    assert [(r.hero_id, r.name) for r in graph.least_connected(links, names).collect()] == [(6, None)]


def test_tie_goes_to_larger_id(spark):
    links = _links(spark, ["3 1 2", "9 1 2"])
    names = spark.createDataFrame([(3, "C")], "hero_id bigint, name string")
    row = graph.most_connected(links, names).collect()[0]
    assert (row.hero_id, row.name) == (9, None)
    assert graph.most_connected_by_tokens(links, names).count() == 0


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src bigint, dst bigint")


def test_separation_counts_edges_not_paths(spark):
    e = _edges(spark, [(1, 2), (1, 3), (2, 4), (3, 4), (4, 5)])
    assert [tuple(r) for r in graph.separation(e, 1, 4).collect()] == [(2, 2)]
    assert [tuple(r) for r in graph.separation(e, 1, 5).collect()] == [(3, 1)]
    assert graph.separation(e, 5, 1).count() == 0


def test_separation_repeats_and_cycles(spark):
    e = _edges(spark, [(1, 2), (1, 2), (2, 1)])
    assert [tuple(r) for r in graph.separation(e, 1, 2).collect()] == [(1, 2)]
    assert [tuple(r) for r in graph.separation(e, 1, 1).collect()] == [(2, 1)]


def test_search_depth_limit(spark):
    e = _edges(spark, [(i, i + 1) for i in range(11)])
    dist = {r.hero_id: r.distance for r in graph.bfs(e, 0, 10).collect()}
    assert dist[10] == 10 and 11 not in dist and dist[0] == 0
    assert [tuple(r) for r in graph.separation(e, 0, 10).collect()] == [(10, 1)]
    assert graph.separation(e, 0, 11).count() == 0


def test_bfs_matches_plain_queue(spark):
    import random
    from collections import deque

    rng = random.Random(7)
    pairs = [(rng.randrange(40), rng.randrange(40)) for _ in range(90)]
    adj: dict[int, list[int]] = {}
    for s, d in pairs:
        adj.setdefault(s, []).append(d)
    expected, queue = {0: 0}, deque([0])
    while queue:
        node = queue.popleft()
        if expected[node] == 10:
            continue
        for nxt in adj.get(node, []):
            if nxt not in expected:
                expected[nxt] = expected[node] + 1
                queue.append(nxt)
    got = {r.hero_id: r.distance for r in graph.bfs(_edges(spark, pairs), 0, 10).collect()}
    assert got == expected


def test_quarantine_holds_every_malformed_line(spark, odd):
    import tempfile

    from corvid.sources.tables import read_table

    out = tempfile.mkdtemp(prefix="hero-ingest-") + "/run"
    jobs.ingest_hero_graph(spark, odd, out_dir=out)
    held = spark.read.parquet(f"{out}/quarantine")
    links = read_table(spark, odd, "hero_links")
    valid_ids = graph.parse_lines(links).filter("valid").select("line_id")
    assert held.count() + valid_ids.count() == links.count()
    assert held.join(valid_ids, "line_id").count() == 0
    original = {r.line_id: r.line for r in links.collect()}
    assert all(original[r.line_id] == r.line for r in held.collect())
