"""The hero co-appearance graph: parsing, degrees, extremes and breadth-first search.

Raw lines are ``HERO NEIGHBOUR ...``; a hero's neighbours can span several
lines. Parsing is a pure projection, degrees are partial aggregates, and the
search runs one distributed expansion per level with the frontier checked
for size before it is broadcast.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.functions.tokens import blank_tokens
from corvid.session import cut_lineage

# Largest frontier or visited set (in nodes) that a search level broadcasts;
# beyond it the level joins by shuffling on the node id.
BROADCAST_NODES = 2_000_000


def parse_lines(links: DataFrame) -> DataFrame:
    """Tokenise adjacency lines: ``(line_id, line, tokens, valid)``.

    A line is valid when it has at least one token and every token is an
    unsigned decimal that fits in a bigint. ``tokens`` is null when invalid.
    The checks are built-in expressions that take lines of any length: no
    character but digits and separators, at least one digit, and a cast
    whose failures show up as null elements.
    """
    toks = blank_tokens("line")
    ids = toks.try_cast("array<bigint>")
    digits_only = ~F.col("line").rlike("[^0-9 \t]") & F.col("line").rlike("[0-9]")
    valid = digits_only & (F.size(F.array_compact(ids)) == F.size(toks))
    return links.select(
        "line_id",
        "line",
        F.when(valid, ids).alias("tokens"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def valid_lines(links: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """``(hero_id, neighbors)`` for each valid line, in line order of tokens.

    ``parsed`` may pass in an already tokenised :func:`parse_lines` result.
    """
    parsed = parse_lines(links) if parsed is None else parsed
    return parsed.filter("valid").select(
        F.col("tokens")[0].alias("hero_id"), F.slice("tokens", 2, F.size("tokens")).alias("neighbors")
    )


def edges(links: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Directed ``(src, dst)`` edges, one per neighbour token, repeats kept."""
    return valid_lines(links, parsed).select(F.col("hero_id").alias("src"), F.explode("neighbors").alias("dst"))


def malformed_lines(links: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Lines that fail parsing, unchanged with their ``line_id``."""
    parsed = parse_lines(links) if parsed is None else parsed
    return parsed.filter(~F.col("valid")).select("line_id", "line")


def adjacency(links: DataFrame) -> DataFrame:
    """One row per hero heading a valid line: all neighbours sorted, and its line count."""
    return (
        valid_lines(links)
        .groupBy("hero_id")
        .agg(F.flatten(F.collect_list("neighbors")).alias("neighbors"), F.count(F.lit(1)).alias("n_lines"))
        .select("hero_id", F.array_sort("neighbors").alias("neighbors"), "n_lines")
    )


def degrees(links: DataFrame, count_self: bool = False) -> DataFrame:
    """Per hero heading a valid line, its neighbour tokens summed over its lines.

    ``count_self=True`` also counts the hero's own id once per line.
    """
    per_line = F.size("neighbors") + (1 if count_self else 0)
    return valid_lines(links).groupBy("hero_id").agg(F.sum(per_line).cast("bigint").alias("connections"))


def degree_distribution(links: DataFrame) -> DataFrame:
    """How many heroes have each connection count."""
    return degrees(links).groupBy("connections").agg(F.count(F.lit(1)).alias("n_heroes"))


def clean_names(names: DataFrame) -> DataFrame:
    """Heroes with a usable name: trimmed of surrounding white space and non-empty."""
    trimmed = F.regexp_replace("name", r"^\s+|\s+$", "")
    return names.select("hero_id", trimmed.alias("name")).filter(F.col("name").isNotNull() & (F.col("name") != ""))


def lookup_name(names: DataFrame, hero_id: int) -> DataFrame:
    """The stored name of one hero, or no rows when it has none."""
    return names.filter((F.col("hero_id") == F.lit(hero_id)) & F.col("name").isNotNull()).select("name")


def _top_one(counts: DataFrame) -> DataFrame:
    # Per-task top-1 merged once; the larger id wins a tie.
    return counts.orderBy(F.col("connections").desc(), F.col("hero_id").desc()).limit(1)


def most_connected(links: DataFrame, names: DataFrame) -> DataFrame:
    """The hero with the most co-appearances and its name (null when unnamed)."""
    return _top_one(degrees(links)).join(names, "hero_id", "left").select("hero_id", "name", "connections")


def most_connected_by_tokens(links: DataFrame, names: DataFrame) -> DataFrame:
    """Top hero by token count, chosen before the name join; an unnamed winner gives no rows."""
    winner = _top_one(degrees(links, count_self=True))
    return winner.join(names, "hero_id", "inner").select("hero_id", "name", "connections")


def least_connected(links: DataFrame, names: DataFrame) -> DataFrame:
    """Every named hero tied at the smallest token count over all heroes.

    The minimum is a scalar subquery, evaluated once and compared as a
    literal, so no join to a one-row table is needed.
    """
    counts = degrees(links, count_self=True)
    smallest = counts.select(F.min("connections")).scalar()
    return (
        counts.filter(F.col("connections") == smallest)
        .join(names, "hero_id", "inner")
        .select("hero_id", "name", "connections")
    )


def _join_nodes(nodes: DataFrame, n_nodes: int, other: DataFrame, on, how: str) -> DataFrame:
    side = F.broadcast(nodes) if n_nodes <= BROADCAST_NODES else nodes
    return other.join(side, on, how)


def bfs_levels(edge_table: DataFrame, source: int, max_depth: int = 10):
    """Breadth-first search from ``source`` along directed edges, level by level.

    Yields ``(depth, frontier, size)`` for depth 0 (the source) up to
    ``max_depth``, where ``frontier`` holds the nodes first reached at that
    depth in column ``hero_id``. Each level is checkpointed to the shared
    folder, so lineage stays short and a lost executor recomputes at most
    one level. A level is broadcast into the next join only when its
    counted size is under :data:`BROADCAST_NODES`.
    """
    spark = edge_table.sparkSession
    adj = (
        edge_table.select(F.col("src").alias("hero_id"), "dst")
        .distinct()
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    frontier = spark.range(1).select(F.lit(source).cast("bigint").alias("hero_id"))
    visited, n_visited, size = frontier, 1, 1
    try:
        for depth in range(0, max_depth + 1):
            yield depth, frontier, size
            if depth == max_depth:
                return
            reached = _join_nodes(frontier, size, adj, "hero_id", "left_semi").select(F.col("dst").alias("hero_id"))
            fresh = _join_nodes(visited, n_visited, reached.distinct(), "hero_id", "left_anti")
            frontier = cut_lineage(fresh)
            size = frontier.count()
            if size == 0:
                return
            # A union of checkpointed levels: its lineage stays one level deep.
            visited = visited.unionByName(frontier)
            n_visited += size
    finally:
        adj.unpersist()


def bfs(edge_table: DataFrame, source: int, max_depth: int = 10) -> DataFrame:
    """``(hero_id, distance)`` for every node within ``max_depth`` hops of ``source``."""
    levels = [
        frontier.select("hero_id", F.lit(depth).cast("int").alias("distance"))
        for depth, frontier, _ in bfs_levels(edge_table, source, max_depth)
    ]
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out


def separation(edge_table: DataFrame, source: int, target: int, max_rounds: int = 10) -> DataFrame:
    """First round whose frontier has an edge into ``target``, and how many such edges.

    Round ``d`` examines the nodes at distance ``d - 1``. Edges into the
    target are counted with repeats. No row when no round hits.
    """
    spark = edge_table.sparkSession
    into_target = cut_lineage(
        edge_table.filter(F.col("dst") == F.lit(target))
        .groupBy(F.col("src").alias("hero_id"))
        .agg(F.count(F.lit(1)).alias("k"))
    )
    for depth, frontier, size in bfs_levels(edge_table, source, max_rounds - 1):
        hits = _join_nodes(frontier, size, into_target, "hero_id", "inner").agg(
            F.lit(depth + 1).alias("degrees"), F.sum("k").alias("directions")
        )
        hits = cut_lineage(hits)
        if hits.first()["directions"] is not None:
            return hits
    return spark.createDataFrame([], "degrees int, directions bigint")


def reachability_counts(edge_table: DataFrame, source: int, max_depth: int = 10) -> DataFrame:
    """Number of nodes at each shortest distance from ``source``."""
    return bfs(edge_table, source, max_depth).groupBy("distance").agg(F.count(F.lit(1)).alias("n_heroes"))


def mutual_links(links: DataFrame) -> DataFrame:
    """Hero pairs that list each other, with how often each side lists the other.

    Edges are first counted per (src, dst) with map-side partial
    aggregation, then joined to themselves on the swapped pair; the join key
    is the pair, so a hub hero does not concentrate the work in one task.
    """
    counted = edges(links).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    a, b = counted.alias("a"), counted.alias("b")
    cond = (F.col("a.src") == F.col("b.dst")) & (F.col("a.dst") == F.col("b.src")) & (F.col("a.src") < F.col("a.dst"))
    return a.join(b, cond, "inner").select(
        F.col("a.src").alias("hero_a"),
        F.col("a.dst").alias("hero_b"),
        F.col("a.n").alias("a_lists_b"),
        F.col("b.n").alias("b_lists_a"),
    )


# Reference SQL (DuckDB) for the graph queries. Lines are tokenised at runs of
# spaces and tabs; a line counts only when every token is an unsigned bigint.
HERO_LINES_SQL = """
parsed AS (
  SELECT line_id, line,
         string_split_regex(regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g'), '[ \t]+') AS toks
  FROM hero_links),
valid AS (
  SELECT line_id, list_transform(toks, lambda t: CAST(t AS BIGINT)) AS ids FROM parsed
  WHERE regexp_full_match(line, '[ \t]*[0-9]+([ \t]+[0-9]+)*[ \t]*')
    AND list_bool_and(list_transform(toks, lambda t: TRY_CAST(t AS BIGINT) IS NOT NULL))),
edges AS (SELECT ids[1] AS src, unnest(ids[2:]) AS dst FROM valid),
degree AS (SELECT ids[1] AS hero_id, CAST(sum(len(ids) - 1) AS BIGINT) AS connections,
                  CAST(sum(len(ids)) AS BIGINT) AS tokens
           FROM valid GROUP BY ids[1])
"""

INGEST_HERO_GRAPH_SQL = f"WITH {HERO_LINES_SQL} SELECT src, dst FROM edges"

HERO_ADJACENCY_SQL = f"""
WITH {HERO_LINES_SQL}
SELECT ids[1] AS hero_id, list_sort(flatten(list(ids[2:]))) AS neighbors, count(*) AS n_lines
FROM valid GROUP BY ids[1]
"""

HERO_DEGREE_SQL = f"WITH {HERO_LINES_SQL} SELECT hero_id, connections FROM degree"

HERO_TOKEN_COUNT_SQL = f"WITH {HERO_LINES_SQL} SELECT hero_id, tokens AS connections FROM degree"

HERO_DEGREE_DISTRIBUTION_SQL = f"""
WITH {HERO_LINES_SQL} SELECT connections, count(*) AS n_heroes FROM degree GROUP BY connections
"""

MOST_CONNECTED_HERO_SQL = f"""
WITH {HERO_LINES_SQL}
SELECT d.hero_id, n.name, d.connections
FROM (SELECT * FROM degree ORDER BY connections DESC, hero_id DESC LIMIT 1) d
LEFT JOIN hero_names n USING (hero_id)
"""

MOST_CONNECTED_HERO_BY_TOKENS_SQL = f"""
WITH {HERO_LINES_SQL}
SELECT d.hero_id, n.name, d.tokens AS connections
FROM (SELECT * FROM degree ORDER BY tokens DESC, hero_id DESC LIMIT 1) d
JOIN hero_names n USING (hero_id)
"""

LEAST_CONNECTED_HEROES_SQL = f"""
WITH {HERO_LINES_SQL}
SELECT d.hero_id, n.name, d.tokens AS connections
FROM degree d JOIN hero_names n USING (hero_id)
WHERE d.tokens = (SELECT min(tokens) FROM degree)
"""

INGEST_HERO_NAMES_SQL = """
SELECT hero_id, regexp_replace(name, '^\\s+|\\s+$', '', 'g') AS name FROM hero_names
WHERE name IS NOT NULL AND regexp_replace(name, '^\\s+|\\s+$', '', 'g') <> ''
"""

HERO_NAME_LOOKUP_SQL = "SELECT name FROM hero_names WHERE hero_id = 1 AND name IS NOT NULL"

_WALK = """
walk(node, d) AS (
  SELECT CAST(1 AS BIGINT), 0
  UNION
  SELECT e.dst, w.d + 1 FROM walk w JOIN edges e ON e.src = w.node WHERE w.d < 10),
dist AS (SELECT node AS hero_id, CAST(min(d) AS INTEGER) AS distance FROM walk GROUP BY node)
"""

BFS_DISTANCES_SQL = f"WITH RECURSIVE {HERO_LINES_SQL}, {_WALK} SELECT hero_id, distance FROM dist"

HERO_REACHABILITY_COUNTS_SQL = f"""
WITH RECURSIVE {HERO_LINES_SQL}, {_WALK}
SELECT distance, count(*) AS n_heroes FROM dist GROUP BY distance
"""

DEGREES_OF_SEPARATION_SQL = f"""
WITH RECURSIVE {HERO_LINES_SQL}, {_WALK},
hits AS (SELECT d.distance + 1 AS degrees, count(*) AS directions
         FROM dist d JOIN edges e ON e.src = d.hero_id
         WHERE e.dst = 1000 AND d.distance < 10 GROUP BY d.distance)
SELECT CAST(degrees AS INTEGER) AS degrees, directions FROM hits ORDER BY degrees LIMIT 1
"""

HERO_MUTUAL_LINKS_SQL = f"""
WITH {HERO_LINES_SQL}, counted AS (SELECT src, dst, count(*) AS n FROM edges GROUP BY src, dst)
SELECT a.src AS hero_a, a.dst AS hero_b, a.n AS a_lists_b, b.n AS b_lists_a
FROM counted a JOIN counted b ON a.src = b.dst AND a.dst = b.src
WHERE a.src < a.dst
"""
