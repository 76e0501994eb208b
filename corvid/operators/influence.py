"""Which heroes matter in the co-appearance graph, and which of them ought to meet.

* :func:`influence` is PageRank over the directed listing edges. Its rounds stop at a proven error bound.
* :func:`suggested_partners` counts the partners that two heroes share, block by block, and never shuffles the pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corvid.operators.graph import HERO_LINES_SQL, edges, valid_lines
from corvid.operators.similarity import HOT_ROWS
from corvid.session import cut_lineage, expansion_partitions

DAMPING = 0.85
#: Most different heroes that one hero lists within one join key; a longer list is dealt over several.
MOST_LISTED = 100_000
#: Rounds between two looks at the error, computed as one job.
ROUNDS = 5
#: Fewest heroes, on average, for whom one task counts common partners, unless there are very many links.
BLOCK_HEROES = 1_000
#: Links of the heroes offered in such a task, which holds them in memory.
BLOCK_LINKS = 5_000_000


def heroes(links: DataFrame) -> DataFrame:
    """Every id on a valid line, in any position."""
    ids = valid_lines(links).select(F.explode(F.concat(F.array("hero_id"), "neighbors")).alias("hero_id"))
    return ids.distinct()


def influence(links: DataFrame, tolerance: float = 1e-3, most_listed: int = MOST_LISTED) -> DataFrame:
    """``(hero_id, score)``: the PageRank of every hero, each within ``tolerance`` of the exact value.

    ``score(h) = 0.15 + 0.85 * sum(score(u) / out(u))`` over all edges ``u -> h``, repeats included.

    A round that raises no score by more than ``up`` and lowers none by more than ``down`` proves that every
    exact score lies between ``1 - down / (0.15 + down)`` and ``1 + up / (0.15 - up)`` times the score before
    that round: scaled so, the scores only fall, or only rise, in all further rounds. The rounds
    stop once both factors are within the tolerance, so their number follows from the graph.

    The edges are laid out by source once and stay there; a round moves one row for each hero and task. The list of
    a hero with more than ``most_listed`` others is dealt over several keys, and its score is copied to each.
    """
    if not 0 < tolerance < 1:
        raise ValueError("the tolerance must lie between 0 and 1")
    rest = 1 - DAMPING
    listed = _listed(links, most_listed).persist(StorageLevel.MEMORY_AND_DISK)
    scores = listed.filter("own").select(F.col("dst").alias("hero_id"), "slices", F.lit(1.0).alias("score"))
    try:
        while True:
            for _ in range(ROUNDS):
                every_slice = F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice")
                giving = scores.select(F.col("hero_id").alias("src"), every_slice, "score")
                scores = listed.join(giving, ["src", "slice"]).groupBy(F.col("dst").alias("hero_id")).agg(
                    (F.lit(rest) + F.lit(DAMPING) * F.sum(F.col("weight") * F.col("score"))).alias("score"),
                    F.max(F.when(F.col("own"), F.col("score"))).alias("before"),
                    F.max("slices").alias("slices"),
                )
            scores = cut_lineage(scores)
            change = F.col("score") - F.col("before")
            up, down = scores.select(F.max(change), F.max(-change)).first()
            if up is None or up < rest and max(up / (rest - up), down / (rest + down)) <= tolerance:
                return scores.select("hero_id", "score")
    finally:
        listed.unpersist()


def _listed(links: DataFrame, most_listed: int) -> DataFrame:
    """Different edges with the share of the source's score that each passes on, laid out by source.

    Every hero also has one row of weight 0 to itself (``own``), which brings its state into the next round.
    It has the number of slices that the hero's list is dealt over.
    """
    counted = edges(links).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("k"))
    slices = F.ceil(F.count(F.lit(1)) / F.lit(most_listed)).cast("int")
    out = counted.groupBy("src").agg(F.sum("k").alias("out"), slices.alias("n"))
    slice_of = F.pmod(F.xxhash64("dst"), F.col("n")).cast("int")
    none = F.lit(None).cast("int")
    passing = counted.join(out, "src").select(
        "src", slice_of.alias("slice"), "dst", (F.col("k") / F.col("out")).alias("weight"), F.lit(False).alias("own"), none.alias("slices")
    )
    staying = heroes(links).withColumnRenamed("hero_id", "src").join(out, "src", "left").select(
        "src", F.lit(0).alias("slice"), F.col("src").alias("dst"), F.lit(0.0).alias("weight"), F.lit(True).alias("own"),
        F.coalesce("n", F.lit(1)).alias("slices"),
    )
    n = expansion_partitions(links.sparkSession)
    return passing.unionAll(staying).repartition(n, "src", "slice")


def suggested_partners(
    links: DataFrame, k: int = 10, hot_partners: int = HOT_ROWS, block_links: int = BLOCK_LINKS
) -> DataFrame:
    """``(hero_id, rank, partner_id, n_common)``: for each hero, the ``k`` others that share most partners with it.

    Two heroes are partners if either lists the other. Only heroes that aren't partners are suggested. Ties go to the
    smaller id; heroes with nobody to suggest have no rows.

    Nearly every two heroes share a hub, so the pairs are far more than the links. Heroes are therefore dealt into
    blocks twice, as those who ask and as those offered to them, and the partner lists of every two blocks meet in one
    cell. It holds all common partners of its heroes, so it counts them one hero at a time and passes on only that
    hero's ``k`` best. What is shuffled is one copy of the links for each block and ``k`` rows for each hero and
    offered block. An offered block has about ``block_links`` links. A list of more than ``hot_partners`` travels in pieces.
    """
    listed = edges(links).filter("src != dst")
    ends = F.explode(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))))
    partners = listed.select(ends.alias("e")).select("e.src", "e.dst").distinct()
    lists = cut_lineage(partners.groupBy(F.col("src").alias("hero")).agg(F.collect_list("dst").alias("partners")))
    n_heroes, n_links = lists.select(F.count("*"), F.sum(F.size("partners"))).first()
    n_offered = max(1, math.ceil((n_links or 0) / block_links))
    widest = 2 * math.ceil(math.sqrt(expansion_partitions(links.sparkSession)))
    n_asking = max(n_offered, min(widest, n_heroes // BLOCK_HEROES))

    piece = F.explode(F.sequence(F.lit(1), F.size("partners"), F.lit(hot_partners)))
    pieces = lists.withColumn("first", piece).withColumn("partners", F.slice("partners", F.col("first"), hot_partners))
    code = F.xxhash64("hero")
    asking = F.transform(
        F.sequence(F.lit(0), F.lit(n_offered - 1)),
        lambda i: F.struct((F.pmod(code, F.lit(n_asking)) * n_offered + i).alias("cell"), F.lit(False).alias("offered")),
    )
    offered = F.transform(
        F.sequence(F.lit(0), F.lit(n_asking - 1)),
        lambda i: F.struct((i * n_offered + F.pmod(code, F.lit(n_offered))).alias("cell"), F.lit(True).alias("offered")),
    )
    dealt = pieces.select("hero", "partners", F.inline(F.concat(asking, offered)))
    # Twice as many ranges as cells, so that no two cells fall into one.
    met = dealt.repartitionByRange(2 * n_asking * n_offered, "cell").groupBy("cell")
    best = met.applyInArrow(lambda cell: _most_in_common(cell, k), "hero_id long, partner_id long, n_common long")
    order = Window.partitionBy("hero_id").orderBy(F.col("n_common").desc(), F.col("partner_id").asc())
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("hero_id", "rank", "partner_id", "n_common")


def _flat(lists: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Hero and partner of each entry of the lists."""
    partners = lists["partners"].combine_chunks()
    sizes = pc.list_value_length(partners).to_numpy(zero_copy_only=False)
    return np.repeat(lists["hero"].to_numpy(), sizes), partners.flatten().to_numpy(zero_copy_only=False)


class _Members:
    """For each of ``n_lists`` lists, the places on it; entries are given as list number and place."""

    def __init__(self, code: np.ndarray, place: np.ndarray, n_lists: int):
        self.places = place[np.argsort(code, kind="stable")]
        self.sizes = np.bincount(code, minlength=n_lists)
        self.ends = np.cumsum(self.sizes)

    def on(self, codes: np.ndarray) -> np.ndarray:
        """The places on some of the lists, once for each list."""
        ends = self.ends[codes]
        parts = [self.places[a:b] for a, b in zip((ends - self.sizes[codes]).tolist(), ends.tolist(), strict=True)]
        return np.concatenate(parts) if parts else self.places[:0]


def _most_in_common(cell: pa.Table, k: int) -> pa.Table:
    """For each asking hero of a cell, the ``k`` offered ones with most common partners that aren't partners themselves.

    The offered heroes with most partners are counted first. If ``k`` of them have ``enough`` partners in common with a
    hero, then any better one is also on a list besides the ``enough - 1`` longest. So those needn't be gone
    through; they are only looked up for the heroes found on the others.
    """
    hero, partner = _flat(cell.filter(pc.invert(cell["offered"])))
    other, shared = _flat(cell.filter(cell["offered"]))
    # Places in ``others`` follow the ids, so that the first of equals has the smallest.
    others, place = np.unique(other, return_inverse=True)
    shared, code = np.unique(shared, return_inverse=True)
    members = _Members(code, place, len(shared))
    popular = np.argsort(-np.bincount(place, minlength=len(others)), kind="stable")[: 20 * k]
    rank = np.full(len(others), -1)
    rank[popular] = np.arange(len(popular))
    is_popular = rank[place] >= 0
    popular_members = _Members(code[is_popular], rank[place[is_popular]], len(shared))
    long = np.flatnonzero(members.sizes > max(k, len(others) // 16))
    row = np.full(len(shared), -1)
    row[long] = np.arange(len(long))
    is_on = np.zeros((len(long), len(others)), bool)
    for i, one in enumerate(long):
        is_on[i, members.on(np.array([one]))] = True

    by_hero = np.argsort(hero, kind="stable")
    hero, partner = hero[by_hero], partner[by_hero]
    heroes, first = np.unique(hero, return_index=True)
    code, is_shared = _find(shared, partner)
    known, is_known = _find(others, partner)
    itself, is_here = _find(others, heroes)
    barred = np.zeros(len(others), bool)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for i, (start, end) in enumerate(zip(first.tolist(), [*first[1:].tolist(), len(hero)], strict=True)):
        codes = code[start:end][is_shared[start:end]]
        not_these = np.append(known[start:end][is_known[start:end]], itself[i : i + 1][is_here[i : i + 1]])
        barred[not_these] = True
        enough = 1
        if len(popular) >= k:
            common = np.bincount(popular_members.on(codes), minlength=len(popular))
            common[barred[popular]] = 0
            enough = max(1, int(np.partition(common, -k)[-k]))
        codes = codes[np.argsort(members.sizes[codes])]
        n_skipped = min(enough - 1, int((row[codes] >= 0).sum()))
        skipped = row[codes[len(codes) - n_skipped :]]
        met = members.on(codes[: len(codes) - n_skipped])
        if len(met) > len(others) // 8:
            common = np.bincount(met, minlength=len(others))
            places = np.flatnonzero(common)
            counts = common[places]
        else:
            places, counts = np.unique(met, return_counts=True)
        free = ~barred[places]
        places, counts = places[free], counts[free]
        barred[not_these] = False
        for one in skipped.tolist():
            counts += is_on[one, places]
        good = counts >= enough
        places, counts = places[good], counts[good]
        if len(places) > k:
            last = np.partition(counts, -k)[-k]
            above = np.flatnonzero(counts > last)
            best = np.concatenate([above, np.flatnonzero(counts == last)[: k - len(above)]])
            places, counts = places[best], counts[best]
        found.append((places, counts))
    places, counts = (np.concatenate(column) for column in zip(*found, strict=True))
    columns = [np.repeat(heroes, [len(p) for p, _ in found[1:]]), others[places], counts]
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=["hero_id", "partner_id", "n_common"])


def _find(ids: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted id stands among the ascending ``ids``, and whether it is there."""
    if not len(ids):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(ids, wanted), len(ids) - 1)
    return at, ids[at] == wanted


# Reference SQL (DuckDB). The scores are the limit of 120 rounds from 1, which is exact to about nine digits.
HERO_INFLUENCE_SQL = f"""
WITH RECURSIVE {HERO_LINES_SQL},
heroes AS (SELECT DISTINCT unnest(ids) AS hero_id FROM valid),
out AS (SELECT src, count(*) AS n FROM edges GROUP BY src),
weights AS (SELECT e.src, e.dst, count(*) / any_value(o.n) AS w FROM edges e JOIN out o USING (src) GROUP BY e.src, e.dst),
scores(round, hero_id, score) AS (
  SELECT 0, hero_id, CAST(1 AS DOUBLE) FROM heroes
  UNION ALL
  SELECT any_value(s.round) + 1, h.hero_id, 0.15 + 0.85 * coalesce(sum(g.given), 0)
  FROM (SELECT DISTINCT round FROM scores) s CROSS JOIN heroes h
  LEFT JOIN (SELECT w.dst, w.w * p.score AS given FROM scores p JOIN weights w ON w.src = p.hero_id) g ON g.dst = h.hero_id
  WHERE s.round < 120 GROUP BY h.hero_id)
SELECT s.hero_id, n.name, s.score FROM scores s LEFT JOIN hero_names n USING (hero_id) WHERE s.round = 120
"""

HERO_SUGGESTED_PARTNERS_SQL = f"""
WITH {HERO_LINES_SQL},
partners AS (SELECT src AS a, dst AS b FROM edges WHERE src <> dst
             UNION SELECT dst, src FROM edges WHERE src <> dst),
shared AS (SELECT x.b AS hero_id, y.b AS partner_id, count(*) AS n_common
           FROM partners x JOIN partners y ON x.a = y.a AND x.b <> y.b
           GROUP BY x.b, y.b),
fresh AS (SELECT * FROM shared s ANTI JOIN partners p ON s.hero_id = p.a AND s.partner_id = p.b),
ranked AS (SELECT *, row_number() OVER (PARTITION BY hero_id ORDER BY n_common DESC, partner_id) AS rank FROM fresh)
SELECT r.hero_id, CAST(r.rank AS INTEGER) AS rank, r.partner_id, n.name AS partner_name, r.n_common
FROM ranked r LEFT JOIN hero_names n ON n.hero_id = r.partner_id WHERE r.rank <= 10
"""
