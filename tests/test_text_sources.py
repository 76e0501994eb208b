"""Text readers: round trips of real tables through text files, and the parsing rules."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from corvid.sources import text
from corvid.sources.tables import PEOPLE, read_table
from tests.conftest import assert_same_rows


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="corvid-text-")


def _write_lines(lines: list[str], encoding: str = "utf-8") -> str:
    folder = _fresh()
    with open(os.path.join(folder, "part-0.txt"), "w", encoding=encoding, newline="\n") as fh:
        fh.write("\n".join(lines) + "\n")
    return folder


def test_read_lines_keeps_blank_lines(spark):
    path = _write_lines(["a b", "", "  ", "c"])
    assert [r.value for r in text.read_lines(spark, path).collect()] == ["a b", "", "  ", "c"]


def test_people_round_trip_strict(spark, sf001):
    people = read_table(spark, sf001, "people").dropna()
    folder = _fresh()
    people.select(F.concat_ws(",", *[F.col(c).cast("string") for c in PEOPLE.fieldNames()])).write.text(
        f"{folder}/people"
    )
    fields = [("person_id", "bigint"), ("name", "string"), ("age", "int"), ("num_friends", "int")]
    back = text.parse_delimited(text.read_lines(spark, f"{folder}/people"), ",", fields)
    assert_same_rows(back, people.toPandas())


def test_strict_parse_fails_on_bad_field(spark):
    path = _write_lines(["1,Ada,x,3"])
    fields = [("person_id", "bigint"), ("name", "string"), ("age", "int"), ("num_friends", "int")]
    with pytest.raises(Exception):
        text.parse_delimited(text.read_lines(spark, path), ",", fields).collect()
    short = _write_lines(["1,Ada"])
    with pytest.raises(Exception):
        text.parse_delimited(text.read_lines(spark, short), ",", fields).collect()


def test_permissive_csv_nulls_bad_fields_and_ignores_extra(spark):
    path = _write_lines(["1,Ada,x,3", "2,Bo,30,4,extra"])
    rows = text.read_csv(spark, path, PEOPLE).orderBy("person_id").collect()
    assert rows[0].age is None and rows[0].num_friends == 3
    assert (rows[1].age, rows[1].num_friends) == (30, 4)


def test_inferred_csv_names_columns(spark):
    path = _write_lines(["1,Ada,34,120", "2,Bo,19,3"])
    df = text.read_csv_inferred(spark, path, ["person_id", "name", "age", "num_friends"])
    assert df.columns == ["person_id", "name", "age", "num_friends"]
    assert dict(df.dtypes)["age"] == "int"


@pytest.mark.parametrize("sep", ["\t", "::"])
def test_ratings_round_trip(spark, sf0001, sep):
    ratings = read_table(spark, sf0001, "ratings").dropna()
    folder = _fresh()
    ratings.write.option("sep", sep).csv(f"{folder}/r")
    assert_same_rows(text.read_ratings(spark, f"{folder}/r", sep), ratings.toPandas())


def test_titles_latin1_and_later_duplicate_wins(spark):
    # Made-up catalogue lines: a repeated id, a line with no title, accented text.
    path = _write_lines(["1|Café Nine|x", "2|", "1|Second take|y", "3|Plain"], encoding="latin-1")
    got = {r.item_id: r.title for r in text.read_titles(spark, path).collect()}
    assert got == {1: "Second take", 3: "Plain"}
    assert text.read_titles(spark, _write_lines(["5|Café|"], "latin-1")).first().title == "Café"


def test_titles_utf8_lenient(spark):
    folder = _fresh()
    with open(os.path.join(folder, "t.txt"), "wb") as fh:
        fh.write(b"7::Bad \xff byte::z\n8::Fine::z\n")
    got = {r.item_id: r.title for r in text.read_titles(spark, folder, sep="::", encoding="UTF-8").collect()}
    assert got[8] == "Fine" and "�" in got[7]


def test_node_names_quotes(spark):
    path = _write_lines(['1 "A B"', "3 bare"])
    strict = [(r.node_id, r.name) for r in text.read_node_names(spark, path).collect()]
    loose = sorted((r.node_id, r.name) for r in text.read_node_names(spark, path, require_quotes=False).collect())
    assert strict == [(1, "A B")]
    assert loose == [(1, "A B"), (3, "bare")]


def test_adjacency_round_trip(spark, sf001):
    from corvid.operators import graph

    links = read_table(spark, sf001, "hero_links")
    valid = graph.parse_lines(links).filter("valid")
    folder = _fresh()
    valid.select("line").write.text(f"{folder}/adj")
    edges = text.to_edges(text.read_adjacency(spark, f"{folder}/adj"))
    assert_same_rows(edges, graph.edges(links).toPandas())


def test_labeled_points_label_first(spark):
    path = _write_lines(["0.55,-0.45", "1.5,2.0", ",3"])
    rows = text.read_labeled_points(spark, path).orderBy("label").collect()
    assert [(r.label, r.features[0]) for r in rows] == [(0.55, -0.45), (1.5, 2.0)]
