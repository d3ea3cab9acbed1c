"""Tests for graph construction, inspection and cleaning."""

from collections import Counter

import pytest

from edgeloom import Graph
from edgeloom.graph import reversed_edges, undirected_edges
from edgeloom.operators import cleaning
from edgeloom.operators.joins import attach_labels, lookup, build_triplets
from edgeloom.sources import schemas
from tests.examples import PERSONS, TIES
from tests.support import (
    collect_multiset,
    collect_by_id,
    create_graph,
    ids,
    table,
    create_edges_df,
)


@pytest.fixture
def social(spark):
    return Graph.from_rows(spark, PERSONS, schemas.PERSONS, TIES, schemas.RELATIONSHIPS)


def test_views_return_rows_unchanged(spark, social):
    social.create_views("people")
    assert collect_multiset(spark.sql("SELECT * FROM people_vertices")) == Counter(
        PERSONS
    )
    assert collect_multiset(spark.sql("SELECT * FROM people_edges")) == Counter(TIES)
    assert all(
        field.nullable for field in [*social.vertices.schema, *social.edges.schema]
    )


def test_show_prints_both_schemas_and_both_tables(social, capsys):
    social.show()
    output = capsys.readouterr().out
    assert "vertices: struct<id:string,name:string,age:int>" in output
    assert "Gabby" in output and "follow" in output


def test_inputs_are_cast_to_declared_schemas(spark):
    vertices_df = table(spark, [("x", 5, 1)], "extra STRING, value BIGINT, id INT")
    graph = Graph.from_rows(spark, vertices_df, schemas.VERTICES, [], schemas.EDGES)
    assert graph.vertices.dtypes == [("id", "bigint"), ("value", "int")]
    assert collect_by_id(graph.vertices, "value") == {1: 5}


@pytest.mark.parametrize("column", ["id", "src", "dst"])
def test_key_columns_are_required(social, column):
    with pytest.raises(ValueError, match=column):
        Graph(social.vertices.drop(column), social.edges.drop(column))


def test_edges_can_be_reversed_and_made_undirected(spark):
    edges_df = create_edges_df(spark, [(1, 2, 5), (1, 2, 6), (3, 3, 0), (None, 1, 0)])
    assert collect_multiset(reversed_edges(edges_df)) == Counter(
        [(2, 1, 5), (2, 1, 6), (3, 3, 0), (1, None, 0)]
    )
    assert collect_multiset(undirected_edges(edges_df)) == Counter([(1, 2), (2, 1)])


def test_dedup_keeps_smallest_value(spark):
    vertices_df = table(
        spark, [(1, 7), (1, 3), (1, None), (2, None), (None, 0)], schemas.VERTICES
    )
    assert collect_multiset(cleaning.dedup_vertices(vertices_df)) == Counter(
        [(1, 3), (2, None)]
    )


def test_dedup_keeps_whole_rows_and_is_idempotent(spark):
    rows = [("a", "Ann", None), ("a", "Bea", 1), ("a", None, 0)]
    deduplicated_df = cleaning.dedup_vertices(table(spark, rows, schemas.PERSONS))
    assert (
        collect_multiset(deduplicated_df)
        == collect_multiset(cleaning.dedup_vertices(deduplicated_df))
        == Counter([("a", "Ann", None)])
    )


def test_fill_missing_vertices_applies_defaults_and_is_idempotent(spark):
    persons_df = table(spark, [("a", "Ann", 30)], schemas.PERSONS)
    relationships_df = table(
        spark,
        [("a", "b", None), ("b", "b", None), ("a", None, None)],
        schemas.RELATIONSHIPS,
    )
    filled_graph = cleaning.fill_missing_vertices(
        Graph(persons_df, relationships_df), {"age": 1}
    )
    assert collect_multiset(filled_graph.vertices) == Counter(
        [("a", "Ann", 30), ("b", None, 1)]
    )
    assert collect_multiset(
        cleaning.fill_missing_vertices(filled_graph).vertices
    ) == collect_multiset(filled_graph.vertices)


def test_duplicate_vertices_do_not_duplicate_edges(spark):
    graph = create_graph(
        spark, [1, 1, 2, None], [(1, 2), (1, 2), (2, 2), (1, 9), (None, 1)]
    )
    assert collect_multiset(cleaning.drop_dangling_edges(graph).edges) == Counter(
        [(1, 2), (1, 2), (2, 2)]
    )


def test_triplets_contain_edge_and_both_endpoints(social):
    persons_by_id = {person[0]: person for person in PERSONS}
    assert collect_multiset(build_triplets(social)) == Counter(
        (persons_by_id[edge[0]], edge, persons_by_id[edge[1]]) for edge in TIES
    )


def test_missing_label_defaults_to_id_and_empty_label_is_preserved(spark):
    labels_df = table(spark, [(1, "A"), (3, "")], schemas.LABELS)
    assert collect_by_id(attach_labels(ids(spark, 1, 2, 3), labels_df), "label") == {
        1: "A",
        2: "2",
        3: "",
    }


def test_lookup_matches_int_and_bigint_join_keys(spark):
    names_df = table(spark, [(1, "one")], "id INT, name STRING")
    assert collect_by_id(lookup(ids(spark, 1, 2), names_df, "id", "left"), "name") == {
        1: "one",
        2: None,
    }
