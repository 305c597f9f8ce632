"""Connected components.  All links are made up for the test."""

from __future__ import annotations

from tarmac.operators.components import _split_complete, connected_components

# Complete: 2-1, 3-1.  Not: 12 has two smaller neighbours; 21 lies between 22 and 20.
LINKS = [(2, 1), (3, 1), (12, 10), (12, 11), (13, 11), (22, 21), (21, 20), (23, 20)]


def test_groups_complete_from_the_start_are_set_aside(spark):
    complete, others = _split_complete(spark.createDataFrame(LINKS, "a long, b long"))
    assert {tuple(r) for r in complete.collect()} == {(2, 1), (3, 1)}
    assert {tuple(r) for r in others.collect()} == set(LINKS[2:])


def test_every_node_gets_the_smallest_it_can_reach(spark):
    turned = spark.createDataFrame([(b, a) if a % 2 else (a, b) for a, b in [*LINKS, (2, 1), (5, 5)]], "a long, b long")
    found = sorted(tuple(r) for r in connected_components(turned).collect())
    assert found == [(n, 1) for n in (1, 2, 3)] + [(n, 10) for n in (10, 11, 12, 13)] + [(n, 20) for n in (20, 21, 22, 23)]
