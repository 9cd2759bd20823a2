"""Steps that work on rows once, or only on those that can change the result."""

from __future__ import annotations

from flightlens.operators.graph import connected_components
from flightlens.plans import reports


def test_revenue_share_works_out_the_travel_features_once(spark, capsys):
    rows = [(f"c{i:02d}", float(i)) for i in range(20)] + [("c99", None)]
    travel = spark.createDataFrame(rows, "cust_id string, cmsum_rev_tvl_p1y double")
    out = reports.customer_revenue_share(travel)
    capsys.readouterr()
    out.explain(extended=True)
    assert "cmsum_rev_tvl_p1y" not in capsys.readouterr().out  # all is read from the stored ranks
    found = {r.decile: (r.n_customers, r.revenue, r.revenue_share) for r in out.collect()}
    assert len(found) == 10
    assert found[1] == (2, 37.0, 37.0 / 190.0)
    assert found[10] == (2, 1.0, 1.0 / 190.0)


def test_components_keep_members_of_groups_of_one(spark):
    links = [("a", "p"), ("b", "p"), ("b", "q"), ("c", "q"), ("d", "r"), ("d", "r"), ("e", None), (None, "r"), ("c", "s")]
    edges = spark.createDataFrame(links, "member string, team string")
    found = {r.member: r.component for r in connected_components(edges, "member", ["team"]).collect()}
    assert found == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "e"}
    alone = connected_components(edges.where("member = 'd'"), "member", ["team"])
    assert [tuple(r) for r in alone.collect()] == [("d", "d")]
