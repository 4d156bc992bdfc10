"""The physical shape of the reports: what a large fact needs from each plan.

Every fact scan reads only the columns a report uses, the fact is aggregated
before it meets any join (so a hub station is folded map-side and the bridge
never fans out raw fact rows), top-k reports keep sort and limit together, and
no plan holds a cartesian product or Python evaluation.
"""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from turnstile.plans import reports
from turnstile.sources.parquet import read_star

REPORTS = ["busiest_stations", "passengers_by_year", "passengers_by_line",
           "passengers_by_network", "interchange_stations", "quarterly_trend",
           "night_tube_analysis"]
FACT_REPORTS = [r for r in REPORTS if r != "interchange_stations"]
FACT = "fact_passenger_entry_exit"


def _children(node):
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


def _walk(node):
    yield node
    for child in _children(node):
        yield from _walk(child)


def _is_fact_scan(node) -> bool:
    # A relation prints its columns, not its path; only the fact has entry_exit_id.
    return node.nodeName() == "LogicalRelation" and "entry_exit_id#" in node.toString()


def _raw_fact_reaches(node) -> bool:
    """True when some path from ``node`` down to a fact scan has no Aggregate."""
    if node.nodeName() == "Aggregate":
        return False
    if _is_fact_scan(node):
        return True
    return any(_raw_fact_reaches(c) for c in _children(node))


def _plans(spark, name):
    return _plans_of(getattr(reports, name)(read_star(spark, data_dir("sf0.01"))))


def _plans_of(df):
    qe = df._jdf.queryExecution()
    return qe.optimizedPlan(), qe.executedPlan().toString()


def _joins_of_raw_facts(logical) -> list[bool]:
    """For every join of the plan, whether unaggregated fact rows reach it."""
    return [any(_raw_fact_reaches(c) for c in _children(n)) for n in _walk(logical) if n.nodeName() == "Join"]


@pytest.mark.parametrize("name", REPORTS)
def test_no_cartesian_product_or_python(spark, name):
    _, physical = _plans(spark, name)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                     "ArrowEvalPython"):
        assert operator not in physical


@pytest.mark.parametrize("name", FACT_REPORTS)
def test_fact_is_aggregated_before_any_join(spark, name):
    logical, _ = _plans(spark, name)
    assert any(_is_fact_scan(n) for n in _walk(logical))
    joins = _joins_of_raw_facts(logical)
    assert joins and not any(joins)


def test_a_join_of_raw_facts_is_noticed(spark):
    star = read_star(spark, data_dir("sf0.01"))
    raw = star.fact.join(star.dim_stations, "station_id").groupBy("station_name").sum("total_entry_exit")
    assert any(_joins_of_raw_facts(_plans_of(raw)[0]))


@pytest.mark.parametrize("name", FACT_REPORTS)
def test_fact_scan_reads_two_columns(spark, name):
    _, physical = _plans(spark, name)
    scans = [line for line in physical.splitlines() if f"{FACT}.parquet" in line]
    assert scans
    key = "date_id" if name in ("passengers_by_year", "quarterly_trend") else "station_id"
    for scan in scans:
        assert f"ReadSchema: struct<{key}:bigint,total_entry_exit:bigint>" in scan


@pytest.mark.parametrize("name", ["busiest_stations", "interchange_stations"])
def test_top_k_keeps_sort_and_limit_together(spark, name):
    _, physical = _plans(spark, name)
    assert "TakeOrderedAndProject" in physical
