"""Plan shape of the dashboard queries: JVM-only, and no join of two raw fact tables."""

from __future__ import annotations

import pytest

from tests.conftest import data_root
from tests.test_reports_vs_sql import REPORTS


def _children(node):
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


def _raw_fact(node) -> bool:
    """The subtree yields rows of a mention table that no aggregate has grouped yet."""
    if node.nodeName() == "Aggregate":
        return False
    kids = _children(node)
    if not kids:
        return "fetch_date#" in node.output().toString()
    return any(_raw_fact(k) for k in kids)


def _fact_to_fact_joins(node) -> int:
    found = 0
    if node.nodeName() == "Join":
        left, right = _children(node)
        found += int(_raw_fact(left) and _raw_fact(right))
    return found + sum(_fact_to_fact_joins(k) for k in _children(node))


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_dashboard_plan(spark, name):
    df = REPORTS[name](spark, str(data_root() / "sf0.01"))
    qe = df._jdf.queryExecution()
    physical = qe.executedPlan().toString()
    assert "EvalPython" not in physical and "PythonUDF" not in physical
    assert _fact_to_fact_joins(qe.optimizedPlan()) == 0


def test_time_bound_reaches_the_scan(spark):
    df = REPORTS["totals"](spark, str(data_root() / "sf0.01"))
    physical = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(fetch_date), GreaterThanOrEqual(fetch_date," in physical


def test_check_sees_a_literal_double_join(spark):
    from mentionflow.sources.tables import MentionTables

    t = MentionTables.load(spark, str(data_root() / "sf0.01"))
    doubled = (t.assets.join(t.news, "crypto_id", "left").join(t.social, "crypto_id", "left")
               .groupBy(t.assets["crypto_id"]).count())
    assert _fact_to_fact_joins(doubled._jdf.queryExecution().optimizedPlan()) == 1


def test_pages_reach_python_a_few_at_a_time(spark):
    """Pages may be large, so a task must not collect thousands of them for Python."""
    from mentionflow.functions import jsontext

    pages = spark.range(2).selectExpr("CAST('{}' AS BINARY) AS value", "'{}' AS body", "1 AS asset")
    for column in (jsontext.decode_payload(pages.value), jsontext.decode_body(pages.body),
                   jsontext.tag_objects(pages.body, pages.asset)):
        physical = pages.select(column.alias("made"))._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" in physical and "ArrowEvalPython" not in physical
