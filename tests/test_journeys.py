"""Shopper journeys against their reference SQL, also on repeated and null rows."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tidemark.plans import journeys

JOBS = {
    "redeliveries": (journeys.remove_redeliveries, journeys.REMOVE_REDELIVERIES_SQL),
    "funnel": (journeys.purchase_funnel, journeys.PURCHASE_FUNNEL_SQL),
    "attribution": (journeys.purchase_attribution, journeys.PURCHASE_ATTRIBUTION_SQL),
}


@pytest.mark.parametrize("job", JOBS)
def test_same_as_sql(spark, sf_mid, odd_dir, job):
    run, sql = JOBS[job]
    for base in (sf_mid, odd_dir):
        assert_same(run(spark, base), base, sql)


def test_copies_have_their_own_route(spark, sf_mid):
    from tidemark.sources.tables import user_behavior

    rows = user_behavior(spark, sf_mid)
    counts = {r.delivery: r["count"] for r in journeys.delivery_routes(rows).groupBy("delivery").count().collect()}
    assert counts["copy"] > 0 and sum(counts.values()) == rows.count()
