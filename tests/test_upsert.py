"""Landing count batches into the totals store in any order, any number of times."""

import datetime as dt
import itertools
import os
import tempfile

from geotally.operators.upsert import apply_landings, latest_landings, totals

T = dt.datetime(2014, 1, 1)
SCHEMA = "batch_id long, kind string, country string, token string, n long, landed_at timestamp"


def _landings(spark):
    first = [(1, "tag", "AA", "x", 2, T), (1, "tag", "AA", "x", 1, T), (2, "tag", "BB", "", 5, T)]
    again = [(1, "tag", "AA", "y", 7, T + dt.timedelta(days=3))]   # re-landing of batch 1
    third = [(3, "tag", "AA", "x", 4, T + dt.timedelta(days=1))]
    return [spark.createDataFrame(rows, SCHEMA) for rows in (first, again, third)]


def test_apply_landing_any_order(spark):
    landings = _landings(spark)
    union = landings[0].unionByName(landings[1]).unionByName(landings[2])
    want = sorted(tuple(r) for r in totals(latest_landings(union), ["country", "token"]).collect())
    assert want == [("AA", "x", 4, 1), ("AA", "y", 7, 1), ("BB", "", 5, 1)]
    for order in itertools.permutations(range(3)):
        store = os.path.join(tempfile.mkdtemp(prefix="geotally-store-"), "store")
        deliveries = [landings[i] for i in [*order, order[0]]]          # the first landing applied twice
        got = sorted(tuple(r) for r in apply_landings(spark, store, deliveries, ["country", "token"]).collect())
        assert got == want, order
