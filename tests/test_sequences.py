"""Sessions and consecutive pairs where one moment of one user dominates."""

import random

from geotally.operators.sequences import consecutive_pairs, session_starts


def _items(spark):
    draw = random.Random(5)
    rows = [("bulk", 1000, i) for i in range(3000)]  # a default date
    rows += [(f"u{draw.randrange(5)}", draw.randrange(400_000), i) for i in range(600)] + [("bulk", 1500, 9), ("bulk", 4000, 9)]
    return sorted(set(rows)), spark.createDataFrame(sorted(set(rows)), "user string, t long, id long")


def test_sessions(spark):
    rows, items = _items(spark)
    want, before, start = {}, None, None
    for user, t, _ in rows:
        if before is None or before[0] != user or t - before[1] > 1800:
            start = t
        want[user, t], before = start, (user, t)
    got = session_starts(items, "user", "t", 1800).collect()
    assert sorted((r.user, r.t, r.id) for r in got) == rows
    assert all(r.session_start == want[r.user, r.t] for r in got)


def test_consecutive_pairs(spark):
    rows, items = _items(spark)
    got = consecutive_pairs(items, "user", ["t", "id"], ["id"]).collect()
    assert sorted((r.user, r.prev_id, r.id) for r in got) == sorted(
        (a[0], a[2], b[2]) for a, b in zip(rows, rows[1:]) if a[0] == b[0])
