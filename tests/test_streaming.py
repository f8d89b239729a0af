"""Streams over landed files end equal to the batch jobs, across a restart."""

import datetime as dt
import tempfile

import pytest

from geotally.plans import jobs
from geotally.streaming import events as ev
from geotally.streaming import jobs as sj
from tests.conftest import rows_of


def _python_event_stream(d):
    """Arrival batches, the seven-day watermark, daily counts and sessions,
    in plain Python."""
    import re
    from collections import Counter, defaultdict

    from tests import plain_python as ref

    boxes = ref.table(d, "country_boxes")

    def country(lat, lon):
        best = None
        for b in boxes:
            if b["min_lat"] <= lat <= b["max_lat"] and b["min_lon"] <= lon <= b["max_lon"]:
                dist = ((b["centre_lat"] - lat) ** 2 + (b["centre_lon"] - lon) ** 2) ** 0.5
                if best is None or (dist, b["country_id"]) < best[:2]:
                    best = (dist, b["country_id"], b["country"])
        return best[2] if best else None

    batches = defaultdict(set)
    for r in ref.table(d, "photo_files"):
        batches[r["arrived_at"]].add((r["file_name"], r["content"]))
    counts, events, seen_max = Counter(), [], None
    for t in sorted(batches):
        lines = []
        for _, content in batches[t]:
            c = content[1:] if content.startswith("\ufeff") else content
            parts = re.split(r"\r\n|\r|\n", c)
            if parts and parts[-1] == "":
                parts = parts[:-1]
            lines.extend(p.split("\t") for p in parts)
        evs = [(int(f[4]), f) for f in lines if len(f) >= 5 and re.fullmatch(r"[+-]?[0-9]+", f[4])]
        wm = None if seen_max is None else seen_max - 7 * 86400
        batch_max = max((e for e, _ in evs), default=None)
        for e, f in evs:
            if wm is not None and e < wm:
                continue
            events.append((f[1], e))
            if len(f) < 12:
                continue
            lat, lon = ref.parse_decimal(f[11]), ref.parse_decimal(f[10])
            if lat is None or lon is None:
                continue
            c = country(lat, lon)
            if c is None:
                continue
            day = dt.datetime(1970, 1, 1) + dt.timedelta(days=e // 86400)
            for p in ref.pieces(f[8]):
                tag = ref.decode(p)
                if tag is not None:
                    counts[(day, c, tag)] += 1
        if batch_max is not None:
            seen_max = batch_max if seen_max is None else max(seen_max, batch_max)
    sessions = []
    per_user = defaultdict(list)
    for u, e in events:
        per_user[u].append(e)
    for u, es in per_user.items():
        es.sort()
        start, last, n = es[0], es[0], 1
        for e in es[1:]:
            if e - last > 1800:
                sessions.append((u, start, last, n))
                start, n = e, 0
            last, n = e, n + 1
        sessions.append((u, start, last, n))
    return counts, sessions


def _boxes(spark):
    return spark.createDataFrame(
        [(1, "XX", 0.0, 0.0, 2.0, 2.0, 1.0, 1.0)],
        "country_id int, country string, min_lat double, min_lon double, max_lat double, max_lon double, centre_lat double, centre_lon double")


STREAMS = {
    "word_counts": ("corpus_files", lambda s, g, o: sj.word_count_stream(s, g, o), 10),
    "top_tags": ("photo_files", lambda s, g, o: sj.top_tags_by_country_stream(s, g, _boxes(s), o), 1),
    "photos": ("photo_files", lambda s, g, o: sj.photo_ingest_stream(s, g, o), 9),
    "daily_counts": ("photo_files", lambda s, g, o: ev.run_event_stream(s, g, _boxes(s), o) or ev.windowed_tag_counts(s, o), 9),
    "trending": ("photo_files", lambda s, g, o: ev.run_event_stream(s, g, _boxes(s), o) or ev.trending_tags(s, o), 63),
    "sessions": ("photo_files", lambda s, g, o: ev.run_event_stream(s, g, _boxes(s), o) or ev.upload_sessions(s, o), 9),
}


def test_lines_are_late_by_arrival_not_by_batch(spark):
    # Made up for the test: arrival day, event time.
    rows = [(1, 100), (2, 50), (2, 95), (2, 200), (3, 185), (3, 195), (3, None)]
    events = spark.createDataFrame(rows, "arrived_at int, event long").where("event IS NOT NULL")
    assert rows_of(ev.on_time(events, None, 10)) == [(1, 100), (2, 200), (2, 95), (3, 195)]
    assert rows_of(ev.on_time(events, 208, 10)) == [(2, 200)]
