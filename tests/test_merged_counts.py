"""Merged tag counts, tag summaries and credits against plain versions."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from geotally.plans import count_reports, jobs
from geotally.streaming.events import _events
from tests import plain_python as ref
from tests.conftest import data_dir


def test_merged_top_tags(spark, small_dir, tmp_path):
    totals = {(r.country, r.token): r.n_total for r in count_reports.tag_totals_upsert(spark, small_dir).collect() if r.country}
    new = Counter((r.country, r.tag) for r in jobs.photo_file_tags(spark, small_dir).collect())
    by_country = defaultdict(list)
    for key in totals.keys() | new.keys():
        by_country[key[0]].append((-(totals.get(key, 0) + new[key]), key[1].encode(), key[1], new[key]))
    want = [(country, tag, -n, n_new, rank) for country, tags in by_country.items()
            for rank, (n, _, tag, n_new) in enumerate(sorted(tags)[:5], 1)]
    got = jobs.merged_top_tags_job(spark, small_dir, f"{tmp_path}/out")
    assert got.columns == ["country", "tag", "n", "n_new", "rank"] and sorted(map(tuple, got.collect())) == sorted(want)
    lines = [line for f in sorted((tmp_path / "out").glob("part-*")) for line in f.read_text(encoding="utf-8").split("\n")[:-1]]
    assert lines == [f"{country}\t{tag}" for country, tag, _, _, _ in sorted(want, key=lambda r: (r[0], r[4]))]
    with pytest.raises(Exception, match="(?i)exists"):
        jobs.merged_top_tags_job(spark, small_dir, f"{tmp_path}/out")


@pytest.mark.parametrize("name, tracked", [("sf0.01", 10_000), ("sf0.01", 3_000), ("odd", 10_000)])
def test_monthly_tags_from_summaries_keep_their_bounds(spark, monkeypatch, name, tracked):
    monkeypatch.setattr(count_reports, "SUMMARY_TAGS", tracked)
    counts = defaultdict(Counter)
    for r in ref.table(data_dir(name), "photos"):
        if r["date_uploaded"] and r["date_uploaded"].isdigit():
            day = dt.datetime.fromtimestamp(int(r["date_uploaded"]), dt.timezone.utc).date()
            counts[day.replace(day=1)].update(t for p in ref.pieces(r["user_tags"]) if (t := ref.decode(p)) is not None)
    listed = defaultdict(dict)
    for r in count_reports.heavy_tags_from_daily_summaries(spark, data_dir(name)).collect():
        listed[r.month][r.tag] = r.n_est
        assert abs(r.n_est - counts[r.month][r.tag]) <= 0.001 * counts[r.month].total()
    for month, tags in counts.items():
        tenth = sorted(tags.values(), reverse=True)[9] if len(tags) > 9 else 0
        assert {t for t, n in tags.items() if n > tenth + 0.002 * tags.total()} <= set(listed[month]) and len(listed[month]) <= 10


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_credits(spark, tmp_path, name):
    want = set()
    for r in ref.table(data_dir(name), "photos"):
        title, author = (t if (t := ref.decode(r[c])) and t.strip(" \t\r\n") else None for c in ("title", "user_nickname"))
        want.add((r["photo_id"], author or r["user_nsid"], title, r["license_name"], r["license_url"], r["page_url"]))
    got = jobs.photo_credits_job(spark, data_dir(name), f"{tmp_path}/out")
    assert set(map(tuple, got.collect())) == want and got.count() == len(want)
    lines, seen = [], set()
    for file in (tmp_path / "out").glob("part-*"):
        own = file.read_text(encoding="utf-8").split("\n")[:-1]
        authors = [line.split("\t")[0].encode() for line in own]
        assert authors == sorted(authors) and not seen & set(authors)
        seen |= set(authors)
        lines += own
    spaced = str.maketrans("\t\r\n", "   ")
    assert sorted(lines) == sorted("\t".join((v or "").translate(spaced) for v in row[1:]) for row in want)


def test_event_times_beyond_any_date_are_no_events(spark):
    lines = "".join("\t".join(["1", "u", "", "", seconds] + [""] * 18) + "\n" for seconds in ("99999999999999", "86400", "x"))
    batch = spark.createDataFrame([("f", dt.datetime(2010, 1, 1), lines)], "file_name string, arrived_at timestamp, content string")
    assert [r.event for r in _events(batch).collect()] == [86400]
