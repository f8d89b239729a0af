"""Reports without a SQL statement, against plain-Python versions."""

import math
import re
from collections import Counter, defaultdict


from geotally.plans import geo_reports as G, graph_reports as R
from geotally.plans import jobs as J, photo_reports as P
from tests import plain_python as ref
from tests.conftest import data_dir

DIRS = ["sf0.01", "odd"]


def _close(a, b):
    return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))


def test_title_word_count(spark):
    d = data_dir("sf0.01")
    want = Counter()
    for r in ref.table(d, "photos"):
        for field in ("title", "description"):
            text = ref.decode(r[field])
            if text is None:
                continue
            want.update((field, w) for w in ref.words(text) if w != "")
    got = {(r.field, r.word): r.n for r in P.title_word_count(spark, d).collect()}
    assert got == dict(want)


def test_machine_tag_namespaces(spark):
    for name in DIRS:
        d = data_dir(name)
        n, vals, photos = Counter(), defaultdict(set), defaultdict(set)
        for r in ref.table(d, "photos"):
            for p in ref.pieces(r["machine_tags"]):
                t = ref.decode(p)
                if t is None or ":" not in t:
                    continue
                ns, rest = t.split(":", 1)
                if "=" not in rest:
                    continue
                pred, val = rest.split("=", 1)
                if ns == "" or pred == "":
                    continue
                n[(ns, pred)] += 1
                vals[(ns, pred)].add(val)
                photos[(ns, pred)].add(r["photo_id"])
        got = {(r.namespace, r.predicate): (r.n, r.n_values, r.n_photos)
               for r in P.machine_tag_namespaces(spark, d).collect()}
        assert got == {k: (n[k], len(vals[k]), len(photos[k])) for k in n}


def test_capture_device_ranking(spark):
    d = data_dir("sf0.01")
    per = defaultdict(set)
    for r in ref.table(d, "photos"):
        up = r["date_uploaded"]
        if up is None or not re.fullmatch(r"[+-]?[0-9]+", up):
            continue
        import datetime as dt
        year = (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(up))).year
        dev = ref.decode(r["capture_device"])
        if dev:
            per[(year, dev)].add(r["photo_id"])
    by_year = defaultdict(list)
    for (y, dev), ids in per.items():
        by_year[y].append((-len(ids), dev.encode("utf-8"), dev, len(ids)))
    want = {}
    for y, items in by_year.items():
        for rank, (_, _, dev, k) in enumerate(sorted(items)[:10], 1):
            want[(y, rank)] = (dev, k)
    got = {(r.year, r.rank): (r.device, r.n_photos) for r in P.capture_device_ranking(spark, d).collect()}
    assert got == want


def _haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    return 2 * 6371.0088 * math.asin(math.sqrt(min(1.0, a)))


def _valid(lat, lon):
    return (lat is not None and lon is not None and not math.isnan(lat) and not math.isnan(lon)
            and -90 <= lat <= 90 and -180 <= lon <= 180)


def test_landmark_top_tags(spark):
    for name in DIRS:
        d = data_dir(name)
        lms = [r for r in ref.table(d, "landmarks") if _valid(r["latitude"], r["longitude"])]
        per = defaultdict(set)
        for r in ref.table(d, "photos"):
            lat, lon = ref.parse_decimal(r["latitude"]), ref.parse_decimal(r["longitude"])
            if not _valid(lat, lon):
                continue
            near = [m["landmark_id"] for m in lms
                    if _haversine(lat, lon, m["latitude"], m["longitude"]) <= 1.0]
            if not near:
                continue
            tags = {ref.decode(p) for p in ref.pieces(r["user_tags"])} - {None, ""}
            for m in near:
                for t in tags:
                    per[(m, t)].add(r["photo_id"])
        by_lm = defaultdict(list)
        for (m, t), ids in per.items():
            by_lm[m].append((-len(ids), t.encode("utf-8"), t, len(ids)))
        want = {(m, rank): (t, k) for m, items in by_lm.items()
                for rank, (_, _, t, k) in enumerate(sorted(items)[:5], 1)}
        got = {(r.landmark_id, r.rank): (r.tag, r.n_photos) for r in G.landmark_top_tags(spark, d).collect()}
        assert got == want


def _photo_sets(d):
    sets = defaultdict(set)
    for r in ref.table(d, "photos"):
        for p in ref.pieces(r["user_tags"]):
            t = ref.decode(p)
            if t:
                sets[r["photo_id"]].add(t)
    return sets


def test_tag_connected_components(spark):
    d = data_dir("sf0.001")
    sets = _photo_sets(d)
    pair_n = Counter()
    for s in sets.values():
        s = sorted(s)
        pair_n.update((a, b) for i, a in enumerate(s) for b in s[i + 1:])
    parent = {t: t for s in sets.values() for t in s}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for (a, b), k in pair_n.items():
        if k >= 2:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb, key=lambda s: s.encode())] = min(ra, rb, key=lambda s: s.encode())
    comp = {t: find(t) for t in parent}
    members = defaultdict(list)
    for t, c in comp.items():
        members[c].append(t)
    want = {t: (min(members[c], key=lambda s: s.encode()), len(members[c])) for t, c in comp.items()}
    got = {r.tag: (r.component, r.component_size) for r in R.tag_connected_components(spark, d).collect()}
    assert got == want


def test_photo_ingest_job(spark, tmp_path):
    d = data_dir("odd")
    rows = []
    seen = set()
    for r in ref.table(d, "photo_files"):
        key = (r["file_name"], r["arrived_at"], r["content"])
        if key in seen:
            continue
        seen.add(key)
        c = r["content"]
        off = 0
        if c.startswith("\ufeff"):
            c, off = c[1:], 3
        for m in re.finditer(r"([^\r\n]*)(\r\n|\r|\n|$)", c):
            line, term = m.group(1), m.group(2)
            if line == "" and term == "":
                break
            if line != "":
                f = line.split("\t")
                if len(f) == 23 and re.fullmatch(r"[+-]?[0-9]+", f[0]):
                    rows.append((r["file_name"], off, int(f[0]), f[1], f[8],
                                 ref.parse_decimal(f[10]), ref.parse_decimal(f[11])))
            off += len((line + term).encode("utf-8"))
            if term == "":
                break
    got = sorted((r.file_name, r.line_offset, r.photo_id, r.user_nsid, r.user_tags, r.longitude, r.latitude)
                 for r in J.photo_ingest_job(spark, d, str(tmp_path / "ingest")).collect())
    assert got == sorted(rows)
