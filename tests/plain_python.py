"""Plain-Python versions of the rules, for brute-force comparison on small
tables.  They read the tables with pyarrow and follow the rules line by line."""

from __future__ import annotations

import re

from urllib.parse import unquote_to_bytes

import pyarrow.parquet as pq

WS = re.compile(r"[ \t\n\x0b\f\r]+")
MALFORMED = re.compile(r"%(?![0-9A-Fa-f]{2})")
DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def table(d: str, name: str) -> list[dict]:
    return pq.read_table(f"{d}/{name}.parquet").to_pylist()


def words(line: str) -> list[str]:
    r = re.sub(r"[ \t\n\x0b\f\r]+$", "", line)
    if line != "" and r == "":
        return []
    return WS.split(r)


def pieces(s):
    if s is None:
        return []
    r = s.rstrip(",")
    if s != "" and r == "":
        return []
    return r.split(",")


def decode(s):
    if s is None or MALFORMED.search(s):
        return None
    return unquote_to_bytes(s.replace("+", " ")).decode("utf-8", errors="replace")


def file_lines(d: str, name: str) -> list[tuple[str, str]]:
    seen, out = set(), []
    for r in table(d, name):
        key = (r["file_name"], r["arrived_at"], r["content"])
        if key in seen:
            continue
        seen.add(key)
        c = r["content"]
        if c.startswith("\ufeff"):
            c = c[1:]
        parts = re.split(r"\r\n|\r|\n", c)
        if parts and parts[-1] == "":
            parts = parts[:-1]
        out.extend((r["file_name"], p) for p in parts)
    return out


def parse_decimal(s):
    if s is None:
        return None
    t = s.strip(" ")
    return float(t) if DECIMAL.fullmatch(t) else None
