"""A plain-Python statement of the landing-area rules, used as the brute-force check.

It parses every body with Python's ``csv`` module and computes each report with
dictionaries and loops, one object at a time.  It is slow and only meant for
the small test tables.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

ROOT = "landing/flight_events/"
NULLS = {
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "#N/A", "#N/A N/A", "#NA", "<NA>", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
}
UTC = dt.timezone.utc


def load_objects(folder: str) -> list[dict]:
    return pq.read_table(f"{folder}/landing_objects.parquet").to_pylist()


def listing(obj: dict) -> dict:
    key = obj["object_key"]
    name = key.rsplit("/", 1)[-1]
    folder = None
    if key.startswith(ROOT):
        rel = key[len(ROOT):]
        folder = rel.rsplit("/", 1)[0] if "/" in rel else ""
    ds = None
    if folder is not None and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", folder):
        try:
            ds = dt.date.fromisoformat(folder)
        except ValueError:
            ds = None
    hidden = name.startswith("_") or name.startswith(".")
    not_csv = not name.endswith(".csv")
    empty = obj["size_bytes"] <= 0
    is_csv = folder is not None and not hidden and not not_csv and not empty
    reason = None
    if hidden:
        reason = "hidden"
    elif not_csv:
        reason = "not_csv"
    elif empty:
        reason = "empty"
    elif ds is None:
        reason = "no_day_folder"
    return {**obj, "file_name": name, "folder": folder, "ds": ds, "is_csv": is_csv, "reason": reason}


def parse(body: str) -> tuple[list[str], list[list[str]]]:
    if body.startswith("\ufeff"):
        body = body[1:]
    rows = [r for r in csv.reader(io.StringIO(body, newline="")) if r != []]
    return (rows[0], rows[1:]) if rows else ([], [])


def unique(names: list[str]) -> list[str]:
    out = []
    for i, n in enumerate(names):
        seen = names[:i].count(n)
        out.append(f"{n}.{seen}" if seen else n)
    return out


def record_map(columns: list[str], values: list[str]) -> dict:
    return {c: (values[i] if i < len(values) and values[i] not in NULLS else None) for i, c in enumerate(columns)}


def files(folder: str) -> list[dict]:
    """Every landing CSV file with its parse."""
    out = []
    for obj in load_objects(folder):
        f = listing(obj)
        if not f["is_csv"]:
            continue
        header, recs = parse(f["body"])
        f["header"] = header
        f["columns"] = unique(header)
        f["records"] = recs
        f["overlong"] = any(len(r) > len(header) for r in recs)
        out.append(f)
    return out


def readable_records(folder: str, dated_only: bool = True):
    for f in files(folder):
        if f["overlong"] or (dated_only and f["ds"] is None):
            continue
        for i, r in enumerate(f["records"], start=1):
            yield f, i, record_map(f["columns"], r)


# ------------------------------------------------------------------ typing

INT = re.compile(r"[+-]?[0-9]+")
DEC = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
BOOLS = {"True", "False", "TRUE", "FALSE", "true", "false"}


def is_long(v: str) -> bool:
    return bool(INT.fullmatch(v)) and -(2**63) <= int(v) < 2**63


def infer(values: list[str]) -> str:
    vals = [v for v in values if v is not None]
    if not vals:
        return "string"
    if all(is_long(v) for v in vals):
        return "long"
    if all(is_long(v) or DEC.fullmatch(v) for v in vals):
        return "double"
    if all(v in BOOLS for v in vals):
        return "boolean"
    return "string"


def as_int(v, bits):
    if v is None or not INT.fullmatch(v):
        return None
    n = int(v)
    return n if -(2 ** (bits - 1)) <= n < 2 ** (bits - 1) else None


def as_sched(v):
    if v is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", v):
        return None
    try:
        return dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC)
    except ValueError:
        return None


def as_iso(v):
    if v is None or not re.fullmatch(
        r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})", v
    ):
        return None
    try:
        return dt.datetime.fromisoformat(v.replace("Z", "+00:00")).astimezone(UTC)
    except ValueError:
        return None


EVENT = [
    ("event_id", lambda v: as_int(v, 64)),
    ("flight_no", str),
    ("dep_airport", str),
    ("arr_airport", str),
    ("sched_dep", as_sched),
    ("event_time", as_iso),
    ("status", str),
    ("delay_min", lambda v: as_int(v, 32)),
    ("pax", lambda v: as_int(v, 32)),
    ("aircraft", str),
    ("gate", str),
    ("note", str),
    ("source_system", str),
]


def events(folder: str) -> list[tuple]:
    out = []
    for f, no, m in readable_records(folder):
        row = [f["ds"], f["object_key"], no]
        for name, conv in EVENT:
            v = m.get(name)
            row.append(None if v is None else conv(v))
        out.append(tuple(row))
    return out


def event_dicts(folder: str) -> list[dict]:
    names = ["ds", "object_key", "record_no"] + [n for n, _ in EVENT]
    return [dict(zip(names, e)) for e in events(folder)]


def group(rows, key):
    out = defaultdict(list)
    for r in rows:
        out[key(r)].append(r)
    return out


def utc_day(t: dt.datetime | None):
    return None if t is None else t.astimezone(UTC).date()


def counter(items) -> Counter:
    return Counter(items)
