"""Round trip: tables written by Python's csv module parse back to the same fields."""

from __future__ import annotations

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tarmac.sources import landing as source

ROOT = "landing/flight_events/"

# Field text drawn from characters that stress CSV quoting (made up for the test).
FIELD = st.one_of(
    st.text(alphabet=st.sampled_from(list('ab ,"\n\r\tZé ø7-')), max_size=8),
    st.sampled_from(["NA", "#N/A", "", " padded ", '"', '""']),
)
NAME = st.text(alphabet=st.sampled_from(list("abcxyz_")), min_size=1, max_size=5)


@st.composite
def csv_file(draw):
    names = draw(st.lists(NAME, min_size=1, max_size=5, unique=True))
    rows = draw(st.lists(st.lists(FIELD, min_size=len(names), max_size=len(names)), max_size=6))
    # A one-column row of "" is written as a blank line, which readers skip.
    rows = [r for r in rows if not (len(r) == 1 and r[0] == "")]
    terminator = draw(st.sampled_from(["\n", "\r\n"]))
    buf = io.StringIO()
    writer = csv.writer(buf, lineterminator=terminator)
    writer.writerow(names)
    writer.writerows(rows)
    text = buf.getvalue()
    if draw(st.booleans()):
        text = text[: -len(terminator)]
    if draw(st.booleans()):
        text = "\ufeff" + text
    return names, rows, text


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(csv_file(), min_size=1, max_size=25))
def test_written_tables_parse_back(spark, files):
    objects = [
        (f"{ROOT}2024-01-15/f{i:03d}.csv", len(text.encode()), text) for i, (_, _, text) in enumerate(files)
    ]
    df = spark.createDataFrame(objects, "object_key string, size_bytes bigint, body string")
    parsed = {r["object_key"]: r for r in source.parse_files(source.landing_csv_files(df)).collect()}
    for i, (names, rows, _) in enumerate(files):
        got = parsed[f"{ROOT}2024-01-15/f{i:03d}.csv"]
        assert list(got["header"]) == names
        assert [list(x) for x in got["rows"]] == rows
        assert got["has_overlong_row"] is False
