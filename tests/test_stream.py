"""Deliveries that land in parts: the stream's table equals batch ingestion.
All files are invented."""

from __future__ import annotations

import datetime as dt
from corridorlab.streaming import export_stream as st

OLD, NEW = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)
HEADER = "Time; No.; Veh; VehType; Trav.; Delay.; Dist;"
TEXT = ["* a preamble", "", HEADER, *[f"{t}; 1; {t}; 100; 9; 1; 300;" for t in range(5)], "broken; line"]


def lines(name, when, text, first=1):
    return [(name, at, line, when) for at, line in enumerate(text, first)]


def table(spark, rows):
    return spark.createDataFrame(rows, st.EXPORT_LINE_SCHEMA)


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_result_files_in_parts(spark, tmp_path):
    text = ["$VISION", "$RUN:SIMRUN;QLEN", "1;2.5", "2;3.5"]
    whole = lines("a/n.att", NEW, text)
    for batch_id, part in enumerate([whole[2:], whole[:2]]):
        st.ingest_result_batch(table(spark, part), batch_id, str(tmp_path))
    found = {r.line_no: r.fields for r in st.current_result_rows(spark, str(tmp_path)).collect()}
    assert found == {3: {"run_simrun": "1", "qlen": "2.5"}, 4: {"run_simrun": "2", "qlen": "3.5"}}
    assert [r.names for r in st.current_result_headers(spark, str(tmp_path)).collect()] == [["run_simrun", "qlen"]]
