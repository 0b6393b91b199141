"""Summary-export parsing and incident digests, on hand-built exports and against a plain-Python reading."""

import csv
import datetime as dt
import io
import os
from decimal import Decimal

import pytest
from rowcheck.sources import summary_csv


def lines_df(spark, files: dict[str, str]):
    rows = []
    for name, text in files.items():
        for i, line in enumerate(text.split("\n"), start=1):
            rows.append((name, i, line))
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


# An export made up for the test: two dates out of order, and a tie that the earlier line wins.
SAMPLE = (
    "business_date,violation_reasons,violation_count\n"
    "2025-04-03,QUANTITY_SPIKE,17\n"
    "2025-04-02,LATE_EVENT_TIME,8\n"
    "2025-04-03,MISSING_REQUIRED_FIELDS,17\n"
    "2025-04-03,NEGATIVE_PRICE,40\n"
    "2025-04-02,QUANTITY_SPIKE,2"
)


@pytest.fixture(scope="module")
def sample(spark):
    # Made-up export files for the test, including one without a recognised reason column.
    lines = lines_df(
        spark,
        {
            "sample.csv": SAMPLE,
            "rule_cnt.csv": 'Rule,CNT\n"late_event_time, NEGATIVE_PRICE",7\nMISSING_REQUIRED_FIELDS,9\n',
            "no_reason.csv": "business_date,rule_name,total\n2026-01-01,NEGATIVE_PRICE,3",
            "kpis.csv": "BUSINESS_DATE,Violation_Reasons,Violation_Count,Total_Events\n2026-01-02,NEGATIVE_PRICE,,100\n2026-01-02,QUANTITY_SPIKE,5,100",
        },
    )
    return lines, summary_csv.accepted_files(lines), summary_csv.load_summary_rows(lines)


def _python_load(lines):
    """Plain-Python reading of the exports with the csv module."""
    by_file = {}
    for name, no, line in lines:
        by_file.setdefault(name, []).append((no, line))
    out = {}
    for name, numbered in by_file.items():
        numbered.sort()
        header = [h.strip().lower() for h in next(csv.reader(io.StringIO(numbered[0][1])))]
        pick = lambda names: next((header.index(n) for n in names if n in header), None)
        r, c = pick(summary_csv.REASON_ALIASES), pick(summary_csv.COUNT_ALIASES)
        if r is None or c is None:
            continue
        for no, line in numbered[1:]:
            if not line.strip():
                continue
            fields = next(csv.reader(io.StringIO(line)))
            count = fields[c].strip() if c < len(fields) else ""
            out[(name, no)] = (fields[r], int(count) if count else None)
    return out


def test_read_export_files_round_trip(spark, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    (folder / "a.csv").write_text(SAMPLE + "\n")
    lines = summary_csv.read_export_lines(spark, str(folder))
    rows = summary_csv.load_summary_rows(lines).collect()
    assert sorted((r["line_no"], r["reason"], r["violation_count"]) for r in rows) == [
        (2, "QUANTITY_SPIKE", 17),
        (3, "LATE_EVENT_TIME", 8),
        (4, "MISSING_REQUIRED_FIELDS", 17),
        (5, "NEGATIVE_PRICE", 40),
        (6, "QUANTITY_SPIKE", 2),
    ]


def test_large_exports_are_numbered_across_blocks(spark, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    files = {"a.csv": [f"{k}," + "x" * (k % 90) for k in range(900)], "b.csv": ["", "one", ""], "c.csv": [], "d.csv": ["ü" * 5000, "last"]}
    for name, lines in files.items():
        end = "\r\n" if name == "b.csv" else "\n"
        (folder / name).write_bytes("".join(line + end for line in lines).encode())
    sizes = {"spark.sql.files.maxPartitionBytes": "3000", "spark.sql.files.openCostInBytes": "10"}
    before = {key: spark.conf.get(key) for key in sizes}
    try:
        for key, value in sizes.items():
            spark.conf.set(key, value)
        assert spark.read.text(str(folder)).rdd.getNumPartitions() > 10
        rows = summary_csv.read_export_lines(spark, str(folder)).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    got = sorted((os.path.basename(r.file_name), r.line_no, r.line) for r in rows)
    assert got == [(name, k, line) for name, lines in files.items() for k, line in enumerate(lines, 1)]
