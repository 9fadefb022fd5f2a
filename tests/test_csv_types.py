"""CSV without a declared schema, and filters of the command line. The file is made up for the test."""

from __future__ import annotations

import os
import tempfile

import pytest

from ledgerlens.__main__ import main
from ledgerlens.jobs import league, staff
from ledgerlens.jobs.profile import load_csv_exports
from ledgerlens.sources.csv import column_types, csv_scan, csv_sink, csv_text

TEXT = '''code,price,day,empty,mixed,big
007, 1.5,2024-01-02,,1,9223372036854775808
"12",-2,"a, ""b""
c",NA,x,1
"",3e2,"None","",N/A,<NA>
'''


def _written() -> str:
    path = os.path.join(tempfile.mkdtemp(prefix="csv-types-"), "some.csv")
    with open(path, "w", encoding="utf-8") as out:
        out.write(TEXT)
    return path


def test_types_are_inferred_from_all_fields(spark):
    found = load_csv_exports(spark, {"some": _written()}).orderBy("position").collect()
    assert [tuple(r)[1:] for r in found] == [
        ("code", 1, "bigint", 3, 2), ("price", 2, "double", 3, 3), ("day", 3, "string", 3, 2),
        ("empty", 4, "string", 3, 0), ("mixed", 5, "string", 3, 2), ("big", 6, "double", 3, 2)]
    assert sorted(r.price for r in spark.table("loaded_some").collect()) == [-2.0, 1.5, 300.0]


def test_whole_numbers_and_what_only_looks_like_them(spark):
    fields = {"a": ["+7", " -07 "], "b": ["12.", "3"], "c": ["\t12", "3"], "d": [".5", "1e3"], "e": ["1:2", "3"], "f": ["-", "3"], "g": ["١", "3"]}
    text = spark.createDataFrame(list(zip(*fields.values())), list(fields))
    assert {c: kind for c, kind, *_ in column_types(text)} == {
        "a": "bigint", "b": "double", "c": "string", "d": "double", "e": "string", "f": "string", "g": "string"}


def test_a_large_table_is_written_in_files_that_many_tasks_can_read(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-large-"), "t")
    csv_sink(spark.range(0, 500_000, 1, 1), path)
    back = csv_text(spark, path)
    assert len(back.inputFiles()) == 3 and back.agg({"id": "count"}).first()[0] == 500_000


def test_scan_without_a_schema_is_typed(spark):
    rows = csv_scan(spark, _written()).collect()
    assert [(r.code, r.day) for r in rows] == [(7, "2024-01-02"), (12, 'a, "b"\nc'), (None, None)]


def test_reports_take_a_chosen_slice(spark, small_dir):
    one = league.matches(spark, small_dir).where("winner = team1").first()
    got = league.league_team_slice(spark, small_dir, team=one.team1, seasons=[one.season]).collect()
    assert got != league.league_team_slice(spark, small_dir, team=one.team1, seasons=[]).collect()
    few, more = (staff.staff_sliced_role_rates(spark, small_dir, departments=d).collect() for d in (["?"], None))
    assert not few and more


def test_command_line_refuses_a_filter_the_report_lacks(small_dir):
    with pytest.raises(SystemExit):
        main(["run", "retail_kpis", small_dir, "--team", "Royals"])
