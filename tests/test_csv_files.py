"""CSV inputs: headings, quoted text, repeated heading lines, refused lines."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from curvewise import jobs

# Made up for the test.
MATRIX = '''province,country,lat,lng,12/31/20,1/1/21,1/2/21
,"Korland, South",1.5,2,3,8,6
"Upper ""Bay"" ",Nordia*,,,0,0,4
province,country,lat,lng,12/31/20,1/1/21,1/2/21
Gap,Nordia*,0,0,1,,4
Text,Nordia*,0,0,1,2,n/a
Part,Nordia*,0,0,1,2.5,4
'''
AREAS = '''report_time,area_code,hospitalized_with_symptoms,intensive_care,total_hospitalized,home_isolation,total_positive,positive_change,new_positive,recovered,deaths,total_cases,tests,people_tested,notes_local,notes_en
2020-03-02T17:00:00,A1,,,,,,,,10,,,100,,,"two
lines, ""quoted"""
report_time,area_code,hospitalized_with_symptoms,intensive_care,total_hospitalized,home_isolation,total_positive,positive_change,new_positive,recovered,deaths,total_cases,tests,people_tested,notes_local,notes_en
2020-03-03T17:00:00,A1,,,,,,,,20,,,300,,,
2020-03-04T17:00:00,A1,,,,,,,,,,,500,,,
'''
LOOKUP = 'country,continent\nKorland South,Asia\nNordia*,Europe\nUpper "Bay" ,Europe\n'


def save(folder: str, name: str, text: str) -> str:
    path = Path(folder) / name
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_matrix_file_becomes_dated_rows(spark, scratch_dir):
    out = jobs.import_place_matrix(spark, save(scratch_dir, "m.csv", MATRIX), f"{scratch_dir}/out")
    days = [dt.date(2020, 12, 31), dt.date(2021, 1, 1), dt.date(2021, 1, 2)]
    assert {tuple(r) for r in out.collect()} == {
        *[(None, "Korland, South", "Korland South", d, v) for d, v in zip(days, (3, 8, 6))],
        *[('Upper "Bay" ', "Nordia*", 'Upper "Bay" ', d, v) for d, v in zip(days, (0, 0, 4))]}
    refused = spark.read.parquet(f"{scratch_dir}/out/quarantine")
    assert {(r.province, r.reason) for r in refused.collect()} == {(p, "null_day") for p in ("Gap", "Text", "Part")}


def test_reports_from_files_shift_weeks_and_replace_their_folders(spark, scratch_dir):
    paths = [save(scratch_dir, n, t) for n, t in (("a.csv", AREAS), ("m.csv", MATRIX), ("l.csv", LOOKUP))]
    for _ in range(2):
        rows = jobs.run_reports_from_csv(spark, *paths, week_offset=12, results_root=f"{scratch_dir}/out").collect()
    found = {(r.result, r.name, r.year, r.period, r.measure): r.value for r in rows}
    assert found["query1", "A1", 2020, -2, "avg_recovered"] == 15
    assert found["query1", "A1", 2020, -2, "avg_tests"] == 200
    # The days of both places but their first: 5 and 0; 0 and 4.
    assert found["query2", "Asia", 2021, -11, "max_cases"] == 5
    assert {r.result for r in rows} == {"query1", "query2", "query3_lloyd"}
    assert [r.value for r in spark.read.text(f"{scratch_dir}/out/query1").collect()] == ["((A1,-2),(15.0,200.0))"]
    assert spark.read.parquet(f"{scratch_dir}/out/quarantine/area_reports").count() == 1


def test_matrix_file_of_many_days(spark, scratch_dir):
    """Planning must not take longer and longer with every day heading."""
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=n) for n in range(200)]
    text = ",".join(["province,country,lat,lng", *[f"{d.month}/{d.day}/{d:%y}" for d in days]])
    text += "\n,Korland,1,2," + ",".join(str(n) for n in range(200)) + "\n"
    out = jobs.import_place_matrix(spark, save(scratch_dir, "m.csv", text), f"{scratch_dir}/out")
    assert {(r.date, r.cumulative) for r in out.collect()} == set(zip(days, range(200)))
