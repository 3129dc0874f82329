"""CSV files with odd fields load into typed tables; all values are made up for these tests."""

from __future__ import annotations

import os

import pytest

from orrery.jobs.survey import import_survey_csv, survey_csv_profile, survey_summary
from orrery.jobs.weather import import_weather_csv, location_yearly_averages
from orrery.sources.csv_files import year_in_name


def _file(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_weather_files_load_into_tables_that_the_jobs_read(spark, out_dir):
    _file(f"{out_dir}/in/stations.csv", '007,1,10.5,-20\n"a,""b""\nc", 2 ,0,0\n3,3,,5\n4,4,north,5\n')
    _file(f"{out_dir}/in/readings/2007.csv", '007,1,1,31,32\n007,1,1,31,32\n"a,""b""\nc", 2 ,2,30,50.5\n,"",,,\n')
    _file(f"{out_dir}/in/readings/y-2008/part-1234.csv", "007,1,12,24,-40\n007,1,12\n007,1,12,24,-40,9\n007,1,x,24,-40\n")
    _file(f"{out_dir}/in/readings/late.csv", "007,1,1,1,1\n")
    got = import_weather_csv(spark, f"{out_dir}/in/stations.csv", f"{out_dir}/in/readings", f"{out_dir}/tables")
    assert got.dtypes == [("stn", "string"), ("wban", "string"), ("month", "int"), ("day", "int"), ("temp_f", "double"),
                          ("year", "int")]
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        ("007", "1", 1, 31, 32.0, 2007), ("007", "1", 1, 31, 32.0, 2007), ('a,"b"\nc', " 2 ", 2, 30, 50.5, 2007),
        (None, None, None, None, None, 2007), ("007", "1", 12, 24, -40.0, 2008)], key=str)
    assert sorted(r.reason for r in spark.read.parquet(f"{out_dir}/tables/rejected").collect()) == [
        *["fields do not fit the columns"] * 4, "no year in the file's name"]
    assert {r.stn for r in spark.read.parquet(f"{out_dir}/tables/stations.parquet").collect()} == {"007", 'a,"b"\nc'}
    averages = location_yearly_averages(spark, f"{out_dir}/tables").collect()
    assert {(r.year, r.lat, r.temperature, r.readings) for r in averages} == {(2007, 10.5, 0.0, 2), (2008, 10.5, -40.0, 1)}


@pytest.mark.parametrize("path,year", [
    ("s3://b/2005.csv", 2005), ("/in/readings_1999.csv.gz", 1999), ("/in/2010/part-00000-2222.csv", 2010),
    ("/in/year=2011/a.csv", 2011), ("/2012/in/a.csv", None), ("/in/120051.csv", None), ("/2013/2014.csv", 2014)])
def test_year_in_name(spark, path, year):
    assert spark.createDataFrame([(path,)], "p string").select(year_in_name("p").alias("y")).first().y == year


def test_survey_profile_and_types_come_from_the_file(spark, out_dir):
    _file(f"{out_dir}/in/a.csv", "tucaseid,telfs,tesex,teage,t010101,t019999,t050101,t020101,note.1,empty,code,e\n"
                                 '20030100013280,1,1,40,60,120,30,0,"line\nbreak",,007,1e3\n'
                                 "20030100013281,5,2,20,,-1.5,+30,0,,\"\",008,2\n")
    got = survey_csv_profile(spark, f"{out_dir}/in")
    assert got.columns == ["column_name", "position", "is_number", "filled", "mean"]
    facts = {r.column_name: (r.position, r.is_number, r.filled, r["mean"]) for r in got.collect()}
    assert facts["t010101"] == (5, True, 1, 60.0) and facts["t019999"] == (6, True, 2, 59.25)
    assert facts["t050101"] == (7, True, 2, 30.0) and facts["note.1"] == (9, False, 1, None)
    assert facts["empty"] == (10, False, 0, None) and facts["code"] == (11, True, 2, 7.5)
    assert facts["e"] == (12, False, 2, None) and len(facts) == 12
    types = dict(import_survey_csv(spark, f"{out_dir}/in", f"{out_dir}/tables").dtypes)
    assert (types["tucaseid"], types["t019999"], types["code"], types["empty"]) == ("bigint", "double", "string", "string")
    row = survey_summary(spark, f"{out_dir}/tables").first()
    assert (row.working, row.primaryNeeds, row.work) == ("working", 3.0, 0.5)


def test_survey_file_with_a_header_only(spark, out_dir):
    _file(f"{out_dir}/in/a.csv", "a,b\n")
    assert [tuple(r) for r in survey_csv_profile(spark, f"{out_dir}/in").collect()] == [
        ("a", 1, False, 0, None), ("b", 2, False, 0, None)]
