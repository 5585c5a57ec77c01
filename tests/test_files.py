"""Folders of observation files and raw station text files. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stratus.sources import folder
from stratus.sources.export import read_combined_csv, write_csv
from stratus.sources.folder import files_by_schema, load_observation_folder, parquet_files
from stratus.sources.station_files import ingest_station_files, numbered_lines, read_rejects
from stratus.schemas import COMBINED_SCHEMA
from tests.test_golden import line


def write(folder, path, columns):
    os.makedirs(os.path.dirname(f"{folder}/{path}"), exist_ok=True)
    pq.write_table(pa.table(columns), f"{folder}/{path}")


def test_folder_of_differing_files(spark, scratch_dir):
    job = "3f1c0e52-0000-4000-8000-00000000000a"
    write(scratch_dir, "raw/year=2001/month=2/a.parquet", {"station": ["A"], "day": [3], "element": ["TMAX"], "value_c": [1.5]})
    # Has a year column of nulls, so the folder's year does not count.
    write(scratch_dir, "raw/year=2001/month=2/b.parquet", {"station": ["B"], "year": pa.array([None], pa.int32()), "day": [3], "element": ["TMAX"], "value_c": [2.5]})
    write(scratch_dir, "raw/year=__HIVE_DEFAULT_PARTITION__/c.parquet", {"station": ["C"], "month": ["4"], "day": pa.array([5], pa.int64()), "element": ["PRCP"], "value": [7]})
    write(scratch_dir, f"deep/er/part-00000-{job}-c000.parquet", {"station": ["D"], "year": ["1999.0"], "month": [" 7"], "day": ["x"], "datatype": ["TMIN"], "value": [500.0]})
    write(scratch_dir, f"deep/er/part-00001-{job}-c000.parquet", {"station": ["D"], "year": ["1999"], "month": ["7"], "day": ["9"], "datatype": ["TMIN"], "value": [500.0]})
    write(scratch_dir, "w.parquet", {"station": ["E"], "year": [2020], "month": [1], "day": [2], "TMAX": [9.0], "PRCP": [None], "windspeed": [3.0]})
    with open(f"{scratch_dir}/raw/notes.txt", "w") as f:
        f.write("not data")
    expected = [
        ("A", 2001, 2, 3, "TMAX", 1.5, None),
        ("B", None, 2, 3, "TMAX", 2.5, None),
        ("C", None, 4, 5, "PRCP", 7.0, None),
        ("D", 1999, 7, 9, "TMIN", 10.0, None),
        ("D", 1999, 7, None, "TMIN", 10.0, None),
        ("E", 2020, 1, 2, "TMAX", 9.0, 3.0),
    ]
    assert sorted(map(tuple, load_observation_folder(spark, scratch_dir).collect()), key=str) == sorted(expected, key=str)
    assert {r.station for r in load_observation_folder(spark, scratch_dir, series="here").collect()} == {"here"}
    groups = {tuple(os.path.basename(f) for f in files) for _, files in files_by_schema(spark, parquet_files(spark, scratch_dir))}
    assert (f"part-00000-{job}-c000.parquet", f"part-00001-{job}-c000.parquet") in groups and len(groups) == 5


def test_schemas_of_many_files_are_inferred_once(spark, scratch_dir, monkeypatch):
    for n in range(90):
        write(scratch_dir, f"year={n}/{n}.parquet", {"station": ["A"], "day": [1], "element": ["TMAX"], ("value", "value_c", "windspeed")[n % 3]: [n if n % 2 else n / 2]})
    inferred = []
    read = folder._read

    def counted(spark, files, schema=None):
        inferred.append(files)
        return read(spark, files, schema)

    monkeypatch.setattr(folder, "_read", counted)
    groups = files_by_schema(spark, parquet_files(spark, scratch_dir))
    assert sorted(len(files) for _, files in groups) == [15] * 6 and len(inferred) == 6
    for schema, files in groups:
        assert {pq.read_schema(f.removeprefix("file:")).names[3] for f in files} == {schema.names[3]}


def test_folder_without_stations_or_files(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/empty")
    assert load_observation_folder(spark, f"{scratch_dir}/empty").columns == ["station", "year", "month", "day", "element", "value_c", "windspeed"]
    assert load_observation_folder(spark, f"{scratch_dir}/empty").isEmpty()
    write(scratch_dir, "city/x.parquet", {"year": [2020], "month": [1], "day": [2], "TMAX": [9.0]})
    assert [r.station for r in load_observation_folder(spark, f"{scratch_dir}/city").collect()] == [None]
    assert [r.station for r in load_observation_folder(spark, f"{scratch_dir}/city", series="Boston").collect()] == ["Boston"]
    write(scratch_dir, "other/x.parquet", {"a": [1]})
    with pytest.raises(ValueError, match="x.parquet"):
        load_observation_folder(spark, f"{scratch_dir}/other")


def land_text(folder, name, text):
    os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
    with open(f"{folder}/{name}", "w", newline="") as f:
        f.write(text)


def test_line_numbers_of_split_files(spark, scratch_dir):
    texts = {f"all/s +{n}.dly": [f"{n} {i} " + "x" * (i * 7 % 50) for i in range(400 * n)] for n in (1, 2, 5)}
    texts["all/gaps.dly"] = ["", "a", "", "\r", "b\rc", "é"]
    for name, lines in texts.items():
        land_text(scratch_dir, name, "".join(x + ("\r\n" if i % 3 else "\n") for i, x in enumerate(lines)))
    land_text(scratch_dir, "all/readme.txt", "no station file")
    conf = {"spark.sql.files.maxPartitionBytes": "3000b", "spark.sql.files.openCostInBytes": "100b"}
    before = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        rows = numbered_lines(spark, scratch_dir).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    found = {}
    for r in rows:
        found.setdefault(r.file_name, {})[r.line_no] = r.line
    texts["all/gaps.dly"][3] = ""
    assert found == {name: dict(enumerate(lines, 1)) for name, lines in texts.items()}


def test_station_files_with_flags_and_rejects(spark, scratch_dir):
    def slots(*first):
        return "".join(first).ljust(31 * 8) if len(first) == 31 else "".join(first) + "-9999   " * (31 - len(first))

    head = "USW00014739202002"
    texts = [
        head + "TMAX" + slots("  217  7", "  -55XI ", "-9999   ", "    x   "),
        "",
        head + "PRCP" + slots("   25T 7") + "\r",
        line(month="13"),
        head + "SNOW" + slots("   25   ") [: 31 * 8 - 3],
        head + "WT01" + slots(*["    1   "] * 31),
    ]
    land_text(scratch_dir, "in/ghcnd_all/A.dly", "".join(x + "\n" for x in texts))
    rows = ingest_station_files(spark, f"{scratch_dir}/in", f"{scratch_dir}/out").orderBy("line_no", "date").collect()

    def row(line_no, day, element, value, amount, *flags):
        return ("ghcnd_all/A.dly", line_no, "USW00014739", dt.date(2020, 2, day), element, value, amount, *flags)

    assert [tuple(r) for r in rows[:4]] == [
        row(1, 1, "TMAX", 217, 21.7, None, None, "7"), row(1, 2, "TMAX", -55, -5.5, "X", "I", None),
        row(3, 1, "PRCP", 25, 2.5, "T", None, "7"), row(5, 1, "SNOW", 25, 25.0, None, None, None),
    ]
    # February has 29 days in 2020; the two slots behind them are no dates.
    assert [tuple(r) for r in rows[4:]] == [row(6, d, "WT01", 1, 1.0, None, None, None) for d in range(1, 30)]
    assert [(r.file_name, r.line_no, r.reason) for r in read_rejects(spark, f"{scratch_dir}/out").orderBy("line_no").collect()] == [
        ("ghcnd_all/A.dly", 2, "blank"), ("ghcnd_all/A.dly", 4, "bad_month")]
    mm = ingest_station_files(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", divisors={"PRCP": 100})
    assert {(r.element, r.amount) for r in mm.where("line_no < 5 AND value > 0").collect()} == {("TMAX", 217.0), ("PRCP", 0.25)}
    os.makedirs(f"{scratch_dir}/none")
    assert ingest_station_files(spark, f"{scratch_dir}/none", f"{scratch_dir}/out").isEmpty()


def test_csv_keeps_blanks(spark, scratch_dir):
    row = (" S1 ", dt.datetime(2020, 1, 2), 2020, 1, 2, None, 1.0, None, "Above", None, None, None, None, None, None)
    table = spark.createDataFrame([row], COMBINED_SCHEMA)
    assert write_csv(table, f"{scratch_dir}/csv") == 1
    assert [tuple(r) for r in read_combined_csv(spark, f"{scratch_dir}/csv").collect()] == [row]
