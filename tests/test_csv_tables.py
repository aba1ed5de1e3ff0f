"""CSV import: headers in any order, text kept as it is, and unreadable rows set aside."""

import datetime as dt
import math

import pytest

from wearcast.sources import MissingColumnsError, csv_tables

# Invented rows, some of them damaged on purpose.
FILES = {
    "telemetry.csv/a.csv": "datetime,machineID,volt,rotate,pressure,vibration\n"
                           "2025-01-31 07:00:00.000000,1,170.123456789012345,NaN,Infinity,-Infinity\n"
                           "unknown,1,1.0,2.0,3.0,4.0\n"
                           "2025-01-31 08:00:00.250000,1,,,,\n",
    "telemetry.csv/b.csv": "vibration,note,pressure,rotate,volt,machineID,datetime\n"
                           "4.5,\"a, \"\"b\"\"\nc\",3.5,2.5,1.5,2,2025-02-01 00:00:00.000000\n"
                           "4.5,x,3.5,high,1.5,2,2025-02-01 01:00:00.000000\n"
                           "4.5,x,3.5\n",
    "errors.csv": "errorID,datetime,machineID\n"
                  "\" Error1, \"\"loud\"\"\nsecond\r\nline é\",2025-01-01 00:00:00.000001,7\n"
                  "\"\",2025-01-01 00:00:00.000000,7\n"
                  "error2,,7\n",
    "maint.csv": "datetime,machineID,comp\n2025-13-01 00:00:00.000000,1,comp1\n",
    "failures.csv": "datetime,machineID,failure\n",
    "machines.csv": "machineID,model,age\n1,model1,\n2,  model2 ,5\n3,model3,old\n",
}


@pytest.fixture
def folder(tmp_path):
    for name, text in FILES.items():
        (tmp_path / "csv" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "csv" / name).write_bytes(text.encode())
    return tmp_path


def test_import(spark, folder):
    rows = csv_tables.import_csv_tables(spark, str(folder / "csv"), str(folder / "out"))
    by_table = {}
    for row in rows.collect():
        by_table.setdefault(row["table"], []).append(row)
    first, empty, other = sorted(by_table["telemetry"], key=lambda r: r.datetime)
    assert first.volt == 170.123456789012345 and math.isnan(first.rotate)
    assert (first.pressure, first.vibration) == (math.inf, -math.inf)
    assert empty.datetime == dt.datetime(2025, 1, 31, 8, 0, 0, 250000) and empty.volt is None
    assert (other.machineID, other.volt, other.rotate, other.pressure, other.vibration) == (2, 1.5, 2.5, 3.5, 4.5)
    assert sorted((r.label or "", r.datetime.microsecond) for r in by_table["errors"]) == [
        ("", 0), (' Error1, "loud"\nsecond\r\nline é', 1)]
    assert {(r.machineID, r.label, r.age, r.datetime) for r in by_table["machines"]} == {
        (1, "model1", None, None), (2, "  model2 ", 5, None)}
    assert "maint" not in by_table and "failures" not in by_table

    counts = {r["table"]: (r.n_imported, r.n_set_aside)
              for r in spark.read.parquet(str(folder / "out" / "import_counts")).collect()}
    assert counts == {"telemetry": (3, 3), "errors": (2, 1), "maint": (0, 1), "failures": (0, 0), "machines": (2, 1)}
    aside = {name: spark.read.parquet(str(folder / "out" / "set_aside" / name)).collect() for name in counts}
    assert {name: len(rows) for name, rows in aside.items()} == {name: n for name, (_, n) in counts.items()}
    assert {(r.reason, r.datetime, r.rotate) for r in aside["telemetry"]} == {
        ("datetime", "unknown", "2.0"), ("rotate", "2025-02-01 01:00:00.000000", "high"), ("number of values", None, None)}
    assert aside["maint"][0].datetime == "2025-13-01 00:00:00.000000"


def test_missing_column_names_the_table_and_writes_nothing(spark, folder):
    (folder / "csv" / "maint.csv").write_text("datetime,machineID\n2025-01-01 00:00:00.000000,1\n")
    with pytest.raises(MissingColumnsError, match="'maint'.*comp"):
        csv_tables.import_csv_tables(spark, str(folder / "csv"), str(folder / "out"))
    assert not (folder / "out").exists()
