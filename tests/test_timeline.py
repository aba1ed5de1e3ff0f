import pytest

from oracle import assert_same, duck
from wearcast.plans import timeline_queries as q

CASES = [
    ("assemble_timeline", q.assemble_timeline, q.ASSEMBLE_TIMELINE_SQL, ["machineID", "datetime"]),
    ("assemble_timeline_compat", q.assemble_timeline_compat, q.ASSEMBLE_TIMELINE_COMPAT_SQL, None),
    ("collapse_duplicate_keys", q.collapse_duplicate_keys, q.COLLAPSE_DUPLICATE_KEYS_SQL, None),
    ("error_pivot", q.error_pivot, q.ERROR_PIVOT_SQL, None),
    ("maint_pivot", q.maint_pivot, q.MAINT_PIVOT_SQL, None),
    ("table_shapes", q.table_shapes, q.TABLE_SHAPES_SQL, None),
    ("null_timestamp_rows", q.null_timestamp_rows, q.NULL_TIMESTAMP_ROWS_SQL, None),
    ("sensor_range_violations", q.sensor_range_violations, q.SENSOR_RANGE_VIOLATIONS_SQL, None),
    ("duplicate_key_report", q.duplicate_key_report, q.DUPLICATE_KEY_REPORT_SQL, None),
    ("orphan_events", q.orphan_events, q.ORPHAN_EVENTS_SQL, None),
    ("failure_consistency_report", q.failure_consistency_report, q.FAILURE_CONSISTENCY_REPORT_SQL, None),
    ("time_span", q.time_span, q.TIME_SPAN_SQL, None),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,fn,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, folder, name, fn, sql, key):
    d = request.getfixturevalue(folder)
    assert_same(fn(spark, d), duck(d), sql, key=key)


def test_timeline_keys_unique(spark, odd):
    df = q.assemble_timeline(spark, odd)
    assert df.count() == df.select("machineID", "datetime").distinct().count()


def test_missing_columns_guard(spark, odd):
    from wearcast.sources.tables import MissingColumnsError, read_tables, require_columns

    tables = read_tables(spark, odd)
    tables["failures"] = tables["failures"].drop("failure")
    tables["telemetry"] = tables["telemetry"].drop("volt")
    with pytest.raises(MissingColumnsError, match="failures"):
        require_columns(tables)
    assert q.missing_required_columns(spark, odd).count() == 0
