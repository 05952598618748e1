"""Column types of CSV files are worked out from all their values."""

import datetime as dt

from encore.sources import column_types, read_inferred, read_text_columns, write_csv

# Made-up values: each column has one value that rules out the type before.
LINES = '''id,big,share,at,seen,note,none
1,3000000000,0.5,2025-03-01 10:00:00,true,"a, b",
-2,4,NaN,2025-03-01T10:00:00.25,False,"two
lines, ""quoted""",
,,,,,,
3,5,7,2025-02-28 00:00:00,true,2025-02-30 00:00:00,
'''


def test_types_of_a_csv_file(spark, tmp_path):
    path = tmp_path / "some.csv"
    path.write_text(LINES)
    found = {r[0]: (r[1], r[2]) for r in column_types(read_text_columns(spark, str(path))).collect()}
    assert found == {
        "id": ("int", 3), "big": ("bigint", 3), "share": ("double", 3), "at": ("timestamp", 3),
        "seen": ("boolean", 3), "note": ("string", 3), "none": ("string", 0),
    }
    rows = read_inferred(spark, str(path)).collect()
    assert rows[1]["note"] == 'two\nlines, "quoted"' and rows[1]["id"] == -2
    assert rows[1]["at"] == dt.datetime(2025, 3, 1, 10, 0, 0, 250000)


def test_a_long_partition_is_written_as_files_for_several_tasks(spark, tmp_path):
    write_csv(spark.range(25).coalesce(1), str(tmp_path / "t"), rows_per_file=10)
    raw = read_text_columns(spark, str(tmp_path / "t"))
    assert len(raw.inputFiles()) == 3
    assert sorted(int(r["id"]) for r in raw.collect()) == list(range(25))
