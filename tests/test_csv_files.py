"""Reading folders of CSV files that were written in different ways."""

import pytest
from pyspark.sql import functions as F

from tabforge.sources.csv_files import read_csv_folder

# Made-up records with everything that CSV files tend to lose.
FIRST = 'id,name,at,size\n1,"a, ""b""",2024-01-02 03:04:05.123456,0.1\n2,"",,1e-300\n3,,2024-01-01 00:00:00,\n'
SECOND = 'size,name,id\r\n7," two\nlines\\",4\r\n,Ünï ,5\r\n'
ROWS = [(1, 'a, "b"', "2024-01-02 03:04:05.123456", 0.1), (2, "", None, 1e-300),
        (3, None, "2024-01-01 00:00:00", None), (4, " two\nlines\\", None, 7.0), (5, "Ünï ", None, None)]
SCHEMA = "id int, name string, at timestamp_ntz, size double"


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "first.csv").write_bytes(FIRST.encode())
    (tmp_path / "second.csv").write_bytes(SECOND.encode())
    (tmp_path / "empty.csv").write_bytes(b"")
    return str(tmp_path)


@pytest.mark.parametrize("schema", [SCHEMA, None])
def test_fields_follow_their_own_header(spark, folder, schema):
    got = read_csv_folder(spark, folder, schema)
    assert dict(got.dtypes) == {"id": "int", "name": "string", "at": "timestamp_ntz", "size": "double"}
    rows = got.select("id", "name", F.col("at").cast("string"), "size").collect()
    assert sorted(map(tuple, rows)) == ROWS


def test_spread_over_files_changes_nothing(spark, folder, tmp_path_factory):
    whole = read_csv_folder(spark, folder, SCHEMA)
    other = str(tmp_path_factory.mktemp("split"))
    head, *lines = FIRST.splitlines()
    for i, line in enumerate(lines):
        with open(f"{other}/{i}.csv", "w", encoding="utf-8") as file:
            file.write(f"{head}\n{line}\n")
    with open(f"{other}/rest.csv", "w", encoding="utf-8", newline="") as file:
        file.write(SECOND)
    split = read_csv_folder(spark, other, SCHEMA)
    assert whole.exceptAll(split).count() == split.exceptAll(whole).count() == 0


def test_missing_columns_and_unfit_texts_are_null(spark, folder):
    got = read_csv_folder(spark, folder, "id long, name int, port string")
    assert sorted(map(tuple, got.collect())) == [(i, None, None) for i in range(1, 6)]
