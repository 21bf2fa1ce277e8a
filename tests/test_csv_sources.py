"""Tests for reading CSV and unquoted delimited files. The malformed lines are synthetic."""

from reelmill.schemas import LONG, TEXT, schema
from reelmill.sources.csv_files import read_csv, read_delimited
from tests.support import assert_rows, write_landing_files

ROW_SCHEMA = schema(id=LONG, a=TEXT, b=TEXT)


def test_parses_each_line_after_header_as_a_row(spark, tmp_path):
    expected = {
        "1,x,y": (1, "x", "y", False),
        '2,"x, \\"y\\"", z ': (2, 'x, "y"', " z ", False),
        '"+3","",': (3, None, None, False),
        ",,": (None, None, None, False),
        "4,x\ry,c:\\d": (4, "x\ry", "c:\\d", False),
        "5,short": (5, "short", None, True),
        "6,x,y,": (6, "x", "y", True),
        "id,a,b": (None, "a", "b", True),
        "#7,x,y": (None, "x", "y", True),
        " 8,x,y": (None, "x", "y", True),
        f"{2**63},x,y": (None, "x", "y", True),
        "9," + "long" * 10_000 + ",y": (9, "long" * 10_000, "y", False),
        "10" + "," * 30_000: (10, None, None, True),
    }
    text = "\r\n".join(["", " \t", "id,a,b", *expected, "", "  "])
    write_landing_files(
        tmp_path,
        {"a b+é%.csv": text, "left.csv.tmp": text, "empty.csv": "", "bare.csv": "id\n"},
    )
    df = read_csv(spark, str(tmp_path), ROW_SCHEMA).select(
        "file_name", "line", *ROW_SCHEMA.names, "malformed"
    )
    assert_rows(df, [("a b+é%.csv", line, *row) for line, row in expected.items()])


def test_split_file_skips_header_once_and_preserves_line_order(spark, tmp_path):
    write_landing_files(
        tmp_path, {"a.csv": "id,a,b\n" + "".join(f"{n},x,y\n" for n in range(2_000))}
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = read_csv(spark, str(tmp_path), ROW_SCHEMA).orderBy("position").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len({row.position.file_block_start for row in rows}) > 10
    assert [row.id for row in rows] == list(range(2_000))


def test_delimited_files_share_one_header_and_treat_quotes_as_literals(spark, tmp_path):
    files = {
        "0.csv": "\n",
        "a.csv": '\nid,a,b\r\n1,,\n2\nid,a,b\n3,"x,y",z\n',
        "b.csv": "ID,A,B\nid,a,b\n",
    }
    write_landing_files(tmp_path, files)
    df = read_delimited(spark, str(tmp_path), ROW_SCHEMA).select(
        *ROW_SCHEMA.names, "field_count"
    )
    assert_rows(
        df,
        [(1, "", "", 3), (2, None, None, 1), (3, '"x', 'y"', 4), (None, "A", "B", 3)],
    )


def test_reads_control_character_lines_and_hidden_files(spark, tmp_path):
    lines = ["1,x,y", "\x1a", "\x0c", "\0\0\0"]
    file_names = ["a.csv", "_b.csv", ".c.csv"]
    write_landing_files(
        tmp_path, dict.fromkeys([*file_names, "_d.tmp"], "\n".join(["\x01", *lines]))
    )
    expected = [(name, line) for name in file_names for line in lines]
    for reader in (read_csv, read_delimited):
        assert_rows(
            reader(spark, str(tmp_path), ROW_SCHEMA).select("file_name", "line"),
            expected,
        )
