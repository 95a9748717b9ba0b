"""Tests for readers, writers and stored tables. All malformed input here is synthetic."""

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tallyhouse.operators.skew import MAX_GROUP_ROWS_SETTING
from tallyhouse.session import overridden_settings
from tallyhouse.sources.catalog import EXTRACTS
from tallyhouse.sources.delimited import (
    load_extract,
    load_extracts,
    read_delimited,
    write_delimited,
)
from tallyhouse.sources.fields import parse_field, split_fields
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.landing import land_extracts
from tallyhouse.sources.parquet import read_table, write_parquet
from tallyhouse.sources.paths import resolve
from tests.support import (
    assert_same_rows,
    get_final_plan,
    list_part_files,
    fetch_sql_rows,
    collect_tuples,
)

SCHEMA = "id int, amount double, note string"


@pytest.fixture
def read(spark, tmp_path):
    def read_csv_text(text):
        (tmp_path / "input.csv").write_text(text, encoding="utf-8")
        return collect_tuples(read_delimited(spark, tmp_path / "input.csv", SCHEMA))

    return read_csv_text


def test_extract_schemas_declare_56_columns_with_35_required():
    assert sum(len(table.columns) for table in EXTRACTS.values()) == 56
    assert sum(len(table.required) for table in EXTRACTS.values()) == 35


@pytest.mark.parametrize(
    ("root", "expected"),
    [
        ("s3a://bucket/in/", "s3a://bucket/in/a/b"),
        ("file:///", "file:///a/b"),
        ("/", "/a/b"),
    ],
)
def test_paths_resolve_under_any_root(root, expected):
    assert resolve(root, "/a", "b") == expected


def test_resolve_rejects_empty_root():
    with pytest.raises(ValueError, match="root"):
        resolve("", "output")


def test_fields_bind_by_position_and_blank_lines_are_skipped(read):
    assert read("\n  \nnote;id;amount\n1;2;3\n\n \t\n4;5;6\r\n") == [
        (1, 2.0, "3"),
        (4, 5.0, "6"),
    ]


def test_empty_or_header_only_file_returns_no_rows(read):
    assert read("") == read("id;amount;note\n") == []


@pytest.mark.parametrize(
    ("line", "row"),
    [
        (';;""', (None, None, None)),
        ("?;1,5; padded ", (None, None, " padded ")),
        ("012;1.5E+3", (12, 1500.0, None)),
        ("11.0;2;a;extra", (None, 2.0, "a")),
        (' 7;"3";"a;\\"b\\""', (None, 3.0, 'a;"b"')),
        ("2147483648;-4;#", (None, -4.0, "#")),
        ("id;amount;note", (None, None, "note")),
    ],
)
def test_malformed_line_is_not_dropped(read, line, row):
    assert read(f"id;amount;note\n{line}\n") == [row]


def test_load_extracts_requires_exactly_the_requested_files(spark, tmp_path):
    (tmp_path / "account.csv").write_text("header\n3000000000;;MONTHLY;930101\n")
    loaded = load_extracts(spark, tmp_path.as_uri(), ["accounts"])
    assert collect_tuples(loaded["accounts"]) == [
        (3_000_000_000, None, "MONTHLY", "930101")
    ]
    with pytest.raises(AnalysisException, match="card.csv"):
        load_extracts(spark, tmp_path.as_uri())


def test_write_delimited_quotes_trims_and_overwrites(spark, tmp_path):
    write_delimited(spark.createDataFrame([(9, 9.0, "earlier run")], SCHEMA), tmp_path)
    rows = [(1, 100.0, " pad "), (None, 1e7, ""), (2, None, 'a;"b"'), (3, 0.5, None)]
    write_delimited(spark.createDataFrame(rows, SCHEMA).coalesce(1), tmp_path)
    [file] = list_part_files(tmp_path)
    expected = [
        "id;amount;note",
        "1;100.0;pad",
        ';1.0E7;""',
        '2;;"a;\\"b\\""',
        "3;0.5;",
    ]
    assert file.read_text().splitlines() == expected


def test_empty_delimited_output_still_has_a_header(spark, tmp_path):
    write_delimited(spark.createDataFrame([], SCHEMA).sort("id"), tmp_path)
    assert [file.read_text() for file in list_part_files(tmp_path)] == [
        "id;amount;note\n"
    ]


@given(
    st.lists(
        st.tuples(
            st.none() | st.integers(-9, 9),
            st.floats(),
            st.text("a;\"\\' #ž🧾", max_size=6),
        ),
        min_size=60,
    )
)
def test_delimited_text_round_trips_except_for_trimming(spark, tmp_path_factory, rows):
    written = write_delimited(
        spark.createDataFrame(rows, SCHEMA), tmp_path_factory.mktemp("csv")
    )
    assert_same_rows(
        written, [(key, amount, note.strip() or None) for key, amount, note in rows]
    )


def test_write_parquet_uses_gzip_and_overwrites(spark, tmp_path):
    write_parquet(spark.range(100), tmp_path)
    assert_same_rows(
        write_parquet(spark.range(2, numPartitions=1), tmp_path), [(0,), (1,)]
    )
    [file] = list_part_files(tmp_path)
    assert pq.read_metadata(file).row_group(0).column(0).compression == "GZIP"


def test_each_chunk_lands_unchanged_as_one_file(spark, messy_book, tmp_path):
    chunks_sql = """
        SELECT string_agg(line_text || chr(10), '' ORDER BY line_no, line_id)
        FROM bank_extract_lines WHERE file_name = 'card.csv' GROUP BY chunk_id
    """
    land_extracts(read_table(spark, messy_book, "extract_lines"), tmp_path, ["cards"])
    landed = [
        (file.read_text(encoding="utf-8"),)
        for file in list_part_files(tmp_path / "card.csv")
    ]
    assert sorted(landed) == sorted(fetch_sql_rows(messy_book, chunks_sql))


@pytest.mark.parametrize("name", ["cards", "transactions"])
def test_split_and_unsplit_chunks_load_same_rows(spark, messy_book, tmp_path, name):
    lines = read_table(spark, messy_book, "extract_lines")
    land_extracts(lines, tmp_path / "whole", [name])
    with overridden_settings(spark, {MAX_GROUP_ROWS_SETTING: "1"}):
        land_extracts(lines, tmp_path / "split", [name])
    assert len(list_part_files(tmp_path / "split")) > 10 * len(
        list_part_files(tmp_path / "whole")
    )
    expected = collect_tuples(load_extract(spark, tmp_path / "whole", name))
    assert_same_rows(load_extract(spark, tmp_path / "split", name), expected)


def test_large_chunk_is_written_by_multiple_tasks_with_lines_preserved(
    spark, table, tmp_path
):
    texts = (
        ["", " "] * 8 + ["card_id;disp_id"] + [f"{card_id};ž" for card_id in range(200)]
    )
    chunk = {"file_name": "card.csv", "chunk_id": 1}
    lines = [
        chunk | {"line_no": n, "line_text": text}
        for n, text in enumerate(texts, start=1)
    ]
    settings = {MAX_GROUP_ROWS_SETTING: "10", "spark.sql.adaptive.enabled": "false"}
    with overridden_settings(spark, settings):
        land_extracts(table("extract_lines", *reversed(lines)), tmp_path)
    files = sorted(
        list_part_files(tmp_path), key=lambda file: int(file.parent.name.split("=")[1])
    )
    assert (
        b"".join(file.read_bytes() for file in files)
        == "\n".join([*texts, ""]).encode()
    )
    assert len({file.name.split("-")[1] for file in files}) > 2
    cards = load_extracts(spark, tmp_path)["cards"]
    assert_same_rows(cards.select("card_id"), [(card_id,) for card_id in range(200)])


@pytest.mark.parametrize("data_type", ["int", "bigint", "double"])
def test_parse_field_matches_csv_reader(spark, tmp_path, data_type):
    fields = "nan NaN inf Inf -inf -Inf infinity Infinity 12d 12f １２ ٣ +5 012 11.0 1e3 .5".split()
    fields += '1,5 0x1p3 2147483648 9223372036854775808 ? "" "8" "1;2" - 1_0'.split()
    fields += [" 7", "7 ", " ", ""]
    lines = [f"{row_id};{field}" for row_id, field in enumerate(fields)]
    (tmp_path / "input.csv").write_text("\n".join(["header", *lines]), encoding="utf-8")
    from_file = read_delimited(
        spark, tmp_path / "input.csv", f"id string, value {data_type}"
    )
    split = split_fields("value")
    parsed = spark.createDataFrame(lines, "string").select(
        split[0], parse_field(split[1], data_type)
    )
    assert_same_rows(parsed, collect_tuples(from_file))


@pytest.mark.parametrize("compact_after", [1, 2, 32])
def test_keyed_table_keeps_latest_change_regardless_of_merge_order(
    spark, tmp_path, compact_after
):
    def make_df(*rows):
        return spark.createDataFrame(rows, "id long, value string, version int")

    table = KeyedTable(spark, str(tmp_path), ["id"], ["version"], compact_after)
    unchanged = [(3, "c", None), (3, "c", None), (None, "no id", None)]
    table.load(make_df((1, "a", None), (1, "again", None), (2, "b", None), *unchanged))
    newer = make_df((1, "new", 5), (2, None, 5), (4, "added", 5))
    older = make_df((1, "stale", 4), (2, "revived", 4), (5, "late", 1))
    for changes in (newer, older, newer):
        table.merge(changes, removed=F.isnull("value"))
    assert_same_rows(
        table.read(), [(1, "new", 5), (4, "added", 5), (5, "late", 1), *unchanged]
    )

    table.load(make_df((9, "fresh", None)))
    assert_same_rows(table.read(), [(9, "fresh", None)])


def test_failed_merge_leaves_keyed_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), ["id"], ["version"])
    assert not table.exists()
    table.merge(spark.range(2).withColumn("version", F.lit(1)), label="first")
    failing_expr = F.when(F.col("id") == 1, F.raise_error("disk full")).otherwise(2)
    with pytest.raises(Exception, match="disk full"):
        table.merge(spark.range(2).withColumn("version", failing_expr), label="second")
    assert table.has_merged("first") and not table.has_merged("second")
    assert_same_rows(table.read(), [(0, 1), (1, 1)])


@pytest.mark.usefixtures("as_if_huge")
def test_merge_rewrites_only_affected_files_and_read_needs_no_shuffle(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], ["version"])
    table.load(spark.range(1000, numPartitions=10).withColumn("version", F.lit(0)))
    files_before = set(table.read().inputFiles())
    table.merge(spark.range(150, 2000, 700).withColumn("version", F.lit(1)))
    assert len(files_before - set(table.read().inputFiles())) == 2
    assert "Exchange" not in get_final_plan(table.read())
    assert_same_rows(table.read().groupBy("version").count(), [(0, 998), (1, 3)])


def test_expire_deletes_only_unreferenced_files_from_current_run(spark, tmp_path):
    def make_df(version, num_rows):
        return spark.range(num_rows, numPartitions=2).withColumn(
            "version", F.lit(version)
        )

    KeyedTable(spark, str(tmp_path), ["id"], ["version"]).load(make_df(0, 9))
    prior_run_files = list_part_files(tmp_path)
    table = KeyedTable(spark, str(tmp_path), ["id"], ["version"])
    table.load(make_df(1, 2))
    for version in (2, 3, 4):
        table.merge(make_df(version, 1), label=f"day-{version}")
    leftover_files = table.expire(keep=2)
    assert (
        set(map(str, prior_run_files)) < set(leftover_files)
        and table.expire(keep=2) == leftover_files
    )
    new_files = [
        str(file) for file in list_part_files(tmp_path) if file not in prior_run_files
    ]
    assert_same_rows(
        spark.read.parquet(*new_files).select("version"), [(1,), (3,), (4,)]
    )
    assert_same_rows(table.read("day-3"), [(0, 3), (1, 1)])
    with pytest.raises(FileNotFoundError, match="day-2"):
        table.read("day-2")
