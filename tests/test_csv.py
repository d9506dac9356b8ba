"""The garbled records here are made up for the tests."""

import csv
import random
from datetime import datetime

import pytest
from pyspark.sql.types import StructType

from stormledger.functions.csv_text import (
    MISSING_TOKENS,
    count_fields,
    has_unclosed_quote,
    split_fields,
    get_field,
)
from stormledger.sources.downloads import deduplicate_column_names
from stormledger.sources.tables import (
    MissingInputError,
    find_table,
    publish_csv,
    read_csv,
    write_csv,
    write_parquet,
)
from tests.comparison import assert_same_rows


def generate_random_strings(alphabet: str, n: int, max_length: int) -> list[str]:
    rng = random.Random(0)
    return sorted(
        {"".join(rng.choices(alphabet, k=rng.randint(1, max_length))) for _ in range(n)}
    )


def test_field_splitting_matches_stdlib_csv(frame):
    def parse_with_stdlib(record: str) -> list[str] | None:
        rows = list(csv.reader([record, "next record"]))
        return rows[0] if len(rows) == 2 else None

    records_df = frame(
        "r string", generate_random_strings('"",,a \\é', 4000, 9)
    ).repartition(2)
    for record, n, fields in records_df.select(
        "r", count_fields("r"), split_fields("r")
    ).collect():
        expected = parse_with_stdlib(record)
        assert n == (expected and len(expected)), record
        assert expected is None or fields == expected, record


def test_missing_tokens_become_null_only_on_exact_match(frame):
    record = ",".join([*MISSING_TOKENS, '"NA"', " NA", "na", '"a\nb"'])
    expected = [None] * (len(MISSING_TOKENS) + 1) + [" NA", "na", "a\nb"]
    fields_df = frame("r string", [record]).select(split_fields("r").alias("fields"))
    values = fields_df.select(
        *(get_field("fields", index) for index in range(len(expected) + 1))
    ).first()
    assert len(fields_df.first().fields) == len(expected) and list(values) == [
        *expected,
        None,
    ]


def test_long_quoted_field_is_not_truncated(frame):
    text = 'say "hi",\n' * 100_000
    record = '1,"' + text.replace('"', '""') + '",2'
    row = (
        frame("r string", [record]).select(count_fields("r"), split_fields("r")).first()
    )
    assert tuple(row) == (3, ["1", text, "2"])


def test_detects_unclosed_quote_in_long_record(frame):
    truncated = '"a",b,' * 100_000 + '"' + 'say ""hi"",' * 100_000
    records_df = frame("r string", [truncated, truncated + '"'])
    assert records_df.select(has_unclosed_quote("r")).collect() == [(True,), (False,)]


def test_round_trip_preserves_special_characters(spark, frame, tmp_path):
    texts = generate_random_strings('"",\n\r\\ \t#é\x00\ufeff', 3000, 5)
    rows = [(str(i), text, texts[-i]) for i, text in enumerate(texts)] + [
        ("x", None, None)
    ]
    df = frame('id string, `a.b` string, ` "c", d` string', rows)
    path = write_csv(df.repartition(3), str(tmp_path / "t.csv"))
    assert read_csv(spark, path).columns == df.columns
    assert_same_rows(read_csv(spark, path).collect(), rows)


def test_explicit_schema_restores_types(spark, frame, tmp_path):
    rows = [
        (2**60, 0.1 + 0.2, True, datetime(2021, 3, 14, 2, 30, 0, 123456)),
        (1, None, None, None),
    ]
    df = frame("k bigint, x double, f boolean, t timestamp_ntz", rows)
    path = write_csv(df, str(tmp_path / "t.csv"))
    assert sorted(
        read_csv(spark, path, df.schema, multiline=False).collect()
    ) == sorted(rows)


def test_empty_table_preserves_header(spark, frame, tmp_path):
    path = write_csv(frame("a string, b string", []), str(tmp_path / "t.csv"))
    assert read_csv(spark, path).columns == ["a", "b"]


def test_write_parquet_overwrites_with_snappy_compression(spark, frame, tmp_path):
    for rows in ([(1, "a"), (2, "b")], [(3, "a")]):
        path = write_parquet(
            frame("x int, p string", rows), str(tmp_path / "t.parquet"), ["p"]
        )
    assert spark.read.parquet(path).collect() == [(3, "a")]
    assert list(tmp_path.glob("t.parquet/p=a/*.snappy.parquet"))


def test_find_table_rejects_partially_written_table(spark, tmp_path):
    (tmp_path / "t.parquet" / "_temporary").mkdir(parents=True)
    with pytest.raises(MissingInputError, match="'t'.*cleaning stage"):
        find_table(spark, str(tmp_path), "t", "cleaning")


def test_find_table_rejects_directory_left_by_failed_write(spark, tmp_path):
    with pytest.raises(Exception, match="planned failure"):
        failing_df = spark.range(1).where("raise_error('planned failure') IS NULL")
        write_parquet(failing_df, str(tmp_path / "t.parquet"))
    with pytest.raises(MissingInputError):
        find_table(spark, str(tmp_path), "t", "cleaning")


def test_deduplicates_column_names():
    names = deduplicate_column_names(
        ["id", "ID", "", "row_id", "id"], reserved=["row_id"]
    )
    assert names == ["id", "ID.1", "Unnamed: 2", "row_id.1", "id.2"]


def test_explicit_schema_applies_parsing_rules(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text(
        "t,f,x,k\n2015-03-31T22:00:00-05:00,TRUE,1.5e1,7\n2019,yes,12d,1.5\n"
    )
    schema = StructType.fromDDL(
        "t timestamp_ntz, f boolean, x double, k int, absent int"
    )
    assert read_csv(spark, str(path), schema).collect() == [
        (datetime(2015, 4, 1, 3), True, 15.0, 7),
        (None, None, None, None),
    ]


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("disasterNumber,projectAmount\n2,222\n")
    (tmp_path / "b.csv").write_text("projectAmount,disasterNumber\n111,1\n")
    with pytest.raises(Exception, match="header does not conform|FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path)).select("disasterNumber").collect()


def test_failed_write_preserves_published_csv(spark, frame, tmp_path):
    path = str(tmp_path / "raw" / "t.csv")
    archive = tmp_path / "archive"
    for value in ("older", "old"):
        publish_csv(frame("x string", [value]), path, str(archive))
    with pytest.raises(Exception, match="planned failure"):
        failing_df = spark.range(1).where("raise_error('planned failure') IS NULL")
        publish_csv(failing_df, path, str(archive))
    assert read_csv(spark, path).collect() == [("old",)]
    (archived_path,) = archive.glob("*/replaced.csv")
    assert read_csv(spark, str(archived_path)).collect() == [("older",)]
