"""Test that CSV record splitting is independent of block boundaries. All data is synthetic."""

import csv
import io
import random

import pytest

from stormledger.functions.csv_text import split_fields
from stormledger.plans.ingestion import load_feed
from stormledger.settings import MAX_CSV_TASK_BYTES
from stormledger.sources.csv_records import MalformedCsvError, read_records


def generate_random_csv(seed: int) -> str:
    """Generate random text with quotes, commas and newlines, closing any trailing open quote."""
    text = "".join(
        random.Random(seed).choices(['"', '"', ",", "\n", "\r\n", "a", "é"], k=3000)
    )
    ends_in_quotes = list(csv.reader(io.StringIO(text + "\nend", newline="")))[-1] != [
        "end"
    ]
    return text + '"' * ends_in_quotes


@pytest.mark.parametrize("block_bytes", [37, 10**6])
def test_records_match_sequential_csv_reader(spark, set_conf, tmp_path, block_bytes):
    set_conf("spark.sql.files.maxPartitionBytes", block_bytes)
    long_field_csv = (
        'id,text\n1,"' + "a line without quotes\n" * 20 + "x" * 200 + '"\n2,b'
    )
    expected = []
    for file_index, text in enumerate(
        [generate_random_csv(1), long_field_csv, generate_random_csv(2)]
    ):
        (tmp_path / f"{file_index}.csv").write_bytes(text.encode())
        rows = csv.reader(io.StringIO(text, newline=""))
        expected += [
            (position == 0, fields or [""]) for position, fields in enumerate(rows)
        ]

    records_df = read_records(spark, str(tmp_path))
    actual = sorted(
        records_df.select("record_id", "is_header", split_fields("csv_text")).collect()
    )
    assert actual == [(record_id, *record) for record_id, record in enumerate(expected)]


def test_rejects_file_with_unclosed_quote(spark, tmp_path):
    (tmp_path / "cut_short.csv").write_text('id,text\n1,"never\nclosed\n')
    with pytest.raises(MalformedCsvError, match="cut_short.csv is never closed"):
        read_records(spark, str(tmp_path))


@pytest.mark.parametrize("first_column", ["row_id", "number"])
def test_partitioned_read_matches_single_task_read(
    spark, tmp_path, set_conf, first_column
):
    body = "".join(f'{n},{n % 7},"line\n""{n}""",NA\n' for n in range(300))
    (tmp_path / "declarations.csv").write_text(
        f"{first_column},disasterNumber,title,x\n{body}"
    )
    single_task_df = load_feed(spark, str(tmp_path), "declarations")
    expected = [row[1:] for row in sorted(single_task_df.collect())]

    set_conf(MAX_CSV_TASK_BYTES.key, 2000)
    set_conf("spark.sql.files.maxPartitionBytes", 1000)
    partitioned_df = load_feed(spark, str(tmp_path), "declarations")
    assert (
        partitioned_df.dtypes == single_task_df.dtypes
        and partitioned_df.rdd.getNumPartitions() > 1
    )
    assert [row[1:] for row in sorted(partitioned_df.collect())] == expected


def test_rejects_oversized_record_caused_by_stray_quote(spark, tmp_path, set_conf):
    set_conf(MAX_CSV_TASK_BYTES.key, 2000)
    set_conf("spark.sql.files.maxPartitionBytes", 1000)
    (tmp_path / "t.csv").write_text(
        'a,b\n1,"stray\n' + "22,plain\n" * 1000 + '3,late"\n'
    )
    with pytest.raises(MalformedCsvError, match="stray quote"):
        read_records(spark, str(tmp_path / "t.csv"))
