import math
import re
from datetime import date, datetime, timezone

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stormledger.functions.dates import extract_date_parts, elapsed_days, epoch_seconds
from stormledger.functions.numeric import expm1_clipped, log1p_clipped
from stormledger.functions.parsing import (
    parse_flag,
    parse_integer,
    parse_money,
    parse_number,
    parse_timestamp,
)
from stormledger.functions.text import normalize_category
from stormledger.operators import casting

PARSER_CASES = {
    parse_timestamp: {
        "2019-07-14T00:00:00.000Z": datetime(2019, 7, 14),
        "  2019-07-14  ": datetime(2019, 7, 14),
        "2019-07-14 08:09:10.123456": datetime(2019, 7, 14, 8, 9, 10, 123456),
        "2015-03-31T22:00:00-05:00": datetime(2015, 4, 1, 3),
        "2015-03-31T22:00:00.5-00:30 ": datetime(2015, 3, 31, 22, 30, 0, 500000),
        "2020-01-01T03:00:00+05:45": datetime(2019, 12, 31, 21, 15),
        "2021-03-14T02:30:00": datetime(2021, 3, 14, 2, 30),
        "2020-02-29": datetime(2020, 2, 29),
        **dict.fromkeys(
            [None, "", "unknown", "07/14/2019", "2019", "2019-07", "2019-7-4"]
        ),
        **dict.fromkeys(
            ["2019-02-30", "0000-00-00", "0000-01-01", "2019-07-14Z", "2019-07-14\n"]
        ),
        **dict.fromkeys(
            ["2019-07-14T24:00:00", "2019-07-14T23:59:60", "2019-07-14T10:00"]
        ),
        **dict.fromkeys(
            ["2019-07-14T10:00:00.1234567", "2019-07-14T10:00:00+05:60", "\t2019-07-14"]
        ),
    },
    parse_flag: {
        **dict.fromkeys(["True", "true", "tRUE"], True),
        **dict.fromkeys(["False", "FALSE"], False),
        **dict.fromkeys([None, "", "1", "0", "yes", "t", " true", "true\n", "falſe"]),
    },
    parse_money: {
        "1234.50": 1234.5,
        "\t-7. ": -7.0,
        "+.5": 0.5,
        "1.25E+06": 1.25e6,
        "007": 7.0,
        "1e308": 1e308,
        **dict.fromkeys(
            [None, "", "$200", "1,000", "(5)", "12d", "1f", "1 2", "1_0", "."], 0.0
        ),
        **dict.fromkeys(
            ["NaN", "inf", "-Infinity", "1e999", "0x1p3", "1e", "١٢", "\x001"], 0.0
        ),
    },
    parse_integer: {
        " +12 ": 12,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys([None, "", "9223372036854775808", "1.0", "1e3", "\t1", "12L"]),
    },
    normalize_category: {
        " flood\t": "FLOOD",
        "\xa0föhn  wind\u3000": "FÖHN  WIND",
        "straße": "STRASSE",
        "two\nlines\n": "TWO\nLINES",
        "x\u2028": "X",
        " ": "",
        None: "NAN",
    },
}


@pytest.mark.parametrize("read", PARSER_CASES)
def test_parser_returns_expected_values(frame, read):
    df = frame("`a.b` string", PARSER_CASES[read]).repartition(2)
    assert dict(df.select("*", read("a.b")).collect()) == PARSER_CASES[read]


@settings(
    max_examples=5,
    deadline=None,
    suppress_health_check=list(HealthCheck),
    database=None,
)
@given(st.lists(st.text("01239.eE+- \tdfxpN", max_size=6), min_size=300, max_size=300))
def test_parse_number_matches_python_reference(frame, texts):
    def parse_in_python(text: str) -> float | None:
        if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text.strip()):
            return float(text) if math.isfinite(float(text)) else None
        return None

    parsed = frame("t string", texts).select("t", parse_number("t")).collect()
    assert dict(parsed) == {text: parse_in_python(text) for text in texts}


def test_elapsed_days_counts_full_days_across_dst_transition(frame):
    intervals = [
        (datetime(2020, 1, 1, 23), datetime(2020, 1, 2, 1)),
        (datetime(2021, 3, 14, 2, 30), datetime(2021, 3, 15, 2, 30)),
        (datetime(2020, 1, 9), datetime(2020, 1, 1)),
        (None, datetime(2020, 1, 1)),
    ]
    days_df = frame("a timestamp_ntz, b timestamp_ntz", intervals).select(
        elapsed_days("a", "b")
    )
    assert [row[0] for row in days_df.collect()] == [0, 1, 0, None]


def test_date_parts_index_weekdays_from_monday(frame):
    monday_df = frame("t timestamp_ntz", [datetime(1969, 12, 29, 23, 59, 59, 500000)])
    parts = monday_df.select(
        *extract_date_parts("t", "x").values(), epoch_seconds("t")
    ).first()
    assert tuple(parts) == (12, 4, 1969, 0, -172800.5)


def test_clipping_preserves_nulls(frame):
    df = frame("x double", [-3.0, None, 1.0]).select(
        log1p_clipped("x"), expm1_clipped("x")
    )
    assert df.collect() == [
        (0, 0),
        (None, None),
        pytest.approx((math.log(2), math.e - 1)),
    ]


def test_casts_accept_typed_columns_and_skip_missing_columns(frame):
    timestamp = datetime(2020, 7, 1, 3, tzinfo=timezone.utc)
    df = frame(
        "at timestamp, day date, yes boolean, one int, amount double, key double, half double",
        [(timestamp, date(2020, 7, 1), True, 1, float("nan"), 4.0, 4.5)],
    )
    df = casting.parse_timestamps(df, ["at", "day", "absent"])
    df = casting.parse_booleans(df, ["yes", "one", "absent"])
    df = casting.parse_integers(casting.coerce_money(df, ["amount"]), ["key", "half"])
    assert df.first() == (
        datetime(2020, 7, 1, 3),
        datetime(2020, 7, 1),
        True,
        None,
        0,
        4,
        None,
    )


def test_parse_booleans_accepts_custom_true_and_false_values(frame):
    flags_df = casting.parse_booleans(
        frame("f string", ["1", "0", "YES", "true"]), ["f"], ["1", "yes"], ["0"]
    )
    assert [row.f for row in flags_df.collect()] == [True, False, True, None]


def test_single_nonconforming_value_changes_inferred_type(frame):
    columns = ["whole", "mixed", "flag", "spoilt", "empty", "huge"]
    rows = [("1", "1", "true", "1", None, "1")] * 50
    rows += [(None, "2.5", "FALSE", "true", None, "99999999999999999999")]
    typed_df = casting.infer_types(
        frame(", ".join(f"{c} string" for c in columns), rows)
    )
    dtypes = [dtype for _, dtype in typed_df.dtypes]
    assert dtypes == ["bigint", "double", "boolean", "string", "double", "double"]
    assert typed_df.collect()[-1] == (None, 2.5, False, "true", None, 1e20)
