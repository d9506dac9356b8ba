import numpy as np
import pytest
from pyspark.sql import functions as F

from stormledger.operators.quantiles import QUARTILES, column_quantiles, exact_quantiles
from stormledger.settings import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS

QUANTILE_LEVELS = {"least": 0.0, **QUARTILES, "p99": 0.99, "greatest": 1.0}


def build_edge_case_groups() -> dict[str | None, list[float | None]]:
    rng = np.random.default_rng(0)
    return {
        "heavy tail": [
            *rng.lognormal(9, 3, 2000).tolist(),
            *[0.0] * 700,
            -0.0,
            -5.0,
            None,
        ],
        "narrow band": (1.7e9 + rng.random(1500) * 1e-3).tolist(),
        "band in a band": [
            1.0,
            1.002,
            *(1.001 + rng.integers(0, 300, 900) * 2.0**-52).tolist(),
        ],
        "every scale": [
            sign * 10.0**power for sign in (-1, 1) for power in range(-320, 308, 3)
        ],
        "two values": [3.0] * 100 + [8.0] * 100,
        "all null": [None] * 100 + [float("nan")],
        "one null": [None],
        "single": [4.0],
        None: rng.normal(size=101).tolist(),
    }


@pytest.mark.parametrize(
    ("group_rows", "broadcast_bytes"),
    [(100_000, 10**6), (20, 10**6), (1600, 100)],
    ids=["sorted", "narrowed", "narrowed without broadcast"],
)
def test_quantiles_match_numpy_for_each_strategy(
    frame, set_conf, group_rows, broadcast_bytes
):
    set_conf(MAX_GROUP_ROWS.key, group_rows)
    set_conf(MAX_BROADCAST_BYTES.key, broadcast_bytes)
    groups = build_edge_case_groups()
    df = frame(
        "g string, x double", [(g, x) for g, values in groups.items() for x in values]
    )
    actual = exact_quantiles(
        df, ["g"], "x", QUANTILE_LEVELS, [F.count("*").alias("n")]
    ).collect()

    assert {row.g: row.n for row in actual} == {
        g: len(values) for g, values in groups.items()
    }
    assert len(actual) == len(groups)
    for row in actual:
        values = [x for x in groups[row.g] if x is not None and not np.isnan(x)]
        expected = [None] * len(QUANTILE_LEVELS)
        if values:
            expected = pytest.approx(
                np.quantile(values, [*QUANTILE_LEVELS.values()]), rel=4e-16, abs=0
            )
        assert [row[name] for name in QUANTILE_LEVELS] == expected, row.g


@pytest.mark.parametrize("group_rows", [100_000, 10])
def test_weighted_quantiles_match_repeated_rows(frame, set_conf, group_rows):
    set_conf(MAX_GROUP_ROWS.key, group_rows)
    rng = np.random.default_rng(1)
    values = rng.integers(0, 40, 60).tolist()
    weights = rng.integers(1, 9, 60).tolist()
    df = frame(
        "g int, x int, w bigint",
        [(0, *pair) for pair in zip(values, weights, strict=True)],
    )
    actual = exact_quantiles(df, ["g"], "x", QUANTILE_LEVELS, weight="w").first()
    assert actual[1:] == pytest.approx(
        np.quantile(np.repeat(values, weights), [*QUANTILE_LEVELS.values()])
    )


def test_column_quantiles_use_linear_interpolation(frame):
    df = frame("x int, none double", [(x, None) for x in (1, 2, 3, 10)])
    assert column_quantiles(df, ["x", "none"], QUARTILES) == {
        "x": {"q1": 1.75, "median": 2.5, "q3": 4.75},
        "none": dict.fromkeys(QUARTILES),
    }


def test_rejects_out_of_range_quantile(frame):
    with pytest.raises(ValueError, match="between 0 and 1"):
        exact_quantiles(frame("g int, x int", []), ["g"], "x", {"p": 50})


def test_rejects_empty_grouping_keys(frame):
    with pytest.raises(ValueError, match="column_quantiles"):
        exact_quantiles(frame("x int", []), [], "x", QUARTILES)
