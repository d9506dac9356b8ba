import pytest

from stormledger.operators.encoding import CategoryCodes, label_encode, one_hot_encode
from stormledger.settings import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS


@pytest.mark.parametrize("many_levels", [False, True])
def test_codes_are_dense_and_in_code_point_order(frame, set_conf, many_levels):
    if many_levels:
        set_conf(MAX_GROUP_ROWS.key, 20)
        set_conf(MAX_BROADCAST_BYTES.key, 2000)
        set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    labels = [f"l{i * 37 % 150}" for i in range(200)] + [" hot"] * 100
    labels += [None, "", "É", "Ｚ", "🌀"]
    encoded_df = label_encode(
        frame("row int, label string", enumerate(labels)), ["label"]
    )
    normalised = ["NAN" if label is None else label.strip().upper() for label in labels]
    levels = sorted(set(normalised))
    assert sorted(encoded_df.collect()) == [
        (i, levels.index(level)) for i, level in enumerate(normalised)
    ]


def test_saved_codes_encode_unseen_categories_as_null(spark, frame, tmp_path):
    path = str(tmp_path / "codes")
    CategoryCodes.fit(frame("c string", ["b", "a", "B "]), ["c"]).save(path)
    codes = CategoryCodes.load(spark, path, ["c"])
    assert codes.sizes == {"c": 2}
    encoded_df = codes.apply(
        frame("row int, c string", enumerate(["\tb", "new", None]))
    )
    assert sorted(encoded_df.collect()) == [(0, 1), (1, None), (2, None)]


def test_one_hot_encoding_keeps_all_categories(frame):
    df = frame(
        "row int, a string, b string", [(0, "y", "k"), (1, None, "k"), (2, "x", "K")]
    )
    assert sorted(one_hot_encode(df, ["a", "b"]).collect()) == [
        (0, [0, 0, 1, 1]),
        (1, [1, 0, 0, 1]),
        (2, [0, 1, 0, 1]),
    ]
