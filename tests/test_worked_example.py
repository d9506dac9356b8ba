"""Test ingestion through features on three small synthetic CSVs against hand-computed values."""

import csv
from datetime import datetime
from pathlib import Path

import pytest

from stormledger.feeds import DECLARATIONS, DISASTER_SUMMARIES, KEY, PUBLIC_ASSISTANCE
from stormledger.plans import cleaning, features, ingestion
from stormledger.sources.tables import MissingInputError, write_csv
from stormledger.sources.workspace import Workspace
from tests.comparison import assert_same_rows

INPUT_FILES = {
    DECLARATIONS: """\
disasterNumber,state,declarationType,declarationDate,fyDeclared,incidentType,incidentBeginDate,\
incidentEndDate,region,designatedArea,paProgramDeclared,iaProgramDeclared,hmProgramDeclared,\
tribalRequest,hash
1,TX,DR,2020-01-07,2020,Storm,2020-01-02,2020-01-05T01:00:00Z,6,A,True,False,True,False,h
1,,DR,2020-01-06,2020,Flood,2020-01-01T23:00:00Z,,6,A,TRUE,True,True,False,h
2,CA,EM,2021-06-30T23:00:00-05:00,2021,flood,2021-07-03,,9,,true,,False,False,h
3,TX,DR,bad,2022,,2022-03-01,2022-03-11,6,B,True,False,True,False,h
4,FL,DR,2022-09-01,2022,Fire,2022-08-30,,4,C,False,False,False,False,h
5,FL,DR,2022-09-02,2022,Fire,2022-08-30,,4,C,1,False,False,False,h
,NY,DR,2022-09-03,2022,Snow,2022-08-30,,2,D,True,False,False,False,h
""",
    PUBLIC_ASSISTANCE: """\
disasterNumber,pwNumber,projectAmount,totalObligated
1,10,100.50,80
1,,$200,20
3,11,50,
9,12,7,7
""",
    DISASTER_SUMMARIES: """\
disasterNumber,stateName,totalObligatedAmountPa,paLoadDate
1,Texas,9999,2023-01-01
1,Texas,1000,2023-01-02
3,Texas,300,2023-01-01
""",
}

EXPECTED_MERGED = {
    KEY: [1, 2, 3],
    "state": ["TX", "CA", "TX"],
    "declarationType": ["DR", "EM", "DR"],
    "declarationDate": [datetime(2020, 1, 6), datetime(2021, 7, 1, 4), None],
    "fyDeclared": [2020, 2021, 2022],
    "incidentType": ["Flood", "flood", None],
    "incidentBeginDate": [
        datetime(2020, 1, 1, 23),
        datetime(2021, 7, 3),
        datetime(2022, 3, 1),
    ],
    "incidentEndDate": [
        datetime(2020, 1, 5, 1),
        datetime(2021, 7, 3),
        datetime(2022, 3, 11),
    ],
    "region": [6, 9, 6],
    "paProgramDeclared": [True, True, True],
    "iaProgramDeclared": [True, None, False],
    "hmProgramDeclared": [True, False, True],
    "tribalRequest": [False, False, False],
    "numDesignatedAreas": [2, 0, 1],
    "totalObligatedAmountPa": [9999, 0, 300],
    "projectAmount": [100.5, 0, 50],
    "totalObligated": [100, 0, 0],
    "numProjects": [1, 0, 1],
}

EXPECTED_FEATURES = {
    KEY: [1, 2, 3],
    "state": [1, 0, 1],
    "declarationType": [0, 1, 0],
    "incidentType": [0, 0, 1],
    "iaProgramDeclared": [1, 0, 0],
    "hmProgramDeclared": [1, 0, 1],
    **{name: EXPECTED_MERGED[name] for name in list(EXPECTED_MERGED)[-4:]},
    "declaration_month": [1, 7, 4],
    "declaration_quarter": [1, 3, 2],
    "declaration_year": [2020, 2021, 2020.5],
    "declaration_dayofweek": [0, 3, 1.5],
    "incident_duration_days": [3, 0, 10],
    "days_to_declaration": [4, 0, 2],
}


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory) -> tuple[Workspace, cleaning.CleaningResult]:
    data_dir = tmp_path_factory.mktemp("example")
    for source, text in INPUT_FILES.items():
        (data_dir / f"{source}.csv").write_text(text)
    workspace = Workspace(str(data_dir / "workspace"))
    ingestion.ingest_files(
        spark, {s: str(data_dir / f"{s}.csv") for s in INPUT_FILES}, workspace
    )
    return workspace, cleaning.run_cleaning(spark, workspace)


def collect_columns(df) -> list[tuple[str, list]]:
    return list(df.orderBy(KEY).toArrow().to_pydict().items())


def test_merged_table_matches_expected(spark, example):
    _, cleaned = example
    assert collect_columns(spark.read.parquet(cleaned.path)) == list(
        EXPECTED_MERGED.items()
    )
    assert list(cleaned.row_counts.values()) == [7, 4, 3, 5, 3, 2, 5, 5, 3]


def test_feature_table_matches_expected(spark, example):
    workspace, _ = example
    result = features.run_transform(spark, workspace)
    assert collect_columns(result.table) == list(EXPECTED_FEATURES.items())
    assert result.constant_columns == ["paProgramDeclared", "tribalRequest"]
    assert result.category_counts == {
        "state": 2,
        "declarationType": 2,
        "incidentType": 2,
    }

    written_rows = []
    for part_file in Path(workspace.features).glob("*.csv"):
        header, *rows = csv.reader(part_file.read_text().splitlines())
        assert header == list(EXPECTED_FEATURES)[1:]
        written_rows += [tuple(map(float, row)) for row in rows]
    assert sorted(written_rows) == sorted(
        zip(*list(EXPECTED_FEATURES.values())[1:], strict=True)
    )


def test_features_from_csv_export_match_expected(spark, example):
    workspace, cleaned = example
    write_csv(cleaned.table, f"{workspace.processed}/exported.csv")
    assert collect_columns(
        features.run_transform(spark, workspace, "exported").table
    ) == list(EXPECTED_FEATURES.items())


def test_chained_transforms_produce_expected_features(example):
    _, cleaned = example
    transformed_df = (
        cleaned.table.transform(features.extract_date_features)
        .transform(features.encode_categoricals)
        .transform(features.handle_missing)
    )
    pruned_df, _ = features.drop_low_value_columns(transformed_df, keep=[KEY])
    assert collect_columns(pruned_df) == list(EXPECTED_FEATURES.items())


def test_missing_input_error_names_table_and_upstream_stage(spark, workspace):
    with pytest.raises(MissingInputError, match="'declarations'.*ingestion stage"):
        cleaning.run_cleaning(spark, workspace)
    with pytest.raises(MissingInputError, match="'declarations'.*ingestion stage"):
        ingestion.load_raw(spark, workspace.raw)
    with pytest.raises(MissingInputError, match="'merged'.*cleaning stage"):
        features.run_transform(spark, workspace)


def test_merge_adds_suffix_to_conflicting_project_column(frame):
    projects = frame(f"{KEY} bigint, sharedAmount string", [(1, "2"), (1, "3")])
    merged_df = cleaning.merge_datasets(
        frame(f"{KEY} bigint", [1, 2]),
        cleaning.clean_public_assistance(projects),
        cleaning.clean_disaster_summaries(projects),
    )
    assert merged_df.columns == [KEY, "sharedAmount", "sharedAmount_pa", "numProjects"]
    assert_same_rows(merged_df.collect(), [(1, 2.0, 5.0, 2), (2, None, None, None)])


def test_validate_deduplicates_before_filtering_on_pa_flag(frame):
    rows = [
        (1, 1, False),
        (2, 1, True),
        (3, 2, True),
        (4, 2, True),
        (5, None, True),
        (6, 3, None),
    ]
    df = frame(f"row_id int, {KEY} int, paProgramDeclared boolean", rows)
    assert cleaning.validate(df).collect() == [(3, 2, True)]


def test_date_feature_requires_only_its_source_columns(frame):
    df = frame(
        "incidentBeginDate string, incidentEndDate string",
        [("2020-01-01", "2020-01-03")],
    )
    assert features.extract_date_features(df).first().asDict() == {
        "incident_duration_days": 2
    }
