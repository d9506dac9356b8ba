"""Source names, column groups and schemas for the disaster feeds."""

from collections.abc import Iterable

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DECLARATIONS = "declarations"
PUBLIC_ASSISTANCE = "public_assistance"
DISASTER_SUMMARIES = "disaster_summaries"
SOURCES = (DECLARATIONS, PUBLIC_ASSISTANCE, DISASTER_SUMMARIES)

KEY = "disasterNumber"
ROW_ID = "row_id"
TARGET = "totalObligatedAmountPa"

# Publisher metadata columns that carry no information about the disaster itself.
SYSTEM_COLUMNS = (
    "hash",
    "id",
    "lastRefresh",
    "lastIAFilingDate",
    "declarationRequestNumber",
    "femaDeclarationString",
    "incidentId",
    "designatedIncidentTypes",
)
LOAD_DATE_COLUMNS = ("paLoadDate", "iaLoadDate")

# Columns that arrive as strings, grouped by logical type.
DATE_COLUMNS = (
    "declarationDate",
    "incidentBeginDate",
    "incidentEndDate",
    "disasterCloseoutDate",
)
FLAG_COLUMNS = (
    "paProgramDeclared",
    "iaProgramDeclared",
    "hmProgramDeclared",
    "tribalRequest",
)
RAW_FLAG_COLUMNS = (
    "ihProgramDeclared",
    "iaProgramDeclared",
    "paProgramDeclared",
    "hmProgramDeclared",
    "tribalRequest",
)
CATEGORICAL_COLUMNS = ("state", "declarationType", "incidentType")
INTEGER_COLUMNS = (KEY, "fyDeclared", "region")
PROJECT_AMOUNT_COLUMNS = (
    "projectAmount",
    "federalShareObligated",
    "totalObligated",
    "mitigationAmount",
)
SUMMARY_TOTAL_COLUMNS = (
    "totalNumberIaApproved",
    "totalAmountIhpApproved",
    "totalAmountHaApproved",
    "totalAmountOnaApproved",
    "totalObligatedAmountPa",
    "totalObligatedAmountCatAb",
    "totalObligatedAmountCatC2g",
    "totalObligatedAmountHmgp",
)

# Substrings that identify monetary columns, so new ones are picked up without a code change.
PROJECT_MONEY_KEYWORDS = ("amount", "obligated", "cost")
SUMMARY_MONEY_KEYWORDS = ("amount", "obligated", "approved")

# Expected columns for each feed.
FEED_COLUMNS = {
    DECLARATIONS: (
        KEY,
        "state",
        "declarationType",
        "declarationDate",
        "fyDeclared",
        "incidentType",
        "declarationTitle",
        "ihProgramDeclared",
        "iaProgramDeclared",
        "paProgramDeclared",
        "hmProgramDeclared",
        "incidentBeginDate",
        "incidentEndDate",
        "disasterCloseoutDate",
        "tribalRequest",
        "designatedArea",
        "region",
        "declarationRequestNumber",
        "lastIAFilingDate",
        "lastRefresh",
        "hash",
        "id",
    ),
    PUBLIC_ASSISTANCE: (
        KEY,
        "declarationDate",
        "incidentType",
        "pwNumber",
        "applicationTitle",
        "applicantId",
        "damageCategoryCode",
        "projectStatus",
        "county",
        "stateAbbreviation",
        *PROJECT_AMOUNT_COLUMNS,
        "lastObligationDate",
        "lastRefresh",
        "hash",
        "id",
    ),
    DISASTER_SUMMARIES: (
        KEY,
        "stateName",
        *DATE_COLUMNS,
        *SUMMARY_TOTAL_COLUMNS,
        *LOAD_DATE_COLUMNS,
        "lastRefresh",
        "hash",
        "id",
    ),
}


def _build_raw_schema(names: Iterable[str]) -> StructType:
    integer_columns = (
        *INTEGER_COLUMNS,
        "pwNumber",
        ROW_ID,
        "update_id",
        "record_id",
        "download_id",
    )
    types = {
        "received_at": TimestampNTZType(),
        **dict.fromkeys(integer_columns, LongType()),
    }
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in names]
    )


# Streaming sources cannot infer a schema, so every streaming input needs an explicit one.
STREAM_SCHEMAS = {
    **{
        source: _build_raw_schema((ROW_ID, *columns))
        for source, columns in FEED_COLUMNS.items()
    },
    "project_updates": _build_raw_schema(
        ("update_id", "received_at", *FEED_COLUMNS[PUBLIC_ASSISTANCE])
    ),
    "download_records": _build_raw_schema(("record_id", "download_id", "csv_text")),
}
