"""Expressions for parsing a CSV record stored in a string column.

`from_csv` needs one schema for the whole column and silently accepts an unclosed quote. These
expressions support a different header per record and detect malformed records.
A quote opens a quoted field only at the start of the field; backslash is not an escape character.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stormledger.functions.names import quoted, sql_list, sql_text

# Tokens treated as null when they match the entire field.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep matching linear and prevent stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_QUOTED_FIELD_PATTERN = sql_text(f'"(?<![^,]"){_QUOTED_CONTENT_PATTERN}"')
_FIELD_AFTER_COMMA_PATTERN = sql_text(f',((?:"{_QUOTED_CONTENT_PATTERN}")?+[^,]*+)')
_CLOSED_FIELD_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+'
_UNCLOSED_QUOTE_PATTERN = sql_text(
    rf'\A(?:{_CLOSED_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'
)

# Matches a field's opening quote, a doubled quote, or the closing quote and any trailing text.
_UNQUOTE_PATTERN = sql_text(r'(?s)\A"|"(")|"(.*+)')


def has_unclosed_quote(name: str) -> Column:
    """Return whether the text, parsed from the start of a record, ends inside a quoted field."""
    text = quoted(name)
    return F.expr(
        f"""contains({text}, '"') AND {text} RLIKE {_UNCLOSED_QUOTE_PATTERN}"""
    )


def count_fields(name: str) -> Column:
    """Return the number of fields in the record, or null if a quoted field is never closed."""
    record = quoted(name)
    stripped = f"regexp_replace({record}, {_QUOTED_FIELD_PATTERN}, '')"

    def count_sql(text: str) -> str:
        return f"octet_length({text}) - octet_length(replace({text}, ',')) + 1"

    # The one-element array binds the stripped text to a variable, so it is evaluated only once.
    return F.expr(f"""
        if(contains({record}, '"'),
           transform(array({stripped}), t -> if(contains(',' || t, ',"'), NULL, {count_sql("t")}))[0],
           {count_sql(record)})""")


def split_fields(name: str) -> Column:
    """Split the record into an array of unquoted string fields."""
    record = quoted(name)
    return F.expr(f"""
        if(contains({record}, '"'),
           transform(regexp_extract_all(',' || {record}, {_FIELD_AFTER_COMMA_PATTERN}),
                     raw -> if(startswith(raw, '"'), regexp_replace(raw, {_UNQUOTE_PATTERN}, '$1$2'), raw)),
           split({record}, ','))""")


def get_field(fields_col: str, index: int | str) -> Column:
    """Return the field at 0-based `index` (int or SQL); null if absent or a missing-value token."""
    return F.expr(_null_if_missing_sql(f"get({quoted(fields_col)}, {index})"))


def null_if_missing(name: str) -> Column:
    """Replace missing-value tokens with null."""
    return F.expr(_null_if_missing_sql(quoted(name)))


def _null_if_missing_sql(text: str) -> str:
    return f"if({text} IN ({sql_list(MISSING_TOKENS)}), NULL, {text})"
