"""Strict parsing of CSV export records.

Spark's CSV reader is permissive: it accepts stray quotes, 'NaN' and multiple date formats.
Financial data must be unambiguous, so each record is validated against the exact format and
invalid records are quarantined with a rejection reason.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import column_map, aliased_columns
from tillroll.operators.ordering import with_previous_value
from tillroll.sources.schemas import RAW_COLUMNS, RAW_FIELDS, REQUIRED_COLUMNS
from tillroll.sources.scratch import checkpoint

# A quoted field spanning more lines than this is treated as malformed.
MAX_RECORD_LINES = 1000

_HEADER_PATTERN = r"\A\x{FEFF}?invoice_no,"
# An RFC 4180 field and its comma. Possessive quantifiers avoid stack overflows on long fields.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",\r\n]*+),'
_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN}){{{len(RAW_COLUMNS)}}}\z"
# Required formats for non-string fields.
_VALUE_PATTERNS = {
    "quantity": r"-?[0-9]+",
    "invoice_date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
    "unit_price": r"-?[0-9]+(\.[0-9]+)?",
    "customer_id": r"[0-9]+(\.0)?",
}

IS_HEADER = f"coalesce(raw_text RLIKE r'{_HEADER_PATTERN}', false)"


def _unquote_sql(field: str) -> str:
    unquoted = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""nullif(if(startswith({field}, '"'), {unquoted}, {field}), '')"""


def _cast_field_sql(name: str) -> str:
    """Build SQL that casts a field, returning null if it is empty, malformed or out of range."""
    text_column = f"{name}_text"
    if name not in _VALUE_PATTERNS:
        return text_column
    data_type = RAW_FIELDS[name]
    cast_input = (
        f"substring_index({text_column}, '.', 1)"
        if data_type == "bigint"
        else text_column
    )
    value = f"try_cast({cast_input} AS {data_type})"
    is_valid = rf"{text_column} RLIKE r'\A{_VALUE_PATTERNS[name]}\z'"
    if data_type == "double":
        is_valid += f" AND abs({value}) < double('Infinity')"
    return f"if({is_valid}, {value}, NULL)"


def _first_error_sql(conditions: dict[str, str]) -> str:
    return (
        "CASE "
        + " ".join(f"WHEN {sql} THEN '{name}'" for name, sql in conditions.items())
        + " END"
    )


def merge_multiline_records(text_lines: DataFrame) -> DataFrame:
    """Merge consecutively numbered text lines spanned by a quoted field into one record.

    Lines are joined with newlines only if the result is a well-formed record and none of them is
    well-formed on its own. An unclosed quote therefore invalidates only its own line.
    """

    def is_well_formed(column: str) -> Column:
        return F.concat(column, F.lit(",")).rlike(_RECORD_PATTERN)

    unbalanced = text_lines.filter("""regexp_count(raw_text, '"') % 2 = 1""").drop(
        "raw_text"
    )
    candidate_ids = (
        with_previous_value(unbalanced, ["file_name"], "record_id")
        .filter(f"record_id - previous < {MAX_RECORD_LINES}")
        .selectExpr(
            "previous AS first", "explode(sequence(previous, record_id)) AS record_id"
        )
    )
    merged_records = checkpoint(
        text_lines.join(candidate_ids, "record_id")
        .groupBy("first", "file_name")
        .agg(
            *aliased_columns(
                parts="sort_array(collect_list(struct(record_id, raw_text)))"
            ),
            F.bool_or(is_well_formed("raw_text")).alias("holds_record"),
        )
        .withColumn("raw_text", F.array_join("parts.raw_text", "\n"))
        .filter(is_well_formed("raw_text") & ~F.col("holds_record"))
    )
    merged_ids = merged_records.selectExpr("explode(parts.record_id) AS record_id")
    return text_lines.join(merged_ids, "record_id", "anti").unionByName(
        merged_records.selectExpr("first AS record_id", "file_name", "raw_text")
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each record into typed fields and add its validation status as `verdict`.

    The status is 'header', 'valid', or the first matching error: 'shape' (not eight correctly
    quoted fields), 'missing' (a required field is empty) or 'type' (a field has an invalid value).
    For the last two, `field_name` is the first field with that error.
    raw_text is retained only for rejected records.
    """
    terminated = F.expr("concat(raw_text, ',')")
    is_well_formed = terminated.rlike(_RECORD_PATTERN)
    raw_fields = F.regexp_extract_all(terminated, F.lit(_FIELD_PATTERN))
    text_exprs = {
        f"{name}_text": _unquote_sql(f"fields[{i}]")
        for i, name in enumerate(RAW_COLUMNS)
    }
    parsed = (
        records.withColumn("fields", F.when(is_well_formed, raw_fields))
        .withColumns(column_map(**text_exprs))
        .withColumns(
            column_map(**{name: _cast_field_sql(name) for name in RAW_COLUMNS})
        )
    )
    validated = parsed.withColumns(
        column_map(
            empty_field=_first_error_sql(
                {name: f"{name}_text IS NULL" for name in REQUIRED_COLUMNS}
            ),
            broken_field=_first_error_sql(
                {n: f"{n}_text IS NOT NULL AND {n} IS NULL" for n in _VALUE_PATTERNS}
            ),
            verdict=f"""
                CASE WHEN {IS_HEADER} THEN 'header'
                     WHEN fields IS NULL THEN 'shape'
                     WHEN empty_field IS NOT NULL THEN 'missing'
                     WHEN broken_field IS NOT NULL THEN 'type'
                     ELSE 'valid' END""",
        )
    )
    return validated.select(
        "record_id",
        "file_name",
        *RAW_COLUMNS,
        "verdict",
        *aliased_columns(
            raw_text="if(verdict IN ('header', 'valid'), NULL, raw_text)",
            field_name="""CASE verdict WHEN 'missing' THEN empty_field
                                       WHEN 'type' THEN broken_field END""",
        ),
    )


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return valid records as typed raw lines, with their record ID and source file."""
    return parsed.filter("verdict = 'valid'").select(
        "record_id", "file_name", *RAW_COLUMNS
    )


def filter_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return records that failed validation, with their raw text and rejection reason."""
    return parsed.filter("verdict NOT IN ('header', 'valid')").select(
        "record_id",
        "file_name",
        "raw_text",
        *aliased_columns(reason="verdict"),
        "field_name",
    )
