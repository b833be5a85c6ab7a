"""Explicit table schemas, used by readers instead of schema inference."""

RAW_FIELDS = {
    "invoice_no": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "bigint",
    "invoice_date": "timestamp_ntz",
    "unit_price": "double",
    "customer_id": "bigint",
    "country": "string",
}
CLEAN_FIELDS = RAW_FIELDS | {
    "is_cancellation": "boolean",
    "has_customer_id": "boolean",
    "has_description": "boolean",
    "is_zero_price": "boolean",
    "is_negative_price": "boolean",
    "is_negative_quantity": "boolean",
    "transaction_type": "string",
    "total_amount": "double",
    "line_date": "date",
    "line_year": "int",
    "line_month": "int",
    "line_day": "int",
    "line_hour": "int",
    "weekday_name": "string",
}
FEED_FIELDS = {"message_id": "bigint", "received_at": "timestamp_ntz"} | RAW_FIELDS
EXPORT_FIELDS = {"record_id": "bigint", "file_name": "string", "raw_text": "string"}

RAW_COLUMNS = list(RAW_FIELDS)
CLEAN_COLUMNS = list(CLEAN_FIELDS)
REQUIRED_COLUMNS = [
    name for name in RAW_FIELDS if name not in ("description", "customer_id")
]


def to_ddl(fields: dict[str, str]) -> str:
    """Format `fields` as a DDL schema string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
