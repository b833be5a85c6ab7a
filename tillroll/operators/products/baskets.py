"""Build merchandise baskets from sale invoices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import aliased_columns, words
from tillroll.functions.text import strip_whitespace
from tillroll.operators.checks import evaluate_rules
from tillroll.operators.cleaning import filter_sales
from tillroll.operators.ordering import build_dense_index
from tillroll.operators.uniqueness import surplus_rows
from tillroll.session import run_concurrently
from tillroll.sources.scratch import checkpoint, measure

# Codes for postage, fees, samples and manual entries, which are not merchandise.
SERVICE_CODES = ("POST", "DOT", "M", "C2", "23444", "AMAZONFEE", "S", "B")


def filter_product_lines(lines: DataFrame) -> DataFrame:
    """Return merchandise sale lines with trimmed, uppercase stock codes."""
    # Wrapping the expression in explode stops downstream filters from each re-evaluating it.
    stock_code = F.expr(f"explode(array(upper({strip_whitespace('stock_code')})))")
    normalised = filter_sales(lines).withColumn("stock_code", stock_code)
    return normalised.filter(f"stock_code NOT IN ({words(SERVICE_CODES)})")


def build_basket_entries(product_lines: DataFrame) -> DataFrame:
    """Deduplicate product lines by invoice and stock code, keeping the minimum description."""
    # Repartition first: duplicates are rare, and map-side aggregation would sort every input split.
    entry_keys = ["invoice_no", "stock_code"]
    return (
        product_lines.repartition(*entry_keys)
        .groupBy(*entry_keys)
        .agg(*aliased_columns(description="min(description)"))
    )


def check_baskets(entries: DataFrame) -> DataFrame:
    """Check that basket entries have unique, non-null keys and contain only merchandise."""
    duplicate_count_sql = surplus_rows(entries, ["invoice_no", "stock_code"])
    return evaluate_rules(
        entries,
        unique_entries=f"{duplicate_count_sql} + count_if(invoice_no IS NULL OR stock_code IS NULL)",
        merchandise_only=f"count_if(stock_code IN ({words(SERVICE_CODES)}))",
    )


def build_incidence_matrix(product_lines: DataFrame) -> DataFrame:
    """Build a sparse invoice-by-product matrix in coordinate format, indexed in key order."""
    entries = checkpoint(build_basket_entries(product_lines))
    invoice_index, product_index = run_concurrently(
        entries.sparkSession,
        lambda: build_dense_index(entries, "invoice_no", "invoice_index"),
        lambda: build_dense_index(entries, "stock_code", "product_index"),
    )
    return (
        entries.join(product_index, "stock_code")
        .join(invoice_index, "invoice_no")
        .select(*entries.columns, "invoice_index", "product_index")
    )


def get_display_names(entries: DataFrame) -> DataFrame:
    """Return each product's most frequent description in the output of `build_basket_entries`.

    Ties are broken lexicographically. Products with no description get an empty string.
    """
    most_frequent = "min(struct(-votes, description))"
    return (
        entries.groupBy("stock_code", "description")
        .agg(*aliased_columns(votes="count(description)"))
        .groupBy("stock_code")
        .agg(
            *aliased_columns(
                description=f"coalesce({most_frequent}.description, '')",
                votes="max(votes)",
            )
        )
    )


def lookup_display_names(stock_codes: DataFrame, product_lines: DataFrame) -> DataFrame:
    """Return `stock_codes` with display names, filtering out other products before aggregating."""
    matched_lines = product_lines.join(
        measure(stock_codes).join_side, "stock_code", "semi"
    )
    return measure(
        get_display_names(build_basket_entries(matched_lines)).drop("votes")
    ).frame


def with_product_names(pairs: DataFrame, display_names: DataFrame) -> DataFrame:
    """Add description_a after product_a and description_b after product_b."""
    columns = list(pairs.columns)
    for suffix in ("a", "b"):
        product_column = f"product_{suffix}"
        description_column = f"description_{suffix}"
        pairs = pairs.join(
            display_names.select("stock_code", "description").toDF(
                product_column, description_column
            ),
            product_column,
        )
        columns.insert(columns.index(product_column) + 1, description_column)
    return pairs.select(*columns)
