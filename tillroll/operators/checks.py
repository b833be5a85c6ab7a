"""Data quality checks, reported as one (rule_name, violations, passed) row per rule."""

import logging
from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame

from tillroll.errors import ValidationError
from tillroll.functions.columns import column_map, aliased_columns
from tillroll.sources.tables import create_small_table

RULE_SCHEMA = "rule_name string, violations bigint, passed boolean"

_log = logging.getLogger(__name__)


def evaluate_rules(df: DataFrame, **rules: str) -> DataFrame:
    """Evaluate rules in one pass. Each rule is a SQL aggregate that counts violations in `df`."""
    count_exprs = {
        name: f"cast(coalesce({sql}, 0) AS bigint)" for name, sql in rules.items()
    }
    return (
        df.agg(*aliased_columns(**count_exprs))
        .unpivot([], list(rules), "rule_name", "violations")
        .withColumns(column_map(passed="violations = 0"))
    )


def enforce_rules(*rule_tables: DataFrame, advisory: Collection[str] = ()) -> DataFrame:
    """Return all results, or raise ValidationError if a rule fails. `advisory` rules only warn."""
    results = reduce(DataFrame.unionByName, rule_tables).collect()
    failed_rules = {
        rule.rule_name: rule.violations for rule in results if not rule.passed
    }
    if failed_rules.keys() - set(advisory):
        raise ValidationError(f"violations by rule: {failed_rules}")
    if failed_rules:
        _log.warning("violations of advisory rules: %s", failed_rules)
    return create_small_table(rule_tables[0].sparkSession, results, RULE_SCHEMA)
