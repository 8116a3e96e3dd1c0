"""Data tests for the staging models. Key constraints are validated on every build."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from careledger.models.staging import STAGING_MODELS
from careledger.operators.skew import bounded_aggregate

PASS, WARN, ERROR = "pass", "warn", "error"


@dataclass(frozen=True)
class Rule:
    """A data test on one column. Up to `tolerated` failures produce a warning; above that, `severity` applies."""

    model: str
    column: str
    test: Literal["unique", "not_null"]
    severity: Literal["warn", "error"] = ERROR
    tolerated: int = 0

    def status(self, failure_count: Column) -> Column:
        """Return the test status for a failure count."""
        return (
            when(failure_count == 0, PASS)
            .when(failure_count <= self.tolerated, WARN)
            .otherwise(self.severity)
        )


RULES = (
    *(
        Rule(name, model.key, test)
        for name, model in STAGING_MODELS.items()
        for test in ("unique", "not_null")
    ),
    # A prescription should be billed once, but its ID on the invoice header is too unreliable to fail a build.
    Rule("stg_invoices", "receipt_id", "unique", severity=WARN),
)


def check_unique(rows: DataFrame, column: str) -> DataFrame:
    """Return the duplicate non-null values of `column` and their counts, as `key_value` and `occurrences`."""
    counts = _occurrences(rows.filter(col(column).isNotNull()), column)
    return counts.filter(col("occurrences") > 1)


def check_not_null(rows: DataFrame, column: str) -> DataFrame:
    """Return the full rows where `column` is null."""
    return rows.filter(col(column).isNull())


def find_duplicate_keys(
    models: Mapping[str, DataFrame], rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return the duplicate values for every uniqueness rule."""
    duplicates = [
        check_unique(models[rule.model], rule.column).select(
            *_rule_label_columns(rule), "*"
        )
        for rule in rules
        if rule.test == "unique"
    ]
    return reduce(DataFrame.unionByName, duplicates)


def count_null_keys(
    models: Mapping[str, DataFrame], rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Count the checked and failing rows for each not-null rule."""
    counts = [
        models[rule.model].select(
            *_rule_label_columns(rule),
            count("*").alias("rows_checked"),
            count_if(isnull(rule.column)).alias("null_rows")
        )
        for rule in rules
        if rule.test == "not_null"
    ]
    return reduce(DataFrame.unionByName, counts)


def quality_report(
    models: Mapping[str, DataFrame], rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return one row per rule with its `failures` and `status`. Rules on the same column share one scan.

    Uniqueness rules count one failure per duplicated value; not-null rules count one per null row.
    """
    rules_by_column: dict[tuple[str, str], list[Rule]] = {}
    for rule in rules:
        rules_by_column.setdefault((rule.model, rule.column), []).append(rule)

    reports = []
    for (model, column), column_rules in rules_by_column.items():
        failure_counts = _occurrences(models[model], column).selectExpr(
            "count_if(key_value IS NOT NULL AND occurrences > 1) AS `unique`",
            "coalesce(sum(occurrences) FILTER (WHERE key_value IS NULL), 0) AS not_null",
        )
        reports.append(
            failure_counts.select(
                inline(array(*map(_build_result_struct, column_rules)))
            )
        )
    return reduce(DataFrame.unionByName, reports)


def _occurrences(rows: DataFrame, column: str) -> DataFrame:
    keyed_df = rows.withColumn("key_value", col(column))
    return bounded_aggregate(keyed_df, ["key_value"], count("*").alias("occurrences"))


def _rule_label_columns(rule: Rule) -> list[Column]:
    return [lit(rule.model).alias("model"), lit(rule.column).alias("column_name")]


def _build_result_struct(rule: Rule) -> Column:
    failure_count = col(rule.test)
    test_name = lit(rule.test).alias("rule")
    return struct(
        *_rule_label_columns(rule),
        test_name,
        failure_count.alias("failures"),
        rule.status(failure_count).alias("status")
    )
