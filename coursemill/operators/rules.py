"""Row validation against declarative data quality rules."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.functions.values import column, concat_matching_names
from coursemill.operators.rejects import REJECT_REASON_COLUMN

VIOLATION_SCHEMA = """
    column_name string, rule_name string, rows_checked bigint, violations bigint, example string"""


@dataclass(frozen=True)
class ValidationRule:
    """A not-null check or, if ``allowed`` is set, an allowed-values check that permits nulls."""

    column_name: str
    allowed: Sequence[str | None] | None = None

    @property
    def name(self) -> str:
        """The rule type."""
        return "not_null" if self.allowed is None else "allowed_values"

    def text(self) -> Column:
        """Return the validated column cast to string."""
        return column(self.column_name).cast("string")

    def broken(self) -> Column:
        """Return a non-null boolean column that is true for rows violating the rule."""
        if self.allowed is None:
            return column(self.column_name).isNull()
        allowed = [value for value in self.allowed if value is not None]
        return self.text().isNotNull() & ~self.text().isin(allowed)


def reject_violations(df: DataFrame, rules: Sequence[ValidationRule]) -> DataFrame:
    """Set each invalid row's reject reason to the list of all rules it violates."""
    violations = concat_matching_names(
        {f"{rule.column_name}:{rule.name}": rule.broken() for rule in rules}
    )
    return df.withColumn(REJECT_REASON_COLUMN, F.nullif(violations, F.lit("")))


def count_violations(df: DataFrame, rules: Sequence[ValidationRule]) -> DataFrame:
    """Return one row per rule with its violation count and smallest invalid string, in one scan."""
    rule_stats = (
        F.struct(
            F.lit(rule.column_name),
            F.lit(rule.name),
            F.count("*"),
            F.count_if(rule.broken()),
            F.min(F.when(rule.broken(), rule.text())),
        )
        for rule in rules
    )
    stats_array = F.array(*rule_stats).cast(f"array<struct<{VIOLATION_SCHEMA}>>")
    return df.agg(stats_array.alias("findings")).select(F.inline("findings"))
