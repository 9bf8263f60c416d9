"""Declarative data-quality rules, evaluated together in one job."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from laplake.functions import text
from laplake.functions.columns import quoted
from laplake.sources.tables import literal_table, union_all


@dataclass(frozen=True)
class NotNull:
    """Require a value. Nulls, blanks and placeholders all count as missing."""

    kind: ClassVar[str] = "not_null"
    table: str
    column: str

    def fails(self) -> Column:
        return text.is_missing(_as_string(self.column))


@dataclass(frozen=True)
class InRange:
    """Require non-missing values to be decimals between `low` and `high`, inclusive."""

    kind: ClassVar[str] = "in_range"
    table: str
    column: str
    low: float
    high: float

    def fails(self) -> Column:
        value = _as_string(self.column)
        is_in_range = text.as_decimal(value).between(
            Decimal(str(self.low)), Decimal(str(self.high))
        )
        return ~text.is_missing(value) & ~coalesce(is_in_range, lit(False))


@dataclass(frozen=True)
class UniqueKey:
    """Require a unique key. Every row with a duplicate key fails, and nulls compare as equal."""

    kind: ClassVar[str] = "unique_key"
    table: str
    columns: tuple[str, ...]

    @property
    def column(self) -> str:
        return ",".join(self.columns)


@dataclass(frozen=True)
class ForeignKey:
    """Require non-null values to exist in the parent table, by default in its first column."""

    kind: ClassVar[str] = "foreign_key"
    table: str
    column: str
    parent: str
    parent_column: str | None = None


Rule = NotNull | InRange | UniqueKey | ForeignKey


def check_quality(tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule with its table's `row_count` and the number of `failed_rows`."""
    if not rules:
        raise ValueError("there are no rules to check")
    rules_by_no = dict(enumerate(dict.fromkeys(rules)))

    def get_rules_of_type(*types) -> dict[int, Rule]:
        return {
            rule_no: rule
            for rule_no, rule in rules_by_no.items()
            if isinstance(rule, types)
        }

    # Each check yields partial counts as (rule_no, row_count, failed_rows).
    counts_df = union_all(
        [
            *_check_values(tables, get_rules_of_type(NotNull, InRange)),
            *_check_keys(tables, get_rules_of_type(UniqueKey)),
            *_check_references(tables, get_rules_of_type(ForeignKey)),
        ]
    )
    count_columns = ["row_count", "failed_rows"]
    totals_df = counts_df.groupBy("rule_no").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    rules_df = literal_table(
        counts_df.sparkSession,
        [
            (rule_no, rule.table, rule.column, rule.kind)
            for rule_no, rule in rules_by_no.items()
        ],
        "rule_no int, table_name string, column_name string, rule_kind string",
    )
    return (
        rules_df.join(totals_df, "rule_no", "left")
        .fillna(0, count_columns)
        .drop("rule_no")
    )


def _check_values(
    tables: Mapping[str, DataFrame], rules: dict[int, Rule]
) -> list[DataFrame]:
    result_dfs = _select_rule_fields(
        tables, rules, lambda rule: [rule.fails().alias("fails")]
    )
    return [_select_rule_counts(df, lit(1), col("fails")) for df in result_dfs]


def _check_keys(
    tables: Mapping[str, DataFrame], rules: dict[int, Rule]
) -> list[DataFrame]:
    return [
        _select_rule_counts(
            tables[rule.table]
            .groupBy(*map(quoted, rule.columns))
            .agg(lit(rule_no).alias("rule_no"), count("*").alias("_copies")),
            col("_copies"),
            col("_copies") > 1,
        )
        for rule_no, rule in rules.items()
    ]


def _check_references(
    tables: Mapping[str, DataFrame], rules: dict[int, Rule]
) -> list[DataFrame]:
    """Check all foreign keys in one join, pre-aggregating values so a hot key is only one row."""
    if not rules:
        return []

    def resolve_target(rule: ForeignKey) -> tuple[str, str]:
        return rule.parent, rule.parent_column or tables[rule.parent].columns[0]

    def build_join_keys(target_no: int, column: str) -> list[Column]:
        return [lit(target_no).alias("target_no"), _as_string(column).alias("value")]

    targets = list(dict.fromkeys(map(resolve_target, rules.values())))
    parent_keys_df = union_all(
        tables[table].select(*build_join_keys(target_no, column))
        for target_no, (table, column) in enumerate(targets)
    )
    child_keys_df = union_all(
        _select_rule_fields(
            tables,
            rules,
            lambda rule: build_join_keys(
                targets.index(resolve_target(rule)), rule.column
            ),
        )
    )
    joined_df = (
        child_keys_df.groupBy("rule_no", "target_no", "value")
        .count()
        .join(
            parent_keys_df.distinct().withColumn("found", lit(True)),
            ["target_no", "value"],
            "left",
        )
    )
    return [
        _select_rule_counts(
            joined_df, col("count"), expr("value IS NOT NULL AND found IS NULL")
        )
    ]


def _select_rule_fields(
    tables: Mapping[str, DataFrame],
    rules: dict[int, Rule],
    get_fields: Callable[[Rule], list[Column]],
) -> list[DataFrame]:
    """Select `rule_no` and the rule's fields for each row and rule, scanning each table once."""
    structs_by_table: dict[str, list[Column]] = {}
    for rule_no, rule in rules.items():
        rule_struct = struct(lit(rule_no).alias("rule_no"), *get_fields(rule))
        structs_by_table.setdefault(rule.table, []).append(rule_struct)
    return [
        tables[table].select(inline(array(*structs)))
        for table, structs in structs_by_table.items()
    ]


def _select_rule_counts(
    df: DataFrame, row_count: Column, is_failure: Column
) -> DataFrame:
    row_count = row_count.cast("long")
    failed_count = when(is_failure, row_count)
    return df.select(
        "rule_no", row_count.alias("row_count"), failed_count.alias("failed_rows")
    )


def _as_string(column: str) -> Column:
    return col(quoted(column)).cast("string")
