"""Check unique, not-null and foreign key constraints with queries, since Parquet does not enforce them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    shiftright,
    stack,
    struct,
    to_json,
    when,
    xxhash64,
)

from graftline.operators.frames import run_concurrently, union_all
from graftline.operators.joins import lookup_join
from graftline.schema import (
    BIGINT,
    NOT_NULL,
    PRIMARY_KEYS,
    INTEGRITY_RULES,
    SCHEMAS,
    UNIQUE,
    IntegrityRule,
    Tables,
)
from graftline.sources.scratch import materialize

RULE_COLUMNS = ("kind", "table_name", "column_name")


def violations(
    tables: Tables, rules: Sequence[IntegrityRule] = INTEGRITY_RULES
) -> DataFrame:
    """Return one row per rule and violating row, with the rule, ``value``, ``row_id`` and the ``row`` as JSON.

    Violating values are materialized first. There are usually few, in which case the join shuffles no table.
    """
    dfs_by_table = {
        name: tables[name] for name in dict.fromkeys(rule.table for rule in rules)
    }
    spark = dfs_by_table[rules[0].table].sparkSession
    flagged_unique_rules = (
        collect_flagged_rules(repeats(dfs_by_table))
        if any(rule.kind == UNIQUE for rule in rules)
        else []
    )

    def find_rule_violations(rule: IntegrityRule) -> DataFrame:
        df = dfs_by_table[rule.table]
        value = col(rule.column)
        if rule.kind == NOT_NULL:
            invalid_df = df.filter(value.isNull())
        elif rule.kind == UNIQUE and rule not in flagged_unique_rules:
            invalid_df = df.limit(0)
        else:
            invalid_df = lookup_join(
                df,
                materialize(_find_violating_values(rule, df, tables)),
                rule.column,
                "left_semi",
            )
        return invalid_df.select(
            *(
                lit(label).alias(name)
                for name, label in zip(
                    RULE_COLUMNS, (rule.kind, rule.table, rule.column)
                )
            ),
            value.cast("string").alias("value"),
            col(PRIMARY_KEYS[rule.table]).alias("row_id"),
            to_json(struct(*df.columns)).alias("row"),
        )

    return union_all(run_concurrently(spark, find_rule_violations, rules))


def repeats(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``rule_no`` rows flagging the unique constraints on these tables whose column may contain duplicates.

    IDs are aggregated into 64-bit bitmaps, and a bucket with more rows than set bits contains a duplicate. For
    consecutive IDs this cuts the shuffle by a factor of 64. Strings are hashed first, which can cause false positives
    but no false negatives.
    """

    def as_integer(rule: IntegrityRule) -> Column:
        value = col(rule.column)
        is_bigint = SCHEMAS[rule.table][rule.column].dataType == BIGINT
        return value if is_bigint else when(value.isNotNull(), xxhash64(value))

    values_df = union_all(
        unpivot_by_rule(
            df,
            {
                rule: as_integer(rule)
                for rule in INTEGRITY_RULES
                if rule.kind == UNIQUE and rule.table == name
            },
        )
        for name, df in tables.items()
    )
    duplicate_count = expr(
        "count(*) - bit_count(bit_or(shiftleft(1L, int(value & 63))))"
    ).alias("surplus")
    return (
        values_df.groupBy("rule_no", shiftright("value", 6))
        .agg(duplicate_count)
        .filter("surplus > 0")
        .select("rule_no")
    )


def unpivot_by_rule(
    df: DataFrame, values_by_rule: Mapping[IntegrityRule, Column]
) -> DataFrame:
    """Unpivot each rule's integer expression into (``rule_no``, ``value``) rows in a single scan, dropping nulls."""
    stack_args = [
        arg
        for rule, value in values_by_rule.items()
        for arg in (lit(INTEGRITY_RULES.index(rule)), value.cast("long"))
    ]
    return df.select(
        stack(lit(len(values_by_rule)), *stack_args).alias("rule_no", "value")
    ).filter("value IS NOT NULL")


def collect_flagged_rules(flags_df: DataFrame) -> list[IntegrityRule]:
    """Collect the distinct ``rule_no`` values and return the corresponding rules."""
    return [
        INTEGRITY_RULES[rule_no] for (rule_no,) in sorted(flags_df.distinct().collect())
    ]


def _find_violating_values(
    rule: IntegrityRule, df: DataFrame, tables: Tables
) -> DataFrame:
    """Return duplicate or orphaned key values. Aggregating before the join means a hot key is looked up only once."""
    counts_df = df.filter(col(rule.column).isNotNull()).groupBy(rule.column).count()
    if rule.kind == UNIQUE:
        return counts_df.filter(col("count") > 1)
    parent_keys_df = tables[rule.parent].select(
        col(PRIMARY_KEYS[rule.parent]).alias(rule.column)
    )
    return counts_df.join(parent_keys_df, rule.column, "left_anti")
