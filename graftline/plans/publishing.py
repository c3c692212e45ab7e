"""Validate a job's output against the integrity rules before publishing it to the warehouse's readers."""

from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, when

from graftline.errors import ConstraintError
from graftline.operators.constraints import (
    unpivot_by_rule,
    collect_flagged_rules,
    repeats,
    violations,
)
from graftline.operators.frames import union_all
from graftline.schema import (
    PRIMARY_KEYS,
    INTEGRITY_RULES,
    TABLES,
    UNIQUE,
    IntegrityRule,
)
from graftline.sources.scratch import passing_copies
from graftline.sources.store import Snapshot


def validate_and_publish(before: Snapshot, after: Snapshot, **notes: Any) -> Snapshot:
    """Publish ``after``, or raise ``ConstraintError`` if it has integrity violations that ``before`` does not.

    Existing violations do not block publishing. The common case with no violations takes one query, which reads only
    the new rows of ``labs``. Only the rules it flags are compared row by row across both snapshots.
    """
    checks = list(_build_violation_checks(before, after))
    flagged_rules = collect_flagged_rules(union_all(checks)) if checks else []
    if flagged_rules:
        with passing_copies(after.spark):
            new_violations = (
                violations(after, flagged_rules)
                .drop("row")
                .exceptAll(violations(before, flagged_rules).drop("row"))
            )
            failures = (
                new_violations.groupBy("table_name", "column_name", "kind")
                .agg(count("*"), F.min("row_id"))
                .collect()
            )
        if failures:
            messages = (
                "{}.{} breaks its {} rule in {} rows, first in row {}".format(*row)
                for row in sorted(failures)
            )
            raise ConstraintError("; ".join(messages))
    return after.publish(**notes)


def _build_violation_checks(before: Snapshot, after: Snapshot) -> Iterator[DataFrame]:
    """Yield queries that select the ``rule_no`` of possibly violated rules. Empty results mean no new violations."""
    written = {
        name: after.written_since(before, name)
        for name in TABLES
        if after.paths_since(before, name)
    }
    superseded = {
        name: before.written_since(after, name)
        for name in TABLES
        if before.paths_since(after, name)
    }
    if written:
        changed_tables = {name: after[name] for name in written}
        if "labs" in written and len(after.paths("labs")) > 1:
            # New ids exceed existing ones, so Parquet statistics let the scan skip the largest table's older files.
            changed_tables["labs"] = changed_tables["labs"].filter(
                col("lab_id") >= written["labs"].agg(F.min("lab_id")).scalar()
            )
        yield repeats(changed_tables)
    if rules := [
        rule
        for rule in INTEGRITY_RULES
        if rule.kind != UNIQUE and rule.table in written
    ]:
        yield _find_new_orphan_references(rules, written, superseded, after)
    for name, old_rows in superseded.items():
        primary_key = PRIMARY_KEYS[name]
        if foreign_key_rules := [
            rule for rule in INTEGRITY_RULES if rule.parent == name
        ]:
            deleted_rows = old_rows.join(after[name], primary_key, "left_anti")
            yield unpivot_by_rule(
                deleted_rows, dict.fromkeys(foreign_key_rules, col(primary_key))
            ).select("rule_no")


def _find_new_orphan_references(
    rules: list[IntegrityRule],
    written: Mapping[str, DataFrame],
    superseded: Mapping[str, DataFrame],
    after: Snapshot,
) -> DataFrame:
    """Flag the rules for which more rows than before reference a key that is missing from the parent table."""

    def get_referenced_key(rule: IntegrityRule) -> Column:
        # Treat a null in a required column as a reference that never matches a parent row.
        return col(rule.column) if rule.parent else when(col(rule.column).isNull(), 0)

    deltas = []
    for name in TABLES:
        references = {
            rule: get_referenced_key(rule) for rule in rules if rule.table == name
        }
        for sign, tables in ((1, written), (-1, superseded)):
            if references and name in tables:
                deltas.append(
                    unpivot_by_rule(tables[name], references).withColumns(
                        {"gain": lit(sign), "is_met": lit(False)}
                    )
                )
        if parent_keys := {
            rule: col(PRIMARY_KEYS[name]) for rule in rules if rule.parent == name
        }:
            deltas.append(
                unpivot_by_rule(after[name], parent_keys).withColumns(
                    {"gain": lit(0), "is_met": lit(True)}
                )
            )
    has_new_orphans = (F.sum("gain") > 0) & ~bool_or("is_met")
    key_status = (
        union_all(deltas)
        .groupBy("rule_no", "value")
        .agg(has_new_orphans.alias("is_worse"))
    )
    return key_status.filter("is_worse").select("rule_no")
