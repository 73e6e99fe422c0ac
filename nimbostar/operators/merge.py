"""Merge source rows into a target table by key."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    first,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from nimbostar.functions import quoted, struct_sql
from nimbostar.functions.changes import any_changed

ACTION = "merge_action"
INSERT = "insert"
UPDATE = "update"
KEEP = "keep"
REMOVE = "remove"


@dataclass(frozen=True)
class MergeRule:
    """Rows match on ``keys``. If a ``compare`` column differs, the ``update`` columns are overwritten."""

    keys: tuple[str, ...]
    compare: tuple[str, ...]
    update: tuple[str, ...]


def conditional_upsert(
    target: DataFrame, source: DataFrame, rule: MergeRule
) -> DataFrame:
    """Upsert the source into the target and return every row with its ``merge_action``.

    Rows with new keys are inserted in full. An existing row is updated only if a compared column differs.
    Otherwise it is left unchanged, including its audit columns, so the merge is idempotent. Nothing is
    deleted. A null or duplicate key in the source fails the job.
    """
    keys = list(rule.keys)
    value_cols = [name for name in target.columns if name not in keys]
    existing = target.select(*keys, struct(*value_cols).alias("_old"))
    incoming = _require_unique_keys(
        source.select(*keys, struct(*value_cols).alias("_new")), keys
    )

    old, new = col("_old"), col("_new")
    action = (
        when(old.isNull(), INSERT)
        .when(new.isNotNull() & any_changed(old, new, rule.compare), UPDATE)
        .otherwise(KEEP)
    )
    merged = existing.join(incoming, keys, "full_outer").withColumn(ACTION, action)
    resolved = merged.withColumns(
        {
            "_updated": when(col(ACTION) == KEEP, old).otherwise(new),
            "_first": coalesce(old, new),
        }
    )
    field_paths = {
        name: f"_updated.{name}" if name in rule.update else f"_first.{name}"
        for name in value_cols
    }
    return resolved.select(
        *(field_paths.get(name, name) for name in target.columns), ACTION
    )


def with_merge_actions(
    target: DataFrame,
    source: DataFrame,
    rule: MergeRule,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``merge_action`` and the matching target row's ``passthrough_cols`` to each source row.

    Only the key, compared and passthrough columns are read from the target.
    """
    existing = target.selectExpr(
        *quoted([*rule.keys, *passthrough_cols]),
        f"{struct_sql(rule.compare or rule.keys)} as _old",
    )
    return (
        source.join(existing, list(rule.keys), "left")
        .withColumn(ACTION, _merge_action_expr(rule.compare))
        .drop("_old")
    )


@cache
def _merge_action_expr(compared: tuple[str, ...]) -> Column:
    old, new = col("_old"), struct(*compared)
    return (
        when(old.isNull(), INSERT)
        .when(any_changed(old, new, compared), UPDATE)
        .otherwise(KEEP)
    )


def compute_upsert_changes(
    target: DataFrame,
    source: DataFrame,
    rule: MergeRule,
    removals: DataFrame | None = None,
    passthrough_cols: Sequence[str] = (),
    include_unchanged: bool = False,
) -> DataFrame:
    """Return the inserts and updates from ``with_merge_actions``, plus the ``removals`` keys found in the target.

    ``include_unchanged`` also returns each no-op row once. A null or duplicate key across the source and removals
    fails the job.
    """
    if removals is not None:
        tombstones = removals.select(*rule.keys, lit(True).alias("_goes"))
        source = source.unionByName(tombstones, allowMissingColumns=True)
    classified = with_merge_actions(
        target, _require_unique_keys(source, list(rule.keys)), rule, passthrough_cols
    )
    if removals is not None:
        removal_action = when(col(ACTION) == INSERT, KEEP).otherwise(REMOVE)
        classified = classified.withColumn(
            ACTION, when(col("_goes"), removal_action).otherwise(col(ACTION))
        ).drop("_goes")
    is_changed = col(ACTION) != KEEP
    if not include_unchanged:
        return classified.filter(is_changed)
    row_number = F.row_number().over(
        Window.partitionBy(*rule.keys).orderBy(is_changed.desc())
    )
    return (
        classified.withColumn("_place", row_number)
        .filter(is_changed | (col("_place") == 1))
        .drop("_place")
    )


def apply_changes(target: DataFrame, changes: DataFrame, rule: MergeRule) -> DataFrame:
    """Apply the updates and removals from ``compute_upsert_changes``, which must be small enough to broadcast."""
    corrections = (
        _select_corrections(changes, rule)
        .dropDuplicates(list(rule.keys))
        .withColumnRenamed("_change", "_met")
    )
    return _apply_matched_corrections(
        target.join(broadcast(corrections), list(rule.keys), "left"),
        rule,
        target.columns,
    )


def union_corrections(
    target: DataFrame, changes: DataFrame, rule: MergeRule, place: str
) -> DataFrame:
    """Union the target with any number of updates and removals, as input for ``corrected_rows``.

    Each change must include the partitioning column ``place`` from its matching target row.
    """
    return target.unionByName(
        _select_corrections(changes, rule, place), allowMissingColumns=True
    )


def corrected_rows(rows: DataFrame, rule: MergeRule, place: str) -> DataFrame:
    """Apply the unioned corrections to the target rows. Unlike a join, this only needs a shuffle by ``place``."""
    matched = rows.withColumn(
        "_met",
        first("_change", ignorenulls=True).over(Window.partitionBy(place, *rule.keys)),
    )
    return _apply_matched_corrections(
        matched.filter("_change is null"), rule, rows.drop("_change").columns
    )


def _select_corrections(
    changes: DataFrame, rule: MergeRule, *passthrough_cols: str
) -> DataFrame:
    change_sql = f"struct({ACTION} as action, {struct_sql(rule.compare)} as watched, {struct_sql(rule.update)} as new)"
    corrections = changes.filter(col(ACTION).isin(UPDATE, REMOVE))
    return corrections.selectExpr(
        *quoted([*passthrough_cols, *rule.keys]), f"{change_sql} as _change"
    )


def _apply_matched_corrections(
    df: DataFrame, rule: MergeRule, columns: Sequence[str]
) -> DataFrame:
    """Apply the update or removal in each target row's ``_met`` column, if any."""
    differs = expr(
        f"_met is not null and not _met.watched <=> {struct_sql(rule.compare)}"
    )
    retained = df.filter(f"not _met.action <=> '{REMOVE}'").withColumn(
        "_differs", differs
    )
    update_exprs = {
        name: f"if(_differs, _met.new.{name}, {name}) as {name}"
        for name in quoted(rule.update)
    }
    return retained.selectExpr(
        *(update_exprs.get(name, name) for name in quoted(columns))
    )


def _require_unique_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Fail lazily on null or duplicate keys. The check shares its shuffle and sort with the merge's join."""
    keys_sql = ", ".join(quoted(keys))
    key_json = f"to_json({struct_sql(keys)}, map('ignoreNullFields', 'false'))"
    has_null_key = " or ".join(f"{name} is null" for name in quoted(keys))
    validation_sql = f"""case when _copy > 1 then raise_error('repeated merge key ' || {key_json})
        when {has_null_key} then raise_error('null merge key ' || {key_json}) else true end"""
    numbered = rows.selectExpr(
        "*", f"row_number() over (partition by {keys_sql} order by {keys_sql}) as _copy"
    )
    return numbered.filter(validation_sql).drop("_copy")


def find_missing_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key is not in the target, i.e. those an insert-only merge would append."""
    return source.join(target.select(*keys), list(keys), "left_anti").selectExpr(
        *quoted(source.columns)
    )


def require_columns(columns: Sequence[str], target: StructType) -> None:
    """Raise if any column is missing from the target schema, since its values would be silently dropped."""
    if missing := [name for name in columns if name not in target.names]:
        raise ValueError(f"the target has no column {', '.join(missing)}")


def align_to_target_schema(source: DataFrame, target: StructType) -> DataFrame:
    """Reorder and cast all source columns to match the target schema. Target-only columns are filled with nulls."""
    require_columns(source.columns, target)
    return source.to(target)
