"""Data quality checks for the base tables, and profile cleaning."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithlens.model import MAX_ACCESS_TIME, MAX_COUNTRY_CODE, PROFILES
from kithlens.operators.edges import edge_endpoints, flag_self_references
from kithlens.operators.joins import broadcast_lookup, union_all
from kithlens.session import small_tasks
from kithlens.storage.scratch import materialize

# User-entered placeholders for a missing value, in lowercase.
NULL_PLACEHOLDERS = ("", "n/a")


def clean_profiles(
    profiles: DataFrame, nationality_list: DataFrame, hobby_list: DataFrame
) -> DataFrame:
    """Normalize profile values so that spelling variants are grouped together in reports.

    Whitespace is trimmed and collapsed, and placeholders and out-of-range country codes become null.
    A nationality or hobby that differs from a reference value only in case, spacing or Unicode form
    is replaced by that value. `repaired` flags the rows that changed.
    """
    code = F.col("country_code")
    df = profiles.withColumn("stated", F.struct(PROFILES.names)).withColumns(
        {
            "name": _clean_text("name"),
            "country_code": F.when(code.between(1, MAX_COUNTRY_CODE), code),
        }
    )
    for column, allowed_values in _get_allowed_values(
        nationality_list, hobby_list
    ).items():
        join_key = F.collate(_clean_text(column), "UNICODE_CI").alias("spelling")
        canonical_values = allowed_values.groupBy(join_key).agg(
            F.min(column).alias("entry")
        )
        joined = broadcast_lookup(
            df.select("*", join_key), canonical_values, "spelling", {}
        )
        df = joined.withColumn(column, F.coalesce("entry", _clean_text(column))).drop(
            "spelling", "entry"
        )
    return df.select(
        *PROFILES.names, (F.struct(PROFILES.names) != F.col("stated")).alias("repaired")
    )


def self_references(friendships: DataFrame, access_log: DataFrame) -> DataFrame:
    """Return all friendships and visits, flagging those whose source and target are the same person."""
    edge_tables = {
        "friendships": friendships.select("rel_id", "person_a", "person_b"),
        "access_log": access_log.select("access_id", "by_who", "what_page"),
    }
    edges = union_all(
        table.select(F.lit(name), "*").toDF(
            "table_name", "row_id", "source_id", "target_id"
        )
        for name, table in edge_tables.items()
    )
    return flag_self_references(edges, "source_id", "target_id")


def table_audit(
    profiles: DataFrame,
    friendships: DataFrame,
    access_log: DataFrame,
    nationality_list: DataFrame,
    hobby_list: DataFrame,
) -> DataFrame:
    """Return the failed row count for each table and check. Nulls fail only the "null_field" check."""
    profile_ids = profiles.select("id")
    with small_tasks(union_all([friendships, access_log])):
        results = [
            _audit_profiles(profiles, nationality_list, hobby_list),
            _audit_friendships(friendships, profile_ids),
            _audit_access_log(access_log, profile_ids),
        ]
        return materialize(union_all(results))


def _clean_text(column: str) -> Column:
    text = F.trim(F.regexp_replace(column, r"[\s\p{Z}]+", " "))
    return F.when(~F.lower(text).isin(*NULL_PLACEHOLDERS), text)


def _get_allowed_values(
    nationality_list: DataFrame, hobby_list: DataFrame
) -> dict[str, DataFrame]:
    """Return the allowed nationalities and hobbies, keyed by profile column name."""
    return {
        "nationality": nationality_list,
        "hobby": hobby_list.select(F.col("hobby_name").alias("hobby")),
    }


def _audit_profiles(
    profiles: DataFrame, nationality_list: DataFrame, hobby_list: DataFrame
) -> DataFrame:
    checks = {
        "null_field": _count_rows_with_nulls(profiles),
        "bad_country_code": F.count_if(
            ~F.col("country_code").between(1, MAX_COUNTRY_CODE)
        ),
    }
    for column, allowed_values in _get_allowed_values(
        nationality_list, hobby_list
    ).items():
        flag_col = f"{column}_listed"
        lookup = allowed_values.distinct().withColumn(flag_col, F.lit(True))
        profiles = broadcast_lookup(profiles, lookup, column, {flag_col: False})
        checks[f"unknown_{column}"] = F.count_if(
            F.col(column).isNotNull() & ~F.col(flag_col)
        )
    return _count_failures(profiles, "profiles", checks)


def _audit_friendships(friendships: DataFrame, profile_ids: DataFrame) -> DataFrame:
    df, checks = _build_edge_checks(friendships, profile_ids, "person_a", "person_b")
    has_both_ids = F.col("person_a").isNotNull() & F.col("person_b").isNotNull()
    num_pairs = F.count_distinct(
        F.when(has_both_ids, F.least("person_a", "person_b")),
        F.greatest("person_a", "person_b"),
    )
    return _count_failures(
        df,
        "friendships",
        {**checks, "repeated_pair": F.count_if(has_both_ids) - num_pairs},
    )


def _audit_access_log(access_log: DataFrame, profile_ids: DataFrame) -> DataFrame:
    df, checks = _build_edge_checks(access_log, profile_ids, "by_who", "what_page")
    checks["repeated_id"] = F.count("*") - F.count_distinct("access_id")
    checks["bad_time"] = F.count_if(~F.col("access_time").between(1, MAX_ACCESS_TIME))
    return _count_failures(df, "access_log", checks)


def _build_edge_checks(
    edges: DataFrame, profile_ids: DataFrame, src: str, dst: str
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the edges left joined with their orphan ids, and the checks shared by both edge tables.

    Orphan ids (those without a profile) are usually few enough to broadcast, which avoids shuffling the edges.
    """
    orphan_ids = materialize(
        edge_endpoints(edges, src, dst).distinct().join(profile_ids, "id", "left_anti")
    )
    df = edges
    for column in (src, dst):
        df = df.join(
            orphan_ids.toDF(f"unknown_{column}"),
            F.col(column) == F.col(f"unknown_{column}"),
            "left",
        )
    return df, {
        "null_field": _count_rows_with_nulls(edges),
        "self_reference": F.count_if(F.col(src) == F.col(dst)),
        "unknown_person": F.count(F.coalesce(f"unknown_{src}", f"unknown_{dst}")),
    }


def _count_rows_with_nulls(df: DataFrame) -> Column:
    return F.count_if(reduce(or_, [F.col(name).isNull() for name in df.columns]))


def _count_failures(
    df: DataFrame, table_name: str, checks: Mapping[str, Column]
) -> DataFrame:
    counts = df.agg(
        F.count("*").alias("total_rows"),
        *[expr.alias(name) for name, expr in checks.items()],
    )
    results = counts.unpivot("total_rows", list(checks), "check_name", "failed_rows")
    return results.select(
        F.lit(table_name).alias("table_name"), "check_name", "failed_rows", "total_rows"
    )
