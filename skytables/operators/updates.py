"""Compute the changes that an update log makes to a catalog and its matches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skytables.plans.stages import aliased_columns

MEASURED_COLUMNS = ("ra_deg", "dec_deg", "err_deg", "mag")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each source by ``issued_at``, breaking ties by the largest ``update_id``.

    Measurements are null for withdrawals. Partial aggregation reduces heavily updated sources before the shuffle.
    """
    fields = ", ".join(["issued_at", "update_id", "withdrawn", *MEASURED_COLUMNS])
    latest_df = updates.groupBy("source_id").agg(
        *aliased_columns(latest=f"max(struct({fields}))")
    )
    measurement_exprs = (
        f"if(latest.withdrawn, NULL, latest.{name}) AS {name}"
        for name in MEASURED_COLUMNS
    )
    return latest_df.selectExpr(
        "source_id",
        "latest.issued_at",
        "latest.update_id",
        "latest.withdrawn",
        *measurement_exprs,
    )


def diff_matches(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the pairs ``added``, ``removed`` or ``moved`` between two match tables, labelled by ``change_kind``.

    Both tables hold the source's position as ``ra_deg`` and ``dec_deg``. Each change takes its values from the
    new row, or from the old row with a null ``sep_deg`` if the pair was removed.
    """
    keys = ["source_id", "detection_id"]
    value_cols = [name for name in after.columns if name not in keys]
    struct_sql = f"struct({', '.join(value_cols)})"
    joined_df = before.selectExpr(*keys, f"{struct_sql} AS old").join(
        after.selectExpr(*keys, f"{struct_sql} AS new"), keys, "full"
    )
    kind = """CASE WHEN old IS NULL THEN 'added'
                   WHEN new IS NULL THEN 'removed'
                   WHEN old.ra_deg != new.ra_deg OR old.dec_deg != new.dec_deg THEN 'moved' END"""
    value_exprs = (
        f"coalesce(new, old).{name} AS {name}"
        for name in value_cols
        if name != "sep_deg"
    )
    return joined_df.selectExpr(
        *keys, f"{kind} AS change_kind", "new.sep_deg", *value_exprs
    ).filter("change_kind IS NOT NULL")
