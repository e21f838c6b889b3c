"""Routine warehouse refresh: replace source files with their revised versions and report the resulting changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count_if, desc, expr, least

from mastline.operators.relational import first_per_group, union_with_labels
from mastline.plans import models
from mastline.plans.build import build
from mastline.plans.conversion import BY_FILE_NAME
from mastline.rules import DEFAULT_RULES, Rules
from mastline.sources.archives import IS_ACCEPTED
from mastline.sources.warehouse import Warehouse

_GROUP_KEY_TYPES = {
    "cod_uf": "int",
    "cod_ibge": "bigint",
    "prestadora": "string",
    "mesdatper": "int",
}


def select_archive_versions(
    archives: DataFrame, validation_results: DataFrame, latest: bool = True
) -> DataFrame:
    """Select the latest (or earliest) accepted archive per source and file name, by landing time."""
    sort_order = [
        (desc if latest else asc)(column) for column in ("landed_at", "archive_id")
    ]
    selected = first_per_group(
        validation_results.filter(IS_ACCEPTED), BY_FILE_NAME, sort_order
    )
    return archives.join(selected.select("archive_id"), "archive_id", "left_semi")


def refresh(
    warehouse: Warehouse, archives: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sync a built warehouse to exactly these archives and return each mart's changed groups, labelled by `model`.

    Only new archives are converted. The old mart snapshots need no copy, since their directories are left intact.
    """
    before = {
        mart: models.read_current_snapshot(warehouse, mart, rules)
        for mart in models.MARTS
    }
    build(warehouse, archives, rules=rules)
    after = {
        mart: models.read_current_snapshot(warehouse, mart, rules)
        for mart in models.MARTS
    }
    return union_with_labels(
        "model",
        {
            mart.name: find_changed_groups(before[mart], after[mart])
            for mart in models.MARTS
        },
    )


def find_changed_groups(before: DataFrame, after: DataFrame) -> DataFrame:
    """Find the (state, municipality, carrier, month) groups that differ between two versions of a mart.

    Versions are compared as multisets of full rows, matching identical rows one to one. Unmatched rows are counted
    in `rows_removed` and `rows_added`; a changed row counts once in each.
    """
    old_count, new_count = col("old"), col("new")
    counts_by_side = (
        count_if(col("side") == side).alias(side) for side in ("old", "new")
    )
    group_keys = (
        expr(name if name in before.columns else "NULL").cast(dtype).alias(name)
        for name, dtype in _GROUP_KEY_TYPES.items()
    )
    return (
        union_with_labels("side", {"old": before, "new": after})
        .groupBy(before.columns)
        .agg(*counts_by_side)
        .groupBy(*group_keys)
        .agg(
            F.sum(old_count).alias("rows_before"),
            F.sum(new_count).alias("rows_after"),
            F.sum(old_count - least(old_count, new_count)).alias("rows_removed"),
            F.sum(new_count - least(old_count, new_count)).alias("rows_added"),
        )
        .filter("rows_removed + rows_added > 0")
    )
