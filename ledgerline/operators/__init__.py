"""Table operators: projection, filters, survivors per key, grouped counts, ranks, components."""

from ledgerline.operators.aggregates import (
    column_null_profile,
    group_count,
    group_count_distinct,
    group_sum,
    stage_audit,
    table_stats,
)
from ledgerline.operators.components import connected_components
from ledgerline.operators.ranking import competition_rank
from ledgerline.operators.transforms import (
    add_column,
    dedup_by,
    dedup_rows,
    drop_nulls,
    filter_rows,
    join_using,
    keep_first,
    rename_column,
    select_columns,
    sort_desc,
    with_position,
)

__all__ = [
    "add_column", "column_null_profile", "competition_rank", "connected_components", "dedup_by",
    "dedup_rows", "drop_nulls", "filter_rows", "group_count", "group_count_distinct", "group_sum",
    "join_using", "keep_first", "rename_column", "select_columns", "sort_desc", "stage_audit",
    "table_stats", "with_position",
]
