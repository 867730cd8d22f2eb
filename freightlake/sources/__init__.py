"""Sources and sinks: table scans and writes, the topic, database export."""

from freightlake.sources.tables import (
    append_batch,
    conditional_upsert,
    cut_lineage,
    merge_table,
    new_run_folder,
    overwrite_table,
    read_table,
    source_table,
    table_exists,
    upsert,
    workspace,
)

__all__ = [
    "append_batch",
    "conditional_upsert",
    "cut_lineage",
    "merge_table",
    "new_run_folder",
    "overwrite_table",
    "read_table",
    "source_table",
    "table_exists",
    "upsert",
    "workspace",
]
