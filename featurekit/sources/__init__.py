"""Sources and sinks: path and catalog reads, table writes, feature tables."""

from featurekit.sources.io import (
    export_csv,
    overwrite_table,
    read_csv,
    read_path,
    read_table,
    register_table,
    write_path,
)
from featurekit.sources.storage import new_folder, shared_root
from featurekit.sources.tables import read_named, table_path

__all__ = [
    "export_csv",
    "new_folder",
    "overwrite_table",
    "read_csv",
    "read_named",
    "read_path",
    "read_table",
    "register_table",
    "shared_root",
    "table_path",
    "write_path",
]
