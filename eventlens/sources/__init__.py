"""Readers for the input tables and the shared folder jobs write into."""

from eventlens.sources.tables import (
    read_events,
    read_local_templates,
    read_profiles,
    read_query_log,
    read_remote_templates,
    read_table,
    table_path,
)
from eventlens.sources.storage import job_dir, shared_root

__all__ = [
    "job_dir",
    "read_events",
    "read_local_templates",
    "read_profiles",
    "read_query_log",
    "read_remote_templates",
    "read_table",
    "shared_root",
    "table_path",
]
