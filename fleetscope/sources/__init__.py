"""Readers for metadata snapshots, saved listings, report files and templates."""

from fleetscope.sources.snapshot import Snapshot, read_table

__all__ = ["Snapshot", "read_table"]
