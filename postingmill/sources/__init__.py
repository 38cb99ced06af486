"""Readers and writers for input tables, landing zone JSON, backups, CSV and pipeline-maintained tables."""
