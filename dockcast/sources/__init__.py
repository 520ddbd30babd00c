"""Readers and writers for feed payloads, per-station CSV files, stored tables and file streams."""
