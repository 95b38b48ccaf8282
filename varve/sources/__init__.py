"""Readers, writers and storage layouts for tables and files."""
