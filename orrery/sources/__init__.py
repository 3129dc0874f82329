"""Readers with declared schemas, parsers that split accepted rows from quarantined
ones, and writers for tables, JSON Lines and PNG files."""
