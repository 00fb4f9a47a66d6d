"""Readers: declared-schema tables, corpus lines, generated ranges and SQL views."""
