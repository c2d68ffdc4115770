"""Readers and writers: project tables, landed API pages and the works table store."""
