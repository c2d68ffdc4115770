"""Column expressions shared by the operators; all are native Spark functions."""

from biblioforge.functions.text import (
    collapse_whitespace, clean_text, normalize_doi, space_trim, unicode_strip,
)
