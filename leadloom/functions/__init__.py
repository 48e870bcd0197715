"""Column expressions shared by the jobs. All are built-in Spark expressions (JVM side)."""

from leadloom.functions.text import (
    PY_WHITESPACE,
    contains_profile_path,
    is_blank_or_null,
    py_strip,
    split_name,
    strip_query,
    url_key,
)

__all__ = [
    "PY_WHITESPACE",
    "contains_profile_path",
    "is_blank_or_null",
    "py_strip",
    "split_name",
    "strip_query",
    "url_key",
]
