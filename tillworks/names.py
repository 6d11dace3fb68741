"""Validation for table and column names, which are used in paths and catalog statements."""

from __future__ import annotations


class UnsafeNameError(ValueError):
    """Raised when a table or column name is not a valid ASCII identifier."""


def is_safe_name(name: object) -> bool:
    """Return whether `name` has only ASCII letters, digits and underscores and no leading digit."""
    return isinstance(name, str) and name.isascii() and name.isidentifier()


def require_safe_columns(*names: str) -> None:
    """Raise `UnsafeNameError` if any column name is not a valid ASCII identifier."""
    for name in names:
        if not is_safe_name(name):
            raise UnsafeNameError(f"unsafe column name: {name!r}")


def table_name_parts(name: str) -> list[str]:
    """Split a qualified table name, raising `UnsafeNameError` if any part is invalid."""
    parts = name.split(".")
    if not all(map(is_safe_name, parts)):
        raise UnsafeNameError(f"unsafe table name: {name!r}")
    return parts
