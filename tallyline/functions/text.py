"""Null-safe predicates on string columns. Each returns true or false, never null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UUID_PATTERN = (
    "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
)

# Possessive quantifiers keep the match iterative, so a very long address cannot overflow the stack.
_DOTTED_NAME = r"[^\x00-\x20@.]++(?:\.[^\x00-\x20@.]++)*+"


def _contains(text: Column | str, pattern: str) -> Column:
    column = F.col(text) if isinstance(text, str) else text
    return column.rlike(pattern).eqNullSafe(True)


def matches(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``. Unlike ``$``, this rejects a trailing newline."""
    return _contains(text, rf"\A(?:{pattern})\z")


def is_blank(text: Column | str) -> Column:
    """Check whether the string is null, empty or contains only spaces and control characters."""
    return ~_contains(text, r"[^\x00-\x20]")


def is_uuid(text: Column | str) -> Column:
    """Check whether the string is a UUID in 8-4-4-4-12 hex format, ignoring case."""
    return matches(text, UUID_PATTERN)


def is_email(text: Column | str) -> Column:
    """Check the email format: exactly one ``@``, no whitespace, and no empty segment around the ``@`` or a dot."""
    return matches(text, f"{_DOTTED_NAME}@{_DOTTED_NAME}")
