"""Column expressions shared by the readers and operators."""

from follownet.functions.ids import ID_PATTERN, parse_id, trim_blank

__all__ = ["ID_PATTERN", "parse_id", "trim_blank"]
