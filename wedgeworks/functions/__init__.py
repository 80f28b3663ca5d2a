"""Column expressions shared across operators."""

from wedgeworks.functions.ids import within_bound, ID_SYNTAX

__all__ = ["within_bound", "ID_SYNTAX"]
