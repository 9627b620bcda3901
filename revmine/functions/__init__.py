"""Column expressions shared by the operators."""

from revmine.functions.columns import clamp, hex_prefix_int, is_header_row, round9, shortest_decimal

__all__ = ["clamp", "hex_prefix_int", "is_header_row", "round9", "shortest_decimal"]
