"""SQL builders for packed tensors: row-major, big-endian doubles in one binary value, readable by ``numpy.frombuffer``.

Spark serializes nested arrays element by element, but a packed tensor as one block. It has no cast between a double
and its IEEE 754 bit pattern, so the conversion scales by powers of two, which is exact.
"""

import sys
from collections.abc import Sequence

from stationcast.functions.sql import literal

DTYPE, CELL_BYTES = ">f8", 8
# Null is encoded as a NaN with a distinct payload, so that unpacking can distinguish it from an actual NaN.
NULL_BITS = 0x7FF8_0000_0000_07A2
NAN_BITS = 0x7FF8 << 48
INFINITY_BITS = 0x7FF0 << 48


def tensor_layout(num_rows: int, cols: Sequence[str]) -> dict:
    """Return the metadata for a packed column, which Spark persists in its output files."""
    return {"dtype": DTYPE, "shape": [num_rows, len(cols)], "columns": list(cols)}


def _force_codegen_method(expr: str) -> str:
    """Repeat ``expr`` so that codegen extracts it into its own method, keeping per-row code small enough to compile."""
    return f"least({expr}, {expr})"


def _to_bits(value: str) -> str:
    clamped = f"least(abs({value}), {literal(sys.float_info.max)})"
    # The logarithm is inexact, so it only finds the nearest power of two; at or above that power, the ULP doubles.
    exponent = f"BIGINT(rint(ln(greatest({clamped}, pow(2, -1021))) / ln(2)))"
    mantissa = f"BIGINT({clamped} / pow(2, {exponent} - 53))"
    magnitude = f"shiftleft({exponent} + 1021, 52) + least({mantissa}, {1 << 52} + shiftright({mantissa}, 1))"
    max_finite_bits = INFINITY_BITS - 1
    non_finite_offset = f"""CASE WHEN {value} IS NULL THEN {NULL_BITS - max_finite_bits}
                      WHEN isnan({value}) THEN {NAN_BITS - max_finite_bits}
                      ELSE BIGINT(abs({value}) > {clamped}) END"""
    is_negative = f"{value} < 0 OR ({value} = 0 AND pow({value}, -1) < 0)"
    return _force_codegen_method(
        f"IF({is_negative}, shiftleft(1L, 63), 0L) | ({magnitude} + {non_finite_offset})"
    )


def _from_bits(bits: str) -> str:
    exponent = f"greatest(shiftright({bits}, 52) & 2047, 1)"
    magnitude = f"({bits} & {(1 << 63) - 1})"
    value = f"({magnitude} - shiftleft({exponent} - 1, 52)) * pow(2, {exponent} - 1075) * (shiftright({bits}, 63) | 1)"
    multiplier = f"CASE WHEN {magnitude} <= {INFINITY_BITS} THEN 1D WHEN {bits} <> {NULL_BITS} THEN DOUBLE('nan') END"
    return _force_codegen_method(f"{value} * {multiplier}")


def pack_row(cols: Sequence[str]) -> str:
    """Return SQL that packs the values of ``cols`` into one binary row."""
    hex_words = (f"lpad(hex({_to_bits(f'DOUBLE(`{col}`)')}), 16, '0')" for col in cols)
    return f"unhex(concat({', '.join(hex_words)}))"


def unpack_row(row: str, width: int) -> str:
    """Return SQL that unpacks a row into an array of ``width`` doubles, preserving nulls."""
    hex_words = (
        f"hex(substring({row}, {i * CELL_BYTES + 1}, {CELL_BYTES}))"
        for i in range(width)
    )
    return f"array({', '.join(_from_bits(f'BIGINT(conv({word}, 16, -10))') for word in hex_words)})"


def stack_rows(rows: str) -> str:
    """Return SQL that concatenates packed rows into a tensor. ``array_join`` needs strings; the casts are lossless."""
    return f"BINARY(array_join(CAST({rows} AS ARRAY<STRING>), ''))"


def tensor_length(tensor: str, width: int) -> str:
    """Return SQL for the row count of a packed tensor with ``width`` columns."""
    return f"INT(length({tensor}) DIV {width * CELL_BYTES})"


def tensor_rows(tensor: str, width: int, start: str, num_rows: int = 1) -> str:
    """Return SQL that slices ``num_rows`` packed rows from a tensor; ``start`` is SQL for a zero-based row index."""
    row_bytes = width * CELL_BYTES
    return f"substring({tensor}, ({start}) * {row_bytes} + 1, {num_rows * row_bytes})"
