"""Scalar column functions: code normalization, day counts and date text."""

from starmart.functions.scalar import (
    SAS_EPOCH,
    code_text,
    date_parts,
    default_code,
    is_valid_number,
    month_index,
    normalize_code,
    parse_date,
    rounded_mean,
    sas_date,
    strip,
    whole,
)

__all__ = [
    "SAS_EPOCH", "code_text", "date_parts", "default_code", "is_valid_number", "month_index",
    "normalize_code", "parse_date", "rounded_mean", "sas_date", "strip", "whole",
]
