"""Column expressions shared by every operator."""

from pillarscore.functions.text import (
    FAILED,
    MEASURES,
    PASSED,
    PERCENT,
    REPAIRED_SUFFIX,
    UNIDENTIFIED_SQUAD,
    WHITESPACE_CHARS,
    WHITESPACE_CLASS,
    canonical_status,
    clean_text,
    directorate_of_file,
    file_name_of,
    is_number,
    normalize_text,
    python_round,
    python_round_ratio,
    strip_extension,
    to_number,
)

__all__ = [
    "FAILED",
    "MEASURES",
    "PASSED",
    "PERCENT",
    "REPAIRED_SUFFIX",
    "UNIDENTIFIED_SQUAD",
    "WHITESPACE_CHARS",
    "WHITESPACE_CLASS",
    "canonical_status",
    "clean_text",
    "directorate_of_file",
    "file_name_of",
    "is_number",
    "normalize_text",
    "python_round",
    "python_round_ratio",
    "strip_extension",
    "to_number",
]
