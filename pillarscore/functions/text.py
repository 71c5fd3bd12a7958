"""Native column expressions for label matching, listing and number parsing.

Every function here returns a ``Column`` built from ``pyspark.sql.functions`` so
that the work stays inside whole-stage code generation; nothing calls Python per
row.

Two text forms are used throughout the library:

* ``normalize_text`` (matching form): null becomes ``''``, every run of
  whitespace becomes one space, the ends are trimmed and the result is
  upper-cased with full Unicode rules (accents kept, ``ß`` becomes ``SS``).
* ``clean_text`` (listing form): null becomes ``''`` and whitespace is trimmed
  from both ends only; case and inner text are kept.

"Whitespace" is exactly the set of characters Python's ``str.split`` treats as
whitespace; U+200B and U+FEFF are deliberately *not* in it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 whitespace code points of Python's str.split, as ranges and singles.
WHITESPACE_RANGES = [
    (0x09, 0x0D),
    (0x1C, 0x20),
    (0x85, 0x85),
    (0xA0, 0xA0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2028),
    (0x2029, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
]

WHITESPACE_CHARS = "".join(
    chr(c) for lo, hi in WHITESPACE_RANGES for c in range(lo, hi + 1)
)

# Regex character class of the same set, valid in Java and RE2 syntax.
WHITESPACE_CLASS = "[" + "".join(
    f"\\x{{{lo:X}}}" if lo == hi else f"\\x{{{lo:X}}}-\\x{{{hi:X}}}"
    for lo, hi in WHITESPACE_RANGES
) + "]"

# A quantity counts as a number only when its cleaned text matches this.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Status spellings (after trim and upper-case) that carry a measure.
PASSED = "PASSED"
FAILED = "FAILED"
PERCENT = "PERCENTUAL OBTIDO"
MEASURES = (PASSED, FAILED, PERCENT)

# Marker for a team that nobody has identified yet.
UNIDENTIFIED_SQUAD = "SQUAD NAOIDENTIFICADA"

# Suffix that the owner repair appends to the file names it writes.
REPAIRED_SUFFIX = "_squads_atualizadas"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ASCII whitespace other than the space itself.
_ASCII_CONTROL_SPACES = [chr(c) for lo, hi in WHITESPACE_RANGES for c in range(lo, hi + 1) if c < 0x20]


def normalize_text(c: Column | str) -> Column:
    """Matching form: collapse whitespace runs, trim, upper-case; null as ''.

    Plain ASCII text with single inner spaces and no space at either end is
    only upper-cased; byte searches prove that, which is several times
    cheaper than the whitespace regex the other values go through.
    """
    raw = F.coalesce(_col(c), F.lit(""))
    plain = (F.length(raw) == F.octet_length(raw)) & ~raw.contains("  ") & ~raw.startswith(" ") & ~raw.endswith(" ")
    for ch in _ASCII_CONTROL_SPACES:
        plain = plain & ~raw.contains(ch)
    collapsed = F.regexp_replace(raw, WHITESPACE_CLASS + "+", " ")
    return F.when(plain, F.upper(raw)).otherwise(F.upper(F.btrim(collapsed, F.lit(" "))))


def clean_text(c: Column | str) -> Column:
    """Listing form: trim whitespace from both ends only; null as ''."""
    return F.btrim(F.coalesce(_col(c), F.lit("")), F.lit(WHITESPACE_CHARS))


def canonical_status(c: Column | str) -> Column:
    """One of PASSED, FAILED, PERCENTUAL OBTIDO, or null for anything else.

    Inner whitespace is not collapsed, so a double space inside the percentage
    label does not match. Values already spelt exactly skip the trimming.
    """
    raw = _col(c)
    s = F.upper(clean_text(raw))
    return F.when(raw.isin(*MEASURES), raw).otherwise(F.when(s.isin(*MEASURES), s))


def is_number(c: Column | str) -> Column:
    """True when the cleaned text is a plain decimal number (null is not)."""
    return F.coalesce(clean_text(c).rlike(NUMBER_PATTERN) & _col(c).isNotNull(), F.lit(False))


def to_number(c: Column | str) -> Column:
    """The number a quantity counts as: the parsed value, or 0 when invalid.

    ``85,5``, ``85%``, ``NaN``, ``inf``, ``1_000``, blanks and nulls are 0;
    ``1e2`` is 100 and negatives stay negative. The regex guard runs before the
    cast so the cast can never fail under ANSI mode.
    """
    raw = _col(c)
    cleaned = clean_text(raw)
    parsed = F.coalesce(F.when(cleaned.rlike(NUMBER_PATTERN), cleaned.try_cast("double")), F.lit(0.0))
    # Text that is exactly the canonical spelling of an integer skips the
    # trimming and the pattern: the round trip proves it is a plain number.
    as_int = raw.try_cast("int")
    return F.when(as_int.cast("string") == raw, as_int.cast("double")).otherwise(parsed)


def file_name_of(path: Column | str) -> Column:
    """Text after the last '/' of a path, kept exactly (no decoding)."""
    return F.substring_index(_col(path), "/", -1)


def strip_extension(name: Column | str) -> Column:
    """Drop the last extension, unless its dot is the first character."""
    n = _col(name)
    last_dot = F.length(n) - F.length(F.substring_index(n, ".", -1))
    return F.when(last_dot > 1, F.left(n, last_dot - 1)).otherwise(n)


def directorate_of_file(name: Column | str) -> Column:
    """Directorate of a file name: no extension, one repair suffix removed."""
    stem = strip_extension(name)
    cut = F.length(stem) - F.lit(len(REPAIRED_SUFFIX))
    return F.when(stem.endswith(REPAIRED_SUFFIX), F.left(stem, cut)).otherwise(stem)


def python_round_ratio(numerator: float, divisor: Column | str, digits: int) -> Column:
    """``round(numerator / divisor, digits)`` exactly as Python rounds doubles.

    Python rounds the double's exact binary value, half to even. The quotient
    is first rounded as a rational number with integer arithmetic; only when
    the rational is exactly half-way does the binary value decide, and then
    ``Math.fma`` tells on which side of the true quotient the double lies.
    ``divisor`` must be a positive integer column.
    """
    n = _col(divisor).cast("long")
    scale = 10 ** digits
    top = F.lit(int(round(numerator * scale))).cast("long")
    base = F.floor(top / n).cast("long")
    rem = top - base * n
    q = F.lit(float(numerator)) / n.cast("double")
    fma = F.call_function(
        "reflect",
        F.lit("java.lang.Math"),
        F.lit("fma"),
        q,
        n.cast("double"),
        F.lit(-float(numerator)),
    ).cast("double")
    tie_up = F.when(fma > 0, F.lit(True)).when(fma < 0, F.lit(False)).otherwise(base % 2 == 1)
    up = F.when(rem * 2 > n, True).when(rem * 2 < n, False).otherwise(tie_up)
    return (base + F.when(up, 1).otherwise(0)).cast("double") / F.lit(float(scale))


def python_round(c: Column | str, digits: int) -> Column:
    """Half-even rounding for values that are not near a decimal tie.

    Used for differences such as ``100 - sum`` whose exact value sits far from
    any half-way point, where decimal half-even and Python agree.
    """
    return F.bround(_col(c), digits)
