"""Text helpers that follow Python's ``str.strip`` / ``str.split`` / ``float`` rules."""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python treats as white space in str.strip() and str.split():
# ASCII controls TAB..CR and FS..US, space, NEL, NBSP, OGHAM SPACE MARK,
# EN QUAD..HAIR SPACE, LINE and PARAGRAPH SEPARATOR, NARROW NBSP,
# MEDIUM MATHEMATICAL SPACE and IDEOGRAPHIC SPACE.
WS_CLASS = "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"

# The same characters as text.
WS_CHARS = "".join(map(chr, (*range(9, 14), *range(28, 33), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))


def py_strip(col: Column) -> Column:
    """Remove leading and trailing white space the way ``str.strip()`` does."""
    return F.btrim(col, F.lit(WS_CHARS))


def collapse_ws(col: Column) -> Column:
    """Strip and turn every run of white space into one ASCII space."""
    # Most runs are one space already and need no replacement.
    return F.regexp_replace(py_strip(col), f"{WS_CLASS}{{2,}}|(?! ){WS_CLASS}", " ")


@functools.lru_cache(maxsize=1)
def _decimal_digits() -> tuple[str, str]:
    """All Unicode decimal digits and their ASCII values, derived from ``unicodedata``."""
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        value = unicodedata.decimal(ch, None)
        if value is not None:
            src.append(ch)
            dst.append(str(value))
    return "".join(src), "".join(dst)


def ascii_digits(col: Column) -> Column:
    """Replace every non-ASCII decimal digit (any script) by its ASCII digit."""
    src, dst = _decimal_digits()
    return F.translate(col, src, dst)


# Python float() literal grammar, after digits are made ASCII and the text is stripped:
# decimal with optional '_' between digits and an exponent, or inf / infinity / nan.
_DIGITS = "[0-9](?:_?[0-9])*"
FLOAT_LITERAL = (
    f"^[+-]?(?:(?:{_DIGITS}(?:\\.(?:{_DIGITS})?)?|\\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?"
    "|(?i:inf|infinity|nan))$"
)


def py_float(col: Column) -> Column:
    """Parse text as Python's ``float()`` would; null where it would raise."""
    text = py_strip(ascii_digits(col.cast("string")))
    ok = text.rlike(FLOAT_LITERAL)
    cleaned = F.regexp_replace(text, "_", "")
    return F.when(ok, cleaned.try_cast("double"))
