"""Column expressions for cleaning and tokenising short messages.

Cleaning lower-cases text (Unicode rules), then deletes every character that
is not ``a-z``, ``0-9``, one of ``[ \\ ] ^ _ ` `` (U+005B to U+0060, kept by the
original character class ``A-z``) or whitespace.  Deleted characters leave no
gap, so ``re-send`` becomes ``resend`` and ``Café`` becomes ``caf``.  Tokens
are the maximal runs of non-whitespace, in order, repeats kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whitespace set of Python's ``str.isspace``/``\s`` for the code points
# that survive cleaning: U+0009-U+000D, U+001C-U+0020, U+0085, U+00A0,
# U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE = ("\\x{09}-\\x{0d}\\x{1c}-\\x{20}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
              "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}")

DELETE_PATTERN = f"[^a-z0-9\\x{{5b}}-\\x{{60}}{WHITESPACE}]"
TOKEN_PATTERN = f"[^{WHITESPACE}]+"


def clean_text(text: Column) -> Column:
    """Lower-case and delete punctuation and non-ASCII letters."""
    return F.regexp_replace(F.lower(text), DELETE_PATTERN, "")


def tokenize(text: Column) -> Column:
    """Array of whitespace-separated tokens of already cleaned text; an empty
    or blank text gives an empty array, never an empty-string token."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN_PATTERN), 0)


def clean_tokens(text: Column) -> Column:
    """Clean, then tokenise; a null text counts as empty."""
    return tokenize(clean_text(F.coalesce(text, F.lit(""))))
