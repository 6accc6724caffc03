"""Column expressions for tokenising and folding prose lines.

Two notions of a word are used:

* **Tokens** split a line at every single space (U+0020) and keep
  everything else -- case, punctuation, tabs, no-break spaces.  As with Java's
  ``String.split``, trailing empty tokens are dropped while leading and inner
  ones stay; an empty line is one empty token and a line of spaces has none.
* **Folded words** split a line at runs of Unicode white space, bring each
  piece to Unicode NFC, lower-case it, and strip leading and trailing
  characters that are neither letters nor decimal digits; pieces left empty
  are dropped.  ``Word,``, ``word`` and ``WORD`` then count together, and so
  do composed and decomposed accents.

NFC is computed JVM-side with the ICU normaliser that ships with Spark, and
only for lines holding a code point from U+0300 up: everything below (ASCII,
Latin-1 and the Latin extensions) is already in NFC, so most lines skip it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with the Unicode White_Space property.
WHITE_SPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
# Leading or trailing characters that are neither letters nor decimal digits.
_EDGE_PATTERN = "\\A[^\\p{L}\\p{Nd}]+|[^\\p{L}\\p{Nd}]+\\z"
# Lines with a code point of U+0300 or above may change under NFC.
_MAY_NEED_NFC = "[^\\x{0}-\\x{2FF}]"


def tokens(value: Column) -> Column:
    """Space-separated tokens of a line (see module docstring)."""
    trimmed = F.rtrim(value)
    return (
        F.when(value == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " "))
    )


def nfc(value: Column) -> Column:
    """Unicode NFC of a string, computed only where it can change anything."""
    return F.when(
        value.rlike(_MAY_NEED_NFC),
        F.call_function("reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), value, F.lit(False)),
    ).otherwise(value)


def white_space_pieces(value: Column) -> Column:
    """Pieces of a line between runs of Unicode white space (may hold '')."""
    return F.split(value, WHITE_SPACE_CLASS + "+")


def fold_piece(piece: Column) -> Column:
    """Lower-case a piece already in NFC and strip its non-alphanumeric edges."""
    return F.regexp_replace(F.lower(piece), _EDGE_PATTERN, "")


def folded_words(value: Column) -> Column:
    """Array of the folded words of a line, in order, empty pieces dropped.

    The line is brought to NFC before splitting: NFC never joins characters
    across white space, so this equals normalising each piece.
    """
    return F.filter(
        F.transform(white_space_pieces(nfc(value)), fold_piece), lambda w: w != F.lit("")
    )


def is_blank(value: Column) -> Column:
    """True for a line that is empty or only Unicode white space."""
    return value.rlike("\\A" + WHITE_SPACE_CLASS + "*\\z")
