"""Text expressions for listing lines."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# White space removed around listing lines and accepted between grammar
# parts: tab, line feed, vertical tab, form feed, carriage return,
# U+001C..U+001F, space, U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028,
# U+2029, U+202F, U+205F and U+3000.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a Java regular-expression character class.
WS = (r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
      r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

# Prefixes of listing lines that carry no title: file header, copyright,
# links, the list banner and separator rules. Case matters.
SKIPPED_PREFIXES = ("CRC", "Copyright", "http", "MOVIES LIST", "=", "-")

# A decimal digit in any script (Unicode category Nd).
DIGIT = r"\p{Nd}"

# A whole listing line: quoted title (shortest match, inner quotes allowed),
# four-digit year in parentheses, optional brace text, then the tail year
# or open range. (?d) makes '.' stop only at a line feed.
LINE_PATTERN = (
    r'(?d)^"(.+?)"' + WS + r"+\((" + DIGIT + r"{4})\)"
    r"(?:" + WS + r"+\{(.+?)\})?"
    + WS + r"+(" + DIGIT + r"{4}(?:-\?{4})?)$"
)

# Season and episode in brace text, with or without a title before them.
EPISODE_CODE = r"\(#(" + DIGIT + r"+)\.(" + DIGIT + r"+)\)"

# Brace text of an episode: title (shortest match), white space, then
# (#season.episode); anything after the closing parenthesis is ignored.
EPISODE_PATTERN = (
    r"(?d)^(.+?)" + WS + r"+\(#(" + DIGIT + r"+\." + DIGIT + r"+)\)"
)


def _decimal_digit_table() -> tuple[str, str]:
    """Every non-ASCII decimal digit and the ASCII digit of equal value,
    derived from the Unicode database."""
    src, dst = [], []
    for cp in range(0x80, 0x110000):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


_DIGITS_FROM, _DIGITS_TO = _decimal_digit_table()


def strip_ws(col: Column) -> Column:
    """Remove the white space above from both ends."""
    return F.btrim(col, F.lit(WHITESPACE_CHARS))


def is_skipped_line(stripped: Column) -> Column:
    """True for empty lines and header, link and separator lines."""
    cond = stripped == F.lit("")
    for prefix in SKIPPED_PREFIXES:
        cond = cond | stripped.startswith(prefix)
    return cond


def digits_to_int(col: Column, kind: str = "int") -> Column:
    """Number spelled by decimal digits of any script; NULL if not digits or too large."""
    return F.translate(col, _DIGITS_FROM, _DIGITS_TO).try_cast(kind)


@F.pandas_udf(StringType())
def _folded(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: unicodedata.normalize("NFC", t.casefold()), na_action="ignore")


def plain_form(title: Column) -> Column:
    """A title without differences of case, Unicode form and white space: full case
    folding, canonical composition, single spaces inside and none at the ends.

    Folding and composition have no built-in function, so they run on Arrow batches.
    """
    return F.btrim(F.regexp_replace(_folded(title), WS + "+", " "))


def has_non_ascii_byte(raw: Column) -> Column:
    """True when the bytes hold one at 0x80 or above.

    Latin-1 decoding maps each such byte to a two-byte UTF-8 character, so
    the decoded text is longer in bytes exactly when one is present.
    """
    return F.octet_length(F.decode(raw, "ISO-8859-1")) > F.octet_length(raw)


def is_valid_utf8_bytes(raw: Column) -> Column:
    """True when the bytes are well-formed UTF-8 (no overlong forms,
    surrogates or values above U+10FFFF)."""
    return F.is_valid_utf8(raw.cast("string"))


def decode_utf8_replacing(raw: Column) -> Column:
    """UTF-8 text where each maximal ill-formed byte run becomes U+FFFD."""
    return F.make_valid_utf8(raw.cast("string"))


def decode_latin1(raw: Column) -> Column:
    """Text with every byte mapped to the code point of equal value."""
    return F.decode(raw, "ISO-8859-1")
