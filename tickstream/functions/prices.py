"""Parsing price text into numbers.

A price is a plain decimal or exponent number with an optional sign, or one of the
IEEE special values.  Anything else (empty text, 'N/A', thousands separators,
currency signs, pasted markup, invalid UTF-8) is NULL, never an error: the feed must
keep running on bad ticks.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickstream.functions.text import WHITE_SPACE, _col

# Accepted number text: digits with an optional fraction and exponent, or NaN and
# Infinity (also written inf), with an optional sign.  Possessive quantifiers never step back,
# so a long run of digits with junk behind it costs one pass.
NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?+|[+-]?(?i:nan|inf|infinity)"
NUMBER_PATTERN = rf"^(?:{NUMBER})$"
# The same, with the surrounding white space allowed and the number captured, so
# trimming and validation take a single regular-expression pass.
PADDED_NUMBER_PATTERN = rf"^{WHITE_SPACE}*+({NUMBER}){WHITE_SPACE}*+$"

PRICE_DECIMALS = 2


def parse_number(text) -> Column:
    """Trimmed text parsed as a double when it is a decimal or exponent number, else NULL.

    Text that does not match gives an empty capture, which try_cast turns into NULL.
    A signed lower-case 'nan' is the one accepted form the cast does not read; it is
    mapped to NaN only when the cast gives NULL, so the common path stays one cast.
    """
    t = F.regexp_extract(_col(text), PADDED_NUMBER_PATTERN, 1)
    return F.coalesce(t.try_cast("double"), F.when(F.lower(t).endswith("nan"), F.lit(float("nan"))))


def round_price(c, decimals: int = PRICE_DECIMALS) -> Column:
    """Round half up on the shortest decimal form of the double (2.675 -> 2.68).

    NaN and Infinity pass through unchanged.
    """
    return F.round(_col(c), decimals)


def raw_price(value_bytes) -> Column:
    """Unrounded price from the record value bytes.

    Invalid UTF-8 needs no separate check: its bytes read as U+FFFD, which can never
    be part of a number, so such a value parses to NULL.
    """
    return parse_number(_col(value_bytes).cast("string"))
