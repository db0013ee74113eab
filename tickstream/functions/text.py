"""Text decoding of record bytes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Unicode defines it: ASCII spaces and controls \t \n \v \f \r, the
# separators U+001C..U+001F, NEL (U+0085) and every Z-category character (no-break
# space, the U+2000 block, line and paragraph separators, ideographic space).
WHITE_SPACE = r"[\s\x{1C}-\x{1F}\x{85}\p{Z}]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c) -> Column:
    """Bytes read as UTF-8; every invalid byte sequence becomes U+FFFD, NULL stays NULL."""
    return F.make_valid_utf8(_col(c).cast("string"))


def valid_utf8_text(c) -> Column:
    """Bytes read as UTF-8 text, or NULL when the bytes are not valid UTF-8."""
    s = _col(c).cast("string")
    return F.when(F.is_valid_utf8(s), s)


def trim_white_space(c) -> Column:
    """Remove leading and trailing white space (Unicode definition)."""
    return F.regexp_replace(_col(c), rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")
