"""The partition that a keyed producer chooses, as native column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickstream.functions.text import _col

# Seed, factor and shifts of the 32-bit murmur2 hash that producers deal keys by.
SEED, FACTOR = 0x9747B28C, 0x5BD1E995
_LOW_32 = 0xFFFFFFFF


def _times(c: Column) -> Column:
    """32-bit product with the factor, which has 31 bits, so no product leaves 64 bits."""
    return (c * F.lit(FACTOR)).bitwiseAND(F.lit(_LOW_32))


def _folded(c: Column, shift: int) -> Column:
    return c.bitwiseXOR(F.shiftrightunsigned(c, shift))


def murmur2(data) -> Column:
    """Unsigned 32-bit murmur2 of bytes as a long; NULL for NULL."""
    data = _col(data)
    size = F.length(data).cast("long")
    digits = F.hex(data)

    def byte(at):
        # A byte beyond the end reads as empty text, which counts as zero.
        return F.conv(F.concat(F.lit("0"), F.substr(digits, (at * 2 + 1).cast("int"), F.lit(2))), 16, 10).cast("long")

    def word(at):
        return byte(at) + byte(at + 1) * 256 + byte(at + 2) * 65536 + byte(at + 3) * 16777216

    words = F.floor(size / 4)
    starts = F.when(words > 0, F.transform(F.sequence(F.lit(0).cast("long"), words - 1), lambda i: i * 4)).otherwise(
        F.array().cast("array<bigint>")
    )
    mixed = F.aggregate(
        starts,
        size.bitwiseXOR(F.lit(SEED)),
        lambda h, at: _times(h).bitwiseXOR(_times(_folded(_times(word(at)), 24))),
        # The bytes left over join as one short word.
        lambda h: F.when(size % 4 == 0, h).otherwise(_times(h.bitwiseXOR(word(words * 4)))),
    )
    # One more aggregate step keeps the sum above from being written out several times.
    return F.aggregate(F.array(mixed), F.lit(0).cast("long"), lambda _, h: _folded(_times(_folded(h, 13)), 15))


def key_partition(key, partitions: int) -> Column:
    """Partition of a record by its key bytes; records without a key go to partition 0."""
    positive = murmur2(key).bitwiseAND(F.lit(0x7FFFFFFF))
    return F.coalesce(positive % F.lit(int(partitions)), F.lit(0)).cast("int")
