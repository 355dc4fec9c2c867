"""Stable string hash of an id, used for the unseeded hash holdout.

The hash folds the characters of the id's decimal text from h = 0 by
h <- (131 h + code point) mod 1,000,000,007 and keeps h mod 10,000 as the
bucket.  The fold is a sum over the characters, so for a whole number it is
plain arithmetic on its digits: short code, which the JVM compiles, and no
text but for the number of digits.  Any other text is folded by character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_MULTIPLIER = 131
HASH_MODULUS = 1_000_000_007
BUCKETS = 10_000
# A signed 64-bit integer prints in at most 20 characters, 19 of them digits.
_MAX_CHARS = 20
_POWERS = [pow(HASH_MULTIPLIER, i, HASH_MODULUS) for i in range(_MAX_CHARS)]


def _fold(text: Column) -> Column:
    """The hash of the first characters of any text."""
    return F.aggregate(F.split(F.substring(text, 1, _MAX_CHARS), ""), F.lit(0).cast("long"),
                       lambda h, c: (h * HASH_MULTIPLIER + F.ascii(c)) % HASH_MODULUS)


def _number_hash(number: Column) -> Column:
    """The hash of a whole number's text: its digits' values, then what the characters' codes add to them."""
    digits = F.lit(0).cast("long")
    for i in range(_MAX_CHARS - 1):
        digits += F.abs(F.call_function("div", number, F.lit(10 ** i).cast("long")) % 10) * _POWERS[i]
    codes = [ord("0") * sum(_POWERS[:n]) for n in range(_MAX_CHARS)]
    signed = [0, *[c + ord("-") * p for c, p in zip(codes, _POWERS)]]
    by_length = [F.get(F.array(*[F.lit(c).cast("long") for c in known]), F.length(number.cast("string")))
                 for known in (codes, signed)]
    return (digits + F.when(number < 0, by_length[1]).otherwise(by_length[0])) % HASH_MODULUS


def id_hash(id_col: Column | str) -> Column:
    column = F.col(id_col) if isinstance(id_col, str) else id_col
    text, number = column.cast("string"), column.try_cast("long")
    return F.when(number.cast("string").eqNullSafe(text), _number_hash(number)).otherwise(_fold(text))


def id_bucket(id_col: Column | str) -> Column:
    """Bucket 0..9,999 of an id."""
    return id_hash(id_col) % BUCKETS


def holdout_threshold(fraction: float) -> int:
    """Buckets below this value form the validation part: floor(fraction x 10,000)."""
    from fractions import Fraction

    return int(Fraction(str(fraction)) * BUCKETS)


def in_holdout(id_col: Column | str, fraction: float = 0.2) -> Column:
    return id_bucket(id_col) < F.lit(holdout_threshold(fraction))


def bucket_sql(id_expr: str = "id") -> str:
    """The same bucket as a DuckDB expression, for SQL statements of what a query returns."""
    return (
        f"(list_reduce(list_transform(string_split(({id_expr})::VARCHAR, ''), lambda c: ascii(c)::BIGINT), "
        f"lambda h, c: (h * 131 + c) % 1000000007, 0::BIGINT) % 10000)"
    )
