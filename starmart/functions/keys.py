"""Hash keys: the customer version key and the booking key.

Both are lowercase hexadecimal MD5 digests of text built from the row, so the
same row always gets the same key on any executor and in any run. As text they
don't compress, so shuffles carry them by their bytes (``short_key``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.schemas import CUSTOMER_COLUMNS


def customer_sk() -> Column:
    """Version key and change detector of a customer row.

    MD5 of the id and the six attributes joined by ``'||'``, the birth date as
    ``yyyy-MM-dd`` and integers in plain decimal. A NULL attribute becomes empty
    text, so NULL and ``''`` give the same key, while case, spaces and accents
    change it.
    """
    parts = [F.col("customer_id").cast("string")]
    for name in CUSTOMER_COLUMNS[1:]:
        parts.append(F.coalesce(F.col(name).cast("string"), F.lit("")))
    return F.md5(F.concat_ws("||", *parts))


def booking_sk() -> Column:
    """Surrogate key of a flight booking: MD5 of ``trip_id|flight_number|seat_number``.

    Uses ``concat``, which propagates NULL: a booking with a NULL key part gets
    a NULL key, which the primary-key check then rejects.
    """
    return F.md5(
        F.concat(
            F.col("trip_id").cast("string"),
            F.lit("|"),
            F.col("flight_number"),
            F.lit("|"),
            F.col("seat_number"),
        )
    )


def short_key(key: Column) -> Column:
    """Bytes that stand for a text key in a shuffle: a hexadecimal MD5 digest takes half its length.

    Any other text keeps its own bytes, behind one more if it has 16 or more.
    So different keys stay different, and ``long_key`` gives each one back.
    """
    digest = F.unhex(key)
    return F.when((F.length(digest) == 16) & (F.lower(F.hex(digest)) == key), digest).otherwise(
        F.when(F.octet_length(key) < 16, key.cast("binary")).otherwise(F.concat(F.lit(b"\0"), key.cast("binary"))))


def long_key(short: Column) -> Column:
    """The text key of ``short_key``."""
    size = F.length(short)
    return F.when(size == 16, F.lower(F.hex(short))).when(size < 16, short.cast("string")).otherwise(
        F.substring(short, 2, 2**31 - 1).cast("string"))
