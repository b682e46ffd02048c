"""Schema registry wire format: a five-byte header of a zero magic byte and a big-endian schema id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, conv, length, lit, substr, substring, when

_MAGIC_BYTE = b"\x00"
_HEADER_BYTES = 5


def add_frame_header(schema_id: int, payload: Column) -> Column:
    """Prepend the magic byte and schema id to the payload."""
    return concat(lit(_MAGIC_BYTE + schema_id.to_bytes(4, "big")), payload)


def frame_status(message: Column) -> Column:
    """Classify a message as 'absent', 'too_short', 'bad_magic' or 'framed'."""
    return (
        when(message.isNull(), "absent")
        .when(length(message) < _HEADER_BYTES, "too_short")
        .when(substring(message, 1, 1) != lit(_MAGIC_BYTE), "bad_magic")
        .otherwise("framed")
    )


def frame_schema_id(message: Column) -> Column:
    """Extract the unsigned schema id, or null if the message has no valid header."""
    schema_id = conv(F.hex(substring(message, 2, 4)), 16, 10).cast("bigint")
    return when(frame_status(message) == "framed", schema_id)


def frame_body(message: Column) -> Column:
    """Return the payload that follows the header."""
    return substr(message, lit(_HEADER_BYTES + 1))
