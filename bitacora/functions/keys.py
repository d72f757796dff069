"""Composite row keys and validation of inventory codes (NICs)."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, concat, concat_ws, lit

from bitacora.functions.base import ColumnOrName, nested_literal
from bitacora.functions.dates import format_iso_date
from bitacora.functions.text import normalized, null_to_empty

# Placeholder values entered in the NIC column when a device has no code.
NIC_SENTINELS = ("0", ",", "", "NAN", "NONE")
# Substrings of loan numbers and pasted headers, which are not inventory codes.
NIC_BLOCKLIST = ("APA-", "AP-", "ASSET", "COD")


def is_valid_nic(
    key: ColumnOrName,
    sentinels: Sequence[str] = NIC_SENTINELS,
    blocked: Sequence[str] = NIC_BLOCKLIST,
) -> Column:
    """Check that a standardized code is not a sentinel and has no blocked substring. Null is treated as empty."""
    key = null_to_empty(key)
    is_invalid = array_contains(nested_literal(list(sentinels)), key)
    if blocked:
        is_invalid |= key.rlike("|".join(map(re.escape, blocked)))
    return ~is_invalid


def event_key(
    timestamp: ColumnOrName,
    serial: ColumnOrName,
    document: ColumnOrName,
    kind: ColumnOrName,
) -> Column:
    """Build the key ``date_serial_DOCUMENT_kind``. Null strings become empty segments; a null date gives null."""
    suffix = concat_ws(
        "_",
        null_to_empty(serial),
        null_to_empty(normalized(document)),
        null_to_empty(kind),
    )
    return concat(format_iso_date(timestamp), lit("_"), suffix)


def dated_asset_key(serial: ColumnOrName, timestamp: ColumnOrName) -> Column:
    """Build the key ``serial_date``. A null serial becomes an empty segment; a null date gives null."""
    return concat(null_to_empty(serial), lit("_"), format_iso_date(timestamp))
