"""Station ids: canonical form and kind.

Ids stay strings (leading zeros are kept). A moored buoy's id starts with two
digits; any other id is a coastal (C-MAN) station. Ids shorter than four
characters are not valid station ids.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_STATION_ID_LENGTH = 4


def canonical_station_id(raw: Column | str, *, require_valid: bool = True) -> Column:
    """Trimmed, upper-cased id; NULL when shorter than four characters."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    sid = F.upper(F.trim(raw))
    if not require_valid:
        return sid
    return F.when(F.char_length(sid) >= MIN_STATION_ID_LENGTH, sid)


def station_kind(station_id: Column | str) -> Column:
    """'BUOY' when the first two characters are ASCII digits, else 'CMAN'."""
    sid = F.col(station_id) if isinstance(station_id, str) else station_id
    return F.when(sid.isNull(), F.lit(None)).when(sid.rlike("^[0-9]{2}"), "BUOY").otherwise("CMAN")


def file_name(path: Column | str) -> Column:
    path = F.col(path) if isinstance(path, str) else path
    return F.substring_index(path, "/", -1)


def station_id_from_path(path: Column | str) -> Column:
    """File name before its first dot, upper-cased: 'landing/x/nndud7.txt' -> 'NNDUD7'."""
    return F.upper(F.substring_index(file_name(path), ".", 1))
