"""Row fingerprints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from folhaflow.schema import SOURCE_COLUMNS


def row_fingerprint(columns=SOURCE_COLUMNS, sep: str = "|") -> Column:
    """Lower-case hex SHA-256 of the values joined by ``sep``, NULL as ''.

    The separator is not escaped and identical rows share the fingerprint, so
    it is a change detector, not a key.
    """
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]
    return F.sha2(F.concat_ws(sep, *parts), 256)


# Unit separator: cannot occur in cleaned text values by accident of layout.
GROUP_SEPARATOR = "\u001f"


def group_fingerprint(columns=SOURCE_COLUMNS) -> Column:
    """SHA-256 of cleaned values joined by U+001F, naming a group of equal rows."""
    return row_fingerprint(columns, sep=GROUP_SEPARATOR)


def group_id(columns=SOURCE_COLUMNS) -> Column:
    """The first 16 bytes of the group fingerprint: as good for counting groups, in a quarter of the room."""
    return F.unhex(F.substring(group_fingerprint(columns), 1, 32))


def raw_id(columns=SOURCE_COLUMNS) -> Column:
    """16 bytes that name a row of uncleaned values; only identical rows share them.

    The values are hashed as JSON text, in which none can be taken for a part of another.
    """
    return F.unhex(F.substring(F.sha2(F.to_json(F.array(*[F.col(c) for c in columns])), 256), 1, 32))


def packed(fingerprint: Column | str) -> Column:
    """A fingerprint as bytes, which take half the room of its text when rows move between tasks."""
    return F.unhex(fingerprint)


def unpacked(fingerprint: Column | str) -> Column:
    """The text of a packed fingerprint."""
    return F.lower(F.hex(fingerprint))
