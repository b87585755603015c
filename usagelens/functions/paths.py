"""Client and day taken from a minute file's path.

A minute file lives at ``<root>/<client>/<day folder>/<file>``.  The root may have any
number of segments, so both folders are counted from the end of the path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A day folder is valid only when written as four, two and two digits.
DAY_FOLDER_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def path_segment(path, from_end: int) -> Column:
    """Segment ``from_end`` places from the end of a ``/``-separated path (1 = file name).

    Paths with too few segments give null instead of an error.
    """
    return F.try_element_at(F.split(_col(path), "/"), F.lit(-from_end))


def day_folder(path="file_path") -> Column:
    """The day-folder name exactly as written (second-to-last segment)."""
    return path_segment(path, 2)


def client_folder(path="file_path") -> Column:
    """The client-folder name exactly as written (third-to-last segment)."""
    return path_segment(path, 3)


def folder_date(day_text) -> Column:
    """Parse a day-folder name into a date; null unless it is a real ``yyyy-MM-dd`` date.

    ``try_to_date`` alone already rejects impossible dates such as ``2025-02-30``; the
    pattern check also rejects one-digit months and days and signed years.
    """
    text = _col(day_text)
    return F.when(text.rlike(DAY_FOLDER_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def decode_uri_path(path) -> Column:
    """Undo the percent-encoding that Spark applies to ``_metadata.file_path``.

    ``url_decode`` would turn a literal ``+`` into a space, so it is protected first.
    """
    return F.try_url_decode(F.regexp_replace(_col(path), r"\+", "%2B"))
