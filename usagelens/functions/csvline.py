"""RFC 4180 parsing of single CSV lines, as Spark expressions.

A field is either quoted (``"..."`` with ``""`` standing for one quote, commas allowed) or
unquoted (no comma, no quote).  An empty unquoted field is null, a quoted empty field is the
empty string, and spaces are kept.  A line that is not a sequence of such fields (for
example with an unbalanced quote) is malformed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# possessive repeats keep no way back, so long fields need neither stack nor second tries
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
WELL_FORMED_LINE = rf"^{_FIELD}(?:,{_FIELD})*+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_well_formed(line) -> Column:
    return F.coalesce(_col(line).rlike(WELL_FORMED_LINE), F.lit(False))


def raw_fields(line) -> Column:
    """Fields of a well-formed line, still quoted as written."""
    # every field is taken together with the comma before it; the first one gets a comma too
    return F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(f",({_FIELD})"), F.lit(1))


def unquote(field) -> Column:
    f = _col(field)
    inner = F.regexp_replace(f.substr(F.lit(2), F.length(f) - F.lit(2)), '""', '"')
    return F.when(f == F.lit(""), F.lit(None).cast("string")).when(f.startswith('"'), inner).otherwise(f)


def fields(line) -> Column:
    """Array of field values of a well-formed line (nulls for empty unquoted fields)."""
    return F.transform(raw_fields(line), unquote)
