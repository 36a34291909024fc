"""Document-building helpers: sets as maps and rows as JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def set_to_map(members: Column | str) -> Column:
    """Encode a set as a document whose field names are the members: {member: ""}.

    ``members`` must hold distinct, non-null strings (a repeated or null key
    is an error in a Spark map). A null array gives an empty map.
    """
    xs = F.coalesce(_col(members), F.array().cast("array<string>"))
    return F.map_from_arrays(xs, F.array_repeat(F.lit(""), F.size(xs)))


def json_doc(*cols: str) -> Column:
    """One JSON object per row with the given fields; null fields are omitted.

    Non-ASCII text is written as is (not escaped), so it survives unchanged.
    """
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "true"})
