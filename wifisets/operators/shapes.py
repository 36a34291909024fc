"""Document shapes for client sets.

Three shapes exist for the same set of clients of AP ``A``:

* flat:    {_id: A, apMac: A, clientMac: {c1: "", c2: ""}}
* lower:   {_id: A, apmac: A, clientmac: {...}} (field names lower case, values unchanged)
* wrapped: {A: {apMac: A, clientMac: {...}}}, held as a one-entry map because
  the field name is a data value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wifisets.functions.docs import json_doc, set_to_map


def flat_docs(sets: DataFrame, key: str = "apMac", members: str = "members",
              key_name: str = "apMac", value_name: str = "clientMac") -> DataFrame:
    """Keyed flat documents: ``_id`` and ``key_name`` are the key, ``value_name`` the set map."""
    return sets.select(
        F.col(key).alias("_id"),
        F.col(key).alias(key_name),
        set_to_map(members).alias(value_name),
    )


def lower_docs(sets: DataFrame, key: str = "apMac", members: str = "members") -> DataFrame:
    """Keyed flat documents with the lower-case field names ``apmac`` and ``clientmac``."""
    return flat_docs(sets, key, members, key_name="apmac", value_name="clientmac")


def doc_struct(sets: DataFrame, key: str = "apMac", members: str = "members",
               key_name: str = "apMac", value_name: str = "clientMac") -> Column:
    """The flat document as a struct column {key_name, value_name}."""
    return F.struct(F.col(key).alias(key_name), set_to_map(members).alias(value_name))


def wrapped_docs(sets: DataFrame, key: str = "apMac", members: str = "members") -> DataFrame:
    """Each flat document nested under a field named by its key: a one-entry map column ``doc``."""
    return sets.select(F.create_map(F.col(key), doc_struct(sets, key, members)).alias("doc"))


def docs_to_json(df: DataFrame, fields: list[str] | None = None, out: str = "doc") -> DataFrame:
    """Render whole documents as JSON text, omitting null fields."""
    fields = fields or df.columns
    return df.select(json_doc(*fields).alias(out))
