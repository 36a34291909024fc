"""Schemaless audit documents from exported JSON lines.

Each exported line holds one audit document as JSON text, with no schema. A
line is parsed once into a VARIANT (Spark's semi-structured type), which keeps
the whole document for later field access and tells the JSON type of every
field. Field *text* is taken with a declared all-string ``from_json`` schema,
which keeps numbers as written (``42.0`` stays ``"42.0"``). Neither parse
infers a schema, and both run inside the JVM.

Checks, in order, for a typed audit row:

* ``not_json``   -- empty after trimming, or not valid JSON (truncated lines,
  shell notation such as ``ObjectId("...")``);
* ``not_object`` -- valid JSON whose top level is not an object;
* ``bad_id``     -- ``_id`` is neither a string of 24 hex digits nor an object
  ``{"$oid": <such a string>}``;
* ``bad_type``   -- apMac, proto, url or clientMac holds an object or an array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T



VALUE_FIELDS = ("apMac", "proto", "url", "clientMac")

# A valid object id: exactly 24 hex digits, either case.
OBJECT_ID = r"\A[0-9A-Fa-f]{24}\z"

# The next number outside strings, and what stands before it. Numbers are quoted before
# their text is taken, so that they stay as written.
NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'

# Declared all-string view of a line, used only for field text.
_TEXT_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in VALUE_FIELDS])

REJECT_REASONS = ("not_json", "not_object", "bad_id", "bad_type")

def _json_type(v: Column) -> Column:
    """The JSON kind of a variant value: OBJECT, ARRAY, STRING, VOID (null), a number type..."""
    return F.regexp_extract(F.schema_of_variant(v), r"^[A-Z]+", 0)

def _field(v: Column, name: str) -> Column:
    # Bracket paths match the field name exactly, including '$' and case.
    return F.try_variant_get(v, f"$['{name}']", "variant")

def parse_lines(lines: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Add the parsed document and per-field facts to exported lines.

    Added columns:
      ``parsed``   VARIANT of the trimmed line, null when it is not valid JSON;
      ``kind``     JSON kind of the top level;
      ``id_text``  the document id: ``_id`` as a string, or ``_id.$oid`` when a string;
      ``id_ok``    ``id_text`` is 24 hex digits;
      ``<field>_kind`` JSON kind of apMac, proto, url and clientMac (null if missing);
      ``text``     struct of the four fields as text (numbers as written).
    """
    # Of a field name that repeats in an object, the last value counts.
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.regexp_replace(F.col(doc_col), r"\A\s+|\s+\z", "")
    # The parser stops after the first value; a line with more behind it fails in one of these frames.
    whole = (F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull() & (text != ""))
    parsed = F.when(whole, F.try_parse_json(text))
    # Made by a generator, the document is parsed once: Spark would copy a plain expression into each use and
    # filter, and move these to where the lines are read.
    df = lines.select("*", F.explode(F.array(parsed)).alias("parsed"))
    id_v = _field(F.col("parsed"), "_id")
    oid_v = F.try_variant_get(F.col("parsed"), "$['_id']['$oid']", "variant")
    id_kind = _json_type(id_v)
    oid_kind = _json_type(oid_v)
    id_text = (F.when(id_kind == "STRING", F.variant_get(id_v, "$", "string"))
                .when((id_kind == "OBJECT") & (oid_kind == "STRING"), F.variant_get(oid_v, "$", "string")))
    cols = {
        "kind": _json_type(F.col("parsed")),
        "id_text": id_text,
    }
    for f in VALUE_FIELDS:
        cols[f"{f}_kind"] = _json_type(_field(F.col("parsed"), f))
    cols["text"] = F.from_json(F.regexp_replace(text, NUMBER, '$1"$2"'), _TEXT_SCHEMA)
    df = df.withColumns(cols)
    return df.withColumn("id_ok", F.coalesce(F.col("id_text").rlike(OBJECT_ID), F.lit(False)))

def reject_reason(parsed: DataFrame) -> Column:
    """First failing check of a parsed line, or null when it becomes a typed audit row."""
    bad_type = F.lit(False)
    for f in VALUE_FIELDS:
        bad_type = bad_type | F.coalesce(F.col(f"{f}_kind").isin("OBJECT", "ARRAY"), F.lit(False))
    return (F.when(F.col("parsed").isNull(), F.lit("not_json"))
             .when(F.col("kind") != "OBJECT", F.lit("not_object"))
             .when(~F.col("id_ok"), F.lit("bad_id"))
             .when(bad_type, F.lit("bad_type")))

def scalar_text(field: str) -> Column:
    """Field text when the field is a JSON string or number; null otherwise."""
    kind = F.col(f"{field}_kind")
    is_scalar = (kind == "STRING") | kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT",
                                               "DECIMAL", "DOUBLE", "FLOAT", "BOOLEAN")
    return F.when(is_scalar & (kind != "BOOLEAN"), F.col("text")[field])

def typed_rows(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted lines as typed audit rows (``_id`` lower-cased), plus ``keep`` columns."""
    ok = parsed.where(reject_reason(parsed).isNull())
    return ok.select(
        *[F.col(k) for k in keep],
        F.lower(F.col("id_text")).alias("_id"),
        *[scalar_text(f).alias(f) for f in VALUE_FIELDS],
    )

def keyed_documents(parsed: DataFrame) -> DataFrame:
    """(line_id, _id, known fields, whole document) for object lines with a string-like id.

    The id is kept unchanged (no validation of its digits); the VARIANT
    ``document`` column stays available for access to any other field.
    """
    rows = parsed.where((F.col("kind") == "OBJECT") & F.col("id_text").isNotNull())
    return rows.select(
        "line_id",
        F.col("id_text").alias("_id"),
        *[scalar_text(f).alias(f) for f in VALUE_FIELDS],
        F.col("parsed").alias("document"),
    )


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Exported JSON-lines files as (line_id, batch, doc), read as plain text (no inference).

    ``batch`` is the file a line came from; ``line_id`` is unique but only
    ordered within one file (files carry no line numbers of their own).
    """
    text = spark.read.text(path)
    return text.select(F.monotonically_increasing_id().alias("line_id"),
                       F.col("_metadata.file_path").alias("batch"),
                       F.col("value").alias("doc"))
