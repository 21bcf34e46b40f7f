"""Keyed JSON documents: one JSON object per file, one top-level key per record.

The match landing folder delivers files whose text is a single JSON object; each
top-level key is a match id and its value the match.  Keys are data, not
schema, so a file is parsed into a VARIANT and its top level cast to
``MAP<STRING, VARIANT>``: the plan has one scan and one generator whatever the
number of keys, and each file is parsed once.

Validity is strict: after dropping one leading byte-order mark the whole text
must be exactly one JSON object.  The parser accepts trailing text after the
first value, so the text is wrapped in an array and followed by its own hash: only
when the text is a single value does the hash come back as the second element.  A key
repeated inside one object keeps its last value.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BOM = "\ufeff"

PARSE_PARTITIONS = "spark.touchline.parse.partitions"

# Duplicate keys inside one object keep the last value instead of failing the parse.
ALLOW_DUPLICATE_KEYS = "spark.sql.variant.allowDuplicateKeys"

STATUS_COLUMNS = ("valid", "has_bom", "error", "n_keys")


def spread(files: DataFrame, key: str = "file_path") -> DataFrame:
    """Deal documents over tasks by their path.

    Parsing is CPU-bound, and a landing table with long texts often has a single row group, which one
    task reads: without this it would also parse every document and hold what comes out of them.
    The ``spark.touchline.parse.partitions`` setting fixes the number of tasks; otherwise Spark chooses it.
    """
    partitions = files.sparkSession.conf.get(PARSE_PARTITIONS, None)
    return files.repartition(int(partitions), key) if partitions else files.repartition(key)


def parse_documents(files: DataFrame, body: str = "body") -> DataFrame:
    """Add ``has_bom``, ``valid``, ``n_keys``, ``error``, the text ``_text`` (without the
    byte-order mark) and the parsed ``_variant`` to each file row.

    :func:`document_map` gives a valid document's keys and values; it is an
    expression, so it is only evaluated where it is used.
    """
    files.sparkSession.conf.set(ALLOW_DUPLICATE_KEYS, "true")
    b = F.col(body)
    has_bom = b.startswith(BOM)
    staged = files.withColumn("has_bom", has_bom).withColumn(
        "_text", F.when(has_bom, F.expr(f"substr(`{body}`, 2)")).otherwise(b)
    )
    own_hash = F.sha2(F.col("_text"), 256)
    staged = staged.withColumn("_variant", F.try_parse_json(F.concat(F.lit("["), F.col("_text"), F.lit(',"'), own_hash, F.lit('"]'))))
    w = F.col("_variant")
    single = F.coalesce(F.try_variant_get(w, "$[1]", "string") == own_hash, F.lit(False))
    # The one value is an object exactly when its first non-blank character opens one.
    is_object = F.substring(F.ltrim(F.col("_text"), F.lit(" \t\r\n")), 1, 1) == "{"
    valid = w.isNotNull() & single & is_object
    error = (
        F.when(w.isNull(), F.lit("malformed or truncated JSON text"))
        .when(~single, F.lit("text continues after the first JSON value"))
        .when(~is_object, F.lit("top-level JSON value is not an object"))
    )
    staged = staged.withColumn("valid", F.coalesce(valid, F.lit(False))).withColumn("error", error)
    return staged.withColumn("n_keys", F.size(document_map()).cast("bigint"))


def document_map() -> Column:
    """A valid document as ``MAP<STRING, VARIANT>`` (top-level key -> value); NULL otherwise."""
    return F.when(F.col("valid"), F.try_variant_get(F.col("_variant"), "$[0]", "map<string,variant>"))


def _file_columns(parsed: DataFrame) -> list[str]:
    return [c for c in parsed.columns if not c.startswith("_") and c not in (*STATUS_COLUMNS, "entries")]


def keyed_records(parsed: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """One row per top-level key of each valid document: ``key`` and its VARIANT ``value``.

    Invalid documents have a NULL map.  An outer generator plus a filter on the
    key (never NULL in a map) drops them: a filter on validity, or the one Spark
    infers for a plain ``explode``, would be pushed below the parse (and below a
    repartition) and parse every document a second time in the scan task.
    """
    exploded = parsed.select(*_file_columns(parsed), F.explode_outer(document_map()).alias(key, value))
    return exploded.where(F.col(key).isNotNull())


def typed_entries(
    parsed: DataFrame, key: str, fields: Sequence[str], details: Callable[[Column], dict[str, Column]] | None = None
) -> DataFrame:
    """One row per top-level key of each valid document, with the columns of :func:`with_entries`."""
    return entry_rows(with_entries(parsed, key, fields, details))


def entry_rows(documents: DataFrame) -> DataFrame:
    """One row per element of ``entries``; documents without any give none."""
    exploded = documents.select(*_file_columns(documents), F.explode_outer("entries").alias("__e"))
    return exploded.where(F.col("__e").isNotNull()).select(*_file_columns(documents), "__e.*")


def with_entries(
    parsed: DataFrame, key: str, fields: Sequence[str], details: Callable[[Column], dict[str, Column]] | None = None
) -> DataFrame:
    """Replace each document's text by ``entries``: its top-level keys, with ``fields`` as ARRAY<STRING>.

    Invalid documents have NULL entries.

    Documents are read with a typed schema first (one streaming parse straight
    into arrays).  A field that is not an array becomes NULL on its own; a
    document holding any value that is not an object, or a repeated key (whose last
    value counts), is read value by value with the same reader, so an element's text
    never depends on what else the file holds.

    ``details`` adds columns made from each entry's VARIANT value.  Both readings of a document
    are put in key order and paired, so the file is scanned once.
    """
    struct_type = ", ".join(f"`{f}`: array<string>" for f in fields)
    typed = F.from_json(F.col("_text"), f"map<string, struct<{struct_type}>>")
    staged = parsed.withColumn("__typed", F.when(F.col("valid"), typed))
    fast = F.transform(
        F.map_entries("__typed"),
        lambda e: F.struct(e["key"].alias(key), *[e["value"][f].alias(f) for f in fields]),
    )
    keys = F.map_keys("__typed")
    typed_ok = F.col("__typed").isNotNull() & (F.size(keys) == F.size(F.array_distinct(keys)))
    texts = F.map_entries(F.from_json(F.col("_text"), "map<string, string>"))
    # Sorted by key and place, an entry is its key's last one where the next entry has another key.
    placed = F.transform(texts, lambda e, i: F.struct(e["key"].alias("key"), i.alias("place"), e["value"].alias("value")))
    staged = staged.withColumn("__regular", typed_ok).withColumn(
        "__placed", F.when(F.col("valid") & ~F.col("__regular"), F.array_sort(placed))
    )
    following = F.slice("__placed", 2, F.greatest(F.size("__placed"), F.lit(0)))
    paired = F.zip_with("__placed", following, lambda e, after: F.struct(e.alias("e"), after["key"].alias("after")))
    last_of_key = F.filter(paired, lambda p: ~p["e"]["key"].eqNullSafe(p["after"]))

    def one_by_one(p: Column) -> Column:
        e = p["e"]
        value = F.when(F.ltrim(e["value"]).startswith("{"), F.from_json(e["value"], f"struct<{struct_type}>"))
        return F.struct(e["key"].alias(key), *[value[f].alias(f) for f in fields])

    slow = F.transform(last_of_key, one_by_one)
    entries = F.when(F.col("__regular"), fast).otherwise(F.when(F.col("valid"), slow))
    if details is not None:
        added = list(details(F.col("_variant")))
        values = F.transform(
            F.map_entries(document_map()),
            lambda e: F.struct(e["key"].alias(key), *[c.alias(name) for name, c in details(e["value"]).items()]),
        )
        entries = F.zip_with(
            F.array_sort(entries),
            F.array_sort(values),
            lambda e, v: F.struct(
                *[e[c].alias(c) for c in (key, *fields)], *[F.when(e[key] == v[key], v[c]).alias(c) for c in added]
            ),
        )
    return staged.select(*[c for c in parsed.columns if not c.startswith("_")], entries.alias("entries"))


def text_field(value: Column, field: str) -> Column:
    """``value.field`` when it is a JSON string; anything else gives NULL."""
    is_text = F.schema_of_variant(F.try_variant_get(value, f"$.{field}", "variant")) == "STRING"
    return F.when(is_text, F.try_variant_get(value, f"$.{field}", "string"))


def integer_field(value: Column, field: str) -> Column:
    """``value.field`` when it is a JSON number without fraction or exponent that fits 64 bits, else NULL."""
    is_integer = F.schema_of_variant(F.try_variant_get(value, f"$.{field}", "variant")) == "BIGINT"
    return F.when(is_integer, F.try_variant_get(value, f"$.{field}", "bigint"))


def string_array_field(value: Column, field: str) -> Column:
    """``value.field`` as ARRAY<STRING>; a missing field, JSON null or non-array gives NULL."""
    return F.try_variant_get(value, f"$.{field}", "array<string>")


def json_type(value: Column) -> Column:
    """JSON type name of a VARIANT: string, number, boolean, array, object or null."""
    schema = F.schema_of_variant(value)
    return (
        F.when(value.isNull() | (schema == "VOID"), F.lit("null"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )
