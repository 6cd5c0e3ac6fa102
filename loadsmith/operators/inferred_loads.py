"""Typed tables from JSON records whose schema nobody has pinned.

The schema is an aggregate over all records: the kinds of JSON value seen at
every path, counted per group of records and merged by set union, so neither
the order of records nor their split into tasks matters.  Nested values are
opened level by level; only the kinds per path, one small row each, reach the
driver, where they become types:

* integers are ``bigint``; with any other number among them, ``double``;
* strings, booleans, arrays and objects are ``string``, ``boolean``, ``array``
  and ``struct``, whose fields are merged by the same rules;
* a mixture of these, and fields that are always null, are ``string``.

Fields are told apart by their exact names.  Columns can't be: where names differ
only in case, or a field is called like a column of the load itself, the later one
gets a number (``KWH``, ``kwh_2``); other characters than letters and digits become ``_``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadsmith.functions.json_records import kind_of, parse_strict
from loadsmith.operators.loads import LoadRefused, commit_chain, stage_all
from loadsmith.operators.tables import HIDDEN_COLUMNS, TargetSpec, Warehouse, create_table
from loadsmith.session import new_scratch, written

CORRUPT = "_corrupt_record"
#: Separates records in staged files: it never occurs in valid JSON.
RECORD_END = "\x1e"
_ITEM = "[]"


@dataclass
class InferredTable:
    """Where a group's records went: the table, and its column for each field."""

    table: str
    columns: dict[str, str]
    types: dict[str, T.DataType]


def _kind(value: Column) -> Column:
    """JSON kind of a value; integers beyond 64 bits count as other numbers."""
    kind = kind_of(value)
    return F.when((kind == "integer") & F.try_variant_get(value, "$", "bigint").isNull(), "number").otherwise(kind)


def parsed(records: DataFrame, payload: str = "payload") -> DataFrame:
    """Records with a payload, and its ``objects``: one array item for each, null for what isn't an object.

    ``objects`` is null if the payload is malformed, or neither an object nor an array.
    """
    rows = records.where(F.col(payload).isNotNull() & (F.col(payload) != "")).withColumn("_v", parse_strict(F.col(payload)))
    items = F.transform(F.try_variant_get("_v", "$", "array<variant>"), lambda item: F.when(kind_of(item) == "object", item))
    kind = kind_of(F.col("_v"))
    return rows.withColumn("objects", F.when(kind == "object", F.array("_v")).when(kind == "array", items)).drop("_v")


def infer_schemas(rows: DataFrame, group: str) -> dict[str, T.StructType]:
    """The merged schema of each group's objects, as :func:`parsed` gives them.

    Fields are in byte order.  If any payload of a group has no objects to
    offer, a ``_corrupt_record`` string is among them.
    """
    corrupt = {r[0]: r[1] for r in rows.groupBy(group).agg(F.max(F.col("objects").isNull())).collect()}
    kinds: dict[tuple, set[str]] = {}
    values = rows.select(group, F.array().cast("array<string>").alias("path"), F.explode("objects").alias("value"))
    while True:
        fields = F.transform(F.map_entries(F.try_variant_get("value", "$", "map<string,variant>")), lambda e: F.struct(F.concat(F.lit("."), e["key"]).alias("step"), e["value"].alias("value")))
        items = F.transform(F.try_variant_get("value", "$", "array<variant>"), lambda e: F.struct(F.lit(_ITEM).alias("step"), e.alias("value")))
        inner = F.inline(F.when(kind_of(F.col("value")) == "object", fields).otherwise(items))
        values = values.where("value is not null").select(group, "path", inner)
        values = values.select(group, F.concat("path", F.array("step")).alias("path"), "value", _kind(F.col("value")).alias("kind"))
        seen = values.groupBy(group, "path", "kind").agg(F.count("*")).collect()
        for r in seen:
            kinds.setdefault((r[0], *r["path"]), set()).add(r["kind"])
        if not {"object", "array"}.intersection(r["kind"] for r in seen):
            break
        values = written(values.where(F.col("kind").isin("object", "array")).drop("kind"), "json-values")

    within: dict[tuple, list[tuple]] = {}
    for path in kinds:
        within.setdefault(path[:-1], []).append(path)

    def struct(path: tuple) -> T.StructType:
        inner = sorted((p for p in within.get(path, []) if p[-1] != _ITEM), key=lambda p: p[-1].encode())
        return T.StructType([T.StructField(p[-1][1:], merged(p)) for p in inner])

    def merged(path: tuple) -> T.DataType:
        match sorted(kinds.get(path, set()) - {"null"}):
            case ["integer"]:
                return T.LongType()
            case ["number"] | ["integer", "number"]:
                return T.DoubleType()
            case ["boolean"]:
                return T.BooleanType()
            case ["array"]:
                return T.ArrayType(merged((*path, _ITEM)))
            case ["object"] if within.get(path):
                return struct(path)
        return T.StringType()

    schemas = {}
    for name, bad in corrupt.items():
        fields = struct((name,)).fields + ([T.StructField(CORRUPT, T.StringType())] if bad else [])
        schemas[name] = T.StructType(sorted({f.name: f for f in fields}.values(), key=lambda f: f.name.encode()))
    return schemas


def distinct_names(names: list[str], taken: set[str]) -> list[str]:
    """A column or table name for each of ``names``, unlike the others and those ``taken``, whatever their case."""
    used, out = {t.lower() for t in taken}, []
    for name in names:
        plain, k = re.sub(r"\W", "_", name) or "field", 1
        while (new := plain if k == 1 else f"{plain}_{k}").lower() in used:
            k += 1
        used.add(new.lower())
        out.append(new)
    return out


def _staged_fields(rows: DataFrame, group: str, key: list[str], payload: str) -> DataFrame:
    """Each object's fields as text: (group, key, elem, fields).

    Strings are decoded, all else is the record's own text.  Spark gives that
    only for JSON that it reads from files, so the records pass through some.
    An array that holds other things than objects is written anew, without them.
    """
    good = rows.where("objects is not null")
    head = F.to_json(F.struct(group, *key))
    anew = F.array_join(F.transform("objects", lambda o: F.coalesce(F.to_json(o), F.lit("null"))), ",")
    is_array = F.ltrim(F.col(payload), F.lit(" \t\r\n")).startswith("[")
    whole = F.forall("objects", lambda o: o.isNotNull())
    items = F.when(~is_array, F.concat(F.lit("["), payload, F.lit("]"))).when(whole, F.col(payload)).otherwise(F.concat(F.lit("["), anew, F.lit("]")))
    path = new_scratch(rows.sparkSession, "json-records")
    good.select(F.concat(F.substring(head, F.lit(1), F.length(head) - 1), F.lit(',"objects":'), items, F.lit("}"))).write.option("lineSep", RECORD_END).text(path)
    schema = T.StructType([*rows.select(group, *key).schema.fields, T.StructField("objects", T.ArrayType(T.MapType(T.StringType(), T.StringType())))])
    back = rows.sparkSession.read.schema(schema).option("lineSep", RECORD_END).json(path)
    return back.select(group, *key, F.posexplode("objects").alias("elem", "fields")).where("fields is not null")


def _typed(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.StructType, T.ArrayType)):
        return F.from_json(text, dtype)
    return text.cast(dtype)


def load_inferred(wh: Warehouse, records: DataFrame, group: str, key: list[str], payload: str = "payload") -> dict[str, InferredTable]:
    """Load JSON records into one typed table per group, all in one commit.

    ``records`` has one row per record, named by ``group`` and ``key``.  Every
    object becomes a row, also those in top-level arrays, whose place there is
    ``elem``.  A payload without objects to offer, malformed or a scalar, is a
    row with nothing but ``_corrupt_record``.  Null and empty payloads are left
    out, and so is what arrays hold besides objects.
    """
    rows = written(parsed(records.select(group, *key, payload), payload), "parsed-records")
    schemas = infer_schemas(rows, group)
    fields = _staged_fields(rows, group, key, payload)
    corrupt = rows.where("objects is null")
    tables = distinct_names([str(name) for name in schemas], set())
    made, loads = {}, []
    for (name, schema), table_name in zip(schemas.items(), tables):
        types = {f.name: f.dataType for f in schema.fields}
        columns = dict(zip(types, distinct_names(list(types), {*HIDDEN_COLUMNS, *key, "elem"})))
        own = T.StructType([*records.select(*key).schema.fields, T.StructField("elem", T.IntegerType()), *(T.StructField(columns[f], t) for f, t in types.items())])
        table = create_table(wh, own, TargetSpec(table_name))
        typed = [_typed(F.try_element_at("fields", F.lit(f)), t).alias(columns[f]) for f, t in types.items()]
        good = fields.where(F.col(group).eqNullSafe(F.lit(name))).select(*key, "elem", *typed)
        if CORRUPT in types:
            bad = corrupt.where(F.col(group).eqNullSafe(F.lit(name))).select(*key, F.lit(0).alias("elem"), F.col(payload).alias(columns[CORRUPT]))
            good = good.unionByName(bad, allowMissingColumns=True)
        made[name] = InferredTable(table, columns, types)
        loads.append((good, table, None, None))
    if not commit_chain(wh, stage_all(wh, loads)):
        raise LoadRefused("rows sent and rows staged differ")
    return made
