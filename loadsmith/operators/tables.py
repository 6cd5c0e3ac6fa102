"""Target tables: creation from DataFrame schemas, cloning and dropping.

A target is a Spark catalog table stored as Parquet.  Besides the data
columns it carries hidden partition columns that the load protocol relies on:

* ``_load_id``  the load that wrote the row;
* ``_run``      the unique run (attempt of the whole load) that wrote it;
* ``_seg``      the warehouse segment of the row, when the table is
  distributed by a key (so each segment's storage holds only its rows), unless
  its segments are Spark buckets;
* ``_range``    the range partition label (lower bound or ``default``), when
  the table is range-partitioned.

Layout choices (distribution key, segment count, append-only storage, range
bounds, column type overrides for database targets) are kept as table
properties so that clones and loads can apply them.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOAD_COL = "_load_id"
RUN_COL = "_run"
SEG_COL = "_seg"
RANGE_COL = "_range"
HIDDEN_COLUMNS = frozenset((LOAD_COL, RUN_COL, SEG_COL, RANGE_COL))
DEFAULT_RANGE = "default"

_PROP = "loadsmith."


@dataclass
class TargetSpec:
    """Layout of a target table."""

    name: str
    schema_name: str = "public"
    distributed_by: list[str] | None = None
    append_only: bool = False
    partition_by: str | None = None
    range_bounds: list[str] | None = None
    n_segments: int = 6
    column_types: dict[str, str] = field(default_factory=dict)
    #: Store segments as Spark buckets: tables with the same key and number of segments are joined where they lie.
    bucketed: bool = False
    #: Columns whose values, taken together, may be stored only once (see ``keyed_loads``).
    key: list[str] | None = None

    @staticmethod
    def from_row(row) -> "TargetSpec":
        dist = row["distributed_by"]
        return TargetSpec(
            name=row["target_name"],
            schema_name=row["schema_name"] or "public",
            distributed_by=[c.strip() for c in dist.split(",") if c.strip()] if dist else None,
            append_only=bool(row["append_only"]),
            partition_by=row["partition_by"],
            range_bounds=list(row["range_bounds"]) if row["range_bounds"] is not None else None,
            n_segments=int(row["n_segments"]),
            column_types=dict(row["column_types"] or {}),
        )

    def properties(self) -> dict[str, str]:
        return {
            _PROP + "distributed_by": ",".join(self.distributed_by or []),
            _PROP + "n_segments": str(self.n_segments),
            _PROP + "append_only": str(self.append_only).lower(),
            _PROP + "partition_by": self.partition_by or "",
            _PROP + "range_bounds": json.dumps(self.range_bounds or []),
            _PROP + "column_types": json.dumps(self.column_types or {}),
            _PROP + "bucketed": str(self.bucketed).lower(),
            _PROP + "key": json.dumps(self.key or []),
        }

    @staticmethod
    def from_properties(name: str, schema_name: str, props: dict[str, str]) -> "TargetSpec":
        dist = props.get(_PROP + "distributed_by", "")
        bounds = json.loads(props.get(_PROP + "range_bounds", "[]")) or None
        return TargetSpec(
            name=name,
            schema_name=schema_name,
            distributed_by=[c for c in dist.split(",") if c] or None,
            append_only=props.get(_PROP + "append_only", "false") == "true",
            partition_by=props.get(_PROP + "partition_by") or None,
            range_bounds=bounds,
            n_segments=int(props.get(_PROP + "n_segments", "6")),
            column_types=json.loads(props.get(_PROP + "column_types", "{}")),
            bucketed=props.get(_PROP + "bucketed", "false") == "true",
            key=json.loads(props.get(_PROP + "key", "[]")) or None,
        )


def read_specs(df: DataFrame) -> dict[str, TargetSpec]:
    """Target specs from a specs table (a handful of configuration rows)."""
    return {r["target_name"]: TargetSpec.from_row(r) for r in df.collect()}


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class Warehouse:
    """A set of catalog databases holding targets, plus the commit log.

    ``namespace`` prefixes every database name so that independent jobs can
    share one session without seeing each other's tables; ``location`` puts
    the databases' managed storage under a chosen shared folder.
    """

    META_SCHEMA = "loadsmith_meta"

    def __init__(self, spark: SparkSession, namespace: str | None = None, location: str | None = None):
        self.spark = spark
        self.namespace = namespace
        self.location = location.rstrip("/") if location else None
        self._specs: dict[str, TargetSpec] = {}
        #: The log of commits, opened with the first load.
        self.commits = None

    def database(self, schema_name: str) -> str:
        return f"{self.namespace}_{schema_name}" if self.namespace else schema_name

    def ensure_database(self, schema_name: str) -> str:
        db = self.database(schema_name)
        where = f" LOCATION '{self.location}/{db}.db'" if self.location else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(db)}{where}")
        return db

    def qualified(self, table: str, schema_name: str = "public") -> str:
        return f"{_quote(self.database(schema_name))}.{_quote(table)}"

    def exists(self, table: str, schema_name: str = "public") -> bool:
        return self.spark.catalog.tableExists(f"{self.database(schema_name)}.{table}")

    def spec_of(self, qualified: str) -> TargetSpec:
        """The layout of a table (read once from its properties, then remembered)."""
        if qualified not in self._specs:
            self._specs[qualified] = self._read_spec(qualified)
        return self._specs[qualified]

    def _read_spec(self, qualified: str) -> TargetSpec:
        props = {
            r["key"]: r["value"]
            for r in self.spark.sql(f"SHOW TBLPROPERTIES {qualified}").collect()
            if r["key"].startswith(_PROP)
        }
        db, name = [p.strip("`") for p in qualified.split("`.`")]
        return TargetSpec.from_properties(name, db, props)


def _ddl_columns(schema: T.StructType) -> str:
    return ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


def _properties(spec: TargetSpec) -> str:
    text = lambda v: "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return ", ".join(f"{text(k)} = {text(v)}" for k, v in spec.properties().items())


def partition_columns(spec: TargetSpec) -> list[tuple[str, str]]:
    cols = [(LOAD_COL, "string"), (RUN_COL, "string")]
    if spec.distributed_by and not spec.bucketed:
        cols.append((SEG_COL, "int"))
    if spec.partition_by:
        cols.append((RANGE_COL, "string"))
    return cols


def create_table(wh: Warehouse, schema: T.StructType, spec: TargetSpec) -> str:
    """Create an empty target from a DataFrame schema; an existing table is left alone.

    Returns the qualified table name.  Only "already exists" is tolerated:
    any other failure (bad type, bad location) propagates.
    """
    if taken := HIDDEN_COLUMNS.intersection(schema.fieldNames()):
        raise ValueError(f"columns {sorted(taken)} of {spec.name} are reserved for the load protocol")
    for name in (spec.distributed_by or []) + (spec.key or []) + ([spec.partition_by] if spec.partition_by else []):
        if name not in schema.fieldNames():
            raise ValueError(f"layout column {name!r} is not a column of {spec.name}")
    if spec.bucketed and not spec.distributed_by:
        raise ValueError(f"{spec.name} has no key to distribute its buckets by")
    wh.ensure_database(spec.schema_name)
    qualified = wh.qualified(spec.name, spec.schema_name)
    buckets = f"CLUSTERED BY ({', '.join(map(_quote, spec.distributed_by))}) INTO {spec.n_segments} BUCKETS " if spec.bucketed else ""
    parts = partition_columns(spec)
    cols = _ddl_columns(schema) + ", " + ", ".join(f"{_quote(n)} {t}" for n, t in parts)
    wh.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified} ({cols}) USING parquet "
        f"PARTITIONED BY ({', '.join(_quote(n) for n, _ in parts)}) {buckets}TBLPROPERTIES ({_properties(spec)})"
    )
    return qualified


def create_table_like(wh: Warehouse, new_name: str, original: str, schema_name: str = "public") -> str:
    """Create an empty clone of ``original``: same columns, types, order and layout, no rows."""
    wh.ensure_database(schema_name)
    qualified = wh.qualified(new_name, schema_name)
    wh.spark.sql(f"CREATE TABLE {qualified} LIKE {original}")
    # CREATE TABLE LIKE keeps partitioning but not custom properties.
    spec = wh.spec_of(original)
    wh.spark.sql(f"ALTER TABLE {qualified} SET TBLPROPERTIES ({_properties(spec)})")
    return qualified


def drop_table(wh: Warehouse, table: str, schema_name: str = "public") -> None:
    """Drop a target; a table that does not exist is not an error."""
    qualified = wh.qualified(table, schema_name)
    wh.spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    wh._specs.pop(qualified, None)


def data_schema(wh: Warehouse, qualified: str) -> T.StructType:
    """The table's own columns, without the hidden load and layout columns."""
    schema = wh.spark.table(qualified).schema
    return T.StructType([f for f in schema.fields if f.name not in HIDDEN_COLUMNS])


def describe_columns(wh: Warehouse, qualified: str) -> DataFrame:
    """One row per data column: position, name and Spark DDL type."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(data_schema(wh, qualified).fields)]
    return wh.spark.createDataFrame(rows, "position int, column_name string, data_type string")


def range_label(c, bounds: list[str], dtype: T.DataType):
    """Range partition label: the lower bound ``b_i`` when ``b_i <= c < b_(i+1)``, else ``default``."""
    expr = None
    for lo, hi in zip(bounds, bounds[1:]):
        cond = (c >= F.lit(lo).cast(dtype)) & (c < F.lit(hi).cast(dtype))
        expr = F.when(cond, F.lit(lo)) if expr is None else expr.when(cond, F.lit(lo))
    return F.lit(DEFAULT_RANGE) if expr is None else expr.otherwise(F.lit(DEFAULT_RANGE))
