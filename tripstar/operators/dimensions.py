"""Dimension building: type-1 upserts, insert-if-missing, placeholder members
and surrogate keys, for the zone, payment, vendor and rate dimensions.

Dimensions are small by construction (their natural keys are TINYINT or
SMALLINT codes), so numbering new members with a window is cheap. Trip data
only ever reaches them through a distinct over the zone ids, which Spark
pre-aggregates on every executor before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.functions.text import is_airport_name, placeholder_zone_name
from tripstar.operators.common import empty_frame, ntz, typed_select
from tripstar.schemas import (
    DIM_PAGO_FIELDS,
    DIM_PROVEEDOR_FIELDS,
    DIM_TARIFA_FIELDS,
    DIM_UBICACION_FIELDS,
)
from tripstar.seeds import (
    LENIENT_EXTRA_VENDORS,
    PLACEHOLDER_BOROUGH,
    SEED_PAYMENTS,
    SEED_RATES,
    SEED_VENDORS,
    SEED_ZONES,
    UNKNOWN_RATE,
)


@dataclass(frozen=True)
class DimensionSpec:
    """How a dimension is keyed and which attributes an upsert may change."""

    fields: list
    key: str
    natural_key: str
    update_cols: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [name for name, _ in self.fields]


ZONES = DimensionSpec(DIM_UBICACION_FIELDS, "ubicacion_id", "location_id", ("zona", "distrito"))
PAYMENTS = DimensionSpec(DIM_PAGO_FIELDS, "pago_id", "payment_type", ("metodo_pago_nombre",))
VENDORS = DimensionSpec(DIM_PROVEEDOR_FIELDS, "proveedor_id", "vendor_id", ("proveedor_nombre",))
RATES = DimensionSpec(DIM_TARIFA_FIELDS, "tarifa_id", "rate_code_id", ("tarifa_tipo",))


def empty_dimension(spark: SparkSession, spec: DimensionSpec) -> DataFrame:
    return empty_frame(spark, spec.fields)


def max_key(dim: DataFrame, key: str) -> int:
    """The highest surrogate key in use, 0 for an empty dimension."""
    value = dim.agg(F.max(key)).first()[0]
    return int(value or 0)


def _one_per_key(incoming: DataFrame, natural_key: str) -> DataFrame:
    """``incoming`` with a guard that fails the job if a natural key repeats.

    The check runs inside the same plan (a window over the small change set),
    so it costs no extra job.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy(natural_key))
    guard = F.when(
        n > 1,
        F.raise_error(F.concat(F.lit(f"{natural_key} repeats in the upsert input: "),
                               F.col(natural_key).cast("string"))),
    )
    return incoming.withColumn("_guard", guard).where(F.col("_guard").isNull()).drop("_guard")


def _with_new_keys(dim: DataFrame, new: DataFrame, spec: DimensionSpec, at: datetime) -> DataFrame:
    """New members keyed above the dimension's highest key, in natural-key order.

    The highest key is taken with a window over the union of the (small)
    dimension and the new members, so no value travels through the driver.
    """
    stamp = ntz(at)
    cols = new.columns
    old_keys = dim.select(
        F.col(spec.key).cast("long").alias("_k"),
        *[F.lit(None).cast(new.schema[c].dataType).alias(c) for c in cols],
    )
    new_rows = new.select(F.lit(None).cast("long").alias("_k"), *cols)
    keyed = (
        old_keys.unionByName(new_rows)
        .withColumn("_top", F.coalesce(F.max("_k").over(Window.partitionBy(F.lit(1))), F.lit(0)))
        .where(F.col("_k").isNull())
        .withColumn(
            spec.key,
            (F.col("_top") + F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(spec.natural_key))).cast("long"),
        )
        .withColumns({"creacion_fecha": stamp, "actualizacion_fecha": stamp})
    )
    return typed_select(keyed, spec.fields)


def new_dimension(incoming: DataFrame, spec: DimensionSpec, at: datetime, unique: bool = False) -> DataFrame:
    """A first load: every incoming member keyed 1..n in natural-key order.

    Equal to ``upsert`` into an empty dimension, without the merge. The
    incoming rows must hold each natural key once; the job fails otherwise,
    unless the caller states with ``unique`` that they are grouped by it.
    """
    stamp = ntz(at)
    rows = incoming if unique else _one_per_key(incoming, spec.natural_key)
    keyed = rows.withColumn(
        spec.key, F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(spec.natural_key)).cast("long")
    ).withColumns({"creacion_fecha": stamp, "actualizacion_fecha": stamp})
    return typed_select(keyed, spec.fields)


def upsert(
    dim: DataFrame,
    incoming: DataFrame,
    spec: DimensionSpec,
    at: datetime,
    update_cols: tuple[str, ...] | None = None,
    unique: bool = False,
) -> DataFrame:
    """Type-1 merge of ``incoming`` into ``dim`` on the natural key.

    Existing members keep their surrogate key and every attribute except
    ``update_cols`` (default: the spec's), which take the incoming value, NULL
    included. ``actualizacion_fecha`` moves to ``at`` only when one of those
    values really changes (two NULLs are equal). New members get keys above
    the current maximum and both audit columns set to ``at``. ``incoming``
    must hold each natural key once; the job fails otherwise, unless the
    caller states with ``unique`` that it is grouped by the natural key.
    """
    cols = spec.update_cols if update_cols is None else update_cols
    nk = spec.natural_key
    if not unique:
        incoming = _one_per_key(incoming, nk)
    stamp = ntz(at)
    inc = incoming.select(
        F.col(nk), F.lit(True).alias("_present"), *[F.col(c).alias(f"_new_{c}") for c in cols]
    )
    merged = dim.join(inc, nk, "left")
    present = F.coalesce(F.col("_present"), F.lit(False))
    changed = F.lit(False)
    updates = {}
    for c in cols:
        new_value = F.when(present, F.col(f"_new_{c}")).otherwise(F.col(c))
        updates[c] = new_value
        changed = changed | ~F.col(c).eqNullSafe(new_value)
    updates["actualizacion_fecha"] = F.when(changed, stamp).otherwise(F.col("actualizacion_fecha"))
    existing = merged.withColumns(updates).select(spec.columns)
    return existing.unionByName(insert_missing(dim, incoming, spec, at, only_new=True))


def insert_missing(
    dim: DataFrame, incoming: DataFrame, spec: DimensionSpec, at: datetime, only_new: bool = False
) -> DataFrame:
    """Add members whose natural key is not yet in ``dim``; existing rows stay untouched.

    With ``only_new`` the result holds the new members alone.
    """
    new = incoming.join(dim.select(spec.natural_key), spec.natural_key, "left_anti")
    numbered = _with_new_keys(dim, new, spec, at)
    return numbered if only_new else dim.unionByName(numbered)


# ---------------------------------------------------------------- zones


def zone_members(lookup: DataFrame) -> DataFrame:
    """Zone lookup rows as dimension attributes: columns renamed, names copied
    as given, airports flagged by name."""
    return lookup.select(
        F.col("LocationID").cast("int").alias("location_id"),
        F.col("Zone").alias("zona"),
        F.col("Borough").alias("distrito"),
        F.col("service_zone").alias("servicio_zona"),
        is_airport_name(F.col("Zone")).alias("es_aeropuerto"),
    )


def trip_zone_ids(trips: DataFrame) -> DataFrame:
    """Distinct non-null pickup or drop-off zone ids, in one scan of the trips."""
    return (
        trips.select(F.explode(F.array("PULocationID", "DOLocationID")).alias("location_id"))
        .where(F.col("location_id").isNotNull())
        .select(F.col("location_id").cast("int").alias("location_id"))
        .distinct()
    )


def placeholder_zones(ids: DataFrame) -> DataFrame:
    """A placeholder member for each zone id: ``Zona <id>``, unknown borough,
    no service zone, not an airport."""
    return ids.select(
        F.col("location_id").cast("int").alias("location_id"),
        placeholder_zone_name(F.col("location_id")).alias("zona"),
        F.lit(PLACEHOLDER_BOROUGH).alias("distrito"),
        F.lit(None).cast("string").alias("servicio_zona"),
        F.lit(False).alias("es_aeropuerto"),
    )


def add_placeholder_zones(dim: DataFrame, trips: DataFrame, at: datetime) -> DataFrame:
    """The zone dimension plus a placeholder for every zone the trips use that it lacks."""
    return insert_missing(dim, placeholder_zones(trip_zone_ids(trips)), ZONES, at)


def inferred_zone_members(dim: DataFrame, trips: DataFrame, at: datetime) -> DataFrame:
    """Only the placeholder members ``add_placeholder_zones`` would add."""
    return insert_missing(dim, placeholder_zones(trip_zone_ids(trips)), ZONES, at, only_new=True)


def load_zone_dimension(
    dim: DataFrame | None, lookup: DataFrame, trips: DataFrame | None, at: datetime
) -> DataFrame:
    """Upsert the lookup into the zone dimension (names and boroughs only; a
    first load when ``dim`` is None), then add placeholders for every zone the
    trips use."""
    rows = zone_members(lookup)
    seeded = new_dimension(rows, ZONES, at) if dim is None else upsert(dim, rows, ZONES, at)
    if trips is None:
        return seeded
    return add_placeholder_zones(seeded, trips, at)


def latest_zone_changes(updates: DataFrame) -> DataFrame:
    """One change per zone: the latest ``updated_at``, ties by the highest ``update_id``."""
    order = F.struct("updated_at", "update_id")
    latest = updates.groupBy("LocationID").agg(
        F.max_by(F.struct("Borough", "Zone", "service_zone"), order).alias("v")
    )
    return latest.select(
        "LocationID", F.col("v.Borough").alias("Borough"), F.col("v.Zone").alias("Zone"),
        F.col("v.service_zone").alias("service_zone"),
    )


def apply_zone_changes(dim: DataFrame, updates: DataFrame, at: datetime) -> DataFrame:
    """Type-1 upsert of a zone change feed: existing zones change name and
    borough only; new zones are inserted whole, airports flagged by name."""
    return upsert(dim, zone_members(latest_zone_changes(updates)), ZONES, at, unique=True)


# ---------------------------------------------------------------- code lists


def code_versions(members: DataFrame, dimension: str) -> DataFrame:
    """Collapse the versions of each code of one code list.

    Versions apply in ``listed_at`` order, ties by ``member_id``: the first
    supplies every attribute, later ones change only the name. The result has
    one row per code with the latest name and the first version's
    description and electronic flag.
    """
    order = F.struct("listed_at", "member_id")
    return (
        members.where(F.col("dimension") == dimension)
        .groupBy("code")
        .agg(
            F.max_by("name", order).alias("name"),
            F.min_by("description", order).alias("description"),
            F.min_by("electronic", order).alias("electronic"),
        )
    )


def payment_members(members: DataFrame) -> DataFrame:
    return code_versions(members, "payment").select(
        F.col("code").cast("int").alias("payment_type"),
        F.col("name").alias("metodo_pago_nombre"),
        F.coalesce(F.col("electronic"), F.lit(False)).alias("es_electronico"),
    )


def vendor_members(members: DataFrame) -> DataFrame:
    return code_versions(members, "vendor").select(
        F.col("code").cast("int").alias("vendor_id"), F.col("name").alias("proveedor_nombre")
    )


def rate_members(members: DataFrame) -> DataFrame:
    return code_versions(members, "rate").select(
        F.col("code").cast("int").alias("rate_code_id"),
        F.col("name").alias("tarifa_tipo"),
        F.col("description").alias("tarifa_descripcion"),
    )


def load_code_dimensions(
    dims: dict[str, DataFrame], members: DataFrame, at: datetime
) -> dict[str, DataFrame]:
    """Upsert the payment, vendor and rate code lists into their dimensions.

    ``dims`` maps ``dim_pago``, ``dim_proveedor`` and ``dim_tarifa`` to their
    current contents; a missing entry means a first load.
    """
    out = {}
    for name, spec, rows in (
        ("dim_pago", PAYMENTS, payment_members(members)),
        ("dim_proveedor", VENDORS, vendor_members(members)),
        ("dim_tarifa", RATES, rate_members(members)),
    ):
        current = dims.get(name)
        out[name] = (
            new_dimension(rows, spec, at, unique=True)
            if current is None
            else upsert(current, rows, spec, at, unique=True)
        )
    return out


def add_lenient_vendors(vendors: DataFrame, at: datetime) -> DataFrame:
    """Add the unknown (0) and other (4) vendors when missing."""
    spark = vendors.sparkSession
    rows = spark.createDataFrame(LENIENT_EXTRA_VENDORS, "vendor_id int, proveedor_nombre string")
    return insert_missing(vendors, rows, VENDORS, at)


def add_unknown_rate(rates: DataFrame, at: datetime) -> DataFrame:
    """Add rate 99, the code the lenient load gives trips without one, when missing."""
    spark = rates.sparkSession
    rows = spark.createDataFrame(
        [UNKNOWN_RATE], "rate_code_id int, tarifa_tipo string, tarifa_descripcion string"
    )
    return insert_missing(rates, rows, RATES, at)


def seed_code_members(spark: SparkSession, listed_at: datetime) -> DataFrame:
    """The built-in payment, vendor and rate members, shaped as a code list."""
    rows = []
    for code, name, electronic in SEED_PAYMENTS:
        rows.append(("payment", code, name, None, electronic))
    for code, name in SEED_VENDORS:
        rows.append(("vendor", code, name, None, None))
    for code, name, description in SEED_RATES:
        rows.append(("rate", code, name, description, None))
    schema = T.StructType(
        [
            T.StructField("member_id", T.LongType()),
            T.StructField("dimension", T.StringType()),
            T.StructField("code", T.IntegerType()),
            T.StructField("name", T.StringType()),
            T.StructField("description", T.StringType()),
            T.StructField("electronic", T.BooleanType()),
            T.StructField("listed_at", T.TimestampNTZType()),
        ]
    )
    data = [(i + 1, d, c, n, desc, e, listed_at) for i, (d, c, n, desc, e) in enumerate(rows)]
    return spark.createDataFrame(data, schema)


def seed_zone_lookup(spark: SparkSession) -> DataFrame:
    """The built-in zone members, shaped as a zone lookup."""
    return spark.createDataFrame(
        SEED_ZONES, "LocationID smallint, Borough string, Zone string, service_zone string"
    )
