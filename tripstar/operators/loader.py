"""Fact loading: turn staged trips into fact rows or rejects.

Two rule sets exist. The strict rules resolve times to the minute, accept
only listed codes and fold the congestion charge into the surcharge. The
lenient rules resolve times to the start of the hour, default missing payment
and rate codes, accept the extra vendors and leave congestion out.

Every eligible row gets exactly one outcome: loaded, or rejected for the
first failing check in the order time, zone, vendor, payment, rate, range.
The whole classification is one pass over the stage with broadcast lookups
of the (small, key-bounded) dimensions: no trip is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.functions.calendar import elapsed_minutes, minute_floor
from tripstar.functions.numeric import fits_decimal
from tripstar.operators.calendar_dim import DayKeys
from tripstar.operators.common import maybe_broadcast, ntz
from tripstar.schemas import (
    COPIED_MEASURES,
    DECIMAL_MEASURES,
    FACT_MONEY,
    FACT_VIEW_COLUMNS,
    STAGE_MONEY,
)
from tripstar.seeds import DEFAULT_PAYMENT_CODE, DEFAULT_RATE_CODE

# Row bounds that follow from the natural key types: zone and payment codes
# are SMALLINT, vendor and rate codes TINYINT.
SMALLINT_DOMAIN = 65_536
TINYINT_DOMAIN = 256

REASONS = ("time", "zone", "vendor", "payment", "rate", "range")
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


@dataclass(frozen=True)
class LoadRules:
    """One fact-loading policy."""

    name: str
    time_grain: str
    require_vendor: bool
    payment_default: int | None
    rate_default: int | None
    surcharge_with_congestion: bool
    flag_default: str | None


STRICT = LoadRules("strict", "minute", False, None, None, True, None)
LENIENT = LoadRules("lenient", "hour", True, DEFAULT_PAYMENT_CODE, DEFAULT_RATE_CODE, False, "N")


@dataclass
class LoadDimensions:
    """The dimensions a load resolves keys against."""

    days: DayKeys
    zones: DataFrame
    vendors: DataFrame
    payments: DataFrame
    rates: DataFrame


def eligibility(rules: LoadRules) -> Column:
    """Rows a loader may consider: unprocessed (procesado false; NULL or true
    skip the row) with both times and both zones, and for the lenient rules a vendor."""
    cond = (
        (F.col("procesado") == F.lit(False))
        & F.col("tpep_pickup_datetime").isNotNull()
        & F.col("tpep_dropoff_datetime").isNotNull()
        & F.col("PULocationID").isNotNull()
        & F.col("DOLocationID").isNotNull()
    )
    if rules.require_vendor:
        cond = cond & F.col("VendorID").isNotNull()
    return cond


def eligible_rows(stage: DataFrame, rules: LoadRules) -> DataFrame:
    return stage.where(eligibility(rules))


def pickup_window(rows: DataFrame, lo: datetime, hi: datetime) -> DataFrame:
    """Half-open pickup window ``lo <= pickup < hi``."""
    ts = F.col("tpep_pickup_datetime")
    return rows.where((ts >= ntz(lo)) & (ts < ntz(hi)))


def take_first(rows: DataFrame, n: int | None) -> DataFrame:
    """The ``n`` rows with the smallest stage_id (all rows when ``n`` is None)."""
    if n is None:
        return rows
    return rows.orderBy("stage_id").limit(n)


def code_columns(rules: LoadRules) -> dict[str, Column]:
    """Natural codes as the fact looks them up, after the rules' defaults."""
    pay = F.col("payment_type").cast("int")
    rate = F.col("RatecodeID").cast("int")
    if rules.payment_default is not None:
        pay = F.coalesce(pay, F.lit(rules.payment_default))
    if rules.rate_default is not None:
        rate = F.coalesce(rate, F.lit(rules.rate_default))
    return {
        "pickup_location_id": F.col("PULocationID").cast("int"),
        "dropoff_location_id": F.col("DOLocationID").cast("int"),
        "vendor_id": F.col("VendorID").cast("int"),
        "payment_type": pay,
        "rate_code_id": rate,
    }


def measure_columns(rules: LoadRules) -> dict[str, Column]:
    """Fact measures under the rules' NULL defaults, before any narrowing.

    Money and distance are NULL-as-0 copies (the total is copied, never
    recomputed); passengers NULL-as-1; the surcharge is extra, plus congestion
    under the strict rules. Duration is whole minutes, truncated toward zero.
    """
    zero = F.lit(0).cast(STAGE_MONEY)
    out: dict[str, Column] = {
        "duracion_minutos": elapsed_minutes(
            F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
        )
    }
    for fact_col, stage_col in COPIED_MEASURES:
        out[fact_col] = F.coalesce(F.col(stage_col), zero)
    surcharge = F.coalesce(F.col("extra"), zero)
    if rules.surcharge_with_congestion:
        surcharge = surcharge + F.coalesce(F.col("congestion_surcharge"), zero)
    out["recargo_usd"] = surcharge
    out["pasajeros_cantidad"] = F.coalesce(F.col("passenger_count"), F.lit(1)).cast("long")
    flag = F.col("store_and_fwd_flag")
    if rules.flag_default is not None:
        flag = F.coalesce(flag, F.lit(rules.flag_default))
    out["store_and_fwd_flag"] = flag
    return out


def measures(rows: DataFrame, rules: LoadRules) -> DataFrame:
    """stage_id and the fact measures at stage precision (DECIMAL(10,2))."""
    m = measure_columns(rules)
    return rows.select(
        "stage_id",
        m["duracion_minutos"].cast("int").alias("duracion_minutos"),
        *[m[c].try_cast(STAGE_MONEY).alias(c) for c in DECIMAL_MEASURES],
        m["pasajeros_cantidad"].cast("int").alias("pasajeros_cantidad"),
        m["store_and_fwd_flag"].alias("store_and_fwd_flag"),
    )


def out_of_range_columns(rules: LoadRules) -> dict[str, Column]:
    """For each fact column, true when its value does not fit the fact type."""
    m = measure_columns(rules)
    out = {
        "duracion_minutos": ~m["duracion_minutos"].between(INT_MIN, INT_MAX),
    }
    for c in DECIMAL_MEASURES:
        out[c] = ~fits_decimal(m[c], 8, 2)
    out["pasajeros_cantidad"] = ~m["pasajeros_cantidad"].between(0, 255)
    return out


def _lookup(
    rows: DataFrame, dim: DataFrame, natural: str, key: str, code_col: str, out_col: str, bound: int
) -> DataFrame:
    """Left-join one dimension's surrogate key onto ``rows`` by natural code."""
    table = maybe_broadcast(
        dim.select(F.col(natural).alias(f"_nk_{out_col}"), F.col(key).alias(out_col)), bound
    )
    return rows.join(table, F.col(code_col) == F.col(f"_nk_{out_col}"), "left").drop(
        f"_nk_{out_col}"
    )


def classify(
    rows: DataFrame, dims: LoadDimensions, rules: LoadRules, at: datetime, keep_pickup: bool = False
) -> DataFrame:
    """Resolve every key of the given (eligible) stage rows and decide each outcome.

    Returns one row per input row with the stage key and source file, the
    seven surrogate keys, the natural codes, the measures narrowed to the fact
    types, ``reason`` (NULL when the row loads) and both audit columns. With
    ``keep_pickup`` the exact pickup time comes along as the last column.
    """
    codes = code_columns(rules)
    m = measure_columns(rules)
    bad = out_of_range_columns(rules)
    out_of_range = F.lit(False)
    for flag in bad.values():
        out_of_range = out_of_range | flag
    base = rows.select(
        "stage_id",
        "archivo_origen",
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        *[c.alias(n) for n, c in codes.items()],
        m["duracion_minutos"].try_cast("int").alias("duracion_minutos"),
        *[m[c].try_cast(FACT_MONEY).alias(c) for c in DECIMAL_MEASURES],
        m["pasajeros_cantidad"].try_cast("int").alias("pasajeros_cantidad"),
        m["store_and_fwd_flag"].alias("store_and_fwd_flag"),
        out_of_range.alias("_out_of_range"),
    )
    keyed = dims.days.resolve(base, "tpep_pickup_datetime", "tiempo_recogida_id", rules.time_grain)
    keyed = dims.days.resolve(keyed, "tpep_dropoff_datetime", "tiempo_destino_id", rules.time_grain)
    keyed = _lookup(keyed, dims.zones, "location_id", "ubicacion_id", "pickup_location_id",
                    "ubicacion_recogida_id", SMALLINT_DOMAIN)
    keyed = _lookup(keyed, dims.zones, "location_id", "ubicacion_id", "dropoff_location_id",
                    "ubicacion_destino_id", SMALLINT_DOMAIN)
    keyed = _lookup(keyed, dims.vendors, "vendor_id", "proveedor_id", "vendor_id",
                    "proveedor_id", TINYINT_DOMAIN)
    keyed = _lookup(keyed, dims.payments, "payment_type", "pago_id", "payment_type",
                    "pago_id", SMALLINT_DOMAIN)
    keyed = _lookup(keyed, dims.rates, "rate_code_id", "tarifa_id", "rate_code_id",
                    "tarifa_id", TINYINT_DOMAIN)
    reason = (
        F.when(F.col("tiempo_recogida_id").isNull() | F.col("tiempo_destino_id").isNull(), "time")
        .when(F.col("ubicacion_recogida_id").isNull() | F.col("ubicacion_destino_id").isNull(), "zone")
        .when(F.col("proveedor_id").isNull(), "vendor")
        .when(F.col("pago_id").isNull(), "payment")
        .when(F.col("tarifa_id").isNull(), "rate")
        .when(F.col("_out_of_range"), "range")
    )
    stamp = ntz(at)
    return keyed.select(
        "stage_id",
        "archivo_origen",
        "tiempo_recogida_id",
        "tiempo_destino_id",
        "ubicacion_recogida_id",
        "ubicacion_destino_id",
        "proveedor_id",
        "pago_id",
        "tarifa_id",
        "pickup_location_id",
        "dropoff_location_id",
        "vendor_id",
        "payment_type",
        "rate_code_id",
        "duracion_minutos",
        *DECIMAL_MEASURES,
        "pasajeros_cantidad",
        "store_and_fwd_flag",
        reason.alias("reason"),
        stamp.alias("creacion_fecha"),
        stamp.alias("actualizacion_fecha"),
        *(["tpep_pickup_datetime"] if keep_pickup else []),
    )


def loaded(outcomes: DataFrame) -> DataFrame:
    """Fact rows, with natural codes, from classified outcomes."""
    return outcomes.where(F.col("reason").isNull()).select(FACT_VIEW_COLUMNS)


def rejected(outcomes: DataFrame) -> DataFrame:
    """(stage_id, reason) of every classified row that does not load."""
    return outcomes.where(F.col("reason").isNotNull()).select("stage_id", "reason")


def minute_keys(rows: DataFrame, days: DayKeys) -> DataFrame:
    """Pickup and drop-off floored to the minute, with their minute keys."""
    base = rows.select(
        "stage_id",
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        minute_floor(F.col("tpep_pickup_datetime")).alias("pickup_minute"),
        minute_floor(F.col("tpep_dropoff_datetime")).alias("dropoff_minute"),
    )
    keyed = days.resolve(base, "tpep_pickup_datetime", "tiempo_recogida_id", "minute")
    keyed = days.resolve(keyed, "tpep_dropoff_datetime", "tiempo_destino_id", "minute")
    return keyed.select(
        "stage_id", "pickup_minute", "dropoff_minute", "tiempo_recogida_id", "tiempo_destino_id"
    )


def hour_keys(rows: DataFrame, days: DayKeys) -> DataFrame:
    """Pickup and drop-off resolved to the key of the start of their hour."""
    base = rows.select("stage_id", "tpep_pickup_datetime", "tpep_dropoff_datetime")
    keyed = days.resolve(base, "tpep_pickup_datetime", "tiempo_recogida_id", "hour")
    keyed = days.resolve(keyed, "tpep_dropoff_datetime", "tiempo_destino_id", "hour")
    return keyed.select("stage_id", "tiempo_recogida_id", "tiempo_destino_id")


def nonconforming_values(rows: DataFrame, rules: LoadRules) -> DataFrame:
    """(stage_id, fact_column) for every measure that does not fit its fact type."""
    bad = out_of_range_columns(rules)
    tagged = F.array(*[F.when(flag, F.lit(col)) for col, flag in bad.items()])
    return (
        rows.select("stage_id", F.explode(F.array_compact(tagged)).alias("fact_column"))
    )
