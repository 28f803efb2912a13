"""Table schemas of the trip warehouse.

Column names follow the warehouse's own (Spanish) naming; the glossary is in
the README. All times are wall-clock TIMESTAMP_NTZ, so no session time zone
ever shifts them.
"""

from __future__ import annotations

from pyspark.sql import types as T

TS = T.TimestampNTZType()
STAGE_MONEY = T.DecimalType(10, 2)
FACT_MONEY = T.DecimalType(8, 2)

# The 18 positional fields of a trip CSV record, in file order, with their stage types.
CSV_FIELDS: list[tuple[str, T.DataType]] = [
    ("VendorID", T.ByteType()),
    ("tpep_pickup_datetime", TS),
    ("tpep_dropoff_datetime", TS),
    ("passenger_count", T.IntegerType()),
    ("trip_distance", STAGE_MONEY),
    ("RatecodeID", T.ByteType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.ShortType()),
    ("DOLocationID", T.ShortType()),
    ("payment_type", T.ShortType()),
    ("fare_amount", STAGE_MONEY),
    ("extra", STAGE_MONEY),
    ("mta_tax", STAGE_MONEY),
    ("tip_amount", STAGE_MONEY),
    ("tolls_amount", STAGE_MONEY),
    ("improvement_surcharge", STAGE_MONEY),
    ("total_amount", STAGE_MONEY),
    ("congestion_surcharge", STAGE_MONEY),
]
CSV_COLUMNS = [name for name, _ in CSV_FIELDS]

STAGE_CONTROL_FIELDS: list[tuple[str, T.DataType]] = [
    ("procesado", T.BooleanType()),
    ("fecha_procesamiento", TS),
    ("archivo_origen", T.StringType()),
    ("fecha_carga", TS),
]


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


STAGE_FIELDS = [("stage_id", T.LongType())] + CSV_FIELDS + STAGE_CONTROL_FIELDS
STAGE_SCHEMA = _struct(STAGE_FIELDS)
STAGE_COLUMNS = [name for name, _ in STAGE_FIELDS]

AUDIT_FIELDS: list[tuple[str, T.DataType]] = [
    ("creacion_fecha", TS),
    ("actualizacion_fecha", TS),
]

DIM_TIEMPO_FIELDS: list[tuple[str, T.DataType]] = [
    ("tiempo_id", T.LongType()),
    ("fecha_completa", TS),
    ("anio", T.IntegerType()),
    ("mes", T.IntegerType()),
    ("dia", T.IntegerType()),
    ("hora", T.IntegerType()),
    ("minuto", T.IntegerType()),
    ("dia_semana", T.IntegerType()),
    ("nombre_dia_semana", T.StringType()),
    ("es_fin_semana", T.BooleanType()),
    ("trimestre", T.IntegerType()),
    ("nombre_mes", T.StringType()),
    ("anio_mes", T.StringType()),
    ("semana_anio", T.IntegerType()),
    ("es_feriado", T.BooleanType()),
    ("nombre_feriado", T.StringType()),
] + AUDIT_FIELDS

DIM_UBICACION_FIELDS: list[tuple[str, T.DataType]] = [
    ("ubicacion_id", T.LongType()),
    ("location_id", T.IntegerType()),
    ("zona", T.StringType()),
    ("distrito", T.StringType()),
    ("servicio_zona", T.StringType()),
    ("es_aeropuerto", T.BooleanType()),
] + AUDIT_FIELDS

DIM_PAGO_FIELDS: list[tuple[str, T.DataType]] = [
    ("pago_id", T.LongType()),
    ("payment_type", T.IntegerType()),
    ("metodo_pago_nombre", T.StringType()),
    ("es_electronico", T.BooleanType()),
] + AUDIT_FIELDS

DIM_PROVEEDOR_FIELDS: list[tuple[str, T.DataType]] = [
    ("proveedor_id", T.LongType()),
    ("vendor_id", T.IntegerType()),
    ("proveedor_nombre", T.StringType()),
] + AUDIT_FIELDS

DIM_TARIFA_FIELDS: list[tuple[str, T.DataType]] = [
    ("tarifa_id", T.LongType()),
    ("rate_code_id", T.IntegerType()),
    ("tarifa_tipo", T.StringType()),
    ("tarifa_descripcion", T.StringType()),
] + AUDIT_FIELDS

# Fact measures: (fact column, stage column it copies). recargo_usd is built
# from extra (and congestion under the strict rules), so it is listed apart.
COPIED_MEASURES: list[tuple[str, str]] = [
    ("distancia_millas", "trip_distance"),
    ("tarifa_base_usd", "fare_amount"),
    ("impuesto_mta_usd", "mta_tax"),
    ("propina_usd", "tip_amount"),
    ("peaje_usd", "tolls_amount"),
    ("mejora_recargo_usd", "improvement_surcharge"),
    ("monto_total_usd", "total_amount"),
]
DECIMAL_MEASURES = [
    "distancia_millas",
    "tarifa_base_usd",
    "recargo_usd",
    "impuesto_mta_usd",
    "propina_usd",
    "peaje_usd",
    "mejora_recargo_usd",
    "monto_total_usd",
]

FACT_KEY_FIELDS: list[tuple[str, T.DataType]] = [
    ("viaje_id", T.LongType()),
    ("tiempo_recogida_id", T.LongType()),
    ("tiempo_destino_id", T.LongType()),
    ("ubicacion_recogida_id", T.LongType()),
    ("ubicacion_destino_id", T.LongType()),
    ("proveedor_id", T.LongType()),
    ("pago_id", T.LongType()),
    ("tarifa_id", T.LongType()),
]
FACT_MEASURE_FIELDS: list[tuple[str, T.DataType]] = (
    [("duracion_minutos", T.IntegerType())]
    + [(name, FACT_MONEY) for name in DECIMAL_MEASURES]
    + [("pasajeros_cantidad", T.IntegerType()), ("store_and_fwd_flag", T.StringType())]
)
FACT_FIELDS = FACT_KEY_FIELDS + FACT_MEASURE_FIELDS + AUDIT_FIELDS

# The fact as reports and checks present it: stage key, time keys, natural
# codes in place of surrogate keys, then the measures.
FACT_VIEW_FIELDS: list[tuple[str, T.DataType]] = [
    ("stage_id", T.LongType()),
    ("tiempo_recogida_id", T.LongType()),
    ("tiempo_destino_id", T.LongType()),
    ("pickup_location_id", T.IntegerType()),
    ("dropoff_location_id", T.IntegerType()),
    ("vendor_id", T.IntegerType()),
    ("payment_type", T.IntegerType()),
    ("rate_code_id", T.IntegerType()),
] + FACT_MEASURE_FIELDS
FACT_VIEW_COLUMNS = [name for name, _ in FACT_VIEW_FIELDS]

WAREHOUSE_TABLES: dict[str, list[tuple[str, T.DataType]]] = {
    "stage_yellow_taxi_data": STAGE_FIELDS,
    "dim_tiempo": DIM_TIEMPO_FIELDS,
    "dim_ubicacion": DIM_UBICACION_FIELDS,
    "dim_pago": DIM_PAGO_FIELDS,
    "dim_proveedor": DIM_PROVEEDOR_FIELDS,
    "dim_tarifa": DIM_TARIFA_FIELDS,
    "fact_taxi_trips": FACT_FIELDS,
}
