"""Calendar and dimension rules on small, hand-made inputs."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tripstar.operators import dimensions as dims
from tripstar.operators.calendar_dim import build_time_dimension, extend_time_dimension, minute_spine

AT1, AT2 = datetime(2019, 2, 1), datetime(2019, 3, 1)


def test_january_and_extension(spark):
    jan = build_time_dimension(spark, date(2019, 1, 1), date(2019, 1, 31), AT1).cache()
    assert jan.count() == 44_640
    ext = extend_time_dimension(spark, jan, date(2019, 1, 30), date(2019, 2, 2), AT2).cache()
    assert ext.count() == 44_640 + 2_880
    kept = ext.join(jan.select("tiempo_id", F.col("fecha_completa").alias("old")), "tiempo_id")
    assert kept.where(F.col("fecha_completa") != F.col("old")).count() == 0
    assert kept.where(F.col("actualizacion_fecha") != F.lit(AT1)).count() == 0
    first_feb = ext.where(F.col("fecha_completa") == F.lit("2019-02-01 00:00:00").cast("timestamp_ntz")).first()
    assert first_feb["tiempo_id"] == 31 * 1440 + 1
    assert extend_time_dimension(spark, jan, date(2019, 2, 2), date(2019, 1, 30), AT2).count() == 44_640


def test_daylight_saving_day_has_every_minute(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        day = minute_spine(spark, date(2019, 3, 10), date(2019, 3, 10))
        assert day.distinct().count() == 1440
        dim = build_time_dimension(spark, date(2019, 3, 10), date(2019, 3, 10), AT1)
        assert dim.where(F.col("hora") == 2).count() == 60
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize(
    "day,dow,name,weekend,week",
    [
        (date(2019, 1, 1), 2, "Tuesday", False, 1),
        (date(2019, 1, 6), 7, "Sunday", True, 1),
        (date(2019, 12, 30), 1, "Monday", False, 53),
        (date(2021, 1, 1), 5, "Friday", False, 0),
        (date(2021, 1, 4), 1, "Monday", False, 1),
    ],
)
def test_calendar_attributes(spark, day, dow, name, weekend, week):
    row = build_time_dimension(spark, day, day, AT1).where(F.col("tiempo_id") == 1).first()
    assert (row["dia_semana"], row["nombre_dia_semana"], row["es_fin_semana"], row["semana_anio"]) == (
        dow, name, weekend, week)


def _zones(spark):
    lookup = dims.seed_zone_lookup(spark)
    # Made-up trips using zones 100 and 200, unknown to the lookup.
    trips = spark.createDataFrame([(100, 200), (4, None)], "PULocationID smallint, DOLocationID smallint")
    return dims.load_zone_dimension(None, lookup, trips, AT1).cache()


def test_placeholder_renamed_to_airport_keeps_flag(spark):
    zones = _zones(spark)
    before = zones.where("location_id = 100").first()
    change = spark.createDataFrame(
        [(1, 100, "Queens", "Test Airport", "Airports", AT2), (2, 300, "Queens", "test airport", "Airports", AT2)],
        "update_id long, LocationID smallint, Borough string, Zone string, service_zone string, updated_at timestamp_ntz",
    )
    after = {r["location_id"]: r for r in dims.apply_zone_changes(zones, change, AT2).collect()}
    renamed = after[100]
    assert (renamed["zona"], renamed["distrito"]) == ("Test Airport", "Queens")
    assert renamed["ubicacion_id"] == before["ubicacion_id"]
    assert renamed["servicio_zona"] is None and renamed["es_aeropuerto"] is False
    assert renamed["actualizacion_fecha"] == AT2 and renamed["creacion_fecha"] == AT1
    new = after[300]
    assert new["es_aeropuerto"] is True
    assert new["ubicacion_id"] > max(r["ubicacion_id"] for k, r in after.items() if k != 300)


def test_identical_values_keep_update_time(spark):
    zones = _zones(spark)
    same = zones.select(F.col("location_id").alias("LocationID"), F.col("distrito").alias("Borough"),
                        F.col("zona").alias("Zone"), F.col("servicio_zona").alias("service_zone"),
                        F.lit(1).cast("long").alias("update_id"), F.lit(AT2).cast("timestamp_ntz").alias("updated_at"))
    after = dims.apply_zone_changes(zones, same, AT2)
    assert after.where(F.col("actualizacion_fecha") != F.lit(AT1)).count() == 0


def test_insert_missing_keeps_existing_member(spark):
    vendors = dims.new_dimension(
        spark.createDataFrame([(1, "Uno"), (2, "Dos")], "vendor_id int, proveedor_nombre string"), dims.VENDORS, AT1)
    other = spark.createDataFrame([(1, "Otro nombre")], "vendor_id int, proveedor_nombre string")
    assert sorted(map(tuple, dims.insert_missing(vendors, other, dims.VENDORS, AT2).collect())) == sorted(
        map(tuple, vendors.collect()))
    with_extra = dims.add_lenient_vendors(vendors, AT2)
    assert sorted(r["vendor_id"] for r in with_extra.collect()) == [0, 1, 2, 4]
    assert dims.add_lenient_vendors(with_extra, AT2).count() == 4


def test_repeated_key_in_upsert_input_fails(spark):
    vendors = dims.new_dimension(spark.createDataFrame([(1, "Uno")], "vendor_id int, proveedor_nombre string"),
                                 dims.VENDORS, AT1)
    twice = spark.createDataFrame([(2, "A"), (2, "B")], "vendor_id int, proveedor_nombre string")
    with pytest.raises(Exception, match="repeats"):
        dims.upsert(vendors, twice, dims.VENDORS, AT2).collect()


def test_code_versions_latest_name_first_attributes(spark):
    members = spark.createDataFrame(
        [(1, "payment", 1, "Card", "first", True, datetime(2019, 1, 1)),
         (2, "payment", 1, "Card ", "second", False, datetime(2019, 1, 2)),
         (3, "payment", 2, "Cash", None, None, datetime(2019, 1, 1))],
        "member_id long, dimension string, code int, name string, description string, electronic boolean, listed_at timestamp_ntz",
    )
    got = {r["payment_type"]: r for r in dims.new_dimension(dims.payment_members(members), dims.PAYMENTS, AT1).collect()}
    assert got[1]["metodo_pago_nombre"] == "Card " and got[1]["es_electronico"] is True
    assert got[2]["es_electronico"] is False
