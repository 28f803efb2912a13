"""Text expressions of the zone dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripstar.seeds import PLACEHOLDER_ZONE_PREFIX


def is_airport_name(zone_name: Column) -> Column:
    """True when the zone name contains ``Airport``, ignoring case and accents
    (``AIRPORT``, ``Aírport`` and ``Airportway`` all count); false for NULL."""
    return F.coalesce(
        F.contains(F.collate(zone_name, "UNICODE_CI_AI"), F.lit("Airport")), F.lit(False)
    )


def placeholder_zone_name(location_id: Column) -> Column:
    """``Zona <id>`` for a zone known only from trips."""
    return F.concat(F.lit(PLACEHOLDER_ZONE_PREFIX), location_id.cast("string"))
