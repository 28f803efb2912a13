"""Built-in members and report labels of the warehouse.

These values are part of the warehouse's behaviour: the default members a
load seeds when no code list is given, the members the lenient load adds, and
the exact labels of the validation reports.
"""

from __future__ import annotations

# Default zone members used when no zone lookup is given:
# (LocationID, Borough, Zone, service_zone).
SEED_ZONES = [
    (1, "EWR", "Newark Airport", "EWR"),
    (2, "Queens", "Jamaica Bay", "Boro Zone"),
    (3, "Bronx", "Allerton/Pelham Gardens", "Boro Zone"),
    (4, "Manhattan", "Alphabet City", "Yellow Zone"),
    (5, "Staten Island", "Arden Heights", "Boro Zone"),
    (6, "Staten Island", "Arrochar/Fort Wadsworth", "Boro Zone"),
    (7, "Queens", "Astoria", "Boro Zone"),
    (262, "Manhattan", "JFK Airport", "Airports"),
    (263, "Manhattan", "LaGuardia Airport", "Airports"),
]

# Default payment members: (payment_type, name, electronic).
SEED_PAYMENTS = [
    (1, "Tarjeta de crédito", True),
    (2, "Efectivo", False),
    (3, "Sin cargo", False),
    (4, "Disputa", False),
    (5, "Desconocido", False),
    (6, "Viaje anulado", False),
]

# Default vendor members: (vendor_id, name).
SEED_VENDORS = [
    (1, "Creative Mobile Technologies, LLC"),
    (2, "VeriFone Inc."),
]

# Default rate members: (rate_code_id, type, description).
SEED_RATES = [
    (1, "Estándar", "Tarifa regular"),
    (2, "JFK", "Tarifa fija para JFK"),
    (3, "Newark", "Tarifa Newark"),
    (4, "Nassau o Westchester", "Fuera de la ciudad"),
    (5, "Tarifa negociada", "Precio acordado"),
    (6, "Viaje compartido", "Múltiples pasajeros"),
]

# Vendors the lenient load adds when missing: (vendor_id, name).
LENIENT_EXTRA_VENDORS = [
    (0, "Proveedor Desconocido"),
    (4, "Otro Proveedor"),
]

# Rate member the lenient load adds for trips with no rate code: (code, type, description).
UNKNOWN_RATE = (99, "Desconocido", None)

# Codes the lenient load substitutes for a missing payment or rate code.
DEFAULT_PAYMENT_CODE = 5
DEFAULT_RATE_CODE = 99

# Placeholder zone members: name prefix and borough.
PLACEHOLDER_ZONE_PREFIX = "Zona "
PLACEHOLDER_BOROUGH = "Desconocido"

# Labels of the post-load validation reports.
ORPHAN_LABELS = {
    "pickup_time": "Viajes sin tiempo de recogida válido:",
    "pickup_zone": "Viajes sin ubicación de recogida válida:",
}
METRIC_LABELS = {
    "distance": "Distancia promedio (millas):",
    "duration": "Duración promedio (minutos):",
    "total": "Monto total promedio ($):",
}
ROW_COUNT_LABELS = [
    ("dim_tiempo", "Dimensión tiempo:"),
    ("dim_ubicacion", "Dimensión ubicación:"),
    ("dim_pago", "Dimensión pago:"),
    ("dim_proveedor", "Dimensión proveedor:"),
    ("dim_tarifa", "Dimensión tarifa:"),
    ("fact_taxi_trips", "Tabla de hechos:"),
]
