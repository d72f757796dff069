"""Constants shared across plans. Stored labels are in Spanish to match the source sheets."""

from datetime import date

# A serial identifies a device only within its site.
DEVICE_KEY = ["site", "serie"]
MODEL_KEY = ["marca", "modelo"]

# A row's origin and the columns missing from its sheet. Cleaning preserves these columns when present.
LINEAGE_COLUMNS = ["source", "row_id", "site", "row_no", "loaded_at", "absent"]
EVENT_COLUMNS = ["fecha", "tipo", "reporte", "documento", "serie", "id_unico"]

# Event types, as stored in ``tipo``.
DELIVERY = "ENTREGA"
LOAN = "PRESTAMO"
DISPATCH = "SALIDA A SERVICIO TECNICO"
WORK_ORDER = "ORDEN DE TRABAJO"
PREVENTIVE = "MANTENIMIENTO_PREVENTIVO"
CORRECTIVE = "MANTENIMIENTO_CORRECTIVO"
UNTYPED = "SIN_TIPO"

# Device categories in the maintenance plan, as stored in ``categoria``.
CRITICAL = "Equipo crítico"
RELEVANT = "Equipo relevante"
HIGH_INDEX = "Equipo con índice de mantenimiento mayor a 12"
UNDEFINED = "NO_DEFINIDO"

# Default reporting period.
REPORT_YEAR = 2025
FIRST_DAY = date(2019, 1, 1)
LAST_DAY = date(REPORT_YEAR, 12, 31)
# Earlier purchase years are treated as data entry errors.
MIN_PURCHASE_YEAR = 1950
