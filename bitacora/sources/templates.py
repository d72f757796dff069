"""Templates for the nine worksheets that every site maintains, with headers exactly as they appear in the source."""

from collections.abc import Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """One column of a worksheet.

    Attributes:
        name: the column's name in the raw table.
        header: its header in the sheet, including accents and stray spaces.
        required: whether a sheet without this column is rejected.
        becomes: the cleaned column it maps to, or None if it keeps its name and header.
        default: the value used to fill the column when it is missing from a sheet.
        any_case: whether the header is matched case-insensitively.
    """

    name: str
    header: str
    required: bool = False
    becomes: str | None = None
    default: str | None = None
    any_case: bool = False

    @property
    def cleaned_name(self) -> str:
        """The column's name in the cleaned table."""
        return self.becomes or self.name

    def accepts(self, header: str) -> bool:
        """Return whether a source header matches this column."""
        return (
            header.upper() == self.header.upper()
            if self.any_case
            else header == self.header
        )


@dataclass(frozen=True)
class Template:
    """A worksheet definition: its raw landing table, tab name and columns."""

    table: str
    sheet: str
    fields: tuple[Field, ...]

    def __str__(self) -> str:
        return self.table

    @property
    def output(self) -> str:
        """The name of the cleaned output."""
        return self.table.removesuffix("_raw") + "_processed"

    @property
    def names(self) -> list[str]:
        """The names of the raw table's data columns."""
        return [field.name for field in self.fields]

    @property
    def headers(self) -> dict[str, str]:
        """A mapping from each data column to its sheet header."""
        return {field.name: field.header for field in self.fields}

    @property
    def schema(self) -> str:
        """The landed table's schema: three ingestion metadata columns, followed by the data columns."""
        columns_ddl = ", ".join(f"{name} string" for name in self.names)
        return f"row_id bigint, site string, loaded_at timestamp_ntz, {columns_ddl}"

    def raw_name(self, cleaned_name: str) -> str:
        """Return the raw column name for a cleaned column."""
        return next(
            field.name for field in self.fields if field.cleaned_name == cleaned_name
        )

    def locate(self, headers: Sequence[str]) -> dict[str, int]:
        """Map each column found in ``headers`` to the zero-based index of its first match."""
        matches = {
            field.name: [field.accepts(header) for header in headers]
            for field in self.fields
        }
        return {name: mask.index(True) for name, mask in matches.items() if any(mask)}


_PLAN_FIELDS = (
    Field("serie", "SERIE", required=True),
    Field("nic", "NIC"),
    Field("servicio", "SERVICIO"),
    Field("frecuencia", "FRECUENCIA"),
    Field("mantenimiento", "MANTENIMIENTO INTERNO O MANTENIMIENTO EXTERNO O CONTRATO"),
    Field("proveedor", "PROVEEDOR"),
    Field("fp", "FP"),
)

YEARLY_PLAN = Template(
    "pmp2025_raw",
    "PMP2025",
    (
        Field("categoria", "CATEGORÍA", required=True, becomes="categoria"),
        *_PLAN_FIELDS,
        Field("situacion_lpf", "SITUACIÓN (LPF)", becomes="estado"),
    ),
)
HIGH_INDEX_PLAN = Template(
    "pmp_im_raw", "PMP IM>12", (*_PLAN_FIELDS, Field("estado", "ESTADO"))
)
DELIVERIES = Template(
    "ae_raw",
    "AE",
    (
        Field("numero", "N°", required=True, becomes="documento"),
        Field("fecha", "FECHA", required=True),
        Field("serie", "SERIE", required=True),
        Field("observacion", "OBSERVACIÓN", becomes="reporte"),
    ),
)
LOANS = Template(
    "ap_raw",
    "AP",
    (
        Field("numero", "N°"),
        Field("numero_ap", "N° AP ", required=True, becomes="documento"),
        Field("fecha", "FECHA", required=True),
        Field("anio", "AÑO"),
        Field("equipo", "EQUIPO"),
        Field("marca", "MARCA"),
        Field("modelo", "MODELO"),
        Field("unidad_que_entrega", "UNIDAD QUE ENTREGA", becomes="reporte"),
        Field("sn_equipo", "SN EQUIPO EN PRESTAMO", required=True, becomes="serie"),
        Field("nic", "NIC"),
        Field("observaciones", "OBSERVACIONES"),
    ),
)
DISPATCHES = Template(
    "cs_raw",
    "CS",
    (
        Field("numero", " N°", required=True, becomes="documento"),
        Field("fecha", "FECHA", required=True),
        Field("serie", "SERIE", required=True),
        Field("observacion", "OBSERVACION", becomes="reporte"),
    ),
)
INVENTORY = Template(
    "catastro_raw",
    "CATASTRO",
    (
        Field("serie", "SERIE", required=True),
        Field("nombre_equipo", "NOMBRE EQUIPO", becomes="equipo"),
        Field("numero_inventario", "N° INVENTARIO"),
        Field("modelo", "MODELO"),
        Field("marca", "MARCA"),
        Field("anio_adquisicion", "AÑO DE ADQUISICIÓN"),
        Field("gestion_ambiental", "GESTIÓN AMBIENTAL"),
        Field("fecha", "FECHA"),
        Field("recinto_sector", "RECINTO (SECTOR)"),
        Field("recinto", "RECINTO"),
        Field("responsable", "RESPONSABLE CATASTRO"),
    ),
)
WORK_ORDERS = Template(
    "ot2025_raw",
    "OT2025",
    (
        Field("ot", "OT", required=True, becomes="documento"),
        Field("fecha_ingreso", "FECHA INGRESO"),
        Field("servicio", "SERVICIO"),
        Field(
            "identificacion_equipo",
            "IDENTIFICACIÓN DEL EQUIPO",
            required=True,
            becomes="serie",
        ),
        Field("obs_clinica", "OBS CLÍNICA", required=True),
        Field("obs_eemm", "OBS EEMM", required=True),
        Field("fecha_cierre", "FECHA CIERRE", required=True, becomes="fecha"),
    ),
)
SERVICE_HISTORY = Template(
    "hdv_im_raw",
    "HDV IM≥12",
    (
        Field("serie", "SERIE", required=True),
        Field("nic", "NIC"),
        Field("fecha", "FECHA", required=True),
        Field("tipo", "TIPO", default=""),
        Field("actividad", "ACTIVIDAD", becomes="reporte", default=""),
        Field("documento", "DOCUMENTO", default=""),
    ),
)
RISKS = Template(
    "amfe_raw",
    "AMFE EQUIPOS",
    (
        Field("serie", "Serie", default=""),
        Field("fecha", "Fecha", default=""),
        Field("criticidad", "Criticidad", any_case=True),
        Field("documento", "Documento", any_case=True),
        Field("reporte", "Reporte", any_case=True),
        Field("estado", "Estado", any_case=True),
        Field("observaciones", "Observaciones", any_case=True),
    ),
)

PLANS = (YEARLY_PLAN, HIGH_INDEX_PLAN)
MOVEMENTS = (DELIVERIES, LOANS, DISPATCHES)
EVENT_SHEETS = (*MOVEMENTS, WORK_ORDERS, SERVICE_HISTORY)
DATED_SHEETS = (*EVENT_SHEETS, INVENTORY, RISKS)
TEMPLATES = (*PLANS, *MOVEMENTS, INVENTORY, WORK_ORDERS, SERVICE_HISTORY, RISKS)
