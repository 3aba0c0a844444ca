"""Explicit schemas for the feeds and warehouse tables.

Column names are in Spanish to match the source systems and dashboards.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_TIME = TimestampType()
VECTOR = ArrayType(FloatType())


def _struct(**types: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in types.items()])


def _struct_with_comments(**columns: tuple[DataType, str]) -> StructType:
    return StructType(
        [
            StructField(name, dtype, metadata={"comment": comment})
            for name, (dtype, comment) in columns.items()
        ]
    )


def _as_string_types(schema: StructType) -> dict[str, DataType]:
    return dict.fromkeys(schema.names, _TEXT)


VISITS = _struct_with_comments(
    id_atencion=(_TEXT, "Visit id; may repeat"),
    id_cliente=(_TEXT, "Customer id; may be unknown to the customer table"),
    documento_cliente=(_TEXT, "Identity document shown at the visit"),
    fecha_atencion=(_TIME, "Visit time"),
    fecha_proceso=(_TIME, "Midnight of the UTC day on which the visit was processed"),
    valor_facturado=(DoubleType(), "Billed amount"),
    estado=(_TEXT, "Status"),
    codigo_cups=(_TEXT, "Procedure code; its first two digits are the service group"),
    canal_ingreso=(_TEXT, "Intake channel"),
    json_detalle=(_TEXT, "Telemetry and notes, as JSON text"),
)

CUSTOMERS = _struct_with_comments(
    id_cliente=(_TEXT, "Customer id; may repeat"),
    documento=(_TEXT, "Identity document"),
    fecha_registro=(_TIME, "Registration time"),
    segmento=(_TEXT, "Commercial segment"),
    ciudad=(_TEXT, "City"),
    score_crediticio=(LongType(), "Credit score"),
)

EVENTS = _struct_with_comments(
    event_id=(_TEXT, "Event id; may repeat"),
    id_cliente=(_TEXT, "Customer id; null when anonymous"),
    event_name=(_TEXT, "Kind of event"),
    plataforma=(_TEXT, "Platform"),
    fecha_evento=(_TIME, "Event time; null when unreadable"),
    version_app=(_TEXT, "App version"),
    ip_origen=(_TEXT, "Client address"),
    latencia_ms=(DoubleType(), "Latency in milliseconds"),
)

RAW_VISITS = _struct(**_as_string_types(VISITS))
RAW_CUSTOMERS = _struct(**_as_string_types(CUSTOMERS))
VISIT_UPDATES = _struct(
    update_id=LongType(), received_at=_TIME, **_as_string_types(VISITS)
)

RAW_EVENTS = _struct(
    id_evento=_TEXT,
    id_cliente=_TEXT,
    tipo_evento=_TEXT,
    event_name=_TEXT,
    plataforma=_TEXT,
    event_ts=_TEXT,
    version_app=_TEXT,
    latencia_ms=_TEXT,
    metadata=_struct(
        ip=_TEXT,
        dispositivo=_struct(modelo=_TEXT, idioma=_TEXT),
        etiquetas=ArrayType(_TEXT),
    ),
    json_detalle=_TEXT,
)
# When several exports are read with RAW_EVENTS, this column lists the fields present in each record's export.
EXPORT_FIELDS = "export_fields"

MANUAL_FILES = _struct(file_path=_TEXT, modified_at=_TIME, file_bytes=BinaryType())
MANUAL_CHANGES = _struct(
    change_id=LongType(),
    changed_at=_TIME,
    file_path=_TEXT,
    is_deleted=BooleanType(),
    file_bytes=BinaryType(),
)
INDEXED_CHUNKS = _struct(
    chunk_id=LongType(),
    archivo=_TEXT,
    fragmento=IntegerType(),
    texto=_TEXT,
    embedding=VECTOR,
)

QUESTIONS = _struct(
    question_id=LongType(), asked_at=_TIME, pregunta=_TEXT, embedding=VECTOR
)
LABELLED_QUESTIONS = _struct(label_id=LongType(), pregunta=_TEXT, source_path=_TEXT)
CITATIONS = ArrayType(_struct(archivo=_TEXT, fragmento=IntegerType()))
ANSWERS = _struct(
    question_id=LongType(),
    asked_at=_TIME,
    pregunta=_TEXT,
    respuesta=_TEXT,
    citas=CITATIONS,
)
_AUDIT_FIELDS = {
    "ts": _TEXT,
    "pregunta": _TEXT,
    "citas": CITATIONS,
    "respuesta_preview": _TEXT,
}
AUDIT_HISTORY = _struct(audit_id=LongType(), **_AUDIT_FIELDS)
AUDIT_RECORDS = _struct(question_id=LongType(), **_AUDIT_FIELDS)

REQUESTS = _struct(
    request_id=LongType(), finished_at=_TIME, route=_TEXT, latency_ms=DoubleType()
)
