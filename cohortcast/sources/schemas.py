"""Schema definitions for all input tables."""

from __future__ import annotations

from dataclasses import dataclass

from cohortcast.cohorts import CLASS_COLUMNS

# A row's position in its source files. "First" always means the lowest value of this column.
FILE_ORDER_COLUMN = "src_pos"

# These IDs look numeric, but their leading zeros must be preserved.
ID_COLUMNS = ("device_id", "app_id")


@dataclass(frozen=True)
class Field:
    """A CSV field definition. `max_length` is the maximum string length in code points."""

    name: str
    sql_type: str
    max_length: int | None = None


@dataclass(frozen=True)
class SourceTable:
    """A table ingested from CSV. If `ordered` is set, it is stored with the file order column."""

    name: str
    fields: tuple[Field, ...]
    ordered: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def record_schema(self) -> str:
        return ", ".join(f"{field.name} {field.sql_type}" for field in self.fields)

    @property
    def stored_schema(self) -> str:
        return (
            f"{FILE_ORDER_COLUMN} bigint, {self.record_schema}"
            if self.ordered
            else self.record_schema
        )


_DEVICE_ID = Field("device_id", "string", 40)
_APP_ID = Field("app_id", "string", 40)
_EVENT_ID = Field("event_id", "bigint")
_LABEL_ID = Field("label_id", "bigint")

DEVICE_EVENTS = SourceTable(
    "device_events",
    (
        _EVENT_ID,
        _DEVICE_ID,
        Field("ts", "timestamp_ntz"),
        Field("longitude", "double"),
        Field("latitude", "double"),
    ),
    ordered=True,
)
APP_EVENTS = SourceTable(
    "app_events",
    (
        _EVENT_ID,
        _APP_ID,
        Field("is_installed", "boolean"),
        Field("is_active", "boolean"),
    ),
)
APP_LABELS = SourceTable("app_labels", (_APP_ID, _LABEL_ID))
LABEL_CATEGORIES = SourceTable(
    "label_categories", (_LABEL_ID, Field("category", "string", 80))
)
PHONES = SourceTable(
    "phone_brand_device_model",
    (
        _DEVICE_ID,
        Field("phone_brand", "string", 40),
        Field("device_model", "string", 40),
    ),
    ordered=True,
)
TRAIN = SourceTable(
    "gender_age_train",
    (
        _DEVICE_ID,
        Field("gender", "string", 1),
        Field("age", "int"),
        Field("grp", "string", 10),
    ),
    ordered=True,
)
TEST = SourceTable("gender_age_test", (_DEVICE_ID,))

SOURCE_TABLES = (
    DEVICE_EVENTS,
    APP_EVENTS,
    APP_LABELS,
    LABEL_CATEGORIES,
    PHONES,
    TRAIN,
    TEST,
)

TABLE_SCHEMAS = {
    **{table.name: table.stored_schema for table in SOURCE_TABLES},
    "later_device_events": DEVICE_EVENTS.stored_schema,
    "later_app_events": APP_EVENTS.stored_schema,
    "csv_lines": "line_id bigint, table_name string, file_name string, line_no bigint, line_text string",
    "model_scores": "run_name string, device_id string, "
    + ", ".join(f"{column} double" for column in (*CLASS_COLUMNS, "p_male", "log_age")),
    "zone_polygons": "polygon_id bigint, zone_name string, rings array<array<struct<lon: double, lat: double>>>",
    "zone_offsets": "zone_name string, offset_hours int",
}
