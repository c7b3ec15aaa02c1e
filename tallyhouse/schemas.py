"""Explicit schemas for all tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Marks a missing value, both in source reports and in extracted rows.
PLACEHOLDER = "-"

FIGURE_COLUMNS = ("global_text", "japan_text", "outside_japan_text", "ltd_global_text")
MEASURE_COLUMNS = (
    "global_sales",
    "japan_sales",
    "outside_japan_sales",
    "ltd_global_sales",
)
PRINTED_COLUMNS = ("game_title", *FIGURE_COLUMNS)
RAW_COLUMNS = (*PRINTED_COLUMNS, "platform", "fiscal_year", "as_of", "source")

_TEXT = StringType()
_RAW_FIELDS = dict.fromkeys(RAW_COLUMNS, _TEXT)
_MEASURE_FIELDS = dict.fromkeys(MEASURE_COLUMNS, LongType())


def _build_schema(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


PAGE_TABLES = ArrayType(ArrayType(ArrayType(_TEXT)))
DOCUMENT_PAGES = ArrayType(_build_schema(text=_TEXT, tables=PAGE_TABLES))

REPORT_FILES = _build_schema(
    path=_TEXT, modified_at=TimestampNTZType(), content=BinaryType()
)
INVENTORY = _build_schema(
    path=_TEXT, modified_at=TimestampNTZType(), size_bytes=LongType()
)
REPORT_PAGES = _build_schema(
    source=_TEXT, page_no=IntegerType(), page_text=_TEXT, page_tables=PAGE_TABLES
)
EXTRACT_BATCHES = _build_schema(**_RAW_FIELDS, extracted_at=TimestampNTZType())
BRONZE = _build_schema(**_RAW_FIELDS, ingested_at=TimestampNTZType())
SILVER = _build_schema(
    game_title=_TEXT,
    platform_name=_TEXT,
    fiscal_year=_TEXT,
    snapshot_date=DateType(),
    **_MEASURE_FIELDS,
    source=_TEXT,
)
DIM_GAME = _build_schema(game_id=_TEXT, title=_TEXT)
DIM_PLATFORM = _build_schema(platform_id=_TEXT, name=_TEXT)
FCT_SALES = _build_schema(
    sale_id=_TEXT,
    game_id=_TEXT,
    platform_id=_TEXT,
    snapshot_date=DateType(),
    fiscal_year=_TEXT,
    **_MEASURE_FIELDS,
    source=_TEXT,
)
TITLE_REVIEWS = _build_schema(
    review_id=LongType(), title_a=_TEXT, title_b=_TEXT, same_game=BooleanType()
)
