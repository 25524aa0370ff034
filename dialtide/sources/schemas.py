"""Source table schemas. All timestamps are timezone-naive and represent UTC."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_json
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
BOOLEAN = BooleanType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in types.items()])


_LEG_COLUMN_TYPES = {
    "id": BIGINT,
    "customer_crt_id": TEXT,
    "campaign_id": TEXT,
    "call_type": TEXT,
    "system_disposition": TEXT,
    "hangup_desc": TEXT,
    "phone": TEXT,
    "user_id": TEXT,
    "dailer_id": TEXT,
    "dialed_time": TIME,
    "created_at": TIME,
}

SCHEMAS = {
    "delivery_orders": columns(
        id=BIGINT,
        order_id=TEXT,
        customer_id=BIGINT,
        driver_id=BIGINT,
        vehicle_id=BIGINT,
        geo_region_id=BIGINT,
        status=INT,
        order_type=INT,
        cancel_reason_id=BIGINT,
        pickup_time=BIGINT,
        created_at=TIME,
        deleted_at=TIME,
    ),
    "caller_responses": columns(
        id=BIGINT,
        customer_crt_id=TEXT,
        order_id=BIGINT,
        caller_type=INT,
        driver_id=BIGINT,
        customer_id=BIGINT,
        ivr=TEXT,
        queue_name=TEXT,
        caller_info=TEXT,
        response_ts=TIME,
        created_at=TIME,
    ),
    "disposed_calls": columns(**_LEG_COLUMN_TYPES, talk_time=BIGINT, hold_time=BIGINT),
    "abandoned_calls": columns(
        **_LEG_COLUMN_TYPES, call_id=TEXT, call_list_id=BIGINT, dtmf_inputs=TEXT
    ),
    "outbound_request_logs": columns(
        id=BIGINT,
        mobile=TEXT,
        status=INT,
        status_reason=TEXT,
        order_call_stage=TEXT,
        source_type=TEXT,
        source_id=TEXT,
        created_at=TIME,
    ),
    "outbound_call_dispositions": columns(
        outbound_request_log_id=BIGINT, disposition_id=BIGINT, disposition_type=TEXT
    ),
    "sf_cases": columns(
        id=BIGINT,
        status=TEXT,
        raised_by=TEXT,
        case_type=TEXT,
        geo_region_name=TEXT,
        crn=TEXT,
        created_at=TIME,
        closed_at=TIME,
    ),
    "sf_case_cc_details": columns(
        id=BIGINT,
        case_cc_id=BIGINT,
        order_stage_v2=TEXT,
        issue_v2=TEXT,
        actions_taken_v2=TEXT,
        extra_data=TEXT,
        created_at=TIME,
    ),
    "drivers": columns(
        id=BIGINT,
        vehicle_id=BIGINT,
        geo_region_id=BIGINT,
        is_test=BOOLEAN,
        on_test_list=BOOLEAN,
    ),
    "vehicles": columns(id=BIGINT, display_name=TEXT),
    "geo_regions": columns(id=BIGINT, name=TEXT),
    "cancel_reasons": columns(id=BIGINT, name=TEXT, attribution=TEXT, source=TEXT),
}

# Key-value columns are declared as JSON strings, but a source may store them as maps.
KEY_VALUE_COLUMNS = {
    "caller_responses": "caller_info",
    "sf_case_cc_details": "extra_data",
}
KEY_VALUE_TYPE = MapType(TEXT, TEXT)


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a source or has the wrong type."""


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema``, serializing maps to JSON for string fields."""
    map_columns = {
        field.name.lower() for field in df.schema if isinstance(field.dataType, MapType)
    }

    def cast_field(field: StructField) -> Column:
        if field.name.lower() in map_columns and field.dataType == TEXT:
            return to_json(field.name)
        return col(field.name).cast(field.dataType)

    return df.select(*(cast_field(field).alias(field.name) for field in schema))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so joins with it are optimized away."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns).limit(0)


def check_schema(table: str, actual_schema: StructType) -> None:
    """Raise :class:`SchemaMismatch` if any declared column is missing or has the wrong type."""
    types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    if types.get(KEY_VALUE_COLUMNS.get(table)) == KEY_VALUE_TYPE.simpleString():
        types[KEY_VALUE_COLUMNS[table]] = TEXT.simpleString()
    mismatches = [
        f"{field.name} is {types.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in SCHEMAS[table]
        if types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatch(f"{table}: {'; '.join(mismatches)}")
