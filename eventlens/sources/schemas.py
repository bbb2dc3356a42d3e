"""Schema definitions for all input tables.

Timestamps are timezone-naive and share one wall clock. Monetary amounts are integer cents.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()
DATE = DateType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


USER_ATTRIBUTES_SCHEMA = build_schema(
    signup_date=TIMESTAMP_NTZ, country=STRING, device=STRING, channel=STRING
)
USERS_SCHEMA = build_schema(build_schema(user_id=LONG), USER_ATTRIBUTES_SCHEMA)
# The subset of user columns required by every user-level analysis.
ACCOUNTS_SCHEMA = build_schema(user_id=LONG, signup_date=TIMESTAMP_NTZ)
EVENTS_SCHEMA = build_schema(
    user_id=LONG,
    event_name=STRING,
    event_time=TIMESTAMP_NTZ,
    product_id=LONG,
    revenue_cents=LONG,
)
RAW_EVENTS_SCHEMA = build_schema(EVENTS_SCHEMA, received_at=TIMESTAMP_NTZ)
PAYMENTS_SCHEMA = build_schema(
    payment_id=LONG,
    user_id=LONG,
    amount_cents=LONG,
    status=STRING,
    paid_at=TIMESTAMP_NTZ,
)
REFUNDS_SCHEMA = build_schema(
    refund_id=LONG,
    payment_id=LONG,
    amount_cents=LONG,
    refunded_at=TIMESTAMP_NTZ,
    reason=STRING,
)

TABLE_SCHEMAS = {
    "shop_users": USERS_SCHEMA,
    "shop_events": RAW_EVENTS_SCHEMA,
    "event_feed": build_schema(line_id=LONG, received_at=TIMESTAMP_NTZ, body=STRING),
    "user_updates": build_schema(
        build_schema(
            update_id=LONG, user_id=LONG, change_type=STRING, changed_at=TIMESTAMP_NTZ
        ),
        USER_ATTRIBUTES_SCHEMA,
    ),
    "payments": PAYMENTS_SCHEMA,
    "refunds": REFUNDS_SCHEMA,
    "subscriptions": build_schema(
        subscription_id=LONG,
        user_id=LONG,
        started_at=TIMESTAMP_NTZ,
        ended_at=TIMESTAMP_NTZ,
        monthly_cents=LONG,
    ),
    "survey_answers": build_schema(
        answer_id=LONG,
        user_id=LONG,
        answered_at=TIMESTAMP_NTZ,
        score=IntegerType(),
        remark=STRING,
    ),
    "account_links": build_schema(
        user_id=LONG, other_user_id=LONG, linked_at=TIMESTAMP_NTZ
    ),
    "experiment_assignments": build_schema(
        user_id=LONG, experiment=STRING, arm=STRING, assigned_at=TIMESTAMP_NTZ
    ),
    "experiment_plans": build_schema(experiment=STRING, treatment_share=DoubleType()),
    "country_rollouts": build_schema(country=STRING, launched_on=DATE),
    "products": build_schema(
        product_id=LONG, title=STRING, category=STRING, list_price_cents=LONG
    ),
}
