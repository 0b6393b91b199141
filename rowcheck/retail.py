"""The retail point-of-sale event model: schema, reason codes and column groups."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine fields every event carries, in their declared order.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.StringType(), True),
        T.StructField("store_id", T.IntegerType(), True),
        T.StructField("sku", T.StringType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("quantity", T.IntegerType(), True),
        T.StructField("channel", T.StringType(), True),
        T.StructField("payment_type", T.StringType(), True),
        T.StructField("txn_id", T.StringType(), True),
        T.StructField("injected_issue", T.StringType(), True),
    ]
)
EVENT_FIELDS = [f.name for f in EVENT_SCHEMA.fields]

# Bronze as landed by batches: the nine fields plus the landing batch and its time.
BRONZE_SCHEMA = T.StructType(
    EVENT_SCHEMA.fields
    + [
        T.StructField("batch_id", T.StringType(), True),
        T.StructField("ingest_ts", T.TimestampType(), True),
    ]
)
BRONZE_FIELDS = [f.name for f in BRONZE_SCHEMA.fields]

# Reason codes, in the order they appear in a joined reason string.
MISSING_REQUIRED_FIELDS = "MISSING_REQUIRED_FIELDS"
NEGATIVE_PRICE = "NEGATIVE_PRICE"
QUANTITY_SPIKE = "QUANTITY_SPIKE"
LATE_EVENT_TIME = "LATE_EVENT_TIME"
REASON_CODES = [MISSING_REQUIRED_FIELDS, NEGATIVE_PRICE, QUANTITY_SPIKE, LATE_EVENT_TIME]

# Flag column of each rule, in rule order.
FLAG_COLUMNS = ["rule_missing_required", "rule_negative_price", "rule_quantity_spike", "rule_late_event"]
FLAG_OF_CODE = dict(zip(REASON_CODES, FLAG_COLUMNS))

# Injected fault labels and the rule each one should trigger.
FAULT_LABELS = ["NEGATIVE_PRICE", "MISSING_STORE_ID", "NULL_SKU", "QUANTITY_SPIKE", "LATE_EVENT_TIME"]
RULE_OF_LABEL = {
    "NEGATIVE_PRICE": NEGATIVE_PRICE,
    "MISSING_STORE_ID": MISSING_REQUIRED_FIELDS,
    "NULL_SKU": MISSING_REQUIRED_FIELDS,
    "QUANTITY_SPIKE": QUANTITY_SPIKE,
    "LATE_EVENT_TIME": LATE_EVENT_TIME,
}

# Default rule settings.
DEFAULT_LATE_DAYS = 2
DEFAULT_SPIKE_THRESHOLD = 250

# Status of an evaluated row.
VALID, INVALID, UNDECIDED = "valid", "invalid", "undecided"
STATUSES = [VALID, INVALID, UNDECIDED]

# Columns added by evaluation, in order.
EVALUATION_COLUMNS = ["event_ts", *FLAG_COLUMNS, "is_valid", "violation_reasons", "dq_status"]
