"""Per-row refusal by the destination table, decided before the write.

A Spark write succeeds or fails as a whole, so rows the table cannot hold
are found first and set aside: a non-null string that its column's type
cannot represent, a missing required column, or a column the table lacks.
Accepted rows carry the typed values the table stores; refused rows keep
their original strings for the dead-letter JSON.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.records import record_json
from quayside.functions.text import RECORD_COLUMNS
from quayside.functions.timestamps import warehouse_timestamp, warehouse_timestamp_problem
from quayside.operators.routing import BAD_TIMESTAMP, FIELD_COUNT, HEADER, VALID

LOADED = "loaded"
SINK_REJECTED = "sink_rejected"
# Final outcome of a line, in pipeline order.
OUTCOMES = (HEADER, FIELD_COUNT, BAD_TIMESTAMP, SINK_REJECTED, LOADED)
# Outcomes that produce an error line.
ERROR_OUTCOMES = (FIELD_COUNT, BAD_TIMESTAMP, SINK_REJECTED)

# Destination layout of the feeds' tables.
DESTINATION_SCHEMA = T.StructType([
    T.StructField("event_date", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])


def text_type(data_type: T.DataType) -> bool:
    return isinstance(data_type, (T.StringType, T.CharType, T.VarcharType))


def typed_value(text: Column, data_type: T.DataType) -> Column:
    """The value a column of ``data_type`` stores for ``text`` (null text is
    stored as null; text the type cannot represent gives null too)."""
    if text_type(data_type):
        return text
    if isinstance(data_type, T.TimestampType):
        return warehouse_timestamp(text)
    return text.try_cast(data_type)


def refusal(text: Column, value: Column, data_type: T.DataType) -> Column:
    """Why the column refuses ``text`` given the stored ``value``.  Text longer than
    declared is refused, never cut, trailing spaces included."""
    if isinstance(data_type, (T.CharType, T.VarcharType)):
        return F.when(F.char_length(text) > data_type.length, F.concat(
            F.lit("Value has "), F.char_length(text).cast("string"), F.lit(" characters; " + data_type.simpleString() + " takes fewer")))
    if isinstance(data_type, T.StringType):
        return F.lit(None).cast("string")
    if isinstance(data_type, T.TimestampType):
        return warehouse_timestamp_problem(text, value)
    return F.when(text.isNotNull() & value.isNull(), F.concat(
        F.lit("Cannot convert value '"), text, F.lit("' to " + data_type.simpleString())))


def check_against_table(df: DataFrame, schema: T.StructType = DESTINATION_SCHEMA,
                        names: tuple[str, ...] = RECORD_COLUMNS, required: Iterable[str] = (),
                        applies: Column | None = None) -> DataFrame:
    """Add ``typed`` (a struct of the stored values in the table's column
    order) and ``sink_reason`` (why the table refuses the row, else null).

    ``names`` are the string columns of the record.  Table columns the record
    lacks are null, and refused if ``required``; record columns the table
    lacks refuse every row.  ``applies`` limits the check to some rows.

    The typed values are computed in one projection and the reasons in the
    next, so each conversion runs once per row.
    """
    required = set(required)
    present = [f for f in schema.fields if f.name in names]
    typed_cols = {f.name: "_typed_" + f.name for f in present}
    with_typed = df.select("*", *[typed_value(F.col(f.name), f.dataType).alias(typed_cols[f.name])
                                  for f in present])
    problems = [F.lit("no such field: " + n) for n in names if n not in schema.fieldNames()]
    struct_fields = []
    for f in schema.fields:
        if f.name in typed_cols:
            value = F.col(typed_cols[f.name])
            problem = refusal(F.col(f.name), value, f.dataType)
            if f.name in required or not f.nullable:
                problem = F.coalesce(problem, F.when(F.col(f.name).isNull(),
                                                     F.lit("missing required field: " + f.name)))
            problems.append(problem)
        else:
            value = F.lit(None).cast("string" if text_type(f.dataType) else f.dataType)
            if f.name in required or not f.nullable:
                problems.append(F.lit("missing required field: " + f.name))
        struct_fields.append(value.alias(f.name))
    reason = F.coalesce(*problems) if problems else F.lit(None).cast("string")
    if applies is not None:
        reason = F.when(applies, reason)
    checked = with_typed.select("*", F.struct(*struct_fields).alias("typed"), reason.alias("sink_reason"))
    return checked.drop(*typed_cols.values())


def capture_sink_rejects(records: DataFrame, schema: T.StructType = DESTINATION_SCHEMA,
                         names: tuple[str, ...] = RECORD_COLUMNS, keep: tuple[str, ...] = (),
                         required: Iterable[str] = ()) -> DataFrame:
    """Split string records into rows the table takes and rows it refuses.

    Output: ``keep``, the original strings ``names``, ``typed`` (the stored
    values), ``reason`` (null when taken) and ``refused``.
    """
    checked = check_against_table(records.select(*keep, *names), schema, names, required)
    return checked.select(*keep, *names, "typed", F.col("sink_reason").alias("reason"),
                          F.col("sink_reason").isNotNull().alias("refused"))


def outcome_columns(routed: DataFrame, schema: T.StructType = DESTINATION_SCHEMA,
                    required: Iterable[str] = ()) -> DataFrame:
    """Finish routing with the sink's decision.

    Adds ``event_date`` and ``payload`` (cleaned strings of valid lines),
    ``typed`` (the stored values), ``sink_reason`` and ``outcome``: one of
    header, field_count, bad_timestamp, sink_rejected or loaded.
    """
    valid = F.col("status") == VALID
    strings = [F.when(valid, F.get(F.col("fields"), i)).alias(n) for i, n in enumerate(RECORD_COLUMNS)]
    checked = check_against_table(routed.select("*", *strings), schema, RECORD_COLUMNS, required,
                                  applies=valid)
    outcome = (F.when(valid & F.col("sink_reason").isNotNull(), F.lit(SINK_REJECTED))
               .when(valid, F.lit(LOADED)).otherwise(F.col("status")))
    return checked.withColumn("outcome", outcome)


def rejects_to_json(refused: DataFrame, names: tuple[str, ...] = RECORD_COLUMNS,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """One compact JSON line per refused record, keys in column order, without
    the reason: ``{"event_date":"...","payload":"..."}``."""
    return refused.select(*keep, record_json(*names, names=names).alias("json"))
