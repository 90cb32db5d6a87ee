"""Declared schemas of the input tables and a Parquet loader.

Jobs read their inputs with a declared schema: the scan never infers types,
streams can be started from the same definition, and a file with a drifted
type fails loudly instead of silently changing a job's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..session import table_path

_S, _L, _I, _D, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


COUNT_COLUMNS = ["num_reactions", "num_comments", "num_shares", "num_likes", "num_loves",
                 "num_wows", "num_hahas", "num_sads", "num_angrys"]

SCHEMAS: dict[str, T.StructType] = {
    "posts": _schema(("status_id", _S), ("feed", _S), ("status_type", _S), ("status_published", _S),
                     *[(c, _S) for c in COUNT_COLUMNS], ("loaded_at", _TS)),
    "chat_lines": _schema(("line_id", _L), ("received_at", _TS), ("sent_at", _TS), ("value", _S)),
    "reviews": _schema(("review_id", _L), ("clothing_id", _L), ("age", _I), ("title", _S),
                       ("review_text", _S), ("rating", _S), ("recommended", _I),
                       ("positive_feedback", _I), ("division_name", _S), ("department_name", _S),
                       ("class_name", _S)),
    "ratings": _schema(("user_id", _I), ("book_id", _I), ("rating", _D)),
    "groceries": _schema(("member_number", _L), ("visit_date", _S), ("item_description", _S)),
    "airports": _schema(("airport_id", _L), ("name", _S), ("city", _S), ("country", _S), ("iata", _S),
                        ("icao", _S), ("latitude", _D), ("longitude", _D), ("altitude", _I),
                        ("timezone", _S)),
    "routes": _schema(("airline", _S), ("airline_id", _L), ("source_airport", _S),
                      ("source_airport_id", _L), ("destination_airport", _S),
                      ("destination_airport_id", _L), ("codeshare", _S), ("stops", _I),
                      ("equipment", _S)),
    "trips": _schema(("trip_id", _L), ("start_time", _TS), ("stop_time", _TS), ("bike_id", _L),
                     ("trip_duration", _S), ("from_station_id", _L), ("from_station_name", _S),
                     ("to_station_id", _L), ("to_station_name", _S), ("user_type", _S),
                     ("gender", _S), ("birth_year", _I), ("distance", _D)),
    "sales_history": _schema(("shop", _S), ("category", _S), ("month", _S), ("sales", _L)),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one input table; declared schema when known, else the file's own."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
