"""The deduplicated pitch table, holding the latest version of each pitch from the feed or backfill files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from homestand.operators.pitches import replace_nan_with_null
from homestand.sinks.keyed_table import KeyedTable
from homestand.sources.pitch_files import parse_file_records
from homestand.sources.tables import PITCH_COLUMNS, PITCH_KEY
from homestand.workspace import materialize

# The version that sorts highest is kept. Feed rows have a null file name, so file rows win ties on landed_at.
_PRECEDENCE = ("landed_at", "file_name", "line_no")


def open_current_pitch_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    """Open the table, which has the feed columns plus ``source``, ``file_name``, ``line_no`` and ``first_landed_at``."""
    return KeyedTable(spark, table_dir, PITCH_KEY)


def merge_feed(table: KeyedTable, pitches: DataFrame) -> None:
    """Upsert feed rows into the table. Batches may arrive out of order or be replayed."""
    table.upsert(detect_pitch_changes(table, prepare_feed_deliveries(pitches)))


def merge_files(table: KeyedTable, files: DataFrame) -> None:
    """Upsert records from backfill files into the table."""
    table.upsert(detect_pitch_changes(table, prepare_file_deliveries(files)))


def prepare_feed_deliveries(pitches: DataFrame) -> DataFrame:
    """Replace NaN with null in feed rows and add lineage columns."""
    lineage = {
        "source": lit("feed"),
        "file_name": lit(None).cast("string"),
        "line_no": lit(None).cast("int"),
    }
    return replace_nan_with_null(pitches).withColumns(lineage)


def prepare_file_deliveries(files: DataFrame) -> DataFrame:
    """Parse backfill files into records with lineage columns, dropping those with an incomplete pitch key."""
    records = parse_file_records(files, PITCH_COLUMNS, keep=_PRECEDENCE).dropna(
        subset=list(PITCH_KEY)
    )
    return materialize(records.withColumn("source", lit("file")))


def detect_pitch_changes(table: KeyedTable, deliveries: DataFrame) -> DataFrame:
    """Return the pitches that are new, supersede the stored version or have an earlier ``first_landed_at``."""
    versions = deliveries.withColumns(
        {"first_landed_at": col("landed_at"), "stored": lit(False)}
    )
    if table.exists():
        versions = versions.unionByName(
            table.rows_for(deliveries).withColumn("stored", lit(True))
        )
    value_columns = [name for name in PITCH_COLUMNS if name not in PITCH_KEY] + [
        "source",
        *_PRECEDENCE,
    ]
    pitches = table.grouped(versions).agg(
        max_by(struct(*value_columns, "stored"), struct(*_PRECEDENCE, "stored")).alias(
            "latest"
        ),
        F.min("first_landed_at").alias("first_landed_at"),
        F.min(when(col("stored"), col("first_landed_at"))).alias("first_stored"),
    )
    is_changed = ~col("latest.stored") | (col("first_landed_at") < col("first_stored"))
    grouping_columns = pitches.drop("latest", "first_landed_at", "first_stored").columns
    return (
        pitches.where(is_changed)
        .select(*grouping_columns, "latest.*", "first_landed_at")
        .drop("stored")
    )
