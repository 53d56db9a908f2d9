"""Streaming ingestion of pixel extracts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapcast.functions.columns import first_match
from gapcast.operators.skew import latest_per_key
from gapcast.session import materialize
from gapcast.sources.files import Location
from gapcast.sources.keyed_table import KeyedTable
from gapcast.sources.pixels import KEY_MEASURES, typed_pixels
from gapcast.streaming.job import StreamingJob

_RETRIEVAL_KEY = ("datetime_utc", "site", "sat_system", "net")
_RAW_COLUMNS = ("file_name", "pixel_time")


class PixelIngest(StreamingJob):
    """Upserts the latest retrieval per overpass and algorithm. Rows with an incomplete overpass key are quarantined."""

    def __init__(self, location: Location) -> None:
        super().__init__(location)
        self.retrievals = KeyedTable(
            location / "retrievals", _RETRIEVAL_KEY, version="pixel_id"
        )
        self.quarantine = KeyedTable(location / "quarantine", ["pixel_id"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        quarantine_rules = {
            "no_site": F.col("site").isNull(),
            "no_system": F.col("sat_system").isNull(),
            "unreadable_time": F.col("datetime_utc").isNull(),
        }
        id_columns = ("pixel_id", "site", "sat_system", "net", "datetime_utc", "region")
        pixels_df = typed_pixels(stream_df, keep=_RAW_COLUMNS)
        return pixels_df.select(
            *id_columns,
            *KEY_MEASURES,
            *_RAW_COLUMNS,
            first_match(quarantine_rules).alias("reason")
        )

    def apply(self, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        is_valid = F.col("reason").isNull()
        self.quarantine.upsert(batch_df.where(~is_valid).distinct())
        valid_df = batch_df.where(is_valid).drop("reason", *_RAW_COLUMNS)
        self.retrievals.upsert(latest_per_key(valid_df, _RETRIEVAL_KEY, "pixel_id"))

    def read(self) -> DataFrame:
        return self.retrievals.read()
