"""The address cache kept current from geocoder replies read as a stream.

Each micro-batch is upserted into the cache by exact address, whatever order
its replies arrive in.  A replayed batch starts again from the cache of the
batch before it, so it changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from geoenrich.operators import geocode as geo
from geoenrich.schemas import GEOCODE_REPLY_SCHEMA
from geoenrich.streaming import state


@dataclass
class GeocodeCacheJob:
    """Folder the replies arrive in and where the cache and checkpoints are kept."""

    source_dir: str
    work_dir: str
    max_files_per_trigger: int = 16

    @property
    def state_dir(self) -> str:
        return f"{self.work_dir.rstrip('/')}/state"

    @property
    def checkpoint_dir(self) -> str:
        return f"{self.work_dir.rstrip('/')}/checkpoint"

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch of replies into the cache of the previous batch."""
        spark = batch.sparkSession
        schema = geo.empty_cache(spark).schema
        prev = state.read_previous(spark, self.state_dir, "cache", batch_id, schema)
        replies = batch.select(*GEOCODE_REPLY_SCHEMA.fieldNames())
        state.write_version(geo.merge_into_cache(prev, replies), self.state_dir, "cache", batch_id)

    def run(self, spark: SparkSession) -> int:
        """Process every reply file available now; return the last batch id (-1 if none)."""
        stream = (
            spark.readStream.schema(GEOCODE_REPLY_SCHEMA)
            .option("maxFilesPerTrigger", self.max_files_per_trigger)
            .parquet(self.source_dir)
        )
        q = (
            stream.writeStream.foreachBatch(self.merge_batch)
            .option("checkpointLocation", self.checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
        return state.last_batch_id(spark, self.state_dir, "cache")

    def result(self, spark: SparkSession, last_batch_id: int) -> DataFrame:
        """The cache, in its public columns, after the given batch."""
        schema = geo.empty_cache(spark).schema
        return geo.cache_view(state.latest(spark, self.state_dir, "cache", last_batch_id, schema))
