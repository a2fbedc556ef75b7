"""Score match requests continuously as they arrive.

Requests land as Parquet files in a folder.  The stream sanitises and scores
each micro-batch with a model loaded once and broadcast, and appends to a
Parquet table through the file sink, whose commit log makes every request
appear exactly once, across restarts too.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from rookery.plans.scoring import load_model, score_requests
from rookery.schemas import REQUESTS


def start(spark: SparkSession, model_path: str, source: str, out: str, checkpoint: str,
          files_per_batch: int = 1, available_now: bool = True):
    """Start the scoring stream; returns the ``StreamingQuery``."""
    model = load_model(spark, model_path)
    stream = spark.readStream.schema(REQUESTS).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    writer = (score_requests(model, stream).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(out)
