"""Labels a delivery of observations while it streams in, with a pipeline that was fitted and stored before.

Every row is scored on its own, so its result doesn't depend on batches or other rows.  Scores go to a Parquet table
through the exactly-once file sink; a job that is stopped goes on from its checkpoint.  Rows that repeat an id are all
kept in the table and count once when it is read, so the stream holds no state that grows.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from furrow import presets
from furrow.functions.probability import argmax_label
from furrow.streaming.ledger import _run, _writer

CHANCES = ("p_low", "p_medium", "p_high")


def score_stream(rows: DataFrame, model_path: str, table: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append the class probabilities of the streamed ``rows`` to ``table``; a target column is not read."""
    scored = PipelineModel.load(model_path).transform(rows.drop(presets.TARGET))
    query = _writer(scored, checkpoint, once).format("parquet").outputMode("append").start(table)
    _run(query, once)
    return query


def labelled(spark: SparkSession, table: str) -> DataFrame:
    """Probabilities and label of each id scored so far; of rows that share an id the smallest counts."""
    best = spark.read.parquet(table).groupBy(presets.ID).agg(F.min(F.struct(*CHANCES)).alias("p")).select(presets.ID, "p.*")
    return best.withColumn(presets.TARGET, argmax_label(list(CHANCES), presets.LABELS))
