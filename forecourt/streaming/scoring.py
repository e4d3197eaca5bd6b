"""Fraud scoring of arriving transactions with a saved model.

The model bundle (model plus category dictionary) is loaded once.  Each
arriving fraud-table row is encoded with the saved dictionary (a join
with a table of a few rows), assembled into features and scored.  Each
micro-batch is scored as a table of its own and written to its own epoch
folder, so after a restart every row is scored exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import features, models
from forecourt.streaming.reports import EPOCH, changelog_sink


def score_stream(feed: DataFrame, model: models.Model, codes: DataFrame) -> DataFrame:
    assembled = features.assemble_features(features.encode_category(feed, codes=codes))
    return models.score(model, assembled)


def run_scoring(spark: SparkSession, feed: DataFrame, model: models.Model, codes: DataFrame,
                out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Score everything that has arrived, append it to ``out_dir``, return the table."""
    write = changelog_sink(out_dir)
    query = (feed.writeStream.foreachBatch(lambda batch, epoch: write(score_stream(batch, model, codes), epoch))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return spark.read.parquet(out_dir).drop(EPOCH)
