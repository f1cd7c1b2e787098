"""Streaming jobs over landed fetch attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardlake.functions.svg import render_cards
from cardlake.operators import responses as rs
from cardlake.sources.batches import read_latest, write_batch
from cardlake.sources.card_files import card_path, safe_segment, write_card_files

def refresh_cards_stream(
    responses_stream: DataFrame,
    cards_table: str,
    files_folder: str,
    checkpoint: str,
    period_label: str,
    file_name: str = "stats-card.svg",
    available_now: bool = True,
) -> StreamingQuery:
    """Keep every login's latest successful card current from a stream of attempts.

    Attempts are decoded and classified without state; ok attempts feed one ``max_by``
    aggregate per login (state: one card per login, no watermark needed), so late rows for
    older runs never win.  Each micro-batch appends the cards of the logins it touched to
    the cards table and rewrites their card files; all others stay as they are.
    """
    classified = rs.with_card(rs.classified(responses_stream).filter(F.col("outcome") == "ok"))
    updates = rs.latest_cards(classified)

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, cards_table, batch_id)
        written = batch.sparkSession.read.parquet(f"{cards_table.rstrip('/')}/batch_id={batch_id}")
        rendered = render_cards(written, period_label, key_columns=("login",)).withColumn(
            "path", card_path(file_name, safe_segment("login", F.col("login")))
        )
        write_card_files(rendered, files_folder)

    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_cards_table(spark, cards_table: str) -> DataFrame:
    return read_latest(spark, cards_table, ["login"]).select(*rs.CARD_COLUMNS)


def stream_outcome_monitor(responses_stream: DataFrame, counts_table: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Attempts and the latest fetch time per run date and outcome; each micro-batch appends
    the counts that it changed (``read_outcome_counts`` gives the current ones)."""
    classified = rs.classified(responses_stream)
    counts = classified.groupBy("run_date", "outcome").agg(
        F.count(F.lit(1)).alias("attempts"), F.max("fetched_at").alias("last_fetched_at")
    )

    def update(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, counts_table, batch_id)

    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(update)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_outcome_counts(spark, counts_table: str) -> DataFrame:
    return read_latest(spark, counts_table, ["run_date", "outcome"])
