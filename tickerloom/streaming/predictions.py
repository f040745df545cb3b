"""Streaming jobs for the primary model's predictions."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickerloom.columns import (
    FEATURES,
    MEMBER_KEYS,
    PREDICTION_RECENCY_COLUMNS,
    TICKER_DATE_KEYS,
)
from tickerloom.concurrency import run_concurrently
from tickerloom.functions.sql import to_aliased_columns
from tickerloom.models.meta import ForestSettings, MetaModel
from tickerloom.operators import classification
from tickerloom.operators.labels import with_meta_label
from tickerloom.operators.predictions import LIST_DAY, unpivot, with_rejection_reason
from tickerloom.plans.meta import MODEL_NAME, fit_meta_model
from tickerloom.settings import Study
from tickerloom.sources.feeds import DEFAULT_BATCHES
from tickerloom.sources.tables import PREDICTIONS
from tickerloom.streaming.runs import StreamRun, on_dates_of
from tickerloom.streaming.state import stream_top_record_updates

_OUTCOMES_SCHEMA = ", ".join(f"{name} bigint" for name in classification.OUTCOMES)
_BUY_CALLS_SCHEMA = "universe_id bigint, date date, prediction_id bigint, buys array<struct<ticker: string, probability: double>>"


def stream_prediction_accuracy(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = DEFAULT_BATCHES,
    study: Study = Study(),
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain the primary model's daily accuracy across all universes as new and revised predictions arrive.

    A prediction is evaluated once, when it becomes the latest for its universe and day. Totals for the affected days
    are then recomputed from the stored per-universe counts, which prevents double counting.
    """
    run = StreamRun("prediction_accuracy", spark, data_dir, study, output_dir)
    market = run.market
    members = market.members
    scored_days = market.scored_days
    (prediction_stream,), labels = run_concurrently(
        spark,
        lambda: run.read(batches, PREDICTIONS),
        lambda: run.output.save(
            "labels",
            market.on_scored_days(market.labelled_bars).select(
                *TICKER_DATE_KEYS, "label"
            ),
        ),
    )
    universe_scores_table = run.output.table(
        "list_scores",
        f"date date, universe_id bigint, {_OUTCOMES_SCHEMA}",
        ("date", "universe_id"),
    )
    daily_scores_table = run.output.table(
        "daily_scores", f"date date, lists bigint, {_OUTCOMES_SCHEMA}", ("date",)
    )

    def evaluate_batch(batch_df: DataFrame, batch_id: int) -> None:
        labelled_signals = unpivot(batch_df, members, scored_days).join(
            labels, list(TICKER_DATE_KEYS), "left"
        )
        updated_scores = universe_scores_table.write(
            batch_id,
            classification.confusion(
                labelled_signals, "label", "signal", universe_scores_table.key
            ),
        )
        daily_scores_table.write(
            batch_id,
            classification.add_up(
                on_dates_of(updated_scores, universe_scores_table),
                daily_scores_table.key,
            ),
        )

    _stream_latest_predictions(run, prediction_stream, evaluate_batch)
    return daily_scores_table.current().selectExpr(
        "date",
        "lists",
        f"{classification.SCORED} AS scored",
        "unscored",
        f"{classification.CORRECT} AS correct",
        f"{classification.ACCURACY} AS accuracy",
    )


def stream_meta_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    forest: ForestSettings = ForestSettings(),
    study: Study = Study(),
    output_dir: str | None = None,
) -> DataFrame:
    """Use the stored meta-model to confirm or reject each of the primary model's buy signals as it arrives.

    The first run copies the model from ``model_dir``, or fits one, and later runs load that copy. The model uses only
    ticker-level features, so each ticker and day is scored once no matter how many universes signal it. A batch
    writes its own buy signals without reading stored ones. Only the latest prediction per universe and day applies,
    so a signal withdrawn by a revised prediction is removed from the result.
    """
    run = StreamRun("meta_scoring", spark, data_dir, study, output_dir)
    members = run.market.members
    scored_days = run.market.scored_days
    (prediction_stream,), scores = run_concurrently(
        spark,
        lambda: run.read(batches, PREDICTIONS),
        lambda: _score_ticker_days(run, model_dir, forest),
    )
    buy_signals_table = run.output.table(
        "calls", _BUY_CALLS_SCHEMA, ("universe_id", "date")
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Always keep the first element, so a prediction with no buy signals still replaces the previous version.
        signals = unpivot(
            batch_df, members, scored_days, "signal = 1 OR axis_position = 0"
        )
        buys_sql = "collect_list(struct(ticker, probability)) FILTER (WHERE signal = 1 AND probability IS NOT NULL)"
        scored_signals = signals.join(scores, list(TICKER_DATE_KEYS), "left")
        buy_signals_table.write(
            batch_id,
            scored_signals.groupBy(*buy_signals_table.key, "prediction_id").agg(
                *to_aliased_columns(buys=buys_sql)
            ),
        )

    _stream_latest_predictions(run, prediction_stream, score_batch)
    buy_signals = buy_signals_table.current().selectExpr("*", "inline(buys)")
    return buy_signals.selectExpr(
        *MEMBER_KEYS,
        "date",
        "prediction_id",
        "probability",
        "probability > 0.5D AS confirmed",
    )


def _stream_latest_predictions(
    run: StreamRun,
    prediction_stream: DataFrame,
    score: Callable[[DataFrame, int], None],
) -> None:
    """Pass updates to the latest valid prediction per universe and day to ``score``, and quarantine invalid records."""
    validated = with_rejection_reason(
        prediction_stream, run.market.list_sizes, run.market.scored_days
    )
    latest_predictions = stream_top_record_updates(
        validated.filter("reason IS NULL").drop("reason"),
        LIST_DAY,
        PREDICTION_RECENCY_COLUMNS,
    )
    run.drain(
        latest_predictions,
        run.output.table("matrices", prediction_stream.schema, LIST_DAY),
        score,
        validated.filter("reason IS NOT NULL"),
    )


def _score_ticker_days(
    run: StreamRun, model_dir: str | None, forest: ForestSettings
) -> DataFrame:
    market = run.market
    output = run.output
    spark = run.market.spark
    features = output.save("features", market.on_scored_days(market.labelled_history))
    saved_model_path = output.path(MODEL_NAME)
    if not MetaModel.is_stored(spark, saved_model_path):
        if model_dir:
            MetaModel.load(spark, model_dir).save(spark, saved_model_path)
        else:
            fit_meta_model(
                with_meta_label(market.with_signals(features)), output, forest
            )
    scores = MetaModel.load(spark, saved_model_path).score(
        features.selectExpr(*TICKER_DATE_KEYS, *FEATURES)
    )
    return output.save("scores", scores.select(*TICKER_DATE_KEYS, "probability"))
