"""Streaming champion/challenger retraining of the random forest forecaster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit

from roomtide.functions import clock
from roomtide.functions.clock import HOURS_PER_WEEK, HourRange
from roomtide.models.classifier import DEFAULT_FEATURES, make_small_forest
from roomtide.models.forecaster import Forecaster
from roomtide.operators.activity import Activity
from roomtide.operators.features import LABEL, build_features
from roomtide.session import create_small_dataframe
from roomtide.sources.workspace import unique_name
from roomtide.streaming.forecasts import SeasonalRatesJob
from roomtide.streaming.job import is_batch_pending

DECISION_SCHEMA = "batch_id bigint, champion_brier double, challenger_brier double, promoted boolean, model_version int"


class ModelRetraining(SeasonalRatesJob):
    """Forecast the 24 hours after the latest reading with the current champion model.

    Each time the history grows by ``retrain_hours``, a challenger is trained with the last ``trial_hours`` held out.
    It is promoted only if its Brier score on that holdout, which neither model was trained on, beats the champion's.
    The ``decisions`` table logs every evaluation, and its commit records the serving model so it is reloaded on
    restart. Until there is enough history to train (``model_version`` 0), the forecast falls back to the daily rate.

    Only retraining reads the full history; forecasts are computed from the running counts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        trial_hours: int = HOURS_PER_WEEK,
        retrain_hours: int = 24,
    ):
        super().__init__(spark, folder)
        self.trial_hours = trial_hours
        self.retrain_hours = retrain_hours
        self.decisions = self.table("decisions")
        serving_path = self.decisions.properties.get("serving")
        self.champion = (
            Forecaster.load(spark, f"{folder}/{serving_path}") if serving_path else None
        )

    @property
    def model_version(self) -> int:
        """The number of promotions so far."""
        return self.decisions.properties.get("model_version", 0)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._count(batch, batch_id)
        if is_batch_pending(self.decisions, batch_id) and self._is_due(self.span):
            self._hold_trial(Activity(self.days.read(), self.span), batch_id)
        if is_batch_pending(self.forecast, batch_id):
            self.forecast.replace(self._forecast(), batch_id=batch_id)

    def fit_challenger(self, activity: Activity) -> Forecaster:
        return Forecaster.fit(activity, make_small_forest())

    def _is_due(self, span: HourRange) -> bool:
        last_evaluated_hour = self.decisions.properties.get("last_hour")
        interval_elapsed = (
            last_evaluated_hour is None
            or span.last_hour >= last_evaluated_hour + self.retrain_hours
        )
        return interval_elapsed and span.hours > HOURS_PER_WEEK + self.trial_hours

    def _hold_trial(self, activity: Activity, batch_id: int) -> None:
        holdout = HourRange(
            activity.span.last_hour - self.trial_hours + 1, activity.span.last_hour
        )
        challenger = self.fit_challenger(activity.before(holdout.first_hour))
        features_df = build_features(activity, features=DEFAULT_FEATURES)
        features_df = features_df.filter(
            (col("day") >= holdout.first_day)
            & holdout.contains(clock.epoch_hour("time"))
        )
        challenger_brier = _compute_brier_score(challenger, features_df)
        champion_brier = (
            _compute_brier_score(self.champion, features_df) if self.champion else None
        )

        promoted = champion_brier is None or challenger_brier < champion_brier
        properties = {
            "batch_id": batch_id,
            "last_hour": holdout.last_hour,
            "model_version": self.model_version + promoted,
        }
        if promoted:
            properties["serving"] = (
                f"models/{unique_name(f'model-{self.model_version + 1}')}"
            )
            challenger.save(self.spark, f"{self.folder}/{properties['serving']}")
        decision = (
            batch_id,
            champion_brier,
            challenger_brier,
            promoted,
            properties["model_version"],
        )
        self.decisions.append(
            create_small_dataframe(self.spark, [decision], DECISION_SCHEMA),
            **properties,
        )
        if promoted:
            self.champion = challenger

    def _forecast(self) -> DataFrame:
        df = self._rates_ahead()
        if self.champion:
            df = self.champion.predict(df)
        else:
            rate = coalesce("daily_activation_rate", lit(0.0))
            df = df.withColumns(
                {"probability": rate, "activation_predicted": (rate > 0.5).cast("int")}
            )
        version = lit(self.model_version).alias("model_version")
        return df.select(
            "time", "device", "probability", "activation_predicted", version
        )


def _compute_brier_score(forecaster: Forecaster, df: DataFrame) -> float:
    # Round so that floating-point summation order cannot break a tie between equivalent models.
    return (
        forecaster.predict(df)
        .agg(F.round(avg(F.pow(col("probability") - col(LABEL), 2)), 10))
        .first()[0]
    )
