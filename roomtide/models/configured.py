"""Fit and evaluate the models defined in a configuration table."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit

from roomtide.functions.clock import HourRange
from roomtide.models.classifier import (
    MODEL_CLASSES,
    OccupancyModel,
    TrainingSet,
    make_classifier,
    filter_complete_rows,
)
from roomtide.operators.activity import Activity
from roomtide.operators.features import (
    KEY_COLUMNS,
    LABEL,
    MODELLING_COLUMNS,
    build_features,
)
from roomtide.operators.roc import roc_auc, count_labels_by_score
from roomtide.operators.splits import Split, holdout_flag, select_splits
from roomtide.session import run_concurrently, create_small_dataframe
from roomtide.sources.versioned import publish
from roomtide.sources.workspace import unique_path, materialize

ALLOWED_FEATURES = frozenset(MODELLING_COLUMNS) - {LABEL, "type"}
PREDICTIONS = (
    "config_name string, split_name string, is_test boolean, device string, hour_slot bigint, is_active int, "
    "probability double, activation_predicted int"
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelConfig:
    """A classifier, its features, and the names of its training and evaluation splits.

    ``parameters`` are passed to the MLlib estimator, for example its leaf size or feature subsampling strategy.
    """

    name: str
    model_class: str | None
    features: Sequence[str | None]
    data_split: str | None
    eval_split: str | None
    n_estimators: int | None = None
    max_depth: int | None = None
    parameters: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def from_config(cls, config: Row) -> ModelConfig:
        """Parse a ``model_configs`` row. A missing or negative ``n_estimators`` or ``max_depth`` uses the default."""
        params = [
            value if value is not None and value >= 0 else None
            for value in config.model_params or ()
        ]
        features = tuple(dict.fromkeys(config.x_cols or ()))
        return cls(
            config.config_name,
            config.model_class,
            features,
            config.data_split,
            config.eval_split,
            *params,
        )

    def problems(self, splits: Mapping[str, Split]) -> list[str]:
        """Return all validation errors for this configuration."""
        errors = [
            f"unknown feature {name!r}"
            for name in self.features
            if name not in ALLOWED_FEATURES
        ]
        errors += [
            f"unknown split {name!r}"
            for name in (self.data_split, self.eval_split)
            if name not in splits
        ]
        if not self.features:
            errors.append("no features")
        if self.model_class not in MODEL_CLASSES:
            errors.append(f"unknown model class {self.model_class!r}")
        return errors


@dataclass(frozen=True)
class ConfiguredModel:
    """The training result for a configuration, with status ``invalid``, ``untrainable`` or ``fitted``.

    A fitted result has no ``model`` only if every row was held out.
    """

    config: ModelConfig
    status: str
    fit_rows: int | None = None
    model: OccupancyModel | None = None

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``probability`` and ``activation_predicted``. A model that has learnt nothing says one half."""
        if self.model is None:
            return rows.withColumns(
                {"probability": lit(0.5), "activation_predicted": lit(0)}
            )
        return self.model.predict(rows, in_bulk=True)


class ConfiguredModels:
    """Fits every valid configuration on a shared feature table and stores the results by name in ``models``.

    All configurations are validated before any is fitted, and an invalid one does not block the others.
    """

    def __init__(
        self,
        activity: Activity,
        horizon: HourRange,
        configs: Sequence[ModelConfig],
        splits: Sequence[Split],
    ):
        self._spark = activity.days.sparkSession
        self._splits = {split.name: split for split in splits}
        self.models: dict[str, ConfiguredModel] = {}
        for config in configs:
            if errors := config.problems(self._splits):
                log.warning(
                    "model configuration %r is invalid: %s",
                    config.name,
                    "; ".join(errors),
                )
                self.models[config.name] = ConfiguredModel(config, "invalid")
        valid_configs = [config for config in configs if config.name not in self.models]

        features = sorted(
            {feature for config in valid_configs for feature in config.features}
        )
        df = build_features(activity, horizon, features).select(
            *dict.fromkeys([*KEY_COLUMNS, "type", LABEL, *features])
        )
        self._rows = publish(df, unique_path(self._spark, "configured_features"))
        self._held_out: dict[str, Column] = {}
        self._draw_holdouts(config.data_split for config in valid_configs)
        self.models |= {
            model.config.name: model
            for model in run_concurrently(self._spark, self._fit, valid_configs)
        }

    def summary(self) -> DataFrame:
        """Return each configuration's status and, if fitted, its row counts and ROC AUC on ``eval_split``."""

        def summarise(model: ConfiguredModel) -> tuple:
            config = model.config
            if model.status != "fitted":
                return config.name, model.status, None, None, None
            eval_df = select_splits(
                filter_complete_rows(self._rows, config.features),
                self._named([config.eval_split]),
            )
            roc = roc_auc(
                materialize(
                    count_labels_by_score(
                        model.predict(eval_df), [], "probability", LABEL
                    )
                )
            ).first()
            return (
                config.name,
                model.status,
                model.fit_rows,
                roc.positives + roc.negatives,
                roc.auc,
            )

        schema = "config_name string, status string, fit_rows bigint, eval_rows bigint, auc double"
        return create_small_dataframe(
            self._spark,
            run_concurrently(self._spark, summarise, self.models.values()),
            schema,
        )

    def predictions(self, split_names: Sequence[str] | None = None) -> DataFrame:
        """Return each fitted model's predictions for ``split_names``, by default its training and evaluation splits.

        ``is_test`` flags a split's holdout rows. Labelled rows with a null feature are dropped, as in training; in
        the forecast horizon, null features are treated as 0.
        """
        fitted_models = [
            model for model in self.models.values() if model.status == "fitted"
        ]
        model_splits = [
            split_names or (model.config.data_split, model.config.eval_split)
            for model in fitted_models
        ]
        self._draw_holdouts(chain.from_iterable(model_splits))
        result = create_small_dataframe(self._spark, [], PREDICTIONS)
        for model, names in zip(fitted_models, model_splits):
            is_complete = reduce(and_, map(isnotnull, model.config.features))
            scorable_df = self._rows.filter(is_complete | isnull(LABEL))
            split_dfs = (
                select_splits(scorable_df, [split]).withColumn(
                    "is_test", self._held_out[split.name]
                )
                for split in self._named(names)
            )
            scored_df = model.predict(reduce(DataFrame.union, split_dfs))
            result = result.union(
                scored_df.withColumn("config_name", lit(model.config.name)).select(
                    *result.columns
                )
            )
        return result

    def _draw_holdouts(self, split_names: Iterable[str]) -> None:
        splits = self._named(set(split_names) - self._held_out.keys())
        flags = run_concurrently(
            self._spark, lambda split: holdout_flag(self._rows, [split]), splits
        )
        self._held_out |= {split.name: flag for split, flag in zip(splits, flags)}

    def _fit(self, config: ModelConfig) -> ConfiguredModel:
        split_df = select_splits(
            filter_complete_rows(self._rows, config.features),
            self._named([config.data_split]),
        )
        is_test = self._held_out[config.data_split]
        grouped = split_df.groupBy("device", is_test.alias("is_test"))
        totals = materialize(
            grouped.agg(count("*").alias("hours"), F.sum(LABEL).alias("active"))
        )
        fit_rows, active_rows = (
            total or 0 for total in totals.agg(F.sum("hours"), F.sum("active")).first()
        )
        if not 0 < active_rows < fit_rows:
            return ConfiguredModel(config, "untrainable")
        train_totals = totals.filter(~col("is_test")).drop("is_test")
        training = TrainingSet.from_rows(
            split_df.filter(~is_test), config.features, device_totals=train_totals
        )
        classifier = make_classifier(
            config.model_class,
            config.n_estimators,
            config.max_depth,
            **config.parameters,
        )
        return ConfiguredModel(
            config,
            "fitted",
            fit_rows,
            training.fit(classifier) if training.rows else None,
        )

    def _named(self, split_names: Iterable[str]) -> list[Split]:
        return [self._splits[name] for name in sorted(set(split_names))]
