"""Train, apply, save and load occupancy classifiers.

MLlib trains on unrounded feature values. A single parameter bounds training cost and model size: the maximum number of
labelled rows, sampled by a seeded hash. Feature computation, device encoding, row counts and scoring use all rows.

Decision trees and forests are trained as regressors on the 0/1 label. Variance and Gini impurity choose the same splits
for a binary label, and a leaf's mean is its occupancy probability. MLlib's classification trees would also prune
sibling leaves with the same majority class, which flattens the probabilities of all mostly empty rooms.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml import PredictionModel, Predictor, classification, regression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp

from roomtide.functions.clock import HOURS_PER_WEEK
from roomtide.functions.draws import DEFAULT_SEED, random_uniform
from roomtide.models.bulk_scoring import forest_scores
from roomtide.models.encoding import FeatureEncoding
from roomtide.operators.features import KEY_COLUMNS, LABEL, SEASONAL_RATES
from roomtide.operators.roc import roc_auc, count_labels_by_score
from roomtide.session import create_small_dataframe
from roomtide.sources.versioned import VersionedTable
from roomtide.sources.workspace import unique_name, materialize

CALENDAR_FEATURES = ("device", "hour_of_day", "hour_of_week", "week_bucket7")
DEFAULT_FEATURES = (*CALENDAR_FEATURES, *SEASONAL_RATES)
# The first week has no weekly history to learn from.
FIRST_TRAINING_SLOT = HOURS_PER_WEEK

MODEL_CLASSES = (
    "random_forest",
    "decision_tree",
    "gradient_boosting",
    "logistic_regression",
)
FOREST_TREES = 100
MLLIB_MAX_DEPTH = 30
# A forest averages out the variance of deep trees; a single tree and boosting do not.
DEFAULT_DEPTHS = {
    "random_forest": MLLIB_MAX_DEPTH,
    "decision_tree": 8,
    "gradient_boosting": 5,
}
MIN_LEAF_ROWS = 20
MAX_TRAINING_ROWS = 20_000
# Every partition shuffles statistics for every tree node, so a bounded sample trains fastest with few partitions.
FIT_PARTITIONS = 4

log = logging.getLogger(__name__)


class EmptyTrainingSetError(ValueError):
    """Raised when the training set has no rows."""


def make_classifier(
    model_class: str = "random_forest",
    n_estimators: int | None = None,
    max_depth: int | None = None,
    seed: int = DEFAULT_SEED,
    **parameters: Any,
) -> Predictor:
    """Create the MLlib estimator for one of ``MODEL_CLASSES``. Defaults to a random forest.

    Extra ``parameters``, such as ``minInstancesPerNode`` or ``featureSubsetStrategy``, are passed to the estimator.
    """
    if model_class not in MODEL_CLASSES:
        raise ValueError(
            f"model_class must be one of {MODEL_CLASSES}, got {model_class!r}"
        )
    if model_class == "logistic_regression":
        return classification.LogisticRegression(**{"regParam": 1e-4, **parameters})
    depth = DEFAULT_DEPTHS[model_class] if max_depth is None else max_depth
    if depth > MLLIB_MAX_DEPTH:
        log.warning(
            "MLlib grows trees to a depth of %d, not %d", MLLIB_MAX_DEPTH, depth
        )
    tree_params = {
        "maxDepth": min(depth, MLLIB_MAX_DEPTH),
        "maxBins": HOURS_PER_WEEK,
        "minInstancesPerNode": MIN_LEAF_ROWS,
        "seed": seed,
        **parameters,
    }
    if model_class == "gradient_boosting":
        return classification.GBTClassifier(
            **{"maxIter": n_estimators or 20, **tree_params}
        )
    if model_class == "decision_tree":
        return regression.DecisionTreeRegressor(**tree_params)
    forest_params = {
        "numTrees": n_estimators or FOREST_TREES,
        "featureSubsetStrategy": "sqrt",
        "cacheNodeIds": True,
    }
    return regression.RandomForestRegressor(**{**forest_params, **tree_params})


def make_small_forest() -> Predictor:
    """Create a forest with fewer trees for jobs that train repeatedly. It is nearly as accurate as the default."""
    return make_classifier("random_forest", n_estimators=16)


def filter_complete_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Drop rows with a missing label or a missing value in any of ``features``."""
    return df.dropna(subset=[LABEL, *features])


def filter_training_rows(
    df: DataFrame, features: Sequence[str] = DEFAULT_FEATURES
) -> DataFrame:
    """Keep the complete rows from the second week of history onward."""
    return filter_complete_rows(df, features).filter(
        col("hour_slot") >= FIRST_TRAINING_SLOT
    )


def count_labels_by_group(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count the active (``positives``) and inactive (``negatives``) rows, grouped by ``group_cols``."""
    return df.groupBy(*group_cols).agg(
        F.sum(LABEL).alias("positives"), F.sum(1 - col(LABEL)).alias("negatives")
    )


def to_weighted_labels(label_counts_df: DataFrame) -> DataFrame:
    """Unpivot label counts to one row per group and observed class, with MLlib's ``label`` and ``weight`` columns."""
    return label_counts_df.selectExpr(
        "*", "stack(2, 0D, negatives, 1D, positives) AS (label, weight)"
    ).filter("weight > 0")


def assemble_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Assemble ``feature_cols`` into MLlib's ``features`` vector column."""
    return VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)


def repartition_deterministically(
    df: DataFrame, keys: Sequence[str], num_partitions: int = FIT_PARTITIONS
) -> DataFrame:
    """Partition and sort a bounded DataFrame by ``keys``. MLlib samples by position, so this makes fits reproducible."""
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)


@dataclass(frozen=True)
class TrainingSet:
    """The feature encoding and row counts of the full training data, plus a reusable sample for fitting models."""

    encoding: FeatureEncoding
    sample: DataFrame
    rows: int
    active_rows: int

    @classmethod
    def from_rows(
        cls,
        df: DataFrame,
        features: Sequence[str] = DEFAULT_FEATURES,
        max_rows: int = MAX_TRAINING_ROWS,
        device_totals: DataFrame | None = None,
    ) -> TrainingSet:
        """Fit an encoding on labelled rows and sample the ``max_rows`` rows with the smallest key hashes.

        Pass precomputed ``device_totals`` (``hours`` and ``active`` counts per device) to avoid an extra scan of ``df``.
        """
        if device_totals is None:
            device_totals = df.groupBy("device").agg(
                count("*").alias("hours"), F.sum(LABEL).alias("active")
            )
        totals_df = materialize(device_totals)
        n_rows, n_active = (
            total or 0
            for total in totals_df.agg(F.sum("hours"), F.sum("active")).first()
        )
        rates_df = totals_df.select(
            "device", (col("active") / col("hours")).alias("device_rate")
        )
        encoding = FeatureEncoding(
            tuple(features),
            rates_df if "device" in features else None,
            n_active / max(n_rows, 1),
        )

        sample_key = random_uniform(DEFAULT_SEED, *KEY_COLUMNS)
        # Pre-filter to about twice the sample size to bound the total number of rows shuffled.
        candidates_df = df.select(
            *dict.fromkeys([*KEY_COLUMNS, *features, LABEL])
        ).filter(sample_key * n_rows < 2 * max_rows + 100)
        return cls(
            encoding,
            materialize(
                candidates_df.orderBy(sample_key, *KEY_COLUMNS).limit(max_rows)
            ),
            n_rows,
            n_active,
        )

    def fit(
        self, classifier: Predictor | None = None, num_partitions: int = FIT_PARTITIONS
    ) -> OccupancyModel:
        """Fit any MLlib probabilistic classifier or regressor on the sample. Defaults to the full-size forest."""
        if not self.rows:
            raise EmptyTrainingSetError(
                f"no training row has a label and all of {', '.join(self.encoding.features)}; "
                "the default model needs more than a week of readings before the cut-off"
            )
        encoded_df = repartition_deterministically(
            self.encoding.transform(self.sample), KEY_COLUMNS, num_partitions
        )
        train_df = assemble_features(encoded_df, self.encoding.inputs).select(
            "features", col(LABEL).alias("label")
        )
        return OccupancyModel(
            self.encoding,
            (classifier or make_classifier()).copy().fit(materialize(train_df)),
        )


@dataclass(frozen=True)
class OccupancyModel:
    """A fitted classifier and its feature encoding."""

    encoding: FeatureEncoding
    classifier: PredictionModel

    def predict(self, df: DataFrame, in_bulk: bool = False) -> DataFrame:
        """Add ``probability``, the chance of occupancy, and ``activation_predicted``, 1 if that exceeds one half."""
        scored_df = self.score_inputs(self.encoding.transform(df), in_bulk).select(
            *df.columns, "probability"
        )
        return scored_df.withColumn(
            "activation_predicted", (col("probability") > 0.5).cast("int")
        )

    def score_inputs(self, encoded_df: DataFrame, in_bulk: bool = False) -> DataFrame:
        """Add ``probability`` to already encoded rows.

        Use ``in_bulk`` for millions of rows. For supported model types it returns the same probabilities without
        MLlib's per-row vector assembly and prediction call, at the cost of a few seconds of setup for a forest.
        """
        model = self.classifier
        feature_cols = self.encoding.inputs
        if in_bulk and isinstance(model, regression.RandomForestRegressionModel):
            return encoded_df.withColumn(
                "probability",
                forest_scores(encoded_df.sparkSession, model, feature_cols),
            )
        is_logistic = isinstance(model, classification.LogisticRegressionModel)
        if in_bulk and is_logistic and model.coefficientMatrix.numRows == 1:
            margin = sum(
                col(name) * float(weight)
                for name, weight in zip(feature_cols, model.coefficients.toArray())
            )
            return encoded_df.withColumn(
                "probability", 1 / (1 + exp(-(margin + model.intercept)))
            )
        scored_df = model.transform(assemble_features(encoded_df, feature_cols))
        probability = (
            vector_to_array("probability")[1]
            if "probability" in scored_df.columns
            else col("prediction")
        )
        return scored_df.select(*encoded_df.columns, probability.alias("probability"))

    def evaluate(self, df: DataFrame) -> tuple[int, float | None]:
        """Return the number of labelled rows and the ROC AUC, which is ``None`` unless both classes are present."""
        metrics = roc_auc(
            materialize(
                count_labels_by_score(self.predict(df), [], "probability", LABEL)
            )
        ).first()
        return metrics.positives + metrics.negatives, metrics.auc

    def tree_sizes(self, spark: SparkSession) -> DataFrame:
        """Return the depth and node count of each tree in the forest."""
        tree_stats = [
            (tree_no, tree.depth, tree.numNodes)
            for tree_no, tree in enumerate(self.classifier.trees, start=1)
        ]
        return create_small_dataframe(
            spark, tree_stats, "tree_no int, depth int, nodes int"
        )

    def save(self, spark: SparkSession, path: str, **notes: Any) -> None:
        """Atomically replace the model at ``path``. ``notes`` are stored as metadata and must be JSON-serializable."""
        classifier_dir = unique_name("classifier")
        self.classifier.save(f"{path}/{classifier_dir}")
        rates_df = self.encoding.device_rates
        VersionedTable(spark, path).replace(
            (
                create_small_dataframe(spark, [], "device string, device_rate double")
                if rates_df is None
                else rates_df
            ),
            classifier_folder=classifier_dir,
            classifier_class=type(self.classifier).__name__,
            features=self.encoding.features,
            unknown_device_rate=self.encoding.unknown_device_rate,
            notes=notes,
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str
    ) -> tuple[OccupancyModel, dict[str, Any]]:
        """Load the model saved at ``path`` and return it with its notes."""
        table = VersionedTable(spark, path)
        rates_df = table.read()
        metadata = table.properties
        features = tuple(metadata["features"])
        encoding = FeatureEncoding(
            features,
            rates_df if "device" in features else None,
            metadata["unknown_device_rate"],
        )
        model_class = {**vars(classification), **vars(regression)}[
            metadata["classifier_class"]
        ]
        return (
            cls(encoding, model_class.load(f"{path}/{metadata['classifier_folder']}")),
            metadata["notes"],
        )
