"""Encode rows of the modelling table as model input."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_remove, coalesce, col, lit, when

from roomtide.operators.ranking import with_row_number


@dataclass(frozen=True)
class FeatureEncoding:
    """A numeric feature encoding, fitted once on the training rows and reused when scoring. Nulls are encoded as 0.

    Devices are target-encoded by their mean label, which is the order a tree would split them in anyway. This needs
    one column and a join, whereas one-hot encoding needs a column per device and a list of all device names in every
    task. Devices not seen in training get the global mean label.
    """

    features: tuple[str, ...]
    device_rates: DataFrame | None = None
    unknown_device_rate: float = 0.0

    @property
    def inputs(self) -> list[str]:
        return [f"{feature}_input" for feature in self.features]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the encoded columns named in ``inputs``."""
        encoded_cols = {
            feature: coalesce(col(feature).cast("double"), lit(0.0))
            for feature in self.features
        }
        if self.device_rates is not None:
            # Feature rows are already partitioned by device, and a shuffle hash join avoids sorting them.
            df = df.join(self.device_rates.hint("shuffle_hash"), "device", "left")
            encoded_cols["device"] = coalesce(
                "device_rate", lit(self.unknown_device_rate)
            )
        return df.withColumns(dict(zip(self.inputs, encoded_cols.values()))).drop(
            "device_rate"
        )


def device_positions(devices: DataFrame, first_position: int = 0) -> DataFrame:
    """Assign consecutive positions to distinct devices, sorted by name in code point order."""
    numbered = with_row_number(devices, [], ["device"], "position")
    return numbered.withColumn("position", col("position") + (first_position - 1))


def one_hot_vectors(
    df: DataFrame, numeric_features: Sequence[str], positions: DataFrame
) -> DataFrame:
    """Add a sparse feature vector for external models, as the columns ``width``, ``positions`` and ``entries``.

    The numeric features come first, with nulls as 0. The device is one-hot encoded at its index in ``positions``,
    which must start after the numeric features. A device missing from ``positions`` is encoded as all zeros.
    """
    width = len(numeric_features) + positions.count()
    elements = [
        (lit(index), col(name).cast("double"))
        for index, name in enumerate(numeric_features)
    ]
    elements.append(
        (col("position").cast("int"), when(col("position").isNotNull(), 1.0))
    )
    vector_cols = {
        "width": lit(width),
        "positions": array_remove(
            array(*(when(value != 0, idx).otherwise(-1) for idx, value in elements)), -1
        ),
        "entries": array_remove(
            array(*(coalesce(value, lit(0.0)) for _, value in elements)), 0.0
        ),
    }
    return (
        df.join(positions.hint("shuffle_hash"), "device", "left")
        .withColumns(vector_cols)
        .drop("position")
    )
