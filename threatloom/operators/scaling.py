"""Z-score standardization of the anomaly detector's features."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, lit, stddev_pop, when

from threatloom.schemas import DOUBLE
from threatloom.sources.files import Files

# Event columns used as input features by the detector.
FEATURES = (
    "hour_of_day",
    "is_night",
    "is_weekend",
    "failed_last_5min",
    "severity",
    "bytes_total",
)


def _feature_value(feature: str) -> Column:
    return coalesce(col(feature).cast(DOUBLE), lit(0.0))


@dataclass(frozen=True)
class Scaler:
    """Per-feature means and population standard deviations, fitted on `count` events."""

    features: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]
    count: int

    @classmethod
    def fit(cls, events_df: DataFrame, features: Sequence[str] = FEATURES) -> "Scaler":
        """Fit on the features present in `events_df` in a single pass. Nulls are treated as 0."""
        available_features = [
            feature for feature in features if feature in events_df.columns
        ]
        if not available_features:
            raise ValueError(f"the events have none of the features {list(features)}")
        feature_exprs = [_feature_value(feature) for feature in available_features]
        # Floating-point error can give a constant feature a nonzero stddev, so compare min and max.
        stddev_exprs = (when(F.min(v) < F.max(v), stddev_pop(v)) for v in feature_exprs)
        means, stddevs, count = events_df.agg(
            array(*map(avg, feature_exprs)), array(*stddev_exprs), F.count("*")
        ).first()
        return cls(
            available_features,
            [m or 0.0 for m in means],
            [s or 0.0 for s in stddevs],
            count,
        )

    def columns(self) -> dict[str, Column]:
        """Return a `z_<feature>` column per feature. Zero-variance features map to 0."""
        return {
            f"z_{feature}": (
                (_feature_value(feature) - mean) / stddev if stddev else lit(0.0)
            )
            for feature, mean, stddev in zip(self.features, self.means, self.deviations)
        }

    def transform(self, events_df: DataFrame) -> DataFrame:
        """Add the z-score columns to the training events or any later batch."""
        return events_df.withColumns(self.columns())

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the fitted parameters to a new JSON file for reuse in later runs."""
        Files(spark).publish_text(path, json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaler":
        return cls(**json.loads(Files(spark).read_text(path)))
