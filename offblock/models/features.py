"""Feature engineering for the rotation models.

All features are categorical and encoded with feature hashing. Nulls and values unseen in training
therefore need no special handling, and no vocabulary has to be built first.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Estimator, Pipeline, Transformer
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.functions.columns import ColumnOrName, as_column
from offblock.functions.times import date_of, minutes_between

# Models are trained on flights scheduled before this date and applied to the rest.
TRAINING_CUTOFF = date(2024, 1, 1)
_HASH_BUCKETS = 2**12


def log_bucket(value: ColumnOrName, steps_per_doubling: int = 2) -> Column:
    """Bucket a value on a signed log scale: fine near zero, coarse for large magnitudes."""
    value = as_column(value)
    return (
        F.signum(value) * F.rint(steps_per_doubling * F.log2(1 + F.abs(value)))
    ).cast("int")


def slack_bucket() -> Column:
    """Bucket the time between the actual arrival and the scheduled departure."""
    return log_bucket(minutes_between("ata", "std") / 15, steps_per_doubling=3)


def is_scheduled_before(cutoff: date) -> Column:
    """Return whether a departure was scheduled before the cutoff date."""
    return date_of("std") < F.lit(cutoff)


def fit_and_save_pipeline(
    examples: DataFrame,
    feature_cols: Sequence[str],
    stages: Sequence[Estimator | Transformer],
    path: str,
) -> None:
    """Fit the stages on the hashed features and save the whole pipeline to `path`."""
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        categoricalCols=list(feature_cols),
        outputCol="features",
        numFeatures=_HASH_BUCKETS,
    )
    model = Pipeline(stages=[hasher, *stages]).fit(examples)
    model.write().overwrite().save(path)
