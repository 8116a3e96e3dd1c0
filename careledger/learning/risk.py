"""Binary risk scoring with a persisted logistic regression model and target-encoded features."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, log1p, rint

from careledger.checkpoints import materialize
from careledger.operators.skew import detect_hot_keys, is_hot_key, salted_join
from careledger.storage.files import Folder

# Target encodings are quantised to this many steps per unit of log-odds, so more examples can be deduplicated.
HISTORY_STEPS = 4


@dataclass(frozen=True)
class RiskModel:
    """Logistic regression of a boolean `outcome` on categorical (`categories`) and numeric (`numbers`) features.

    Categorical features are hashed, so null or unseen values need no special handling at scoring time.
    """

    outcome: str
    categories: Sequence[str]
    numbers: Sequence[str]

    def train(self, examples: DataFrame, path: str) -> None:
        """Fit the model on all examples and save it to `path`, which must not exist.

        Identical examples are aggregated into one weighted row, so duplicates add no cost per iteration.
        One synthetic example per class keeps the fit well defined if a class is missing from the data.
        """
        feature_cols = [*self.categories, *self.numbers]
        weighted = examples.groupBy(
            *feature_cols, col(self.outcome).cast("double").alias("label")
        ).count()
        synthetic = examples.sparkSession.sql(
            "VALUES (0D, 1L), (1D, 1L) AS imaginary(label, count)"
        )
        hasher = FeatureHasher(
            inputCols=feature_cols,
            categoricalCols=list(self.categories),
            outputCol="features",
            numFeatures=2**14,
        )
        regression = LogisticRegression(
            weightCol="count", regParam=0.002, maxIter=50, tol=1e-4
        )
        training = materialize(
            weighted.unionByName(synthetic, allowMissingColumns=True)
        )
        Pipeline(stages=[hasher, regression]).fit(training).save(path)

    def train_unless_stored(self, examples: DataFrame, path: str) -> None:
        """Train and save a model unless one already exists at `path`."""
        if not Folder(examples.sparkSession, path).names():
            self.train(examples, path)

    @staticmethod
    def score(df: DataFrame, path: str) -> DataFrame:
        """Add `risk`, the positive-class probability predicted by the model saved at `path`."""
        scored = PipelineModel.load(path).transform(df)
        return scored.select(
            *df.columns, vector_to_array(col("probability"))[1].alias("risk")
        )


def with_target_encoding(
    examples: DataFrame,
    key: str,
    outcome: Column,
    usual_rate: float,
    usual_weight: float,
) -> DataFrame:
    """Add the target encoding `track_record`: historical log-odds of `outcome` per `key`, minus the prior log-odds.

    A prior of `usual_weight` examples at `usual_rate` smooths the encoding for keys with little history.
    Only rows with an earlier `day` and a non-null `outcome` contribute. Null keys are encoded as 0.

    Regular keys need a single shuffle. Hot keys are pre-aggregated by day before windowing to avoid skew.
    """
    history_window = (
        Window.partitionBy(key)
        .orderBy("day")
        .rangeBetween(Window.unboundedPreceding, -1)
    )

    def log_ratio(count_col: str, prior_rate: float) -> Column:
        return log1p(
            F.sum(count_col).over(history_window) / (prior_rate * usual_weight)
        )

    def add_encoding(counts: DataFrame) -> DataFrame:
        log_odds = log_ratio("yes", usual_rate) - log_ratio("no", 1 - usual_rate)
        return counts.withColumn(
            "track_record", rint(log_odds * HISTORY_STEPS) / HISTORY_STEPS
        ).drop("yes", "no")

    outcome_counts = examples.withColumns(
        {"yes": outcome.cast("int"), "no": (~outcome).cast("int")}
    )
    hot_keys = detect_hot_keys(examples.filter(isnotnull(key)), [key])
    is_regular_key = isnotnull(key) & ~is_hot_key([key], hot_keys)
    hot_or_null_rows = examples.filter(~is_regular_key)
    if hot_keys:
        grouped_by_day = outcome_counts.filter(is_hot_key([key], hot_keys)).groupBy(
            key, "day"
        )
        daily_counts = grouped_by_day.agg(
            F.sum("yes").alias("yes"), F.sum("no").alias("no")
        )
        hot_or_null_rows = salted_join(
            hot_or_null_rows, add_encoding(daily_counts), [key, "day"], "left"
        )
    encoded = add_encoding(outcome_counts.filter(is_regular_key)).unionByName(
        hot_or_null_rows, allowMissingColumns=True
    )
    return encoded.fillna(0.0, ["track_record"])
