"""Line prediction for trains that report no line code."""

from typing import Self

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import FeatureHasher, IndexToString, StringIndexer
from pyspark.sql import DataFrame

from railboard.functions.validity import is_valid_position
from railboard.operators.broadcasts import broadcast_by_file_size
from railboard.plans.network import with_circuit_lines
from railboard.session import checkpoint_dataframe

_FEATURE_COLUMNS = (
    "circuit",
    "circuit_lines",
    "destination_station_code",
    "train_number",
    "cars",
)
_NUM_HASHED_FEATURES = 2**15
_SMOOTHING = 0.01


def build_line_features(
    reports: DataFrame, lines: DataFrame, routes: DataFrame
) -> DataFrame:
    """Build line classification features from valid reports. The line code is not a feature.

    The label ``actual_line_code`` is the reported line, or null if none was reported.
    Reports with an unknown line code are dropped.
    """
    known_lines = lines.selectExpr("line_code", "line_code AS actual_line_code")
    return (
        with_circuit_lines(reports.filter(is_valid_position()), routes)
        .join(broadcast_by_file_size(known_lines, lines), "line_code", "left")
        .filter("actual_line_code IS NOT NULL OR coalesce(line_code, '') = ''")
        .selectExpr(
            "report_id",
            "fetched_at",
            "actual_line_code",
            "string(circuit_id) AS circuit",
            "array_join(circuit_lines, ',') AS circuit_lines",
            "destination_station_code",
            "train_number",
            "string(car_count) AS cars",
        )
    )


class LineClassifier:
    """Naive Bayes over hashed features, with single-pass training and a fixed model size.

    The circuit usually determines the line. Destination and train number disambiguate lines on
    shared track.
    """

    def __init__(self, pipeline: PipelineModel) -> None:
        self.pipeline = pipeline

    @classmethod
    def fit(cls, features: DataFrame) -> Self | None:
        """Fit on labelled rows from ``build_line_features``. Return ``None`` if there are none."""
        training_df = checkpoint_dataframe(
            features.filter("actual_line_code IS NOT NULL")
            .groupBy("actual_line_code", *_FEATURE_COLUMNS)
            .count()
        )
        indexer = StringIndexer(
            inputCol="actual_line_code",
            outputCol="label",
            stringOrderType="alphabetAsc",
        ).fit(training_df)
        if not indexer.labels:
            return None
        hasher = FeatureHasher(
            numFeatures=_NUM_HASHED_FEATURES,
            inputCols=list(_FEATURE_COLUMNS),
            outputCol="features",
        )
        naive_bayes = NaiveBayes(smoothing=_SMOOTHING, weightCol="count")
        label_converter = IndexToString(
            inputCol="prediction",
            outputCol="predicted_line_code",
            labels=indexer.labels,
        )
        model = naive_bayes.fit(hasher.transform(indexer.transform(training_df)))
        return cls(PipelineModel([hasher, model, label_converter]))

    def predict(self, features: DataFrame) -> DataFrame:
        """Add ``predicted_line_code``. Null and unseen feature values are supported."""
        return self.pipeline.transform(features).select(
            *features.columns, "predicted_line_code"
        )

    def save(self, path: str) -> None:
        """Save the model to ``path``, which must not already exist."""
        self.pipeline.save(path)

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a saved model."""
        return cls(PipelineModel.load(path))
