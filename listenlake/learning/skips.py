"""Skip prediction using logistic regression on export records."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.learning.outcome import ModelResult, report_metrics
from listenlake.learning.vectors import sparse_vector
from listenlake.reports.listening_time import is_skip, is_timed
from listenlake.storage.scratch import materialize

# Fields known when playback starts. Fields describing how it ended would leak the label.
CONTEXT_FIELDS = ("platform", "shuffle", "offline", "reason_start")

# Context features are low-cardinality and highly predictive, so they are hashed separately
# to avoid collisions with the high-cardinality identity features.
CONTEXT_FEATURES = [*CONTEXT_FIELDS, "setting"]
IDENTITY_FEATURES = ["listener", "artist_name", "track"]

# L2 penalty before dividing by the row count. Shrinks rare listeners and tracks toward the mean.
PRIOR_STRENGTH = 8.0


def predict_skips(
    export_records: DataFrame,
    cutoff: datetime,
    output_dir: str,
    context_buckets: int = 2**14,
    identity_buckets: int = 2**17,
) -> ModelResult:
    """Train on timed records before ``cutoff`` and write a ``skip_probability`` for later ones.

    The feature hash bucket counts determine the model size. Increase ``identity_buckets`` toward
    the number of relevant listeners, artists and tracks.
    The metric is ROC AUC, which is null unless the test set contains both classes.
    """
    examples = _with_features(
        _build_examples(export_records), context_buckets, identity_buckets
    )
    train_df = examples.where(F.col("ended_at") < cutoff)
    test_df = examples.where(F.col("ended_at") >= cutoff)
    scored = _fit_and_score(train_df, test_df, f"{output_dir}/model")
    predictions = materialize(
        scored.select("listener_id", "event_key", "skipped", "skip_probability"),
        f"{output_dir}/predictions",
    )
    return report_metrics(
        predictions, output_dir, area_under_roc=_area_under_roc(predictions)
    )


def _build_examples(export_records: DataFrame) -> DataFrame:
    return (
        export_records.where(is_timed())
        .select("*", F.json_tuple("payload", *CONTEXT_FIELDS).alias(*CONTEXT_FIELDS))
        .withColumns(
            {
                "skipped": is_skip(),
                "label": is_skip().cast("double"),
                "setting": F.to_json(F.array("platform", "shuffle")),
                "listener": F.col("listener_id").cast("string"),
                "track": F.to_json(F.array("artist_name", "track_name")),
            }
        )
    )


def _with_features(
    examples: DataFrame, context_buckets: int, identity_buckets: int
) -> DataFrame:
    """Concatenate both hashed vectors. VectorAssembler would list every bucket in the schema."""
    context_hasher = FeatureHasher(
        inputCols=CONTEXT_FEATURES, outputCol="how", numFeatures=context_buckets
    )
    identity_hasher = FeatureHasher(
        inputCols=IDENTITY_FEATURES, outputCol="who", numFeatures=identity_buckets
    )
    context_vec = F.unwrap_udt("how")
    identity_vec = F.unwrap_udt("who")
    features = sparse_vector(
        context_buckets + identity_buckets,
        F.concat(
            context_vec["indices"],
            F.transform(identity_vec["indices"], lambda i: i + context_buckets),
        ),
        F.concat(context_vec["values"], identity_vec["values"]),
    )
    return identity_hasher.transform(context_hasher.transform(examples)).withColumn(
        "features", features
    )


def _fit_and_score(
    train_df: DataFrame, test_df: DataFrame, model_path: str
) -> DataFrame:
    row_count, skip_count = _count_labels(train_df)
    if skip_count in (0, row_count):
        return test_df.withColumn(
            "skip_probability", F.lit(skip_count / row_count if row_count else 0.5)
        )
    estimator = LogisticRegression(
        regParam=PRIOR_STRENGTH / row_count, standardization=False, maxIter=40, tol=1e-4
    )
    estimator.fit(train_df).save(model_path)
    # Reload the model to drop its training summary, which is not always serializable.
    scored = LogisticRegressionModel.load(model_path).transform(test_df)
    return scored.withColumn("skip_probability", vector_to_array("probability")[1])


def _area_under_roc(predictions: DataFrame) -> float | None:
    row_count, skip_count = _count_labels(predictions)
    if skip_count in (0, row_count):
        return None
    labelled = predictions.withColumn("label", F.col("skipped").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="skip_probability").evaluate(
        labelled
    )


def _count_labels(df: DataFrame) -> tuple[int, int]:
    return tuple(df.agg(F.count("*"), F.count_if("skipped")).first())
