"""Train, save and apply the models that predict a posting's region and department."""

from __future__ import annotations

import json
import logging
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count_if, isnull, lit, when

from jobwharf import storage
from jobwharf.functions.text import normalize_text, is_filled, null_if_empty
from jobwharf.functions.times import timestamp_literal
from jobwharf.operators.grouping import last_per_key
from jobwharf.operators.learning import GAINS, LABELS, TextClassifier, TextFeatures

logger = logging.getLogger(__name__)

REGION_FEATURES = TextFeatures(
    ("company_path", "location", "benefits"),
    ("job_title", "company_name", "department", "team", "description", "requirements"),
)
DEPARTMENT_FEATURES = TextFeatures(
    ("job_title", "team"), ("description", "requirements")
)


def save_model(spark: SparkSession, model: TextClassifier, model_dir: str) -> None:
    """Save the model to ``model_dir``, which must not already exist."""

    def write_artifacts(output_dir: str) -> None:
        storage.write_text(
            spark, f"{output_dir}/features.json", json.dumps(asdict(model.features))
        )
        model.gains.write.parquet(f"{output_dir}/gains")
        model.labels.write.parquet(f"{output_dir}/labels")

    storage.publish(spark, model_dir, write_artifacts)


def load_model(spark: SparkSession, model_dir: str) -> TextClassifier:
    features = TextFeatures(
        **json.loads(spark.read.text(f"{model_dir}/features.json").first().value)
    )
    gains = spark.read.schema(GAINS).parquet(f"{model_dir}/gains")
    return TextClassifier(
        features, gains, spark.read.schema(LABELS).parquet(f"{model_dir}/labels")
    )


def _get_latest_record_per_url(
    postings: DataFrame, features: TextFeatures, *extra_columns: str
) -> DataFrame:
    """Return the latest record for each URL, by ``record_id``."""
    columns = [
        "job_url",
        "record_id",
        *features.key_fields,
        *features.prose_fields,
        *extra_columns,
    ]
    return last_per_key(
        postings.filter(is_filled("job_url")).select(*columns),
        ["job_url"],
        ["record_id"],
    )


def _split(label_time_column: str, test_start: datetime) -> Column:
    """Assign the train/test split by time, because the model scores postings newer than its training data."""
    is_train = col(label_time_column) < timestamp_literal(test_start)
    return when(isnull("label"), "unlabelled").when(is_train, "train").otherwise("test")


def _train_and_classify(
    examples: DataFrame, features: TextFeatures, model_dir: str
) -> DataFrame:
    """Train on the 'train' split, classify all rows, and save the model with its accuracy on 'test'."""
    spark = examples.sparkSession
    examples = storage.write_and_read(examples)
    save_model(
        spark,
        TextClassifier.train(examples.filter("split = 'train'"), features),
        model_dir,
    )
    predictions = load_model(spark, model_dir).classify(examples, "job_url")
    results = storage.write_and_read(
        examples.select("job_url", "split", "label").join(
            predictions, "job_url", "left"
        )
    )

    is_test = col("split") == "test"
    metrics = (
        results.agg(
            count_if(col("split") == "train").alias("train_rows"),
            count_if(is_test).alias("test_rows"),
            avg(when(is_test, (col("predicted") == col("label")).cast("int"))).alias(
                "accuracy"
            ),
        )
        .first()
        .asDict()
    )
    logger.info("model %s: %s", model_dir, metrics)
    storage.write_text(spark, f"{model_dir}/accuracy.json", json.dumps(metrics))
    return results


def _to_region_scores(predictions: DataFrame) -> DataFrame:
    """Convert binary predictions to the probability of 'true', defaulting to 0.5 when there is no prediction."""
    confidence = coalesce("confidence", lit(0.5))
    score = when(col("predicted") == "true", confidence).otherwise(
        F.round(1 - confidence, 6)
    )
    other_columns = (
        name for name in predictions.columns if name not in ("predicted", "confidence")
    )
    return predictions.select(
        *other_columns, score.alias("score"), (score >= 0.5).alias("predicted")
    )


def train_region_classifier(
    postings: DataFrame, labels: DataFrame, model_dir: str, test_start: datetime
) -> DataFrame:
    """Train on manual labels to predict whether a job is Australian, and return a ``score`` for every URL."""
    examples = _get_latest_record_per_url(postings, REGION_FEATURES).join(
        labels, "job_url", "left"
    )
    examples = examples.withColumn("label", col("is_australian").cast("string"))
    examples = examples.withColumn("split", _split("labelled_at", test_start))
    results = _train_and_classify(examples, REGION_FEATURES, model_dir)
    return _to_region_scores(results.withColumn("label", col("label").cast("boolean")))


def train_department_classifier(
    postings: DataFrame, model_dir: str, test_start: datetime
) -> DataFrame:
    """Train on the postings that have a department, and predict one for every URL."""
    examples = _get_latest_record_per_url(
        postings, DEPARTMENT_FEATURES, "department", "landed_at"
    )
    examples = examples.withColumn("label", null_if_empty(normalize_text("department")))
    examples = examples.withColumn("split", _split("landed_at", test_start))
    return _train_and_classify(examples, DEPARTMENT_FEATURES, model_dir)


def apply_model(postings: DataFrame, model_dir: str) -> DataFrame:
    """Classify each URL with a saved model and return ``job_url``, ``predicted`` (a string) and ``confidence``."""
    model = load_model(postings.sparkSession, model_dir)
    latest_records = storage.write_and_read(
        _get_latest_record_per_url(postings, model.features)
    )
    return latest_records.select("job_url").join(
        model.classify(latest_records, "job_url"), "job_url", "left"
    )
