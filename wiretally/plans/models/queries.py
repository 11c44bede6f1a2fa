"""Jobs that train and apply models on a dataset's flow history."""

from pyspark.sql import DataFrame, SparkSession

from wiretally.plans.models import anomalies, clusters, forecast, services
from wiretally.sinks import Store, scratch_store
from wiretally.sources.dataset import flow_records
from wiretally.workspace import create_scratch_dir


def classify_web_services(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Train a web service classifier on flow statistics and label held-out and unlabelled flows.

    The model is saved at `model_path`, which must not exist yet.
    """
    store = store or scratch_store(spark)
    model_path = model_path or f"{create_scratch_dir(spark, 'model')}/web_services"
    services.classify_web_services(flow_records(spark, data_dir), store, model_path)
    return store.read(services.PREDICTIONS_TABLE)


def cluster_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group source hosts into five clusters by traffic volume and fan-out."""
    return clusters.cluster_sources(flow_records(spark, data_dir))


def flow_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flow's anomaly score relative to its application protocol."""
    return anomalies.flow_anomaly_scores(flow_records(spark, data_dir))


def forecast_hourly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly flow counts for the last week from the preceding weeks."""
    return forecast.forecast_hourly_flows(flow_records(spark, data_dir))
