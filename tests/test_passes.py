"""Check how many times the plans for large inputs scan the fact table, using scan output row metrics."""

import pyarrow.parquet as pq
import pytest

from pulseloom.queries import analytics, features, measurements
from pulseloom.sources.schemas import SCHEMAS

MAX_SCANS = {
    features.exercise_zones: 1,
    analytics.recovery_time: 2,
    analytics.session_performance: 2,
    analytics.user_segments: 2,
    measurements.data_quality_report: 2,
    measurements.signal_head: 2,
    measurements.signal_histogram: 2,
    features.full_stage_metrics: 3,
    features.session_stage_metrics: 3,
}


def count_scanned_rows(spark, path):
    """Return the total number of rows read from ``path`` by the application's last 100 SQL executions."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    counts = {}
    for execution in as_java(
        status_store.executionsList(max(status_store.executionsCount() - 100, 0), 100)
    ):
        if path in execution.physicalPlanDescription():
            metric_values = as_java(
                status_store.executionMetrics(execution.executionId()).toSeq()
            )
            for node in as_java(
                status_store.planGraph(execution.executionId()).allNodes()
            ):
                if node.name().startswith("Scan") and path in node.desc():
                    (accumulator_id,) = (
                        m.accumulatorId()
                        for m in as_java(node.metrics())
                        if m.name() == "number of output rows"
                    )
                    counts |= {
                        accumulator_id: int(pair._2().replace(",", ""))
                        for pair in metric_values
                        if pair._1() == accumulator_id
                    }
    return sum(counts.values())


@pytest.mark.parametrize("query", MAX_SCANS)
def test_fact_table_scans_do_not_exceed_limit(wide_spark, data_root, tmp_path, query):
    session = wide_spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    for name in SCHEMAS:
        (tmp_path / f"{name}.parquet").symlink_to(
            data_root / "sf0.001" / f"{name}.parquet"
        )
    query(session, str(tmp_path)).toArrow()
    fact_path = tmp_path / "measurements.parquet"
    assert (
        0
        < count_scanned_rows(session, str(fact_path))
        <= MAX_SCANS[query] * pq.read_metadata(fact_path).num_rows
    )
