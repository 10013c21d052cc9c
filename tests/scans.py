"""Helpers for measuring scans and shuffles from Spark runtime metrics.

The query plan alone does not show how much is read: a filter can be listed as pushed down yet skip no data.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def measure_action_input_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the total input rows read across its jobs."""
    return sum(stage.inputRecords() for stage in _capture_stages(spark, action))


def measure_action_shuffle_bytes(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Run `action` and return the total shuffle bytes written across its jobs."""
    return sum(stage.shuffleWriteBytes() for stage in _capture_stages(spark, action))


def _capture_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    jvm_context = spark.sparkContext._jsc.sc()
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    action()
    jvm_context.listenerBus().waitUntilEmpty()
    return [
        jvm_context.statusStore().lastStageAttempt(stage_id)
        for stage_id in range(first_stage_id, jvm_context.dagScheduler().nextStageId())
    ]


def measure_scan_rows(df: DataFrame) -> list[int]:
    """Execute `df` and return the output row count of each file scan."""
    return _collect_plan_metric(df, "FileSourceScanExec", "numOutputRows")


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute `df` and return the total shuffle bytes written."""
    return sum(_collect_plan_metric(df, "ShuffleExchangeExec", "shuffleBytesWritten"))


def _collect_plan_metric(
    df: DataFrame, operator_name: str, metric_name: str
) -> list[int]:
    df.collect()
    metric_values = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == operator_name:
            metric_values.append(node.metrics().apply(metric_name).value())
        if node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            stack.append(node.plan())
        else:
            stack += [
                node.children().apply(index) for index in range(node.children().size())
            ]
    return metric_values
