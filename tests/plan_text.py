from pyspark.sql import DataFrame


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After the DataFrame is collected, this is the final adaptive plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Collect the DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = [node.children().apply(i) for i in range(node.children().size())]
        subplans = [node.plan()] if node.nodeName().endswith("QueryStage") else children
        return (metric.get().value() if node.nodeName() == "Exchange" else 0) + sum(
            map(sum_shuffle_records, subplans)
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())
