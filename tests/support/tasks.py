"""Reading from a physical plan how a table's rows are dealt out to tasks."""

import re

from pyspark.sql import DataFrame


def get_plan_steps_after_scan(rows: DataFrame, column: str) -> list[str]:
    """The plan's lines from the first scan that reads ``column`` up to the result."""
    lines = rows._jdf.queryExecution().executedPlan().toString().splitlines()
    scan = next(
        number
        for number, line in enumerate(lines)
        if re.search(rf"Scan .*\b{column}#", line)
    )
    steps, depth = [], len(lines[scan])
    for line in reversed(lines[: scan + 1]):
        step = line.lstrip(" :+-")
        if len(line) - len(step) < depth:
            steps.append(step)
            depth = len(line) - len(step)
    return steps


def get_shuffle_partition_counts(steps: list[str]) -> list[int]:
    """The number of partitions of each shuffle among the steps."""
    return [
        int(found[1])
        for step in steps
        if (found := re.match(r"Exchange \w+\(.*, (\d+)\), [A-Z]", step))
    ]


def get_scanned_files(rows: DataFrame) -> list[str]:
    """The files that the plan reads, each as often as it is scanned."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    return [
        file
        for scan in scans
        if scan.nodeName() == "LogicalRelation"
        for file in scan.relation().inputFiles()
    ]
