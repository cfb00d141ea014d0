"""Group near duplicates by the connected components of the edges between distinct values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from ciranda.operators.components import connected_components
from ciranda.operators.relational import lookup


def with_component_minimum(
    nodes: DataFrame, edges: DataFrame, column: str
) -> DataFrame:
    """Replace ``column`` with its minimum in each connected component. ``node`` must be unique in ``nodes``."""
    labelled = nodes.join(connected_components(edges), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    minimums = labelled.groupBy("root").agg(F.min(column).alias(column))
    return lookup(labelled.drop(column), minimums, "root").select(nodes.columns)
