"""Group rows by the connected components of their deduplicated contents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from payeelink.cluster import checkpoint
from payeelink.operators.graphs import connected_components
from payeelink.operators.lookup import Lookup


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the nodes that have duplicate rows or edges, with their ``component_id``.

    ``nodes`` has one row per distinct content: a unique ``node``, its row count ``copies`` and its
    minimum row id ``first_id``. ``edges`` holds pairs of nodes. ``component_id`` is the minimum id
    in a component. ``component`` is a representative node, which distinguishes components even
    when their ids are null or equal.
    """
    src, dst = map(col, edges.columns)
    components = Lookup.of(connected_components(edges.filter(src != dst)), "node")
    members = checkpoint(
        components.attach(nodes)
        .filter(col("component").isNotNull() | (col("copies") > 1))
        .withColumn("component", coalesce("component", "node"))
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return Lookup.of(component_ids, "component").attach(members)
