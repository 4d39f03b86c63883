"""Posts placed on the road graph, so that posting can be compared with traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.operators.nearest import nearest_join
from citylens.plans.pings.posts import POSTS_SQL, located_posts
from citylens.plans.roads.network import NODES_SQL, road_graph
from citylens.sources.sinks import write_parquet
from citylens.workspace import join_path, new_run_folder


def posts_nearest_corner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each located post with the nearest corner of the road graph, however far away."""
    folder = new_run_folder(spark, "posts_nearest_corner")
    located = located_posts(spark, data_dir).select("ping_id", F.col("lon").alias("x"), F.col("lat").alias("y"))
    posts = spark.read.parquet(write_parquet(located, join_path(folder, "posts")))
    corners = road_graph(spark, data_dir).nodes.select(F.col("id").alias("target_id"), F.col("lon").alias("x"), F.col("lat").alias("y"))
    return nearest_join(posts, corners).select("ping_id", F.col("target_id").alias("node_id"), "distance")


# ---------------------------------------------------------------- reference SQL (DuckDB)

POSTS_NEAREST_CORNER_SQL = f"""
WITH p AS (SELECT ping_id, lon, lat FROM ({POSTS_SQL}) WHERE lon IS NOT NULL AND lat IS NOT NULL)
SELECT ping_id, best.id AS node_id, best.distance AS distance
FROM (SELECT ping_id, min({{'distance': sqrt((p.lon - n.lon) * (p.lon - n.lon) + (p.lat - n.lat) * (p.lat - n.lat)), 'id': n.id}}) AS best
      FROM p CROSS JOIN ({NODES_SQL}) n GROUP BY ping_id)
"""
