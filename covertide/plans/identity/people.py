"""Identity resolution: cluster employee rows that share a person id or an email."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covertide.functions.identifiers import clean_email
from covertide.operators.components import connected_components, links_by_shared_key
from covertide.operators.joins import lookup_join
from covertide.sources.tables import Tables
from covertide.storage.scratch import materialize


def with_cluster_id(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `cluster_id`, the minimum `row_id` in each row's connected component."""
    clusters = connected_components(edges).select(
        F.col("node").alias("row_id"), "component"
    )
    labelled = df.join(clusters, "row_id", "left")
    return labelled.withColumn("cluster_id", F.coalesce("component", "row_id")).drop(
        "component"
    )


def build_identity_clusters(employees: DataFrame) -> DataFrame:
    """Cluster rows transitively by shared ids and valid emails, and add per-cluster counts."""
    df = materialize(
        employees.select("row_id", "person_id", clean_email("email").alias("email"))
    )
    # A valid email contains an `@`, so it can't collide with an id.
    identifiers = F.explode(F.array(F.col("person_id").cast("string"), "email"))
    edges = links_by_shared_key(
        df.select("row_id", identifiers.alias("key")), "row_id", ["key"]
    )
    clustered = with_cluster_id(df, edges)
    counts = clustered.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_rows"),
        F.count_distinct("person_id").alias("cluster_person_ids"),
        F.count_distinct("email").alias("cluster_emails"),
    )
    return lookup_join(
        clustered.select("row_id", "cluster_id"), counts, ["cluster_id"], "inner"
    )


def person_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify employee rows for the same person across changed emails and reissued ids."""
    return build_identity_clusters(Tables(spark, data_dir).employees)
