"""Entity resolution for drivers: find the records that refer to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    forall,
    lit,
    lower,
)

from laplake.functions.text import as_text
from laplake.operators.components import connected_components
from laplake.operators.lookup import join_lookup


def link_duplicate_drivers(drivers: DataFrame) -> DataFrame:
    """Return edges between drivers that match on name and birth date (case-insensitive) or on URL.

    Each record is linked only to the smallest id with the same match key, which gives the same
    connected components as linking all pairs.
    """
    name_dob_key = array(
        *(lower(as_text(name)) for name in ("forename", "surname", "dob"))
    )
    url_key = array(as_text("url"))
    match_keys = drivers.select(
        "driver_id", explode(array(name_dob_key, url_key)).alias("identity")
    )
    match_keys = match_keys.where(forall("identity", lambda part: part.isNotNull()))
    duplicate_keys = (
        match_keys.groupBy("identity")
        .agg(F.min("driver_id").alias("first_id"), count("*").alias("records"))
        .where(col("records") > 1)
    )
    return join_lookup(match_keys, duplicate_keys, ["identity"]).select(
        "driver_id", "first_id"
    )


def cluster_drivers(drivers: DataFrame) -> DataFrame:
    """Return each driver with the smallest id in its connected component and the component size."""
    components = connected_components(
        link_duplicate_drivers(drivers), "driver_id", "first_id"
    )
    cluster_sizes = components.groupBy("root").agg(
        (count("*") + 1).alias("cluster_size")
    )
    root_nodes = cluster_sizes.withColumn("node", col("root"))
    clustered = join_lookup(components, cluster_sizes, ["root"]).unionByName(root_nodes)
    return drivers.join(clustered, col("driver_id") == col("node"), "left").select(
        "driver_id",
        coalesce("root", "driver_id").alias("master_driver_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )
