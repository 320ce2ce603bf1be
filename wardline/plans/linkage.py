"""Record linkage for facility ids that refer to the same hospital site."""

from pyspark.sql import DataFrame, SparkSession

from wardline.catalog import query
from wardline.functions.sql import aliased_columns
from wardline.functions.text import normalize_text
from wardline.operators.cleaning import nullify_missing
from wardline.operators.components import connected_components
from wardline.operators.frames import stack
from wardline.operators.lookup import lookup
from wardline.operators.scratch import checkpoint
from wardline.sources.tables import RawTables


def assign_site_ids(hospitals: DataFrame) -> DataFrame:
    """Assign each facility id a `site_id` (the lowest id at its site) and a `site_size`.

    Two ids are linked if they share a ZIP code and either a name or an address, ignoring spaces and
    case. A site is a connected component of these links. Ids that share a match key are linked only to
    the lowest id with that key, not pairwise, so a key with n ids produces n edges rather than n squared.
    """
    hospitals_with_id = hospitals.filter("facility_id IS NOT NULL")
    match_columns = ["zip_code", "kind", "text"]
    match_keys = checkpoint(
        hospitals_with_id.selectExpr(
            "facility_id",
            "zip_code",
            f"posexplode(array({normalize_text('facility_name')}, {normalize_text('address')})) AS (kind, text)",
        )
        .filter("zip_code IS NOT NULL AND text <> ''")
        .distinct()
    )
    shared_keys = (
        match_keys.groupBy(*match_columns)
        .agg(*aliased_columns(other="min(facility_id)", ids="count(*)"))
        .filter("ids > 1")
    )
    edges = lookup(
        match_keys, shared_keys.drop("ids"), match_columns, "inner"
    ).selectExpr("facility_id AS node", "other")
    components = checkpoint(
        connected_components(edges).withColumnRenamed("node", "facility_id")
    )
    sites = components.groupBy("component").agg(
        *aliased_columns(site_id="min(facility_id)", site_size="count(*)")
    )
    return (
        hospitals_with_id.select("facility_id")
        .distinct()
        .join(lookup(components, sites, ["component"]), "facility_id", "left")
        .selectExpr(
            "facility_id",
            "coalesce(site_id, facility_id) AS site_id",
            "coalesce(site_size, 1) AS site_size",
        )
    )


@query
def link_facility_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link facility ids that belong to the same site, including re-registered and corrupted ids."""
    raw = RawTables(spark, data_dir)
    return assign_site_ids(nullify_missing(stack([raw.hospitals, raw.hospital_feed])))
