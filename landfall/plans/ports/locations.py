"""Map each port to a single measurement site instead of a city name.

Labels have a region (a state or a country) but no coordinates, while sites have coordinates but no
state. Ports with an unambiguous city name are used to estimate each region's centre, which is then
used to disambiguate the remaining ports.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    desc,
    expr,
    floor,
    lit,
    median,
    min_by,
    struct,
    substring_index,
    try_element_at,
    when,
)

from landfall.functions.geo import AXES, chord_distance, chord_to_arc, vector_length
from landfall.functions.text import plain_name
from landfall.operators.aggregates import group_stats, top_per_key
from landfall.operators.joins import lookup_join
from landfall.operators.rows import filter_excluding
from landfall.operators.similar_names import find_similar_names
from landfall.plans.climate.geography import parse_site_point
from landfall.plans.climate.series import SITE_KEY_COLUMNS, site_months
from landfall.plans.staging import labels
from landfall.plans.staging.temperatures import (
    CLIMATE_STATISTICS,
    UNITED_STATES,
    is_in_month,
)
from landfall.sources.inputs import InputTables
from landfall.sources.workspace import checkpoint_dataframe

# Sites within this distance of each other are treated as the same place.
_SAME_PLACE_KM = 100

# Maximum edit distance for a fuzzy match between a label and a city name.
_MAX_EDIT_DISTANCE = 2

_PLACE_KEY_COLUMNS = ["nation", "region", "name"]


def _parse_port_locations(port_labels: DataFrame) -> DataFrame:
    """Parse labels into distinct ports with a normalized ``name``, ``region`` and ``nation``.

    The region is the label's last token without any parenthesized suffix. A region longer than two
    letters is treated as a country.
    """
    tokens = labels.parse_label_tokens()
    last_token = when(
        array_size(tokens) > 1, try_element_at(tokens, lit(-1))
    ).otherwise("")
    ports = filter_excluding(
        port_labels, "label_line", labels.PLACEHOLDER_LABELS
    ).select(
        labels.parse_label_code(),
        labels.parse_label_city(),
        labels.parse_label_state(),
        plain_name(substring_index(last_token, "(", 1)).alias("region"),
    )
    default_nation = plain_name(lit(UNITED_STATES))
    nation = when(expr("length(region) > 2 AND statename IS NULL"), col("region"))
    nation = nation.otherwise(default_nation)
    ports = ports.withColumns({"name": plain_name("city"), "nation": nation})
    return ports.filter("code <> ''").distinct()


def _compute_february_site_climates(readings: DataFrame) -> DataFrame:
    climates = group_stats(
        site_months(readings.filter(is_in_month())), SITE_KEY_COLUMNS, "hundredths"
    )
    return climates.select(
        plain_name("country").alias("nation"),
        plain_name("city").alias("candidate"),
        parse_site_point(),
        "readings",
        struct(*SITE_KEY_COLUMNS, *CLIMATE_STATISTICS).alias("site"),
    )


def _compute_region_centres(candidate_sites: DataFrame) -> DataFrame:
    """Compute each region's centre as the median position of its unambiguous port cities.

    Only the matches with the lowest edit distance are used, first per city and then per region.
    """
    extent = vector_length(expr(f"max(point.{a}) - min(point.{a})") for a in AXES)
    match_stats = (
        candidate_sites.filter("region <> ''")
        .groupBy("region", "name", "edits")
        .agg(extent.alias("extent"), *(avg(f"point.{a}").alias(a) for a in AXES))
    )
    places = top_per_key(match_stats, ["region", "name"], ["edits"], 1, "rank")
    unambiguous_places = places.filter(col("extent") <= _SAME_PLACE_KM * 1000)
    centre = struct(*(median(axis).alias(axis) for axis in AXES))
    centres = unambiguous_places.groupBy("region", "edits").agg(centre.alias("centre"))
    return centres.groupBy("region").agg(min_by("centre", "edits").alias("centre"))


def _find_representative_sites(sites: DataFrame) -> DataFrame:
    """Return the site in each nation whose February average is closest to the national mean."""
    measured = sites.filter("readings > 0")
    means = measured.groupBy("nation").agg(
        F.round(avg("site.avg_temp"), 2).alias("mean")
    )
    order_by = [expr("abs(site.avg_temp - mean)"), desc("readings"), "site"]
    return top_per_key(
        lookup_join(measured, means, ["nation"]), ["nation"], order_by, 1, "rank"
    )


def locate_ports(
    port_labels: DataFrame, readings: DataFrame, region_km: int = 1000
) -> DataFrame:
    """Return each port's measurement site, its February climate and the match ``method``.

    - ``name``: exact city name match; among several, the site nearest the region's centre.
    - ``spelling``: fuzzy match to a site in the region, within two edits.
    - ``region``: the city has no site, so fall back to the region's most central site.
    - ``country``: the region's centre is unknown, so fall back to the country's most typical site.
    - ``unlocated``: the label has no region, or names a country without readings.

    A match more than ``region_km`` from the centre is treated as a different city and excluded.
    ``centre_km`` is the selected site's distance from the centre.
    """
    ports = checkpoint_dataframe(_parse_port_locations(port_labels))
    sites = checkpoint_dataframe(_compute_february_site_climates(readings))
    places = ports.filter("name <> ''").select(_PLACE_KEY_COLUMNS).distinct()
    name_matches = find_similar_names(
        places.select("name"), sites.select("candidate"), _MAX_EDIT_DISTANCE
    )
    place_matches = places.join(name_matches, "name")
    candidate_sites = checkpoint_dataframe(
        lookup_join(sites, place_matches, ["nation", "candidate"])
    )

    in_region = col("centre_km") <= region_km
    eligible_sites = (
        lookup_join(
            candidate_sites,
            _compute_region_centres(candidate_sites),
            ["region"],
            "left",
        )
        .withColumn(
            "centre_km",
            F.round(chord_to_arc(chord_distance("point", "centre")) / 1000, 1),
        )
        .filter(coalesce(in_region, col("edits") == 0))
    )
    # Among sites at a similar distance from the centre, prefer the one with the most readings.
    order_by = [floor(col("centre_km") / _SAME_PLACE_KM), desc("readings"), "site"]
    city_sites = checkpoint_dataframe(
        top_per_key(eligible_sites, _PLACE_KEY_COLUMNS, ["edits", *order_by], 1, "rank")
    )
    central_sites = top_per_key(
        city_sites.filter(in_region), ["region"], order_by, 1, "rank"
    )

    def build_match_expr(method: str, alias: str, centre_km: str = "centre_km") -> str:
        return f"struct({method} AS method, site, {centre_km} AS centre_km) AS {alias}"

    by_name = city_sites.selectExpr(
        *_PLACE_KEY_COLUMNS,
        build_match_expr("if(edits = 0, 'name', 'spelling')", "own"),
    )
    by_region = central_sites.selectExpr(
        "region", build_match_expr("'region'", "central")
    )
    country_match_expr = build_match_expr("'country'", "national", "double(NULL)")
    by_country = _find_representative_sites(sites).selectExpr(
        "nation", country_match_expr
    )
    return (
        ports.join(by_name, _PLACE_KEY_COLUMNS, "left")
        .join(by_region, "region", "left")
        .join(by_country, "nation", "left")
        .withColumn(
            "chosen", expr("coalesce(own, central, if(region <> '', national, NULL))")
        )
        .selectExpr(
            "code",
            "city",
            "statename",
            "coalesce(chosen.method, 'unlocated') AS method",
            "chosen.site.country AS site_country",
            "chosen.site.city AS site_city",
            "chosen.site.latitude",
            "chosen.site.longitude",
            "chosen.centre_km",
            *(f"chosen.site.{name}" for name in CLIMATE_STATISTICS),
        )
    )


def run_locate_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each port with the February climate of its best-matching measurement site."""
    inputs = InputTables(spark, data_dir)
    return locate_ports(inputs.port_labels, inputs.temperature_readings)
