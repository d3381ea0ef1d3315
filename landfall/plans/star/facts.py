"""Build and load the fact table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, zeroifnull

from landfall.functions.records import is_air_travel, is_new_record, port
from landfall.functions.text import ColumnOrName
from landfall.operators.aggregates import count_by
from landfall.operators.joins import KeyFilter, Lookup
from landfall.operators.keys import number_rows
from landfall.plans.staging.arrivals import clean_arrivals
from landfall.plans.staging.labels import parse_port_codes
from landfall.plans.staging.temperatures import compute_city_climate
from landfall.plans.star.schema import AIRPORTCODE, FACT, TEMPERATURE
from landfall.sources.inputs import InputTables
from landfall.sources.warehouse import Warehouse, scratch_warehouse
from landfall.sources.workspace import passing_folder

FACT_GRAIN = ["cicid", "city", "code"]


@dataclass(frozen=True)
class FactScope:
    """The facts a change may affect: those whose ``cicid`` or ``code`` matches any filter.

    With no filters, all facts are in scope.
    """

    filters: tuple[KeyFilter, ...] = ()

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into in-scope and out-of-scope rows without a shuffle."""
        if not self.filters:
            return df, df.limit(0)
        flag_columns = [f"_passes_{i}" for i in range(len(self.filters))]
        for key_filter, flag_column in zip(self.filters, flag_columns):
            df = key_filter.flag(df, flag_column)
        is_in_scope = expr(" OR ".join(flag_columns))
        return df.filter(is_in_scope).drop(*flag_columns), df.filter(~is_in_scope).drop(
            *flag_columns
        )

    def within(self, df: DataFrame) -> DataFrame:
        """Return the in-scope rows."""
        return self.split(df)[0]


ALL_FACTS = FactScope()


def build_port_and_climate_dimensions(
    inputs: InputTables,
) -> tuple[DataFrame, DataFrame]:
    """Build the port and climate dimensions directly from the input tables."""
    return parse_port_codes(inputs.port_labels), compute_city_climate(
        inputs.temperature_readings
    )


def build_port_city_lookup(ports: DataFrame, climate: DataFrame) -> Lookup:
    """Build a ``code`` to ``city`` lookup for ports whose city has climate data.

    The join matches on exact city name and ignores the state. Joining the two small dimensions
    first means arrivals need only one join, against a table no larger than the port list.
    """
    return Lookup.of(ports.join(climate, "city").select("code", "city"))


def load_port_city_lookup(warehouse: Warehouse) -> Lookup:
    """Apply :func:`build_port_city_lookup` to the dimensions stored in the warehouse."""
    return build_port_city_lookup(
        warehouse.read(AIRPORTCODE), warehouse.read(TEMPERATURE)
    )


def join_arrivals_to_cities(arrivals: DataFrame, city_lookup: Lookup) -> DataFrame:
    """Join cleaned arrivals to the city lookup to produce fact rows.

    Unmatched arrivals are dropped, and duplicate lookup codes produce multiple rows per arrival.
    """
    return city_lookup.attach(
        arrivals.withColumnRenamed("i94port", "code"), ["code"]
    ).select(FACT_GRAIN)


def count_air_arrivals_by_code(
    records: DataFrame, *group_keys: ColumnOrName
) -> DataFrame:
    """Count air ``arrivals`` in the raw records by port ``code`` and any extra grouping keys."""
    return count_by(
        records.filter(is_air_travel()),
        port().alias("code"),
        *group_keys,
        name="arrivals",
    )


def count_facts(
    records: DataFrame, ports: DataFrame, climate: DataFrame, *group_keys: ColumnOrName
) -> DataFrame:
    """Inner join :func:`count_air_arrivals_by_code` to the port and climate dimensions.

    Summing ``arrivals`` gives the fact count. Reports use this to aggregate before joining.
    """
    return count_air_arrivals_by_code(records, *group_keys).join(
        ports.join(climate, "city"), "code"
    )


def assign_fact_keys(
    warehouse: Warehouse,
    facts: DataFrame,
    load_no: int | None = None,
    scratch_dir: str | None = None,
    repeatable: bool = False,
) -> DataFrame:
    """Assign ``facts`` a load number and surrogate keys above the table's high-water mark.

    Keys are reserved before any row uses them, so they are never reused after a crash or a
    delete. ``load_no`` defaults to the last load number plus one. For ``scratch_dir`` and
    ``repeatable``, see :func:`number_rows`.
    """
    last_id, last_load_no = warehouse.counters(FACT) or _get_high_water_marks(
        warehouse.read(FACT)
    )
    numbered, row_count = number_rows(
        facts.select(FACT_GRAIN), "factid", scratch_dir, repeatable
    )
    load_no = load_no or last_load_no + 1
    warehouse.advance_counters(FACT, last_id + row_count, max(load_no, last_load_no))
    surrogate_key = col("factid") + last_id + 1
    return numbered.withColumns({"factid": surrogate_key, "load_no": lit(load_no)})


def _get_high_water_marks(existing_facts: DataFrame) -> tuple[int, int]:
    if not existing_facts.inputFiles():
        return 0, 0
    return existing_facts.agg(
        *(zeroifnull(F.max(name)) for name in ("factid", "load_no"))
    ).first()


def append_facts(
    warehouse: Warehouse,
    facts: DataFrame | str,
    load_no: int | None = None,
    repeatable: bool = False,
) -> None:
    """Append a DataFrame or SQL query with ``cicid``, ``city`` and ``code`` as one fact load.

    Rows are not validated or deduplicated here. ``validate_and_append_facts`` checks table
    constraints first, and ``check_warehouse`` detects a load that was appended twice.
    """
    if isinstance(facts, str):
        facts = warehouse.spark.sql(facts)
    with passing_folder(warehouse.spark) as scratch_dir:
        warehouse.append(
            FACT, assign_fact_keys(warehouse, facts, load_no, scratch_dir, repeatable)
        )


def append_arrivals(
    warehouse: Warehouse,
    arrivals: DataFrame,
    city_lookup: Lookup,
    load_no: int | None = None,
) -> None:
    """Build facts from ``arrivals`` and append them in a single write.

    ``arrivals`` must be derived from stored files without a shuffle.
    """
    append_facts(
        warehouse,
        join_arrivals_to_cities(arrivals, city_lookup),
        load_no,
        city_lookup.fits_broadcast,
    )


def extract_new_arrivals(feed: DataFrame) -> DataFrame:
    """Return the cleaned air arrivals that the feed marks as new and that have a parseable key."""
    return clean_arrivals(feed.filter(is_new_record())).filter("cicid IS NOT NULL")


def run_build_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table with gapless keys, linking air arrivals to ports and climate data."""
    inputs = InputTables(spark, data_dir)
    city_lookup = build_port_city_lookup(*build_port_and_climate_dimensions(inputs))
    with scratch_warehouse(spark) as warehouse:
        append_arrivals(warehouse, clean_arrivals(inputs.arrival_records), city_lookup)
        return warehouse.read(FACT).drop("load_no")


def load_extract_and_feed(warehouse: Warehouse, inputs: InputTables) -> None:
    """Append facts from the extract as load 1 and from the feed's new records as load 2."""
    city_lookup = build_port_city_lookup(*build_port_and_climate_dimensions(inputs))
    batches = (
        clean_arrivals(inputs.arrival_records),
        extract_new_arrivals(inputs.arrival_feed),
    )
    for load_no, arrivals in enumerate(batches, 1):
        append_arrivals(warehouse, arrivals, city_lookup, load_no)


def run_append_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load facts from the extract, then append facts from the feed's new records."""
    with scratch_warehouse(spark) as warehouse:
        load_extract_and_feed(warehouse, InputTables(spark, data_dir))
        return warehouse.read(FACT)
