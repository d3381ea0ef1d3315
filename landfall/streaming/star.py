"""Incrementally update the star schema's fact and temperature tables as raw files land."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from landfall.functions.temperatures import rounded_mean, to_degrees
from landfall.operators.joins import Lookup
from landfall.operators.keys import add_surrogate_key
from landfall.plans.staging.arrivals import clean_arrivals
from landfall.plans.staging.temperatures import CLIMATE_STATISTICS, select_city_readings
from landfall.plans.star.facts import (
    join_arrivals_to_cities,
    build_port_city_lookup,
    build_port_and_climate_dimensions,
)
from landfall.sources.inputs import InputTables
from landfall.sources.workspace import passing_folder, create_scratch_folder
from landfall.streaming.job import StreamJob, deduplicate_stream
from landfall.streaming.replay import replay
from landfall.streaming.sinks import BatchFolderSink, IncrementalAggregateTable


class FactAppend(StreamJob):
    """Appends fact rows for each batch, using a static lookup from ``build_port_city_lookup``.

    Surrogate keys are contiguous across batches and never change once written.
    """

    source = "arrival_records"
    columns = ("cicid", "i94mode", "i94port", "visatype")

    def __init__(self, spark: SparkSession, folder: str, city_lookup: Lookup):
        super().__init__(spark, folder)
        self.cities = city_lookup
        self.facts = BatchFolderSink(
            spark,
            f"{folder}/fact",
            "factid bigint, cicid bigint, city string, code string",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return clean_arrivals(stream)

    def _highest_key(self) -> int:
        """Return the maximum ``factid``, or 0 if there are no facts.

        Keys increase across batches, so the latest non-empty batch contains the maximum.
        """
        for batch_id in reversed(self.facts.batches()):
            if max_key := self.facts.read([batch_id]).agg(F.max("factid")).first()[0]:
                return max_key
        return 0

    def store(self, batch: DataFrame, batch_id: int) -> None:
        facts = join_arrivals_to_cities(batch, self.cities)
        first_key = self._highest_key() + 1
        with passing_folder(self.spark) as scratch_dir:
            keyed_facts = add_surrogate_key(
                facts, "factid", start=first_key, scratch=scratch_dir
            )
            self.facts.write(keyed_facts, batch_id)

    def read(self) -> DataFrame:
        return self.facts.read()


class CityClimateJob(StreamJob):
    """Maintains February temperature statistics per US city, deduplicating readings across files."""

    source = "temperature_readings"
    columns = ("dt", "averagetemperature", "city", "country")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.climate = IncrementalAggregateTable(
            spark,
            f"{folder}/temperature",
            "city string, readings bigint, min_temp double, avg_temp double, max_temp double,"
            " total_hundredths bigint",
            "pmod(hash(city), 8)",
            self._per_city,
        )

    @staticmethod
    def _per_city(df: DataFrame) -> DataFrame:
        total = F.sum("total_hundredths")
        reading_count = F.sum("readings")
        return df.groupBy("city").agg(
            reading_count.alias("readings"),
            F.min("min_temp").alias("min_temp"),
            to_degrees(rounded_mean(total, reading_count)).alias("avg_temp"),
            F.max("max_temp").alias("max_temp"),
            total.alias("total_hundredths"),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        readings = select_city_readings(stream)
        return deduplicate_stream(readings, readings.columns)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        partial_aggregates = batch.select(
            "city",
            isnotnull("hundredths").cast("bigint").alias("readings"),
            *(to_degrees("hundredths").alias(name) for name in CLIMATE_STATISTICS),
            col("hundredths").alias("total_hundredths"),
        )
        self.climate.add(partial_aggregates, batch_id)

    def read(self) -> DataFrame:
        return self.climate.read().drop("total_hundredths")


def run_stream_fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the arrival records through :class:`FactAppend`."""
    inputs = InputTables(spark, data_dir)
    city_lookup = build_port_city_lookup(*build_port_and_climate_dimensions(inputs))
    return replay(FactAppend(spark, create_scratch_folder(spark), city_lookup), inputs)


def run_stream_city_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the temperature readings through :class:`CityClimateJob`."""
    return replay(
        CityClimateJob(spark, create_scratch_folder(spark)),
        InputTables(spark, data_dir),
    )
