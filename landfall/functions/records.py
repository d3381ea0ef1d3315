"""Expressions that parse raw arrival record fields, shared by the extract and the change feed."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, datediff, greatest, length, lit, when

from landfall.functions.months import month_label
from landfall.functions.text import null_to_empty
from landfall.functions.values import (
    null_if_below,
    read_date,
    read_day_number,
    read_integer,
)

# Maximum length of a port code or visa type in the warehouse.
MAX_CODE_LENGTH = 10

# Travel purposes keyed by i94visa code.
PURPOSES = {1: "business", 2: "pleasure", 3: "study"}


def record_key() -> Column:
    """Parse the record key as an integer, so that ``7`` and ``7.0`` identify the same record."""
    return read_integer("cicid").alias("cicid")


def is_air_travel() -> Column:
    """Return whether the travel mode parses to 1 (air). The common value ``1.0`` skips the regex."""
    mode = col("i94mode")
    return mode.isNotNull() & ((mode == "1.0") | read_integer(mode).eqNullSafe(1))


def port() -> Column:
    """Return the raw port code, or ``''`` if it is null."""
    return null_to_empty("i94port").alias("i94port")


def visa_type() -> Column:
    """Return the raw visa type, or ``''`` if it is null."""
    return null_to_empty("visatype").alias("visatype")


def has_overlong_code() -> Column:
    """Return whether the port code or visa type exceeds ``MAX_CODE_LENGTH``."""
    return greatest(length(port()), length(visa_type())) > MAX_CODE_LENGTH


def arrival_date() -> Column:
    """Parse the arrival date."""
    return read_day_number("arrdate").alias("arrival_date")


def arrival_month() -> Column:
    """Return the arrival month as ``yyyy-MM``, or ``unknown``."""
    return month_label(arrival_date()).alias("arrival_month")


def departure_date() -> Column:
    """Parse the departure date; null if it is unknown."""
    return read_day_number("depdate").alias("departure_date")


def filed_date() -> Column:
    """Parse the date the record was filed."""
    return read_date("dtadfile", "yyyyMMdd").alias("filed_date")


def admitted_until() -> Column:
    """Parse the last date of the permitted stay; null for an open-ended admission."""
    return read_date("dtaddto", "MMddyyyy").alias("admitted_until")


def stay_days() -> Column:
    """Return the days from arrival to departure; null if negative or either date is unknown."""
    return null_if_below(datediff(departure_date(), arrival_date()), 0).alias(
        "stay_days"
    )


def admission_number() -> Column:
    """Parse the admission number; null for the placeholder 0 and any other non-positive value."""
    return null_if_below(read_integer("admnum"), 1).alias("admnum")


def file_number() -> Column:
    """Return the traveller's file number (``Q`` followed by digits); null for placeholders."""
    raw_value = col("insnum")
    return when(raw_value.rlike(r"^Q[0-9]++\z"), raw_value).alias("insnum")


def is_new_record() -> Column:
    """Return whether a change event is an insert."""
    return col("change_kind").eqNullSafe("N")


def is_correction() -> Column:
    """Return whether a change event is an update. Producers often omit ``change_kind`` on these."""
    return coalesce("change_kind", lit("C")) == "C"


def is_deletion() -> Column:
    """Return whether a change event is a delete."""
    return col("change_kind").eqNullSafe("D")
