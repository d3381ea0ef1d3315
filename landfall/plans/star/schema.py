"""Definitions of the four star schema tables."""

from landfall.functions.records import MAX_CODE_LENGTH
from landfall.sources.warehouse import TableSpec

IMMIGRATION = TableSpec(
    name="immigration",
    columns={"cicid": "bigint", "i94port": "string", "visatype": "string"},
    key="cicid",
    not_null=("cicid",),
    max_lengths={"i94port": MAX_CODE_LENGTH, "visatype": MAX_CODE_LENGTH},
)

TEMPERATURE = TableSpec(
    name="temperature",
    columns={
        "city": "string",
        "min_temp": "double",
        "avg_temp": "double",
        "max_temp": "double",
    },
    key="city",
    not_null=("city", "min_temp", "avg_temp", "max_temp"),
    max_lengths={"city": 50},
)

AIRPORTCODE = TableSpec(
    name="airportcode",
    columns={"code": "string", "city": "string", "statename": "string"},
    key="code",
    not_null=("code",),
    max_lengths={"code": 3, "city": 50, "statename": 50},
)

# load_no is an audit column identifying the load that inserted the row.
FACT = TableSpec(
    name="fact",
    columns={
        "factid": "bigint",
        "cicid": "bigint",
        "city": "string",
        "code": "string",
        "load_no": "int",
    },
    key="factid",
    not_null=("factid", "cicid", "city", "code"),
    max_lengths={"city": 50, "code": 3},
)

# Maps each staged dataset name to its target dimension table.
DIMENSIONS = {
    "immigration": IMMIGRATION,
    "temperature": TEMPERATURE,
    "codes": AIRPORTCODE,
}

TABLES = (*DIMENSIONS.values(), FACT)
