"""Field names, keys and the fact table schema shared by all jobs.

A *distributor* is a utility and a *set* is a group of consumers that it serves. A *reading* is
one value for one indicator; a *fact* is one row per set and month with a column per indicator.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# Outage hours (D) and counts (F), per set (EC) and per customer (IC), mapped to fact columns.
# Higher is worse. Entries are in the display order shown to analysts.
INDICATORS = {"DEC": "ind_dec", "FEC": "ind_fec", "DIC": "ind_dic", "FIC": "ind_fic"}
INDICATOR_COLUMNS = tuple(INDICATORS.values())
# Indicator code that the feeds use for a set's consumer count.
CONSUMERS_CODE = "QtdUC"

# Source field names used by both feeds, mapped to standard column names.
RAW_FIELDS = {
    "SigAgente": "distributor",
    "NumCNPJ": "tax_id",
    "IdeConjUndConsumidoras": "set_id",
    "DscConjUndConsumidoras": "set_name",
    "AnoIndice": "ref_year",
    "NumPeriodoIndice": "ref_month",
    "SigIndicador": "indicator",
    "VlrIndiceEnviado": "value",
}
RAW_COLUMNS = tuple(name.lower() for name in RAW_FIELDS)

# In ascending precedence: if both feeds report the same set and month, the last listed is used.
FEEDS = ("csv", "api")

SET_KEY = ("distributor", "set_id")
FACT_KEY = ("distributor", "set_id", "ref_year", "ref_month")
PIVOT_KEY = ("distributor", "tax_id", "set_id", "ref_year", "ref_month")
PARTITION_KEY = ("ref_year", "distributor")
SERIES_KEY = ("distributor", "indicator")
RANKING_KEY = ("distributor", "indicator", "ref_year")

FACT_SCHEMA = StructType(
    [
        StructField("distributor", StringType()),
        StructField("tax_id", StringType()),
        StructField("set_id", StringType()),
        StructField("set_name", StringType()),
        StructField("ref_year", IntegerType()),
        StructField("ref_month", IntegerType()),
        *[StructField(name, DoubleType()) for name in INDICATOR_COLUMNS],
    ]
)
FACT_COLUMNS = tuple(FACT_SCHEMA.names)
