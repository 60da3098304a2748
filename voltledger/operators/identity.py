"""Track set and company identity across renames, ownership transfers and spelling changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, struct

from voltledger.functions.dates import month_number_to_date
from voltledger.operators.components import find_connected_components
from voltledger.operators.lookup import join_lookup
from voltledger.operators.runs import collapse_runs
from voltledger.operators.series import with_month_number
from voltledger.scratch import materialize

_IDENTITY_COLUMNS = ("distributor", "tax_id", "set_name")


def set_identity_history(facts: DataFrame) -> DataFrame:
    """Return the intervals in which each set's owner, tax id and name were unchanged."""
    intervals = collapse_runs(
        with_month_number(facts),
        ["set_id"],
        position=struct("month_no", "distributor"),
        state=_IDENTITY_COLUMNS,
        period=col("ref_year"),
    )
    return intervals.select(
        "set_id",
        col("run_no").alias("spell_no"),
        *_IDENTITY_COLUMNS,
        month_number_to_date(col("run_first.month_no")).alias("first_month"),
        month_number_to_date(col("run_last.month_no")).alias("last_month"),
        "n_rows",
    )


def distributor_lineage(facts: DataFrame) -> DataFrame:
    """Group distributor names that are transitively connected by shared tax ids or sets.

    Distributors sharing an id are each linked to the one that sorts first rather than pairwise,
    which yields the same components with a linear number of edges.
    """
    distributor_ids = materialize(
        facts.select("distributor", "tax_id", "set_id").distinct()
    )
    unpivoted = distributor_ids.unpivot(
        "distributor", ["tax_id", "set_id"], "kind", "id"
    )
    ids = materialize(unpivoted.distinct())
    shared_ids = (
        ids.groupBy("kind", "id")
        .agg(F.min("distributor").alias("first"), F.max("distributor").alias("last"))
        .filter(col("first") != col("last"))
        .drop("last")
    )
    edges = join_lookup(ids, shared_ids, ["kind", "id"])
    roots = find_connected_components(edges, "distributor", "first").toDF(
        "distributor", "root"
    )
    grouped = join_lookup(distributor_ids, roots, ["distributor"], "left").select(
        "distributor", "set_id", coalesce("root", "distributor").alias("family")
    )
    sizes = grouped.groupBy("family").agg(
        count_distinct("distributor").alias("n_members"),
        count_distinct("set_id").alias("n_sets"),
    )
    members = grouped.select("distributor", "family").distinct()
    return join_lookup(members, sizes, ["family"]).select(
        *members.columns, "n_members", "n_sets"
    )
