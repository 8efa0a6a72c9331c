"""Synthetic raw housing data with a known price formula and known data quality issues."""

from pyspark.sql.types import StructType

from lintel.functions.draws import choice, integers, normal, zero_inflated
from lintel.operators import sampling, synthesis
from lintel.plans.generation import N_DUPLICATES, DISTRIBUTIONS, PRICE_RULE
from lintel.plans.housing import CATEGORIES, HOME_SCHEMA, KEY, TARGET
from lintel.sources.scratch import materialize

COLUMNS = {
    **DISTRIBUTIONS,
    **{
        name: choice(["North", "South", "East", "West"])
        for name in (*CATEGORIES, "alley")
    },
    "overall_qual": integers(1, 10),
    "total_bsmt_sf": normal(1000, 350, bounds=(0, 3000)),
    "full_bath": integers(0, 3),
    "bedroom_abv_gr": integers(1, 6),
    "misc_val": zero_inflated(0.05, integers(500, 14_999)),
}
NULL_FRACTIONS = {
    "total_bsmt_sf": 0.08,
    "garage_cars": 0.05,
    "lot_area": 0.03,
    "alley": 0.93,
}


def generate_homes(spark, n_homes):
    """Generate ``n_homes`` homes, inject nulls and duplicates, and assign a shuffled ``row_pos``."""
    features_df = synthesis.synthesize_table(spark, n_homes, COLUMNS, KEY)
    homes = synthesis.linear_target(features_df, KEY, **PRICE_RULE).withColumnRenamed(
        "target", TARGET
    )
    homes_with_nulls = synthesis.inject_nulls(
        materialize(homes.to(StructType.fromDDL(HOME_SCHEMA))), KEY, NULL_FRACTIONS
    )
    return sampling.shuffle_rows(
        synthesis.inject_duplicates(homes_with_nulls, KEY, N_DUPLICATES)
    )
