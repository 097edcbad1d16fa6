"""Geography operators: ZIP-to-county shares, the county-to-state lookup,
contractor transition timing and the county-level area overrides.

The per-key picks (one county per ZIP, one row per county, one row per state)
are ``max_by``/``min_by`` aggregates: they combine map-side, so a key holding a
large share of the rows never gathers in one task, and ties are broken by the
explicit source-row order instead of by file order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from denialkit.functions.codes import pad_code, whole_number
from denialkit.operators.rows import keep_first

# Virginia counties that stay with the never-changed northern jurisdiction:
# Arlington, Fairfax County, Alexandria, Fairfax city and Falls Church.
NORTHERN_VIRGINIA_COUNTIES = ("51013", "51059", "51510", "51600", "51610")

# Area overrides, first match wins: (condition, area, first_treat_year, ever_treated).
VIRGINIA_RULES = (
    ("state_abbr = 'VA' AND fipscounty IN ('51013', '51059', '51510', '51600', '51610')",
     "VANorth", None, False),
    ("state_abbr = 'VA'", "VASouth", 2011, True),
)

# State name whose transition rows are replaced by the county rules.
EXCLUDED_STATE_NAME = "Virginia"


def normalize_zip_county(zc: DataFrame) -> DataFrame:
    """Padded zip5 and fipscounty with the business and total address shares."""
    return zc.select(pad_code("zip").alias("zip5"), pad_code("county").alias("fipscounty"),
                     F.col("bus_ratio").cast("double").alias("bus_ratio"),
                     F.col("tot_ratio").cast("double").alias("tot_ratio"), "src_row")


def _share_rank(c: str) -> Column:
    """Ranks every number above null."""
    return F.coalesce(F.col(c), F.lit(float("-inf")))


def dominant_county(zc_norm: DataFrame) -> DataFrame:
    """One county per ZIP: highest business share, then highest total share,
    then lowest source row; null shares rank below every number."""
    order = F.struct(F.col("bus_ratio").isNotNull(), _share_rank("bus_ratio"),
                     F.col("tot_ratio").isNotNull(), _share_rank("tot_ratio"),
                     -F.col("src_row"))
    return zc_norm.groupBy("zip5").agg(F.max_by("fipscounty", order).alias("fipscounty"))


def clean_county_state(cs: DataFrame, truncate: bool = True) -> DataFrame:
    """County lookup: padded county, numeric state code, abbreviation; rows whose
    state code is not a number are dropped; the lowest source row per county wins.
    Without ``truncate`` a fractional code is no number either."""
    parsed = cs.select(pad_code("fipscounty").alias("fipscounty"),
                       whole_number("ssastate", truncate).alias("ssastate"),
                       F.col("state").alias("state_abbr"), "src_row")
    return keep_first(parsed.where(F.col("ssastate").isNotNull()), ["fipscounty"], "src_row",
                      ["ssastate", "state_abbr"])


def any_true(c: str) -> Column:
    """Three-valued 'any': true if any is true, else null if any is null, else false."""
    col = F.col(c)
    return (F.when(F.count_if(col) > 0, F.lit(True))
            .when(F.count_if(col.isNull()) > 0, F.lit(None).cast("boolean"))
            .otherwise(F.lit(False)))


def collapse_transitions(mt: DataFrame, exclude: str = EXCLUDED_STATE_NAME) -> DataFrame:
    """One row per state: area of the lowest source row (even if null), the least
    known change year and the three-valued any of the treated flag.

    Rows of the excluded state, and rows without a state name, are dropped first.
    """
    return (mt.where(F.col("state_name").isNotNull() & (F.col("state_name") != F.lit(exclude)))
            .groupBy("state")
            .agg(F.min_by("area", "src_row").alias("area"),
                 F.min("first_treat_year").alias("first_treat_year"),
                 any_true("ever_treated").alias("ever_treated")))


def attach_state(zips: DataFrame, counties: DataFrame) -> DataFrame:
    """Left join of the county lookup on fipscounty (ZIPs without a state keep nulls)."""
    return zips.join(counties, "fipscounty", "left").select(
        "zip5", "fipscounty", "ssastate", "state_abbr")


def attach_state_timing(zips: DataFrame, timing: DataFrame) -> DataFrame:
    """Left join of the state timing on ssastate = state."""
    t = timing.withColumnRenamed("state", "_state")
    return (zips.join(t, zips["ssastate"] == t["_state"], "left").drop("_state"))


def apply_area_overrides(df: DataFrame, rules=VIRGINIA_RULES) -> DataFrame:
    """First matching rule sets area, first_treat_year and ever_treated; a null
    condition does not match, and rows matching no rule keep their values."""
    area, year, treated = F.col("area"), F.col("first_treat_year"), F.col("ever_treated")
    for cond, r_area, r_year, r_treated in reversed(rules):
        c = F.coalesce(F.expr(cond), F.lit(False))
        area = F.when(c, F.lit(r_area)).otherwise(area)
        year = F.when(c, F.lit(r_year).cast("int")).otherwise(year)
        treated = F.when(c, F.lit(r_treated).cast("boolean")).otherwise(treated)
    return df.withColumns({"area": area, "first_treat_year": year, "ever_treated": treated})
