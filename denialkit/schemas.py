"""Declared schemas of the input tables and of the main outputs.

Schemas are always declared, never inferred: identifiers such as ZIP, county
and provider codes keep their leading zeros only when read as text.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(38, 2)

CLAIM_HEADERS = T.StructType([
    T.StructField("bene_id", T.StringType()),
    T.StructField("clm_id", T.StringType()),
    T.StructField("carr_clm_pmt_dnl_cd", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("rcvd_ts", T.TimestampType()),
])

CLAIM_LINES = T.StructType([
    T.StructField("bene_id", T.StringType()),
    T.StructField("clm_id", T.StringType()),
    T.StructField("line_num", T.IntegerType()),
    T.StructField("prf_physn_npi", T.StringType()),
    T.StructField("line_sbmtd_chrg_amt", MONEY),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("rcvd_ts", T.TimestampType()),
])

PROVIDER_YEARS = T.StructType([
    T.StructField("npi", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("zip5", T.StringType()),
    T.StructField("specialty", T.StringType()),
    T.StructField("pos_inpat", T.DoubleType()),
    T.StructField("pos_opd", T.DoubleType()),
    T.StructField("npi_unq_benes", T.LongType()),
    T.StructField("tin1_unq_benes", T.LongType()),
])

ZIP_COUNTY = T.StructType([
    T.StructField("zip", T.StringType()),
    T.StructField("county", T.StringType()),
    T.StructField("res_ratio", T.DoubleType()),
    T.StructField("bus_ratio", T.DoubleType()),
    T.StructField("oth_ratio", T.DoubleType()),
    T.StructField("tot_ratio", T.DoubleType()),
    T.StructField("src_row", T.LongType()),
])

COUNTY_STATE = T.StructType([
    T.StructField("fipscounty", T.StringType()),
    T.StructField("ssastate", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("countyname", T.StringType()),
    T.StructField("src_row", T.LongType()),
])

MAC_TRANSITIONS = T.StructType([
    T.StructField("state", T.IntegerType()),
    T.StructField("state_name", T.StringType()),
    T.StructField("area", T.StringType()),
    T.StructField("first_treat_year", T.IntegerType()),
    T.StructField("ever_treated", T.BooleanType()),
    T.StructField("src_row", T.LongType()),
])

INPUT_SCHEMAS = {
    "claim_headers": CLAIM_HEADERS,
    "claim_lines": CLAIM_LINES,
    "provider_years": PROVIDER_YEARS,
    "zip_county": ZIP_COUNTY,
    "county_state": COUNTY_STATE,
    "mac_transitions": MAC_TRANSITIONS,
}

DENIAL_MEASURES = ["tot_claims", "den_claims", "tot_lines", "den_lines",
                   "sbmt_charge", "den_charge"]

DENIAL_PANEL = T.StructType([
    T.StructField("npi", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("tot_claims", T.LongType()),
    T.StructField("den_claims", T.LongType()),
    T.StructField("tot_lines", T.LongType()),
    T.StructField("den_lines", T.LongType()),
    T.StructField("sbmt_charge", MONEY_SUM),
    T.StructField("den_charge", MONEY_SUM),
    T.StructField("den_rate_clm", T.DoubleType()),
    T.StructField("den_rate_line", T.DoubleType()),
])

CROSSWALK = T.StructType([
    T.StructField("zip5", T.StringType()),
    T.StructField("fipscounty", T.StringType()),
    T.StructField("ssastate", T.IntegerType()),
    T.StructField("state_abbr", T.StringType()),
    T.StructField("area", T.StringType()),
    T.StructField("first_treat_year", T.IntegerType()),
    T.StructField("ever_treated", T.BooleanType()),
])

ANALYSIS_PANEL = T.StructType(
    list(DENIAL_PANEL.fields)
    + [f for f in PROVIDER_YEARS.fields if f.name not in ("npi", "year")]
    + [
        T.StructField("ssastate", T.IntegerType()),
        T.StructField("state_abbr", T.StringType()),
        T.StructField("area", T.StringType()),
        T.StructField("first_treat_year", T.IntegerType()),
        T.StructField("ever_treated", T.BooleanType()),
        T.StructField("moved", T.BooleanType()),
        T.StructField("hosp_based", T.DoubleType()),
        T.StructField("log_volume", T.DoubleType()),
        T.StructField("log_tin", T.DoubleType()),
        T.StructField("cohort", T.IntegerType()),
        T.StructField("rel_year", T.IntegerType()),
    ]
)


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
