"""Claims to the provider-year denial panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from denialkit.functions.codes import DENIED_CODE
from denialkit.operators import claims as C
from denialkit.schemas import column_names, DENIAL_PANEL
from denialkit.sources.tables import scan_claims

# Service years covered by the standard build.
FIRST_YEAR = 2009
LAST_YEAR = 2018


def claim_level_rows(headers: DataFrame, lines: DataFrame,
                     denied_code: str = DENIED_CODE) -> DataFrame:
    """Claim-level rows (npi, year, month, clm_id) shared by the monthly and annual builds."""
    return C.claim_provider_totals(C.flagged_lines(headers, lines, denied_code))


def monthly_provider_denials(headers: DataFrame, lines: DataFrame,
                             denied_code: str = DENIED_CODE) -> DataFrame:
    """Provider-month claim, line and charge measures over all service months."""
    return C.monthly_denials(claim_level_rows(headers, lines, denied_code))


def build_denial_panel(headers: DataFrame, lines: DataFrame,
                       year_start: int = FIRST_YEAR, year_end: int = LAST_YEAR,
                       denied_code: str = DENIED_CODE) -> DataFrame:
    """One row per performing provider and service year with counts, charges and rates.

    One lazy plan: year-range scans, header flags, valid-provider filter, the
    claim-month join, the claim-level aggregate and the provider-year sums.
    """
    headers = scan_claims(headers, year_start, year_end)
    lines = scan_claims(lines, year_start, year_end)
    panel = C.annual_denials(claim_level_rows(headers, lines, denied_code))
    return C.add_denial_rates(panel).select(*column_names(DENIAL_PANEL))
