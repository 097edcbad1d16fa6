"""Analysis panel: the denial panel enriched for estimation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from denialkit.operators import panel as P
from denialkit.operators import quality as Q
from denialkit.schemas import ANALYSIS_PANEL, column_names


def check_unique_provider_years(denials: DataFrame | None, providers: DataFrame) -> None:
    """Stop with ``DataCheckFailed`` if (npi, year) repeats in either input."""
    checks = []
    if denials is not None:
        checks.append(Q.duplicate_keys(denials, ["npi", "year"], "denials"))
    checks.append(Q.duplicate_keys(providers, ["npi", "year"], "provider_years"))
    both = checks[0] if len(checks) == 1 else checks[0].unionByName(checks[1])
    Q.require_empty(both, "(npi, year) repeats")


def enriched_panel(denials: DataFrame, providers: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Every denial-panel row with attributes, baseline treatment, movers,
    moderators and event timing (before dropping unplaced providers)."""
    panel = P.attach_provider_attributes(denials, providers)
    panel = P.attach_baseline_and_movers(panel, crosswalk)
    return P.add_event_timing(P.add_moderators(panel)).select(*column_names(ANALYSIS_PANEL))


def build_analysis_panel(denials: DataFrame, providers: DataFrame, crosswalk: DataFrame,
                         check: bool = True) -> DataFrame:
    """The analysis panel: placed providers only, ready for estimation."""
    if check:
        check_unique_provider_years(denials, providers)
    return P.drop_unplaced(enriched_panel(denials, providers, crosswalk))
