"""ZIP crosswalk: one treatment row per ZIP."""

from __future__ import annotations

from pyspark.sql import DataFrame

from denialkit.operators import geography as G
from denialkit.schemas import CROSSWALK, column_names


def zip_state(zip_county: DataFrame, county_state: DataFrame, truncate: bool = False) -> DataFrame:
    """Each ZIP's dominant county with its state code and abbreviation.

    A fractional state code is no code, or loses its fraction with ``truncate``."""
    zips = G.dominant_county(G.normalize_zip_county(zip_county))
    return G.attach_state(zips, G.clean_county_state(county_state, truncate))


def crosswalk_before_overrides(zip_county: DataFrame, county_state: DataFrame,
                               transitions: DataFrame) -> DataFrame:
    """ZIPs with state and state-level contractor timing, before county rules."""
    return G.attach_state_timing(zip_state(zip_county, county_state),
                                 G.collapse_transitions(transitions))


def build_zip_crosswalk(zip_county: DataFrame, county_state: DataFrame,
                        transitions: DataFrame, rules=G.VIRGINIA_RULES) -> DataFrame:
    """One row per ZIP: county, state, contractor area and change timing."""
    xw = crosswalk_before_overrides(zip_county, county_state, transitions)
    return G.apply_area_overrides(xw, rules).select(*column_names(CROSSWALK))
