"""Jobs against their reference SQL, run in DuckDB over the same tables (sf0.01 and
the small tables with nulls and repeated keys)."""

import math
import os

import duckdb
import pytest

from denialkit.jobs import claims, geography, outcomes, panel, sql_text, stores, study
from tests.conftest import data_root
from tests.helpers import norm

TABLES = ["claim_headers", "claim_lines", "provider_years", "zip_county", "county_state",
          "mac_transitions"]

CASES = [
    (claims.claim_denial_flags, "claim_flags"),
    (claims.valid_provider_lines, "valid_lines"),
    (claims.lines_with_claim_flag, "lines_with_flags"),
    (claims.monthly_provider_denials, "provider_month_denials"),
    (claims.claim_lines_in_years, "rows_in_years"),
    (claims.conflicting_claim_headers, "conflicting_headers"),
    (claims.orphan_line_summary, "orphan_lines_by_year"),
    (claims.invalid_provider_line_counts, "invalid_provider_lines"),
    (claims.annual_denials_from_monthly, "provider_year_from_months"),
    (claims.late_arrival_profile, "arrival_lag_profile"),
    (claims.build_denial_panel, "provider_year_denials"),
    (claims.denial_build_row_counts, "denial_build_counts"),
    (claims.yearly_denial_profile, "yearly_profile"),
    (claims.validate_claim_inputs, "quarantined_lines"),
    (geography.normalize_zip_county, "normalized_zip_county"),
    (geography.zip_dominant_county, "dominant_county"),
    (geography.county_state_lookup, "county_lookup"),
    (geography.state_transition_timing, "state_timing"),
    (geography.zip_state_match, "zip_state"),
    (geography.virginia_area_overrides, "virginia_overrides"),
    (geography.crosswalk_unmatched_counts, "crosswalk_unmatched"),
    (geography.virginia_split_counts, "virginia_split"),
    (geography.treatment_coverage_counts, "treatment_coverage"),
    (geography.crosswalk_stage_row_counts, "crosswalk_stage_counts"),
    (geography.build_zip_crosswalk, "zip_crosswalk"),
    (geography.export_crosswalk_csv, "crosswalk_as_text"),
    (panel.provider_year_duplicates, "provider_year_repeats"),
    (panel.denials_with_attributes, "denials_with_attributes"),
    (panel.attribute_match_rate, "attribute_match"),
    (panel.provider_baseline_zip, "baseline_zip"),
    (panel.provider_baseline_treatment, "baseline_treatment"),
    (panel.provider_yearly_area, "yearly_area"),
    (panel.provider_movers, "movers"),
    (panel.provider_moderators, "moderators"),
    (panel.event_timing, "event_timing_rows"),
    (panel.unplaced_attrition, "unplaced_rows"),
    (panel.build_analysis_panel, "analysis_panel"),
    (panel.export_analysis_panel_csv, "analysis_panel"),
    (panel.panel_yearly_coverage, "panel_coverage"),
    (panel.cohort_sizes, "cohort_counts"),
    (panel.mover_counts, "mover_totals"),
    (panel.denial_rate_summary, "denial_rate_quartiles"),
    (panel.cohort_year_weighted_means, "cohort_year_means"),
    (panel.masked_cohort_year_export, "masked_cohort_year"),
    (panel.area_year_denial_trends, "area_year_trends"),
    (panel.subgroup_cutpoints, "subgroup_cuts"),
    (panel.subgroup_membership, "subgroup_members"),
    (panel.time_varying_treatment_panel, "time_varying_assignment"),
    (study.event_study_design, "estimation_sample"),
    (stores.resume_denial_panel_build, "provider_year_denials"),
    (stores.upsert_late_claims, "provider_year_denials"),
    (outcomes.baseline_balance_table, "baseline_balance"),
    (outcomes.patient_return_after_denial, "return_rates"),
    (outcomes.denial_reversals, "decision_reversals"),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    """The sf0.01 tables, and the small tables with nulls, repeated rows and keys."""
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def canonical(rows):
    def key(r):
        return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, str(v))
                     for v in r)
    return sorted((tuple(norm(v, 12) for v in r) for r in rows), key=key)


def same(a, b):
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None or not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                    return False
            elif x != y:
                return False
    return True


@pytest.mark.parametrize("job, sql", CASES, ids=[c[1] + ":" + c[0].__name__ for c in CASES])
def test_against_sql(spark, duck, folder, job, sql):
    got = canonical(job(spark, folder).collect())
    want = canonical(duck.sql(sql_text(sql)).fetchall())
    assert same(got, want), (len(got), len(want), got[:3], want[:3])
