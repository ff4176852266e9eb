"""Registry of the jobs that run on a directory of tables, keyed by name."""

from __future__ import annotations

import inspect

from pyspark.sql import DataFrame, SparkSession

from careatlas.plans.access import equity, gaps, rankings, states, trends
from careatlas.plans.intake import (
    audits,
    columns,
    extracts,
    headers,
    quarantine,
    renames,
    series,
)
from careatlas.plans.models import effects, outlook, profiles, small_areas, summaries
from careatlas.plans.quality import (
    fact_checks,
    places,
    reissues,
    schema_drift,
    shifts,
    totals,
    values,
)
from careatlas.plans.revisions import bias, history, merge
from careatlas.plans.spatial import (
    designation,
    neighborhoods,
    reach,
    regions,
    service_areas,
)
from careatlas.plans.warehouse import areas, boundaries, fact, load, panel, staging
from careatlas.sources.tables import write_table

# Jobs that write the table they return.
TABLE_JOBS = (
    fact.fact_primary_care,
    panel.county_panel,
    areas.county_dimension,
    boundaries.harmonize_county_changes,
    quarantine.quarantine_bad_lines,
    series.variable_time_series,
    states.dashboard_cube,
    merge.merge_revisions,
    history.revision_history,
)

# Jobs that return their result without writing it, though some write auxiliary tables.
REPORT_JOBS = (
    load.load_raw_tables,
    staging.stage_releases,
    fact.mart_dashboard_read,
    headers.header_resolution,
    headers.header_drift,
    extracts.category_scan,
    extracts.extract_chosen_variables,
    extracts.year_fallback_fill,
    audits.file_intake_report,
    audits.numeric_coercion_report,
    audits.key_quality_audit,
    audits.category_coverage,
    renames.renamed_column_matches,
    columns.wide_column_profile,
    columns.approx_column_cardinality,
    series.restated_values,
    series.same_year_density,
    schema_drift.raw_schema_drift,
    places.lookup_match_audit,
    places.geo_backfill,
    places.recover_keys_by_name,
    fact_checks.fact_quality_checks,
    totals.control_totals,
    reissues.reissue_diff,
    shifts.release_shift_check,
    values.fill_missing_measures,
    values.measure_outliers,
    states.state_access_rollup,
    states.workforce_mix,
    states.poverty_concentration,
    trends.county_access_trend,
    trends.facility_losses,
    trends.shortage_spells,
    trends.access_band_transitions,
    trends.density_change_causes,
    rankings.county_access_rank,
    rankings.need_index,
    rankings.measure_correlations,
    equity.access_by_poverty_decile,
    equity.provider_inequality,
    equity.resident_density_percentiles,
    gaps.provider_shortfall,
    gaps.top_safety_net_gaps,
    gaps.allocate_new_providers,
    neighborhoods.catchment_access,
    neighborhoods.access_hot_spots,
    neighborhoods.smooth_density_map,
    regions.shortage_regions,
    service_areas.design_service_areas,
    designation.shortage_area_screen,
    reach.distance_to_nearest_care,
    reach.hospital_dependence,
    reach.site_new_health_centers,
    history.state_access_as_of,
    bias.revision_bias,
    summaries.approx_measure_quantiles,
    summaries.approx_most_revised_counties,
    profiles.approx_peer_counties,
    profiles.county_typology,
    profiles.need_components,
    profiles.expected_supply_model,
    small_areas.stabilized_density,
    small_areas.impute_uninsured_rate,
    outlook.shortage_risk_model,
    outlook.forecast_providers,
    effects.health_center_effect,
)

JOBS = {job.__name__: job for job in (*TABLE_JOBS, *REPORT_JOBS)}


def run_job(
    spark: SparkSession, job_name: str, data_dir: str, output_dir: str
) -> DataFrame:
    """Run a job, write all its tables to ``output_dir`` and return the stored result."""
    job = JOBS[job_name]
    writes_tables = "output_dir" in inspect.signature(job).parameters
    result_df = (
        job(spark, data_dir, output_dir) if writes_tables else job(spark, data_dir)
    )
    return (
        result_df if job in TABLE_JOBS else write_table(result_df, output_dir, job_name)
    )
