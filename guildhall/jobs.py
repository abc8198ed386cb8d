"""Registry of all jobs that take a session and a raw table location, indexed by theme and name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from guildhall.learning import offer_acceptance, opening_scores
from guildhall.loads import company_history, offer_responses
from guildhall.loads.device_logins import device_logins_incremental
from guildhall.models import (
    billing,
    client_quality,
    contracts,
    copies,
    directory,
    freelancers,
    invitations,
    logins,
    memberships,
    offer_programs,
    offers,
    opening_attributes,
    openings,
    verifications,
)
from guildhall.plans import deployment, releases, runs
from guildhall.quality import (
    join_audits,
    load_monitoring,
    migration,
    model_audits,
    quarantine,
    suite,
)
from guildhall.reports import estimates, finance, hierarchies, hiring, identity, users
from guildhall.sources import catalog
from guildhall.streaming import activity, offer_states, service_fees
from guildhall.streaming.device_logins import (
    daily_device_logins_stream,
    device_logins_stream,
)

Job = Callable[..., DataFrame]

JOBS_BY_THEME: dict[str, tuple[Job, ...]] = {
    "Builds": (
        runs.full_refresh_run,
        runs.selected_models_run,
        releases.tested_release_run,
        deployment.published_catalog,
        catalog.source_catalog_load,
    ),
    "Models": (
        client_quality.client_quality_mart,
        freelancers.freelancer_dimension,
        directory.org_directory,
        directory.person_directory,
        openings.openings_staging,
        openings.submitted_proposals,
        offers.offer_fact,
        invitations.invited_relationships,
        contracts.contract_service_fees,
        contracts.rate_increase_plans,
        billing.entity_owner_flags,
        billing.internal_accounts,
        billing.invoice_geography,
        logins.account_login_activity,
        logins.user_login_dates,
        logins.device_logins,
        verifications.email_verified_times,
        verifications.verification_times,
        memberships.active_memberships,
        copies.hourly_limits_copy,
        copies.legacy_agencies_copy,
        copies.legacy_companies_copy,
        copies.catalog_projects_copy,
    ),
    "Openings and offers in detail": (
        opening_attributes.opening_codes,
        opening_attributes.opening_locations,
        opening_attributes.opening_ads,
        opening_attributes.unreadable_budgets,
        openings.ghost_posts,
        offers.offer_labels,
        offer_programs.offer_invitation_flags,
        offer_programs.offer_rate_increases,
        offer_programs.offer_billing_entities,
        offer_programs.offer_fact_with_programs,
    ),
    "Incremental loads": (
        device_logins_incremental,
        offer_responses.offer_response_merge,
        company_history.company_snapshot_history,
    ),
    "Streams": (
        device_logins_stream,
        daily_device_logins_stream,
        activity.successful_logins_stream,
        activity.activity_sessions_stream,
        offer_states.offer_state_stream,
        service_fees.service_fee_stream,
    ),
    "Data quality": (
        suite.data_test_run,
        *suite.DATA_TESTS,
        load_monitoring.check_daily_row_counts,
        load_monitoring.source_load_delays,
        quarantine.json_quarantine,
        join_audits.address_match_coverage,
        join_audits.username_match_audit,
        join_audits.quality_band_audit,
        join_audits.unranked_scores,
        model_audits.model_migration_audit,
        model_audits.model_fan_out,
        migration.legacy_row_comparison,
        migration.legacy_column_comparison,
    ),
    "Reports": (
        client_quality.client_quality_segments,
        hiring.hiring_funnel,
        hiring.client_activity_summary,
        hiring.featured_post_outcomes,
        hiring.offer_response_delays,
        finance.fee_revenue_by_country,
        finance.service_fee_deviations,
        finance.quality_label_outcomes,
        finance.contract_fee_periods,
        finance.rate_increase_schedule,
        users.user_trust_profile,
        users.login_retention_cohorts,
        users.new_country_logins,
        users.monthly_membership_counts,
        identity.id_crosswalk,
        identity.linked_account_groups,
        hierarchies.offer_revision_chains,
        hierarchies.team_ancestors,
        hierarchies.team_tree_openings,
    ),
    "Estimates": (
        estimates.approx_rolling_active_users,
        estimates.approx_hourly_rate_quantiles,
        estimates.approx_heavy_accounts,
        estimates.approx_column_profile,
    ),
    "Learned scores": (
        opening_scores.client_value_model,
        opening_scores.quality_label_model,
        offer_acceptance.offer_acceptance_model,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_THEME.values() for job in jobs
}
