"""Schema definitions for all raw tables and sources.

A raw table holds either a single source or a union of sources, identified by the ``src`` column.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

Columns = Mapping[str, str]

SOURCE_COLUMN = "src"

ID = "bigint"
INT = "int"
TEXT = "string"
FLAG = "boolean"
TIMESTAMP = "timestamp_ntz"
AMOUNT = "decimal(14,2)"
PERCENT = "decimal(5,2)"
DEGREES = "double"


@dataclass(frozen=True)
class RawTable:
    """A raw table's schema: shared columns, plus per-source columns for multi-source tables."""

    shared: Columns
    sources: Mapping[str, Columns] = field(default_factory=dict)

    @property
    def columns(self) -> dict[str, str]:
        """All declared columns, mapped to their data types."""
        columns = dict(self.shared)
        for source_columns in self.sources.values():
            columns |= {SOURCE_COLUMN: TEXT, **source_columns}
        return columns


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


_ADDRESS = dict(country=TEXT, state=TEXT, city=TEXT)
_IDENTITY = dict(
    uid=ID, legacy_id=TEXT, legacy_ref=ID, is_active=FLAG, created_on=TIMESTAMP
)
_PLACE = dict(id=ID, title=TEXT, latitude=DEGREES, longitude=DEGREES)
_REQUEST_KEYS = dict(request_id=ID, request_id1=ID)

RAW_TABLES = {
    "persons": RawTable(
        dict(
            **_IDENTITY,
            last_updated_on=TIMESTAMP,
            first_name=TEXT,
            last_name=TEXT,
            email=TEXT,
            timezone_name=TEXT,
            **_ADDRESS,
            zip=TEXT,
        )
    ),
    "organizations": RawTable(
        dict(
            **_IDENTITY,
            updated_on=TIMESTAMP,
            parent_uid=ID,
            top_level_org_uid=ID,
            org_type=INT,
            legacy_type=INT,
            grain_name=TEXT,
            org_name=TEXT,
            description=TEXT,
            website=TEXT,
            timezone_name=TEXT,
            **_ADDRESS,
            zip=TEXT,
        )
    ),
    "person_orgs": RawTable(
        dict(
            prs_uid=ID,
            org_uid=ID,
            is_owner=INT,
            act_status=INT,
            is_default=FLAG,
            created_on=TIMESTAMP,
        )
    ),
    "openings": RawTable(
        dict(
            uid=ID,
            title=TEXT,
            description=TEXT,
            status=TEXT,
            job_type=TEXT,
            contractor_tier=TEXT,
            engagement_type=TEXT,
            amount=TEXT,
            max_amount=TEXT,
            is_premium=FLAG,
            is_hidden=FLAG,
            off_the_network=FLAG,
            direct_hire=FLAG,
            is_fjp=FLAG,
            site_source=TEXT,
            group_uid=TEXT,
            created_by_uid=ID,
            organization_uid=ID,
            company_uid=ID,
            created_ts=TIMESTAMP,
        )
    ),
    "opening_details": RawTable(
        dict(id=ID, opening_uid=ID, created_ts=TIMESTAMP),
        {
            "qualification": dict(
                locations=TEXT, english_proficiency=TEXT, onsite_type=TEXT
            ),
            "annotation": dict(field_name=TEXT, field_value=TEXT),
            "proposal": dict(draft_proposal_uid=ID, job_application_uid=ID),
            "ad_price": dict(price="decimal(18,8)"),
            "ad_status": dict(ad_id=ID, ad_status=TEXT),
            "match_score": dict(employer=ID, pred_label=INT),
            "value_score": dict(dollar_amount=AMOUNT),
        },
    ),
    "offers": RawTable(
        dict(
            instance_id=ID,
            previous_instance_id=ID,
            next_instance_id=ID,
            source_type=TEXT,
            source_id=ID,
            job_posting_uid=ID,
            term_id=ID,
            title=TEXT,
            offer_terms=TEXT,
            contract_start=TIMESTAMP,
            client_org_id=ID,
            client_team_id=ID,
            client_person_id=ID,
            vendor_person_id=ID,
            vendor_team_id=ID,
            vendor_type=TEXT,
            created_ts=TIMESTAMP,
            modified_ts=TIMESTAMP,
            state=TEXT,
            termination_reason_id=ID,
            delivery_model=TEXT,
            traits=TEXT,
        )
    ),
    "offer_events": RawTable(
        dict(offer_instance_id=ID, state=TEXT, ts=TIMESTAMP, loaded_at=TIMESTAMP)
    ),
    "contracts": RawTable(
        dict(
            id=ID,
            opening_uid=ID,
            status=TEXT,
            delivery_model=TEXT,
            created_ts=TIMESTAMP,
        )
    ),
    "contract_details": RawTable(
        dict(id=ID, created_ts=TIMESTAMP),
        {
            "term": dict(contract_id=ID),
            "fee_override": dict(contract_id=ID, talent_fee_reason=TEXT),
            "hourly_limit": dict(contract_id=ID, weekly_hours=INT),
            "ledger": dict(
                term_id=ID,
                trx_type=TEXT,
                accounting_subtype=TEXT,
                service_fee_pct=PERCENT,
                amount=AMOUNT,
            ),
            "rate_plan": dict(
                plan_domain=TEXT,
                domain_id=TEXT,
                cadence_months=INT,
                rate=PERCENT,
                deleted=FLAG,
            ),
        },
    ),
    "account_records": RawTable(
        dict(id=ID, created_ts=TIMESTAMP),
        {
            "user": dict(username=TEXT),
            "agency": dict(company_rid=ID, title=TEXT, status=TEXT),
            "company": dict(company_rid=ID, title=TEXT, country=TEXT, status=TEXT),
            "project": dict(person_uid=ID, title=TEXT, status=TEXT),
            "entity": dict(
                ae_type=TEXT,
                developer_rid=ID,
                company_rid=ID,
                username=TEXT,
                ae_cost_center=TEXT,
            ),
            "entity_flag": dict(entity_id=ID, entity_type_flag=TEXT),
            "entity_owner": dict(
                entity_id=ID, person_uid=ID, org_uid=ID, removed_ts=TIMESTAMP
            ),
            "invoice_address": dict(
                company_rid=ID,
                developer_rid=ID,
                **_ADDRESS,
                postal_code=TEXT,
                street=TEXT,
                removed_ts=TIMESTAMP,
            ),
            "invitation": dict(
                company_rid=ID,
                invitee_type=TEXT,
                person_uid=ID,
                org_uid=ID,
                relationship_type=TEXT,
                offer_created_ms="bigint",
            ),
            "subscription": dict(
                user_id=ID,
                product_id=ID,
                effective_date=TIMESTAMP,
                expiry_date=TIMESTAMP,
            ),
        },
    ),
    "account_events": RawTable(
        dict(id=ID, user_id=ID, ts=TIMESTAMP, loaded_at=TIMESTAMP),
        {
            "request": dict(**_REQUEST_KEYS, success=FLAG),
            "story": dict(**_REQUEST_KEYS, event_code=INT),
            "registration": dict(event_code=INT),
            "device": dict(
                username=TEXT,
                event_code=INT,
                device_browser_type=TEXT,
                device_os=TEXT,
                device_type=TEXT,
                loc_country=TEXT,
                loc_countrycode=TEXT,
                loc_region=TEXT,
                loc_city=TEXT,
            ),
            "verification": dict(
                username=TEXT, verification_type=TEXT, verification_status=TEXT
            ),
        },
    ),
    "lookups": RawTable(
        {},
        {
            "postal_code": dict(**_PLACE, city_id=ID),
            "city": dict(**_PLACE, metro_code=TEXT),
            "area": _PLACE,
            "geo_map": dict(
                lookup_code=TEXT,
                region_name=TEXT,
                country_code=TEXT,
                country_name=TEXT,
                state_code=TEXT,
                state_name=TEXT,
                city_name=TEXT,
            ),
            "reason": dict(id=ID, title=TEXT),
            "rate_card": dict(lookup_code=TEXT, rate_percent=PERCENT),
            "membership": dict(
                id=ID, title=TEXT, membership_category=TEXT, membership_fee=AMOUNT
            ),
            "quality_segment": dict(
                quality_value=INT,
                title=TEXT,
                min_value=AMOUNT,
                max_value=AMOUNT,
                recipient_table=TEXT,
                recipient_column=TEXT,
            ),
        },
    ),
}

SOURCE_TO_TABLE = {
    source: name for name, table in RAW_TABLES.items() for source in table.sources
}
