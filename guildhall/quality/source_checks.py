"""Data quality checks for the raw sources. Each job takes its rules as configuration."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.functions.numbers import MONEY
from guildhall.models.directory import LINK_ACTIVE, LINK_INACTIVE
from guildhall.models.offers import RESPONSE_STATES, VISIBLE_STATE
from guildhall.models.opening_attributes import CONTRACTOR_TIERS, JOB_TYPES
from guildhall.models.openings import PUBLISHED_STATUSES
from guildhall.operators.frames import union_tagged
from guildhall.quality import checks
from guildhall.quality.source_guarantees import ROW_ID_COLUMNS
from guildhall.sources.reader import Sources
from guildhall.storage.target import Target


@dataclass(frozen=True)
class UniqueKey:
    """A unique key defined by SQL expressions over a source. Rows with a null part are skipped."""

    source: str
    parts: tuple[str, ...]

    def violations(
        self, sources: Sources, known_repeats: Mapping[str, DataFrame]
    ) -> DataFrame:
        """Return duplicate keys as strings, with their row counts."""
        if self.source in known_repeats and self.parts == (
            ROW_ID_COLUMNS[self.source],
        ):
            id_text = (
                F.col(ROW_ID_COLUMNS[self.source]).cast("string").alias("key_text")
            )
            return known_repeats[self.source].select(id_text, "occurrences")
        key_columns = [f"part_{i}" for i in range(len(self.parts))]
        keys_df = (
            sources[self.source].selectExpr(*self.parts).toDF(*key_columns).dropna()
        )
        key_text = F.concat_ws(":", *key_columns).alias("key_text")
        return checks.find_duplicate_keys(keys_df, key_columns).select(
            key_text, "occurrences"
        )


@dataclass(frozen=True)
class Relationship:
    """A foreign key constraint between a child source and a parent source."""

    child: str
    link: str
    parent: str
    key: str

    def violations(self, sources: Sources) -> DataFrame:
        """Return orphaned foreign keys with their row counts."""
        child_df = sources[self.child]
        parent_df = sources[self.parent]
        return checks.find_missing_parents(child_df, self.link, parent_df, self.key)


@dataclass(frozen=True)
class ValueRange:
    """An inclusive range constraint that allows one violation per ``tolerated_one_in`` values."""

    source: str
    column: str
    low: int
    high: int | None = None
    tolerated_one_in: int = 50

    def _is_outside(self) -> Column:
        value = F.col(self.column)
        return (
            value < self.low
            if self.high is None
            else ~value.between(self.low, self.high)
        )

    def violations(self, sources: Sources) -> DataFrame:
        """Return out-of-range rows, with the tested ``value`` as the first column."""
        out_of_range_df = sources[self.source].where(self._is_outside())
        return out_of_range_df.select(
            F.col(self.column).cast(MONEY).alias("value"), "*"
        )

    def summary(self, sources: Sources) -> DataFrame:
        """Return one row with the tested and failed counts, min, max and ``passed`` flag."""
        tested_count = F.count(self.column)
        failed_count = F.count_if(self._is_outside())
        return sources[self.source].agg(
            tested_count.alias("tested_rows"),
            failed_count.alias("failed_rows"),
            F.min(self.column).cast(MONEY).alias("lowest"),
            F.max(self.column).cast(MONEY).alias("highest"),
            (failed_count * self.tolerated_one_in <= tested_count).alias("passed"),
        )


REQUIRED_COLUMNS = {
    "persons": ("legacy_id", "email"),
    "organizations": ("legacy_ref", "top_level_org_uid"),
    "openings": ("status", "organization_uid", "company_uid", "created_ts"),
    "offers": ("state", "client_org_id", "client_team_id", "vendor_person_id"),
    "contracts": ("opening_uid", "status"),
    "offer_events": ("ts",),
    "account_events": ("user_id", "ts"),
}

UNIQUE_KEYS = {
    "org_legacy_ref": UniqueKey("organizations", ("nullif(legacy_ref, 0)",)),
    "user_name": UniqueKey("user", ("lower(username)",)),
    "event_id": UniqueKey("account_events", ("id",)),
    "person_org_link": UniqueKey("person_orgs", ("prs_uid", "org_uid")),
}

ACCEPTED_VALUES = {
    "openings": {
        "status": (*PUBLISHED_STATUSES, "DRAFT", "IN_REVIEW"),
        "job_type": tuple(JOB_TYPES),
        "contractor_tier": tuple(CONTRACTOR_TIERS),
    },
    "offer_events": {"state": ("DRAFT", VISIBLE_STATE, "VIEWED", *RESPONSE_STATES)},
    "contracts": {"status": ("ACTIVE", "CLOSED", "PAUSED")},
    "person_orgs": {"act_status": (LINK_ACTIVE, LINK_INACTIVE)},
}

RELATIONSHIPS = {
    "link_person": Relationship("person_orgs", "prs_uid", "persons", "uid"),
    "org_parent": Relationship("organizations", "parent_uid", "organizations", "uid"),
    "opening_company": Relationship("openings", "company_uid", "organizations", "uid"),
    "contract_opening": Relationship("contracts", "opening_uid", "openings", "uid"),
    "event_offer": Relationship(
        "offer_events", "offer_instance_id", "offers", "instance_id"
    ),
    "activity_user": Relationship("account_events", "user_id", "user", "id"),
    "ledger_term": Relationship("ledger", "term_id", "term", "id"),
}

VALUE_RANGES = {
    "weekly_hours": ValueRange("hourly_limit", "weekly_hours", 0, 168),
    "service_fee": ValueRange("ledger", "service_fee_pct", 0, 100),
    "cadence": ValueRange("rate_plan", "cadence_months", 1, 12),
    "projected_value": ValueRange("value_score", "dollar_amount", 0),
    "quality_label": ValueRange("match_score", "pred_label", 1, 4),
}


def _find_violations(
    rules: Mapping[str, Relationship | ValueRange], sources: Sources
) -> DataFrame:
    by_rule = {name: rule.violations(sources) for name, rule in rules.items()}
    return union_tagged(by_rule, "rule_name")


def _qualified_column() -> Column:
    return F.concat_ws(".", "table_name", "column_name")


def check_not_null(
    spark: SparkSession,
    source_dir: str,
    target: Target | None = None,
    rules: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS,
) -> DataFrame:
    """Check for nulls in the source columns that the models require."""
    sources = Sources(spark, source_dir)
    target = target or Target.scratch(spark)
    counts = {
        name: checks.count_nulls(sources[name], columns)
        for name, columns in rules.items()
    }
    summary = union_tagged(counts, "table_name").withColumn(
        "passed", F.col("null_count") == 0
    )
    return checks.report_summary(
        target, "check_not_null", summary, _qualified_column(), "null_count"
    )


def check_unique_keys(
    spark: SparkSession,
    source_dir: str,
    target: Target | None = None,
    rules: Mapping[str, UniqueKey] = UNIQUE_KEYS,
    known_repeats: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Find duplicate keys that would cause fan-out in the models' joins.

    ``known_repeats`` maps table names to precomputed ``find_duplicate_ids`` results.
    """
    sources = Sources(spark, source_dir)
    target = target or Target.scratch(spark)
    by_rule = {
        name: rule.violations(sources, known_repeats or {})
        for name, rule in rules.items()
    }
    violations = union_tagged(by_rule, "rule_name")
    return checks.report_violations(target, "check_unique_keys", violations, rules)


def check_accepted_values(
    spark: SparkSession,
    source_dir: str,
    target: Target | None = None,
    rules: Mapping[str, Mapping[str, Iterable[Any]]] = ACCEPTED_VALUES,
) -> DataFrame:
    """Find code values that the models' mappings and filters would silently miss."""
    sources = Sources(spark, source_dir)
    by_table = {
        name: checks.find_unaccepted_values(sources[name], accepted)
        for name, accepted in rules.items()
    }
    return checks.report_violations(
        target or Target.scratch(spark),
        "check_accepted_values",
        union_tagged(by_table, "table_name"),
        rule_names=[
            f"{name}.{column}"
            for name, accepted in rules.items()
            for column in accepted
        ],
        rule=_qualified_column(),
    )


def check_relationships(
    spark: SparkSession,
    source_dir: str,
    target: Target | None = None,
    rules: Mapping[str, Relationship] = RELATIONSHIPS,
) -> DataFrame:
    """Find orphaned foreign keys, whose rows inner joins would silently drop."""
    target = target or Target.scratch(spark)
    violations = _find_violations(rules, Sources(spark, source_dir))
    return checks.report_violations(target, "check_relationships", violations, rules)


def check_value_ranges(
    spark: SparkSession,
    source_dir: str,
    target: Target | None = None,
    rules: Mapping[str, ValueRange] = VALUE_RANGES,
) -> DataFrame:
    """Check numeric source columns against their bounds and publish the out-of-range rows."""
    sources = Sources(spark, source_dir)
    target = target or Target.scratch(spark)
    target.publish_table(
        "check_value_ranges_failures", _find_violations(rules, sources)
    )
    rule_summaries = {name: rule.summary(sources) for name, rule in rules.items()}
    summary = union_tagged(rule_summaries, "rule_name")
    return checks.report_summary(
        target, "check_value_ranges", summary, "rule_name", "failed_rows"
    )
