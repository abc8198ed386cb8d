"""Model registry and selector resolution."""

from collections.abc import Collection, Iterable, Mapping, Sequence

from guildhall.models import (
    billing,
    client_quality,
    contracts,
    copies,
    directory,
    invitations,
    logins,
    memberships,
    offers,
    openings,
    verifications,
)
from guildhall.models.model import Model

MODELS = (
    client_quality.CLIENT_QUALITY_MART,
    billing.ENTITY_OWNER_FLAGS,
    billing.INTERNAL_ACCOUNTS,
    billing.INVOICE_GEOGRAPHY,
    directory.ORG_DIRECTORY,
    directory.PERSON_DIRECTORY,
    openings.OPENINGS_STAGING,
    openings.SUBMITTED_PROPOSALS,
    offers.OFFER_FACT,
    invitations.INVITED_RELATIONSHIPS,
    contracts.CONTRACT_SERVICE_FEES,
    contracts.RATE_INCREASE_PLANS,
    logins.ACCOUNT_LOGIN_ACTIVITY,
    logins.USER_LOGIN_DATES,
    logins.DEVICE_LOGINS,
    verifications.EMAIL_VERIFIED_TIMES,
    verifications.VERIFICATION_TIMES,
    memberships.ACTIVE_MEMBERSHIPS,
    copies.HOURLY_LIMITS_COPY,
    copies.LEGACY_AGENCIES_COPY,
    copies.LEGACY_COMPANIES_COPY,
    copies.CATALOG_PROJECTS_COPY,
)
# Groups of models, which may span layers. Each model is also tagged with its layer.
TAGS = {
    "warehouse": MODELS,
    "revenue": (
        client_quality.CLIENT_QUALITY_MART,
        offers.OFFER_FACT,
        memberships.ACTIVE_MEMBERSHIPS,
    ),
}


class UnknownModelError(ValueError):
    """Raised when a selector matches no model."""


def select_models(
    selectors: Iterable[str],
    models: Sequence[Model] = MODELS,
    tags: Mapping[str, Collection[Model]] = TAGS,
) -> dict[Model, str]:
    """Resolve selectors to a mapping of model to selection reason: 'selected' or 'ancestor'.

    A selector is a model name, or ``tag:`` followed by a layer or tag. A leading ``+`` also
    includes the upstream dependencies of the matching models.
    """

    def get_model_selectors(model: Model) -> list[str]:
        model_tags = [
            model.layer,
            *(tag for tag, members in tags.items() if model in members),
        ]
        return [model.name, *(f"tag:{tag}" for tag in model_tags)]

    selected: dict[Model, str] = {}
    for selector in selectors:
        base_selector = selector.removeprefix("+")
        matches = [
            model for model in models if base_selector in get_model_selectors(model)
        ]
        if not matches:
            raise UnknownModelError(f"no model matches {selector!r}")
        for model in matches:
            for ancestor in model.ancestors if selector.startswith("+") else []:
                selected.setdefault(ancestor, "ancestor")
            selected[model] = "selected"
    return selected
