"""Registry of all queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from smeltery.plans.gold import queries as gold
from smeltery.plans.intake import queries as intake
from smeltery.plans.integrity import queries as integrity
from smeltery.plans.maintenance import queries as maintenance
from smeltery.plans.models import queries as models
from smeltery.plans.organization import queries as organization
from smeltery.plans.payroll import queries as payroll
from smeltery.plans.projects import queries as projects
from smeltery.plans.quality import queries as quality
from smeltery.plans.refresh import queries as refresh
from smeltery.plans.silver import queries as silver
from smeltery.plans.standardization import queries as standardization
from smeltery.plans.steps import queries as steps
from smeltery.plans.workforce import queries as workforce
from smeltery.streaming import queries as streaming

_MODULES = (
    refresh,
    silver,
    gold,
    quality,
    intake,
    integrity,
    standardization,
    workforce,
    payroll,
    projects,
    organization,
    maintenance,
    streaming,
    models,
    steps,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
