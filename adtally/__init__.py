"""An advertising data warehouse on Spark: batch loads, streaming jobs, reports and models."""

from adtally.plans.refresh import refresh
from adtally.session import build_session
from adtally.sources.database import Database
from adtally.sources.inputs import Sources
from adtally.sources.tables import Warehouse

__all__ = ["Database", "Sources", "Warehouse", "build_session", "refresh"]
