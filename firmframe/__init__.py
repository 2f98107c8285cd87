"""Build company records from tax IDs and captured directory pages with PySpark."""

from firmframe.rules import DEFAULT_RULES, SiteRules
from firmframe.session import build_session

__all__ = ["DEFAULT_RULES", "SiteRules", "build_session"]
