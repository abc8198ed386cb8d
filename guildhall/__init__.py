"""PySpark staging models, marts, data quality checks and reports for an online work marketplace."""

from guildhall.session import build_session
from guildhall.sources.reader import Sources
from guildhall.storage.target import Target

__all__ = ["Sources", "Target", "build_session"]
