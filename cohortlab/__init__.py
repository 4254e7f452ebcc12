"""Hospital cohorts, student populations and rates per 1,000, computed with Spark DataFrames."""

from cohortlab.config import StudyConfig
from cohortlab.session import build_session

__all__ = ["StudyConfig", "build_session"]
