"""Weekly demand forecasting and replenishment for store chains, on Apache Spark."""

from shelfcast.plans.exploration import exploratory_analysis_run
from shelfcast.session import build_session
from shelfcast.settings import BoostingSettings, DateRange, FeatureSet, RunSettings

__all__ = [
    "BoostingSettings",
    "DateRange",
    "FeatureSet",
    "RunSettings",
    "build_session",
    "exploratory_analysis_run",
]
