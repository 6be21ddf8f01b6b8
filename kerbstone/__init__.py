"""Condition, spend and renewal analytics for public infrastructure portfolios, on Spark."""

from kerbstone.policy import DEFAULT_POLICY, Policy
from kerbstone.portfolio import Portfolio
from kerbstone.session import build_session
from kerbstone.sources.data_folder import DataFolder

__all__ = ["DEFAULT_POLICY", "DataFolder", "Policy", "Portfolio", "build_session"]
