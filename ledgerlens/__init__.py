"""Collect, grade and analyse Bitcoin, Solana and Ethereum data with Apache Spark."""

from ledgerlens.session import build_session
from ledgerlens.sources.store import Store

__all__ = ["Store", "build_session"]
