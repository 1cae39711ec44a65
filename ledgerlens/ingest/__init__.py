"""Ingestion of raw API responses into block and transaction tables."""

from collections.abc import Collection

from ledgerlens.ingest.bitcoin import Bitcoin
from ledgerlens.ingest.chain import Chain
from ledgerlens.ingest.ethereum import Ethereum
from ledgerlens.ingest.solana import Solana

BITCOIN = Bitcoin()
SOLANA = Solana()
ETHEREUM = Ethereum()
CHAINS = (BITCOIN, SOLANA, ETHEREUM)

__all__ = ["BITCOIN", "CHAINS", "ETHEREUM", "SOLANA", "Chain", "chains_named"]


def chains_named(names: Collection[str]) -> tuple[Chain, ...]:
    if unknown_names := set(names).difference(chain.name for chain in CHAINS):
        raise ValueError(f"there is no chain called {min(unknown_names)!r}")
    return tuple(chain for chain in CHAINS if chain.name in names)
