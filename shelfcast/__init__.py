"""Shelfcast: Spark pipelines that turn daily retail sales into validated monthly feature tables."""

from shelfcast.config import CleaningConfig, FeatureConfig, IdTypes, SalesBounds
from shelfcast.sources.tables import Dimensions, Tables

__all__ = [
    "CleaningConfig",
    "Dimensions",
    "FeatureConfig",
    "IdTypes",
    "SalesBounds",
    "Tables",
]
__version__ = "0.1.0"
