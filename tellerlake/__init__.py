"""A retail-bank customer warehouse built from PySpark DataFrames."""

from tellerlake.settings import Settings

__all__ = ["Settings"]
__version__ = "0.2.0"
