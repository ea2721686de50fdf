"""Country-by-year panels of socio-economic indicators and greenhouse-gas emissions, on Spark."""

__version__ = "0.1.0"
