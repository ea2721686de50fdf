"""Column names, codes and other constants shared across the library."""

KEYS = ("country", "year")
FIGURE_KEYS = (*KEYS, "metric")

# Values of the `source` column: the two data APIs and their country lists.
INDICATORS = "indicators"
EMISSIONS = "emissions"
INDICATOR_COUNTRIES = "wb_countries"
EMISSION_COUNTRIES = "ct_countries"

# Indicator codes extracted by default.
INDICATOR_CODES = (
    "SP.POP.TOTL",
    "NY.GDP.PCAP.CD",
    "SI.POV.GAPS",
    "SP.DYN.LE00.IN",
    "SE.SEC.ENRR",
    "SI.POV.GINI",
    "SL.UEM.TOTL.ZS",
)
POPULATION, INCOME, POVERTY_GAP, LIFE_EXPECTANCY, ENROLMENT, GINI, UNEMPLOYMENT = (
    INDICATOR_CODES
)
CO2_PER_CAPITA = "EN.ATM.CO2E.PC"

# Emission measures, in tonnes. `energy` is the energy-related portion of `total`.
MEASURES = ("co2", "ch4", "n2o", "co2e_100yr", "co2e_20yr", "total", "energy")

# Suffixes that disambiguate columns present on both sides of the panel join.
INDICATOR_SUFFIX = "_wb"
EMISSION_SUFFIX = "_ct"

# Placeholder for a region or income level missing from the country lookup table.
UNKNOWN = "unknown"

# HTTP status codes for transient failures that may succeed on retry.
RETRYABLE_STATUSES = (429, 500, 502, 503, 504)

# Default year processed by the daily jobs.
DEFAULT_YEAR = 2025
