"""starmart: a Spark library that turns raw travel-admission, city-temperature and
city-demographic deliveries into a validated star-schema warehouse, plus the
reports, quality checks and streaming jobs built on it."""

__version__ = "0.1.0"
