"""The raw inputs of one job run and the staging frames derived from them.

`Inputs(spark, base_dir)` reads the four delivered tables from `base_dir`
(`<base_dir>/<table>.parquet`) and builds staging frames lazily, each at most
once per run.  Nothing is cached in executor memory: every frame is a plan, and
Spark prunes each scan to the columns the final query needs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.dimensions import (
    admission_dimensions,
    dim_country,
    dim_state,
    fact_immigration,
    known_key_filter,
    observed_values,
)
from starmart.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if,
    checked_broadcast,
    materialize,
)
from starmart.operators.staging import (
    clean_demographics,
    clean_immigration,
    clean_temperature,
    known_country_codes,
    known_state_codes,
)
from starmart.sources.labels import parse_code_labels
from starmart.sources.tables import (
    scan_admissions,
    scan_demographics,
    scan_label_lines,
    scan_past_stays,
    scan_temperatures,
    table_path,
)


class Inputs:
    """Lazily loaded raw tables and staging frames of one delivery folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    # Raw tables ---------------------------------------------------------
    @cached_property
    def admissions(self) -> DataFrame:
        return scan_admissions(self.spark, table_path(self.base_dir, "admissions"))

    @cached_property
    def past_stays(self) -> DataFrame:
        return scan_past_stays(self.spark, table_path(self.base_dir, "past_stays"))

    @cached_property
    def temperatures(self) -> DataFrame:
        return scan_temperatures(self.spark, table_path(self.base_dir, "city_temperatures"))

    @cached_property
    def demographics(self) -> DataFrame:
        return scan_demographics(self.spark, table_path(self.base_dir, "city_demographics"))

    @cached_property
    def label_lines(self) -> DataFrame:
        return scan_label_lines(self.spark, table_path(self.base_dir, "label_lines"))

    # Code lists ---------------------------------------------------------
    @cached_property
    def labels(self) -> DataFrame:
        """Parsed code lists (a small plan over the fixed code-list text)."""
        return parse_code_labels(self.label_lines)

    @cached_property
    def labels_bounded(self) -> bool:
        """Every lookup derived from the code lists has at most one row per line
        of their text; the lines are counted (from file footers) once per run,
        which proves the bound before any lookup is broadcast."""
        return self.label_lines.count() <= MAX_BROADCAST_ROWS

    # Staging ------------------------------------------------------------
    @cached_property
    def clean_immigration(self) -> DataFrame:
        return clean_immigration(self.admissions, self.labels, self.labels_bounded)

    @cached_property
    def clean_temperature(self) -> DataFrame:
        return clean_temperature(self.temperatures, self.labels, self.labels_bounded)

    @cached_property
    def clean_demographics(self) -> DataFrame:
        return clean_demographics(self.demographics)

    # Known keys of the fact ---------------------------------------------
    @cached_property
    def country_codes(self) -> DataFrame:
        """Codes of countries with readings, written once (both country columns
        of the fact test against them, so the readings are scanned once).  They
        are codes of the country list, so the code-list bound covers them."""
        codes = known_country_codes(self.temperatures, self.labels, self.labels_bounded)
        return broadcast_if(materialize(codes), self.labels_bounded)

    @cached_property
    def state_codes(self) -> DataFrame:
        return checked_broadcast(known_state_codes(self.clean_demographics))

    # Warehouse tables ---------------------------------------------------
    @cached_property
    def dim_country(self) -> DataFrame:
        return dim_country(self.clean_temperature)

    @cached_property
    def dim_state(self) -> DataFrame:
        return dim_state(self.clean_demographics)

    @cached_property
    def admission_dimensions(self) -> dict[str, DataFrame]:
        """Mode, visa and date dimensions; their values are written once, from one
        scan of the admissions, however many of the dimensions are used."""
        return admission_dimensions(materialize(observed_values(self.clean_immigration)))

    @cached_property
    def known_admissions(self) -> DataFrame:
        """Cleaned admissions that the fact keeps, with all cleaned columns."""
        return known_key_filter(self.clean_immigration, self.country_codes, self.state_codes)

    @cached_property
    def fact_immigration(self) -> DataFrame:
        return fact_immigration(self.clean_immigration, self.country_codes, self.state_codes)
