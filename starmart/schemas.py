"""Declared schemas of the raw inputs and of the star-schema warehouse.

The raw schemas are what the delivery promises; readers validate against them
before touching any row.  The warehouse specs carry, for each output table, its
columns in declared order, its primary key (always the first column), the
foreign keys of the fact table and the load order (dimensions before the fact).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

D = T.DoubleType()
S = T.StringType()
I = T.IntegerType()
L = T.LongType()
DT = T.DateType()


def _struct(cols: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


ADMISSIONS_COLUMNS: list[tuple[str, T.DataType]] = [
    ("cicid", D), ("i94yr", D), ("i94mon", D), ("i94cit", D), ("i94res", D),
    ("i94port", S), ("arrdate", D), ("i94mode", D), ("i94addr", S), ("depdate", D),
    ("i94bir", D), ("i94visa", D), ("count", D), ("dtadfile", S), ("visapost", S),
    ("occup", S), ("entdepa", S), ("entdepd", S), ("entdepu", S), ("matflag", S),
    ("biryear", D), ("dtaddto", S), ("gender", S), ("insnum", S), ("airline", S),
    ("admnum", D), ("fltno", S), ("visatype", S),
]
ADMISSIONS_SCHEMA = _struct(ADMISSIONS_COLUMNS)

# Admissions of an earlier year, with the fields that a length of stay may depend on.
PAST_STAYS_SCHEMA = _struct([
    ("record_id", L), ("i94yr", D), ("i94mon", D), ("i94cit", D), ("i94res", D), ("i94port", S),
    ("arrdate", D), ("i94mode", D), ("depdate", D), ("i94bir", D), ("i94visa", D), ("visatype", S),
])

TEMPERATURE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("dt", DT), ("AverageTemperature", D), ("AverageTemperatureUncertainty", D),
    ("City", S), ("Country", S), ("Latitude", S), ("Longitude", S),
]
TEMPERATURE_SCHEMA = _struct(TEMPERATURE_COLUMNS)

DEMOGRAPHICS_COLUMNS: list[tuple[str, T.DataType]] = [
    ("City", S), ("State", S), ("MedianAge", D), ("MalePopulation", I),
    ("FemalePopulation", I), ("TotalPopulation", I), ("NumberOfVeterans", I),
    ("ForeignBorn", I), ("AverageHouseholdSize", D), ("StateCode", S), ("Race", S),
    ("Count", I),
]
DEMOGRAPHICS_SCHEMA = _struct(DEMOGRAPHICS_COLUMNS)

LABEL_LINES_SCHEMA = _struct([("line_no", L), ("text", S)])

# Header names of the demographics text delivery, in column order.
DEMOGRAPHICS_CSV_HEADERS = [
    "City", "State", "Median Age", "Male Population", "Female Population",
    "Total Population", "Number of Veterans", "Foreign-born",
    "Average Household Size", "State Code", "Race", "Count",
]

# Columns of admission records that are mostly empty and dropped while cleaning.
SPARSE_ADMISSION_COLUMNS = ["occup", "entdepu", "insnum"]


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent_table: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: list[tuple[str, T.DataType]]
    foreign_keys: list[ForeignKey] = field(default_factory=list)
    partition_by: list[str] = field(default_factory=list)

    @property
    def key(self) -> str:
        return self.columns[0][0]

    @property
    def schema(self) -> T.StructType:
        return _struct(self.columns)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]


def _date_dim(name: str, col: str) -> TableSpec:
    return TableSpec(name, [(col, DT)] + [(f"{col}_{p}", I) for p in
                                          ("year", "month", "day", "week", "weekday")])


DIM_COUNTRY = TableSpec("dim_country", [
    ("country_code", S), ("country_name", S), ("average_temperature", D)])
DIM_STATE = TableSpec("dim_state", [
    ("state_code", S), ("state_name", S), ("median_age", D), ("male_population", L),
    ("female_population", L), ("total_population", L), ("veteran_population", L),
    ("foreign_born_population", L), ("average_household_size", D)])
DIM_TRANSPORTATION = TableSpec("dim_transportation", [
    ("transportation_method_id", I), ("transportation_method", S)])
DIM_VISA_CATEGORY = TableSpec("dim_visa_category", [
    ("visatype", S), ("purpose_of_travel", S)])
DIM_ARRIVAL_DATE = _date_dim("dim_arrival_date", "arrival_date")
DIM_DEPARTURE_DATE = _date_dim("dim_departure_date", "departure_date")
DIM_RECORD_DATE = _date_dim("dim_record_date", "record_date")
DIM_ALLOWED_STAY = _date_dim("dim_allowed_stay", "allowed_stay")

FACT_IMMIGRATION = TableSpec(
    "fact_immigration",
    [
        ("immigrant_id", L), ("visa_category", S), ("birth_country_code", S),
        ("birth_year", I), ("immigrant_age", I), ("immigrant_gender", S),
        ("residential_country_code", S), ("admission_port", S),
        ("arrival_state_code", S), ("transportation_method_id", I),
        ("arrival_date", DT), ("departure_date", DT), ("record_date", DT),
        ("arrival_status", S), ("departure_status", S), ("allowed_stay", DT),
        ("flight_number", S), ("airline", S), ("admission_number", L),
        ("num_year", I), ("num_month", I),
    ],
    foreign_keys=[
        ForeignKey("visa_category", "dim_visa_category", "visatype"),
        ForeignKey("birth_country_code", "dim_country", "country_code"),
        ForeignKey("residential_country_code", "dim_country", "country_code"),
        ForeignKey("arrival_state_code", "dim_state", "state_code"),
        ForeignKey("transportation_method_id", "dim_transportation",
                   "transportation_method_id"),
        ForeignKey("arrival_date", "dim_arrival_date", "arrival_date"),
        ForeignKey("departure_date", "dim_departure_date", "departure_date"),
        ForeignKey("record_date", "dim_record_date", "record_date"),
        ForeignKey("allowed_stay", "dim_allowed_stay", "allowed_stay"),
    ],
    partition_by=["num_year", "num_month"],
)

# Load order: the eight dimensions, then the fact.
WAREHOUSE_TABLES: list[TableSpec] = [
    DIM_COUNTRY, DIM_STATE, DIM_TRANSPORTATION, DIM_VISA_CATEGORY,
    DIM_ARRIVAL_DATE, DIM_DEPARTURE_DATE, DIM_RECORD_DATE, DIM_ALLOWED_STAY,
    FACT_IMMIGRATION,
]
SPECS_BY_NAME = {s.name: s for s in WAREHOUSE_TABLES}
