"""County covariate tables: poverty estimates, labor force and income, education.

Each loader takes the table as delivered and returns it typed and keyed by county FIPS.
They are small (one row per county), so joins against them are planned by Spark's own
size check, which broadcasts them when they are below the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseshare.functions.keys import parse_count
from caseshare.sources.typed import select_typed

POVERTY_COLUMNS: list[tuple[str, str]] = [
    ("fips", "bigint"), ("state", "string"), ("area_name", "string"),
    ("rural_urban_continuum_code", "int"), ("urban_influence_code", "int"),
    ("est_poverty_ct", "bigint"), ("ci90_lb_poverty_ct", "bigint"), ("ci90_ub_poverty_ct", "bigint"),
    ("est_poverty_pct", "double"),
]

LABOR_COLUMNS: list[tuple[str, str]] = [
    ("fips_code", "bigint"), ("state", "string"), ("area_name", "string"),
    ("civilian_labor_force_2019", "bigint"), ("employed_2019", "bigint"), ("unemployed_2019", "bigint"),
    ("unemployment_rate_2019", "double"),
    ("civilian_labor_force_2020", "bigint"), ("employed_2020", "bigint"), ("unemployed_2020", "bigint"),
    ("unemployment_rate_2020", "double"),
    ("median_household_income_2019", "bigint"), ("med_hh_income_pct_of_state_2019", "double"),
]

# Periods of the education history and its four attainment levels.
EDUCATION_PERIODS: tuple[str, ...] = ("1970", "1980", "1990", "2000", "2015_19")
EDUCATION_LEVELS: tuple[str, ...] = ("less_high_school", "high_school", "some_college", "bachelors")

EDUCATION_KEY_COLUMNS: list[tuple[str, str]] = [
    ("id", "bigint"), ("state", "string"), ("area_name", "string"),
    ("rural_urban_2003", "int"), ("urban_influence_2003", "int"),
    ("rural_urban_2013", "int"), ("urban_influence_2013", "int"),
]

# Rurality code schemes that label the poverty table's two codes.
RURAL_URBAN_SCHEME = "rural_urban_2013"
URBAN_INFLUENCE_SCHEME = "urban_influence_2013"


def education_count_columns(period: str) -> list[str]:
    return [f"{level}_{period}" for level in EDUCATION_LEVELS]


def education_pct_columns(period: str) -> list[str]:
    return [f"pct_{level}_{period}" for level in EDUCATION_LEVELS]


def typed_poverty(raw: DataFrame) -> DataFrame:
    """Poverty estimates by county; percentages are 0-100, nulls kept."""
    return select_typed(raw, POVERTY_COLUMNS, blank_is_null=False)


def rurality_lookup(codes: DataFrame, scheme: str, label: str) -> DataFrame:
    """``(code, label)`` pairs of one code scheme; repeated copies collapse to one row."""
    return (codes.where(F.col("code_scheme") == scheme)
            .select(F.col("code").cast("int").alias("__code"), F.col("description").alias(label))
            .dropDuplicates(["__code"]))


def label_rurality(poverty: DataFrame, codes: DataFrame) -> DataFrame:
    """Poverty estimates with descriptions of their rural-urban and urban influence codes."""
    typed = typed_poverty(poverty)
    rural = rurality_lookup(codes, RURAL_URBAN_SCHEME, "rural_urban_label")
    influence = rurality_lookup(codes, URBAN_INFLUENCE_SCHEME, "urban_influence_label")
    out = (typed
           .join(rural, typed["rural_urban_continuum_code"] == rural["__code"], "left").drop("__code")
           .join(influence, typed["urban_influence_code"] == influence["__code"], "left").drop("__code"))
    return out.select(*[n for n, _ in POVERTY_COLUMNS], "rural_urban_label", "urban_influence_label")


def typed_labor(raw: DataFrame) -> DataFrame:
    """Labor force and income by county, keyed ``fips``; area names lose their ``, AB`` suffix."""
    typed = select_typed(raw, LABOR_COLUMNS, blank_is_null=False)
    return (typed
            .withColumnRenamed("fips_code", "fips")
            .withColumn("area_name", F.regexp_replace("area_name", r", [A-Za-z]{2}$", "")))


def typed_education(raw: DataFrame) -> DataFrame:
    """Education history by county and state total; text counts become integers.

    Counts are written with thousands separators (``'1,193'``); the commas are removed
    and the rest read as a whole number, anything else giving null.
    """
    def typed(name: str, type_name: str, parse=None):
        if name not in raw.columns:
            return F.lit(None).cast(type_name).alias(name)
        return (parse(F.col(name)) if parse else F.col(name).try_cast(type_name)).alias(name)

    cols = [typed(n, t) for n, t in EDUCATION_KEY_COLUMNS]
    for period in EDUCATION_PERIODS:
        cols += [typed(c, "bigint", parse_count) for c in education_count_columns(period)]
        cols += [typed(c, "double") for c in education_pct_columns(period)]
    return raw.select(*cols)


def education_extract(raw: DataFrame, period: str = "2015_19") -> DataFrame:
    """One period's four attainment counts per county; state totals (id x 1000) dropped."""
    counts = education_count_columns(period)
    return (raw.where((F.col("id") % 1000) != 0)
            .select(F.col("id").cast("bigint").alias("fips"), "state", "area_name",
                    *[(parse_count(F.col(c)) if c in raw.columns else F.lit(None).cast("bigint")).alias(level)
                      for c, level in zip(counts, EDUCATION_LEVELS)]))
