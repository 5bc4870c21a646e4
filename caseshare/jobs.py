"""Entry points: one function per analysis, reading its tables from a folder.

Each function takes a session and the folder holding the tables as
``<folder>/<table>.parquet`` and returns a lazy DataFrame; nothing is collected to the
driver. Jobs whose purpose is to leave a table behind write it below the session's
shared folder (``spark.checkpoint.dir``) and return the written table read back.

Tables: ``case_reports`` (the case line list), ``county_population`` (the census
estimate file), ``county_poverty``, ``county_labor``, ``county_education``,
``state_codes`` and ``rurality_codes``.

Choices that earlier analyses made by editing code (which states to chart, which
state's counties to show) are derived here from ``state_codes``: the states with the
smallest codes. They are computed with Spark and joined, never collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseshare.domains import COUNT_COLUMNS
from caseshare.operators.filters import census_slice as slice_rows
from caseshare.operators.filters import pick_rows
from caseshare.plans import cases as case_plans
from caseshare.plans import (all_levels, bounds, charts, compare, counties, covariates, fit, gaps, hidden_cells,
                             late_cases, maternal, mix_periods, outcomes, population, publishable, published, quality,
                             rate_ratios, rates, trend)
from caseshare.session import new_output_path
from caseshare.sources import covariates as covariate_sources
from caseshare.sources.cases import CASE_COLUMNS, analysis_columns, read_cases, typed_cases, write_typed_cases
from caseshare.sources.census import CENSUS_COLUMNS, read_census, typed_census, write_typed_census
from caseshare.sources.delimited import write_table
from caseshare.sources.tables import read_table
from caseshare.sources.typed import schema_of
from caseshare.streaming.counts import run_county_counts, run_national_comparison
from caseshare.streaming.distinct import copies_by_month, run_distinct_cases, run_received_counts
from caseshare.streaming.store import VersionedTable
from caseshare.streaming.upsert import StateCountStore, run_state_upsert

# Loading -----------------------------------------------------------------------------

def load_cases(spark: SparkSession, base: str) -> DataFrame:
    """The typed case table (declared columns, blanks as nulls)."""
    return typed_cases(read_table(spark, base, "case_reports"))


def analysis_cases(spark: SparkSession, base: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """The five line-list columns every comparison reads, as stored, plus ``extra``."""
    return analysis_columns(read_table(spark, base, "case_reports"), list(extra))


def load_census(spark: SparkSession, base: str) -> DataFrame:
    """The census estimate file, typed by column name."""
    return typed_census(read_table(spark, base, "county_population"))


def smallest_states(spark: SparkSession, base: str, n: int) -> DataFrame:
    """The ``n`` rows of ``state_codes`` with the smallest state codes (a top-n, not a sort)."""
    return read_table(spark, base, "state_codes").orderBy(F.col("state_fips").asc_nulls_last()).limit(n)


# Ingest ------------------------------------------------------------------------------

def case_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Write the case line list as a typed table (sorted by case month within files) and return it."""
    path = new_output_path(spark, "cases")
    write_typed_cases(load_cases(spark, base), path)
    names = [n for n, _ in CASE_COLUMNS]
    return spark.read.schema(schema_of(CASE_COLUMNS)).parquet(path).select(*names)


def census_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Write the census estimate file as a typed table (partitioned by year) and return it."""
    path = new_output_path(spark, "census")
    write_typed_census(load_census(spark, base), path)
    names = [n for n, _ in CENSUS_COLUMNS]
    return spark.read.schema(schema_of(CENSUS_COLUMNS)).parquet(path).select(*names)


# Census ------------------------------------------------------------------------------

def census_slice(spark: SparkSession, base: str) -> DataFrame:
    """Census rows of 2019 and ages 15 and over."""
    return slice_rows(load_census(spark, base))


def census_population_clean(spark: SparkSession, base: str) -> DataFrame:
    """Write the county population table (2019, ages 15+) and return it."""
    path = new_output_path(spark, "county_population_clean")
    population.clean_population(load_census(spark, base)).write.parquet(path)
    return spark.read.parquet(path)


def county_population_profile(spark: SparkSession, base: str) -> DataFrame:
    """County population with the 20 sex and race shares."""
    return population.county_population_profile(load_census(spark, base))


def census_state_totals(spark: SparkSession, base: str) -> DataFrame:
    """2019 residents aged 15+ per state, all 15 count columns."""
    return population.state_residents(load_census(spark, base)).select("STATE", "STNAME", *COUNT_COLUMNS)


def census_national_totals(spark: SparkSession, base: str) -> DataFrame:
    """2019 residents aged 15+ for the nation, all 15 count columns, one row."""
    return population.national_residents(load_census(spark, base))


def census_county_shares_long(spark: SparkSession, base: str) -> DataFrame:
    """Per county and group: residents and their share of the county total."""
    return population.census_shares_long(load_census(spark, base))


def county_key_as_written(spark: SparkSession, base: str) -> DataFrame:
    """Per census county: the county key beside the legacy key."""
    return population.county_keys(load_census(spark, base))


def census_cells_recovered(spark: SparkSession, base: str) -> DataFrame:
    """Write the census with its suppressed cells filled where totals settle them, and return it.

    Each group's share of the nation, which one hidden cell would void, is written beside it.
    """
    path = new_output_path(spark, "county_population_recovered")
    hidden_cells.recover_cells(load_census(spark, base)).write.parquet(path)
    recovered = spark.read.parquet(path)
    hidden_cells.national_shares(recovered).write.parquet(new_output_path(spark, "national_census_shares"))
    return recovered


# Case side ---------------------------------------------------------------------------

def known_adult_cases(spark: SparkSession, base: str) -> DataFrame:
    """Case rows with known sex and race and an age group other than minors."""
    return case_plans.known_adults(analysis_cases(spark, base))


def case_race_recode(spark: SparkSession, base: str) -> DataFrame:
    """Known adult case rows with the census race code and group key."""
    return case_plans.recoded_known_adults(analysis_cases(spark, base))


def case_group_counts(spark: SparkSession, base: str) -> DataFrame:
    """Known adult case rows counted per county key, sex and race value."""
    return case_plans.group_counts(analysis_cases(spark, base))


def completed_group_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per county key among eligible cases, all twelve group counts (absent as 0)."""
    return case_plans.completed_group_counts(analysis_cases(spark, base))


def wide_group_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per county key among eligible cases, the twelve group counts as columns."""
    return case_plans.wide_group_counts(analysis_cases(spark, base))


def county_observed_shares(spark: SparkSession, base: str) -> DataFrame:
    """Per county key among eligible cases, each group's count and share of the county."""
    return case_plans.observed_shares(analysis_cases(spark, base))


def state_case_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Eligible case counts per state (from the county key) and group."""
    return case_plans.state_rollup(analysis_cases(spark, base))


def case_geographies(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (state code, county key) pairs among eligible cases, with counts."""
    return case_plans.case_geographies(analysis_cases(spark, base, extra=("state_fips_code",)))


def state_of_county_key(spark: SparkSession, base: str) -> DataFrame:
    """Per distinct county key: the state by floor division and by the legacy rounding."""
    return case_plans.state_of_county_keys(analysis_cases(spark, base))


def cases_for_states(spark: SparkSession, base: str) -> DataFrame:
    """Case rows of the three states with the smallest codes, by reported abbreviation."""
    picks = smallest_states(spark, base, 3).select(F.col("state_abbr").alias("res_state"))
    return case_plans.cases_for_states(analysis_cases(spark, base), picks)


def cases_excluding_counties(spark: SparkSession, base: str) -> DataFrame:
    """Case rows outside the most rural counties (rural-urban continuum code 9)."""
    poverty = read_table(spark, base, "county_poverty")
    skipped = poverty.where(F.col("rural_urban_continuum_code") == 9).select(
        F.col("fips").cast("bigint").alias("county_fips_code"))
    return case_plans.cases_excluding_counties(analysis_cases(spark, base), skipped)


# Delivered files ---------------------------------------------------------------------

def county_report_from_csv(spark: SparkSession, cases_path: str, census_path: str, state_abbr: str,
                           state_name: str, county: str | None = None,
                           ages: Sequence[str] | None = None) -> DataFrame:
    """The county comparison of a named state, or one of its counties, from delivered CSV files."""
    cases = read_cases(spark, cases_path, "csv", null_text="")
    return compare.county_report(cases, read_census(spark, census_path, "csv"), state_abbr, state_name,
                                 county, ages)


# Comparisons -------------------------------------------------------------------------

def comparison_table(spark: SparkSession, base: str) -> DataFrame:
    """Per census county and group: residents, eligible cases, both shares and the gap."""
    long = compare.comparison(analysis_cases(spark, base), load_census(spark, base), "county")
    return long.select("FIPS", "sex_race", "population", "observed_count", "census_share",
                       "observed_share", "gap")


def national_representation(spark: SparkSession, base: str) -> DataFrame:
    """Nation: each group's share of adult cases beside its 2019 census share (24 rows)."""
    return compare.national_representation(analysis_cases(spark, base), load_census(spark, base))


def monthly_national_representation(spark: SparkSession, base: str) -> DataFrame:
    """Per case month and group: the month's share of adult cases beside the 2019 census share."""
    return trend.monthly_national_representation(analysis_cases(spark, base, ("case_month",)),
                                                 load_census(spark, base))


def monthly_homogeneity_test(spark: SparkSession, base: str) -> DataFrame:
    """One row: chi-square test of whether the case mix over the twelve groups differs by case month."""
    return trend.monthly_homogeneity(analysis_cases(spark, base, ("case_month",)))


def state_monthly_representation(spark: SparkSession, base: str) -> DataFrame:
    """Per census state, case month and group: the state's case share beside its census share."""
    return trend.state_monthly_representation(analysis_cases(spark, base, ("case_month",)),
                                              load_census(spark, base))


def state_monthly_homogeneity_test(spark: SparkSession, base: str) -> DataFrame:
    """Per census state: chi-square test of whether its case mix over the groups differs by case month."""
    return trend.state_monthly_homogeneity(analysis_cases(spark, base, ("case_month",)), load_census(spark, base))


def state_representation(spark: SparkSession, base: str) -> DataFrame:
    """Per census state: each group's case share beside its census share."""
    return compare.state_representation(analysis_cases(spark, base), load_census(spark, base))


def state_representation_as_written(spark: SparkSession, base: str) -> DataFrame:
    """State comparison with the legacy state derivation (key / 1000 rounded)."""
    return compare.state_representation(analysis_cases(spark, base), load_census(spark, base), as_written=True)


def county_representation(spark: SparkSession, base: str) -> DataFrame:
    """Per census county: each group's case share beside its census share."""
    return compare.county_representation(analysis_cases(spark, base), load_census(spark, base))


def county_representation_as_written(spark: SparkSession, base: str) -> DataFrame:
    """County comparison by the legacy method (wrong small-state keys, NA zeroed)."""
    return compare.county_representation(analysis_cases(spark, base), load_census(spark, base), as_written=True)


def county_representation_for_state(spark: SparkSession, base: str) -> DataFrame:
    """County comparison of the state with the smallest code."""
    state = smallest_states(spark, base, 1)
    return compare.county_representation_for_state(
        analysis_cases(spark, base), load_census(spark, base),
        state.select(F.col("state_abbr").alias("res_state")),
        state.select(F.col("state_name").alias("STNAME")))


# Gaps and tests ----------------------------------------------------------------------

def representation_gap_wide(spark: SparkSession, base: str) -> DataFrame:
    """Write the wide per-county gap table and return it."""
    path = new_output_path(spark, "representation_gap_wide")
    gaps.gap_wide(analysis_cases(spark, base), load_census(spark, base)).write.parquet(path)
    return spark.read.parquet(path)


def representation_gap(spark: SparkSession, base: str) -> DataFrame:
    """Per census county and group: observed minus census share, long form."""
    return gaps.gap_long(analysis_cases(spark, base), load_census(spark, base))


def county_gap_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per census county: most over- and under-represented groups and a disparity rank."""
    return gaps.gap_summary(analysis_cases(spark, base), load_census(spark, base))


def state_gap_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per census state: most over- and under-represented groups and a disparity rank."""
    return gaps.state_gap_summary(analysis_cases(spark, base), load_census(spark, base))


def county_fit_test(spark: SparkSession, base: str) -> DataFrame:
    """Per census county: goodness-of-fit of group case counts against census shares."""
    return fit.county_fit(analysis_cases(spark, base), load_census(spark, base))


def county_fit_test_fdr(spark: SparkSession, base: str) -> DataFrame:
    """Per census county: the goodness-of-fit test with its false-discovery-rate adjusted p-value."""
    return fit.county_fit_fdr(analysis_cases(spark, base), load_census(spark, base))


def state_fit_test(spark: SparkSession, base: str) -> DataFrame:
    """Per census state: goodness-of-fit of the group case counts against census shares."""
    return fit.state_fit(analysis_cases(spark, base), load_census(spark, base))


def county_independence_test_as_written(spark: SparkSession, base: str) -> DataFrame:
    """Per census county: the legacy independence test of counts against shares."""
    return fit.county_independence_as_written(analysis_cases(spark, base), load_census(spark, base))


def county_fit_with_covariates(spark: SparkSession, base: str) -> DataFrame:
    """Per census county: the fit result beside poverty and 2020 unemployment."""
    result = fit.county_fit(analysis_cases(spark, base), load_census(spark, base))
    return covariates.fit_with_covariates(result, read_table(spark, base, "county_poverty"),
                                          read_table(spark, base, "county_labor"))


# Charts ------------------------------------------------------------------------------

def national_chart_table(spark: SparkSession, base: str) -> DataFrame:
    """Chart rows of the national comparison, with percent labels."""
    return charts.national_chart(analysis_cases(spark, base), load_census(spark, base))


def state_chart_table(spark: SparkSession, base: str) -> DataFrame:
    """Chart rows of the state comparison, faceted by state."""
    return charts.state_chart(analysis_cases(spark, base), load_census(spark, base))


def state_chart_for_states(spark: SparkSession, base: str) -> DataFrame:
    """State chart rows of the three states with the smallest codes."""
    picks = smallest_states(spark, base, 3).select(F.col("state_name").alias("STNAME"))
    return charts.state_chart(analysis_cases(spark, base), load_census(spark, base), picks)


def county_chart_table(spark: SparkSession, base: str) -> DataFrame:
    """Chart rows of the county comparison, faceted by 'county (FIPS)'."""
    return charts.county_chart(analysis_cases(spark, base), load_census(spark, base))


def county_chart_for_county(spark: SparkSession, base: str) -> DataFrame:
    """Chart rows of the first county (smallest key) of the state with the smallest code."""
    census = load_census(spark, base)
    state = smallest_states(spark, base, 1)
    state_name = state.select(F.col("state_name").alias("STNAME"))
    county = (population.county_residents(pick_rows(census, "STNAME", state_name))
              .orderBy("FIPS").limit(1).select("FIPS"))
    return charts.county_chart_for_county(
        analysis_cases(spark, base), census,
        state.select(F.col("state_abbr").alias("res_state")), state_name, county_key=county)


def gap_chart_table(spark: SparkSession, base: str) -> DataFrame:
    """Chart rows of the county gaps with two-place labels."""
    return charts.gap_chart(analysis_cases(spark, base), load_census(spark, base))


# Exports -----------------------------------------------------------------------------

def profile_export(spark: SparkSession, base: str) -> DataFrame:
    """Write the county profile as CSV, rows numbered by FIPS, and return the numbered rows."""
    profile = population.county_population_profile(load_census(spark, base))
    return write_table(profile, new_output_path(spark, "county_profile_csv"), row_number_by=["FIPS"])


# Covariates --------------------------------------------------------------------------

def poverty_with_rurality(spark: SparkSession, base: str) -> DataFrame:
    """County poverty estimates with rurality code descriptions."""
    return covariate_sources.label_rurality(read_table(spark, base, "county_poverty"),
                                            read_table(spark, base, "rurality_codes"))


def labor_load(spark: SparkSession, base: str) -> DataFrame:
    """Typed county labor force and income table keyed by FIPS."""
    return covariate_sources.typed_labor(read_table(spark, base, "county_labor"))


def education_load(spark: SparkSession, base: str) -> DataFrame:
    """Typed education history; text counts become integers."""
    return covariate_sources.typed_education(read_table(spark, base, "county_education"))


def education_extract(spark: SparkSession, base: str) -> DataFrame:
    """The 2015-19 attainment counts per county, state totals dropped."""
    return covariate_sources.education_extract(read_table(spark, base, "county_education"), "2015_19")


def county_covariate_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per census county: adults beside poverty, unemployment, income, bachelor share."""
    return covariates.covariate_profile(load_census(spark, base), read_table(spark, base, "county_poverty"),
                                        read_table(spark, base, "county_labor"),
                                        read_table(spark, base, "county_education"))


def county_disparity_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per census county: dissimilarity of case and census shares beside the covariates."""
    wide = compare.comparison_wide(analysis_cases(spark, base), load_census(spark, base), "county")
    measured = gaps.measure_gaps(wide, ["FIPS", "CTYNAME"])
    return covariates.disparity_profile(measured, county_covariate_profile(spark, base))


def disparity_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Per covariate: correlation across counties between dissimilarity and the covariate."""
    return covariates.disparity_correlations(county_disparity_profile(spark, base))


def disparity_regression(spark: SparkSession, base: str) -> DataFrame:
    """Which local conditions go with over-representation of people of colour, across counties."""
    wide = compare.comparison_wide(analysis_cases(spark, base), load_census(spark, base), "county")
    return covariates.disparity_regression(wide, read_table(spark, base, "county_poverty"),
                                           read_table(spark, base, "county_labor"),
                                           read_table(spark, base, "county_education"))


# Rates, outcomes and bounds ----------------------------------------------------------

def age_standardised_case_rates(spark: SparkSession, base: str) -> DataFrame:
    """Per census state and group: cases per 100,000 residents, crude and age-standardised."""
    return rates.age_standardised_rates(analysis_cases(spark, base), load_census(spark, base))


def maternal_age_representation(spark: SparkSession, base: str) -> DataFrame:
    """Nation, states and counties: each race's share of cases among women of childbearing age."""
    return maternal.maternal_representation(analysis_cases(spark, base), load_census(spark, base))


def outcome_disparity(spark: SparkSession, base: str) -> DataFrame:
    """Per group: hospital, intensive care and death among cases beside what its ages explain."""
    return outcomes.outcome_disparity(read_table(spark, base, "case_reports"))


def representation_bounds(spark: SparkSession, base: str) -> DataFrame:
    """Per census state and group: the case share's bounds under unknown sex and race."""
    return bounds.representation_bounds(analysis_cases(spark, base), load_census(spark, base))


# Over time and at every level ----------------------------------------------------------

def representation_as_published(spark: SparkSession, base: str) -> DataFrame:
    """Per month of release, for nation and states: the comparison as it stood by then."""
    return published.representation_as_published(analysis_cases(spark, base, ("release_ts",)), load_census(spark, base))


def expected_late_cases(spark: SparkSession, base: str) -> DataFrame:
    """Per case month and group: cases reported, and expected once late reports are in."""
    return late_cases.expected_late_cases(analysis_cases(spark, base, ("case_month", "release_ts")))


def case_totals_all_levels(spark: SparkSession, base: str) -> DataFrame:
    """Cases and residents of nation, states and counties by sex, race and age, with every subtotal."""
    return all_levels.case_totals_all_levels(analysis_cases(spark, base), load_census(spark, base))


def publishable_case_counts(spark: SparkSession, base: str) -> DataFrame:
    """County and state case counts with small ones hidden, so that the sums don't reveal them."""
    return publishable.publishable_case_counts(analysis_cases(spark, base), load_census(spark, base))


def steadied_county_ratios(spark: SparkSession, base: str) -> DataFrame:
    """Per county and group: over-representation, small counties drawn towards their state."""
    return counties.steadied_county_ratios(analysis_cases(spark, base), load_census(spark, base))


def gap_decomposition(spark: SparkSession, base: str) -> DataFrame:
    """Per group: how much of the national gap lies between counties and how much within them."""
    return counties.gap_decomposition(analysis_cases(spark, base), load_census(spark, base))


def adjusted_rate_ratios(spark: SparkSession, base: str) -> DataFrame:
    """Case rates of each race and sex against White residents and men, local conditions held fixed."""
    return rate_ratios.adjusted_rate_ratios(analysis_cases(spark, base), load_census(spark, base),
                                            read_table(spark, base, "county_poverty"),
                                            read_table(spark, base, "county_labor"),
                                            read_table(spark, base, "county_education"))


def case_mix_periods(spark: SparkSession, base: str) -> DataFrame:
    """Per state: when the mix of groups among cases changed, and the mix in between."""
    return mix_periods.case_mix_periods(analysis_cases(spark, base, ("case_month",)))


# Data quality ------------------------------------------------------------------------

def geography_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Per reported state code: rows whose county or state spelling matches no lookup."""
    cases = analysis_columns(read_table(spark, base, "case_reports"), ["state_fips_code"])
    return quality.geography_reconciliation(cases, load_census(spark, base),
                                            read_table(spark, base, "state_codes"))


def case_exclusion_report(spark: SparkSession, base: str) -> DataFrame:
    """Per reported state code: how many case rows the comparisons leave out, and why."""
    return quality.exclusion_report(read_table(spark, base, "case_reports"), load_census(spark, base))


# Streams -----------------------------------------------------------------------------

def county_case_counts_stream(spark: SparkSession, base: str) -> DataFrame:
    """Run the running county counts over the case files present, and return the counts."""
    table_path = new_output_path(spark, "county_case_counts")
    query = run_county_counts(spark, f"{base.rstrip('/')}/case_reports.parquet", table_path,
                              new_output_path(spark, "county_case_counts_checkpoint"))
    query.awaitTermination()
    return VersionedTable(spark, table_path).read()


def national_representation_stream(spark: SparkSession, base: str) -> DataFrame:
    """Run the national comparison stream over the case files present, and return it."""
    table_path = new_output_path(spark, "national_representation")
    query = run_national_comparison(spark, f"{base.rstrip('/')}/case_reports.parquet", load_census(spark, base),
                                    table_path, new_output_path(spark, "national_representation_checkpoint"))
    query.awaitTermination()
    return VersionedTable(spark, table_path).read()


def state_case_counts_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Merge the case files present into a new state count store, and return the store."""
    store_path = new_output_path(spark, "state_case_counts")
    query = run_state_upsert(spark, f"{base.rstrip('/')}/case_reports.parquet", store_path,
                             new_output_path(spark, "state_case_counts_checkpoint"))
    query.awaitTermination()
    return StateCountStore(spark, store_path).read()


def case_feed_without_copies(spark: SparkSession, base: str) -> DataFrame:
    """Store the case files present without re-sent copies, and return how many there were per month."""
    feed = f"{base.rstrip('/')}/case_reports.parquet"
    table_path, counts_path = new_output_path(spark, "distinct_cases"), new_output_path(spark, "received_cases")
    queries = [run_distinct_cases(spark, feed, table_path, new_output_path(spark, "distinct_cases_checkpoint")),
               run_received_counts(spark, feed, counts_path, new_output_path(spark, "received_cases_checkpoint"))]
    for query in queries:
        query.awaitTermination()
    return copies_by_month(VersionedTable(spark, counts_path).read(), spark.read.parquet(table_path))
