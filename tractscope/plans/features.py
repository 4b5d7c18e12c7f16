"""Per-tract demographic feature sets and the merged area profile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractscope.functions.columns import safe_div
from tractscope.operators import survey as S
from tractscope.session import scratch_path
from tractscope.sources.files import csv_sink
from tractscope.sources.tables import catalog_scan, census_count_scan, survey_scan, zone_scan

#: FIPS code of the state under study; the feature sets, the profile and all tables built on them cover this one
#: (None: every state that has landed).
DEFAULT_STATE = "06"
URBAN_VARIABLES = ["P002001", "P002002", "P002005"]


def _wide(spark: SparkSession, base: str, tables: list[str], state: str | None) -> DataFrame:
    return S.widen_lines(survey_scan(spark, base, tables=tables, state=state), tables)


def race_features(spark: SparkSession, base: str, state: str | None = DEFAULT_STATE) -> DataFrame:
    """Race and ethnicity shares, land area and population density per surveyed tract."""
    wide = _wide(spark, base, ["B03002"], state)
    land = S.land_area_table(zone_scan(spark, base))
    df = wide.join(land, "GEOID", "left")
    return S.topic_frame(df, "B03002", S.race_columns(F.col("land_area_sq_km")))


def income_features(spark: SparkSession, base: str, state: str | None = DEFAULT_STATE) -> DataFrame:
    """Household income shares in five bands relative to the county median income."""
    wide = _wide(spark, base, ["B19001"], state)
    county = S.county_benchmark(survey_scan(spark, base, geography="county", tables=["B06011"], state=state))
    bounds = S.bracket_bounds(catalog_scan(spark, base))
    df = S.with_county(wide, county)
    return S.topic_frame(df, "B19001", S.income_columns(bounds, F.col("ami")))


def tenure_features(spark: SparkSession, base: str, state: str | None = DEFAULT_STATE) -> DataFrame:
    """Owner and renter shares of occupied housing per tract."""
    return S.topic_frame(_wide(spark, base, ["B25003"], state), "B25003", S.tenure_columns())


def education_features(spark: SparkSession, base: str, state: str | None = DEFAULT_STATE) -> DataFrame:
    """Shares of adults 25+ by schooling level: college, high school, less than high school."""
    groups = S.education_groups(catalog_scan(spark, base))
    return S.topic_frame(_wide(spark, base, ["B15003"], state), "B15003", S.education_columns(groups))


def vacancy_features(spark: SparkSession, base: str, state: str | None = DEFAULT_STATE) -> DataFrame:
    """Rental and owner vacancy rates from vacancy status and tenure counts."""
    return S.topic_frame(_wide(spark, base, ["B25004", "B25003"], state), "B25004", S.vacancy_columns())


def urban_features(spark: SparkSession, base: str, state: str | None = DEFAULT_STATE) -> DataFrame:
    """Urban and rural population shares per tract from decennial counts."""
    wide = S.pivot_values(census_count_scan(spark, base, state=state), URBAN_VARIABLES)
    return wide.select("GEOID", *[c.alias(n) for n, c in S.urban_columns().items()])


def area_profile(spark: SparkSession, base: str, state: str | None = DEFAULT_STATE) -> DataFrame:
    """The merged 25-column demographic profile, one row per tract with race lines."""
    tables = list(S.TABLE_LINES)
    wide = _wide(spark, base, tables, state)
    county = S.county_benchmark(survey_scan(spark, base, geography="county", tables=["B06011"], state=state))
    catalog = catalog_scan(spark, base)
    urban = S.pivot_values(census_count_scan(spark, base, variables=URBAN_VARIABLES, state=state), URBAN_VARIABLES)
    land = S.land_area_table(zone_scan(spark, base))
    bounds, groups = S.catalog_lookups(catalog)
    return S.area_profile(wide, county, land, urban, bounds, groups)


def write_area_profile(spark: SparkSession, base: str, out_dir: str | None = None, state: str | None = DEFAULT_STATE) -> DataFrame:
    """Build one state's profile, write it as CSV (header, ``NA`` for NULL) under ``out_dir`` and return the table."""
    profile = area_profile(spark, base, state=state)
    csv_sink(profile, f"{out_dir or scratch_path(spark, 'area_profile')}/area_profile_csv")
    return profile


#: Total line of each surveyed topic's shares.
SHARE_TOTALS = {
    **{f"prop_{name}": "B03002_001" for name, _ in S.RACE_LINES},
    **{f"prop_{band}": "B19001_001" for band in S.INCOME_BANDS},
    **{f"prop_{group}": "B15003_001" for group in S.EDUCATION_GROUPS},
    **{name: "B25003_001" for name in S.TENURE_COLUMNS},
}


def share_lines(share: str, brackets: Column, groups: list[tuple[str, str]]) -> Column:
    """Names of the lines that a share sums.

    ``brackets`` holds the income lines with their upper ``bound``, of which a band takes
    those that the county's median income ``ami`` puts into it.
    """
    name = share.removeprefix("prop_")
    if name in S.INCOME_BANDS:
        return F.transform(F.filter(brackets, lambda b: S.in_band(b["bound"], name, F.col("ami"))), lambda b: b["line"])
    fixed = {n: [v] for n, v in S.RACE_LINES} | {"owner": ["B25003_002"], "renter": ["B25003_003"]}
    lines = fixed.get(name) or [v for v, group in groups if group == name]
    return F.array(*map(F.lit, lines)).cast("array<string>")


def profile_reliability(spark: SparkSession, base: str, state: str | None = DEFAULT_STATE) -> DataFrame:
    """Margin of error (90%) and relative standard error of every surveyed share of the profile, long form."""
    tables = sorted({total[:6] for total in SHARE_TOTALS.values()})
    rows = survey_scan(spark, base, state=state, tables=tables, measures=("estimate", "moe"))
    # a tract has one row per line at most, so its map stays small
    lines = (rows.repartition("GEOID").groupBy("GEOID", "variable").agg(F.max("estimate").alias("estimate"), F.max("moe").alias("moe"))
             .groupBy("GEOID").agg(F.map_from_entries(F.collect_list(F.struct("variable", F.struct("estimate", "moe")))).alias("lines")))
    county = S.county_benchmark(survey_scan(spark, base, geography="county", tables=["B06011"], state=state))
    bounds, groups = S.catalog_lookups(catalog_scan(spark, base))
    brackets = F.array(*[F.struct(F.lit(v).alias("line"), F.lit(b).alias("bound")) for v, b in bounds if b is not None])
    moe = lambda line: F.try_element_at("lines", line)["moe"]
    summed = lambda lines: F.when(F.size(lines) > 0, F.aggregate(lines, F.lit(0.0), lambda acc, v: acc + moe(v) * moe(v)))
    shares = F.array(*[F.struct(F.lit(share).alias("variable"), F.col(share).alias("share"),
                                F.try_element_at("lines", F.lit(total))["estimate"].alias("total"),
                                moe(F.lit(total)).alias("total_moe"),
                                summed(share_lines(share, brackets, groups)).alias("lines_moe2"))
                       for share, total in SHARE_TOTALS.items()])
    df = S.with_county(area_profile(spark, base, state=state).join(lines, "GEOID", "left"), county)
    df = df.select("GEOID", F.inline(shares))
    of_total = F.pow(F.col("share") * F.col("total_moe"), 2)
    inner = F.when(F.col("lines_moe2") >= of_total, F.col("lines_moe2") - of_total).otherwise(F.col("lines_moe2") + of_total)
    df = df.withColumn("share_moe", safe_div(F.sqrt(inner), "total"))
    return df.select("GEOID", "variable", "share", "share_moe",
                     safe_div(F.col("share_moe") / 1.645, "share").alias("relative_error"))
