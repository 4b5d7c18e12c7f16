"""Long survey tables to one wide feature row per tract.

All topic tables are widened by a single conditional aggregate per request
(``max(estimate) FILTER (variable = v)`` per line).  Because repeated survey rows
are exact copies, ``max`` de-duplicates them for free, so the whole survey costs
one shuffle on ``GEOID`` with map-side partial aggregation.  Dimension tables
(label catalog, county benchmarks) are tiny and bounded by their key domain, so
they are broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractscope.functions.columns import bracket_upper_bound, safe_div

# Number of lines of each census table the features read (line 001 is the total).
TABLE_LINES = {"B03002": 21, "B19001": 17, "B25003": 3, "B15003": 25, "B25004": 8}

# Race and ethnicity shares: feature name and the B03002 line it comes from.
RACE_LINES = [
    ("white", "B03002_003"),
    ("black_or_african_american", "B03002_004"),
    ("american_indian_and_alaska_native", "B03002_005"),
    ("asian", "B03002_006"),
    ("native_hawaiian_and_other_pacific_islander", "B03002_007"),
    ("some_other_race", "B03002_008"),
    ("multi_racial", "B03002_009"),
    ("latino", "B03002_012"),
]

INCOME_BANDS = ["eli", "hi", "li", "mi", "vli"]
# Edges of the income bands as multiples of the county's median income; the lower edge is excluded.
BAND_EDGES = {"eli": (None, 0.3), "vli": (0.3, 0.5), "li": (0.5, 0.8), "mi": (0.8, 1.2), "hi": (1.2, None)}
EDUCATION_GROUPS = ["college", "high_school", "less_than_hs"]

# Education recode, first match wins; any other line is 'less_than_hs'.
EDUCATION_RULES = [
    ("college", r"Associate's degree|Bachelor's degree|Master's degree|Professional school degree|Doctorate degree"),
    ("high_school", r"Regular high school diploma|GED or alternative credential|Some college"),
]

RACE_COLUMNS = [f"prop_{n}" for n, _ in RACE_LINES] + ["land_area_sq_km", "pop_density_sq_km"]
INCOME_COLUMNS = [f"prop_{b}" for b in INCOME_BANDS]
EDUCATION_COLUMNS = [f"prop_{g}" for g in EDUCATION_GROUPS]
TENURE_COLUMNS = ["prop_owner", "prop_renter"]
VACANCY_COLUMNS = ["rental_vacancy_rate", "owner_vacancy_rate"]
URBAN_COLUMNS = ["prop_rural", "prop_urban"]
PROFILE_COLUMNS = (["GEOID"] + RACE_COLUMNS + INCOME_COLUMNS + EDUCATION_COLUMNS + TENURE_COLUMNS
                   + VACANCY_COLUMNS + URBAN_COLUMNS)


def line(table: str, n: int) -> str:
    return f"{table}_{n:03d}"


def widen_lines(long_df: DataFrame, tables: list[str], key: str = "GEOID",
                name_col: str = "variable", value_col: str = "estimate") -> DataFrame:
    """Pivot long rows to one row per key with a column per table line.

    Adds ``has_<table>`` flags telling whether the key had any row of the table.
    The pivot values are explicit, so the schema never depends on the data.
    """
    aggs: list[Column] = []
    for t in tables:
        for i in range(1, TABLE_LINES[t] + 1):
            v = line(t, i)
            aggs.append(F.max(F.when(F.col(name_col) == v, F.col(value_col))).alias(v))
        aggs.append(F.max(F.col(name_col).startswith(t + "_")).alias(f"has_{t}"))
    return long_df.groupBy(key).agg(*aggs)


def pivot_values(long_df: DataFrame, names: list[str], key: str = "GEOID",
                 name_col: str = "variable", value_col: str = "value") -> DataFrame:
    """Pivot the listed names to columns (``max`` per cell; absent cells are NULL)."""
    return long_df.groupBy(key).agg(
        *[F.max(F.when(F.col(name_col) == n, F.col(value_col))).alias(n) for n in names],
        F.lit(True).alias("has_rows"))


def catalog_lookups(catalog: DataFrame, income: str = "B19001", education: str = "B15003"):
    """Bracket upper bounds and schooling groups from the label catalog, in one small job.

    The catalog slice is a fixed-size dimension (one row per table line), so
    it is resolved on the Spark driver into literal expressions.
    """
    expr = None
    for group, pattern in EDUCATION_RULES:
        cond = F.col("label").rlike(pattern)
        expr = F.when(cond, F.lit(group)) if expr is None else expr.when(cond, F.lit(group))
    expr = expr.otherwise(F.lit("less_than_hs"))
    lines = (F.col("name").startswith(income + "_") & (F.col("name") != line(income, 1))) | \
            (F.col("name").startswith(education + "_") & (F.col("name") != line(education, 1)))
    rows = (catalog.where(lines).select("name", bracket_upper_bound("label").alias("bound"), expr.alias("grp"))
            .orderBy("name").collect())
    bounds = [(r["name"], r["bound"]) for r in rows if r["name"].startswith(income + "_")]
    groups = [(r["name"], r["grp"]) for r in rows if r["name"].startswith(education + "_")]
    return bounds, groups


def bracket_bounds(catalog: DataFrame, table: str = "B19001") -> list[tuple[str, float | None]]:
    """``(variable, upper bound)`` for each bracket line of an income table."""
    return catalog_lookups(catalog, income=table)[0]


def education_groups(catalog: DataFrame, table: str = "B15003") -> list[tuple[str, str]]:
    """``(variable, group)`` for each schooling line, recoded from its label."""
    return catalog_lookups(catalog, education=table)[1]


def county_benchmark(county_long: DataFrame, variable: str = "B06011_001") -> DataFrame:
    """County median income ``(county, ami)``; at most one row per 5-digit county key."""
    return (county_long.where(F.col("variable") == variable)
            .groupBy(F.col("GEOID").alias("county")).agg(F.max("estimate").alias("ami")))


def race_columns(land_area: Column) -> dict[str, Column]:
    total = F.col(line("B03002", 1))
    cols = {f"prop_{n}": safe_div(F.col(v), total) for n, v in RACE_LINES}
    cols["land_area_sq_km"] = land_area
    cols["pop_density_sq_km"] = safe_div(total, land_area)
    return cols


def in_band(bound: float | Column, band: str, ami: Column) -> Column:
    """Whether an income bracket with this upper bound belongs to the band."""
    lo, hi = BAND_EDGES[band]
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.lit(bound) > F.lit(lo) * ami)
    if hi is not None:
        cond = cond & (F.lit(bound) <= F.lit(hi) * ami)
    return cond


def income_columns(bounds: list[tuple[str, float | None]], ami: Column) -> dict[str, Column]:
    """Five band shares; each bracket goes whole into the band of its upper bound.

    A band ``(lo * ami, hi * ami]`` sums the brackets whose bound falls in it,
    so every band is one conditional term per bracket: the expression stays
    linear in the number of brackets and compiles into one generated method.
    """
    total = F.col(line("B19001", 1))
    ranked = sorted(((b, v) for v, b in bounds if b is not None))

    def band_sum(band: str) -> Column:
        terms = [F.when(in_band(b, band, ami), F.coalesce(F.col(v), F.lit(0.0))).otherwise(F.lit(0.0)) for b, v in ranked]
        return reduce(lambda a, c: a + c, terms, F.lit(0.0))

    known = ami.isNotNull()
    return {f"prop_{band}": F.coalesce(F.when(known, safe_div(band_sum(band), total)), F.lit(0.0))
            for band in INCOME_BANDS}


def education_columns(groups: list[tuple[str, str]]) -> dict[str, Column]:
    total = F.col(line("B15003", 1))
    out = {}
    for g in EDUCATION_GROUPS:
        terms = [F.coalesce(F.col(v), F.lit(0.0)) for v, grp in groups if grp == g]
        s = reduce(lambda a, c: a + c, terms) if terms else F.lit(0.0)
        out[f"prop_{g}"] = safe_div(s, total)
    return out


def tenure_columns() -> dict[str, Column]:
    total = F.col(line("B25003", 1))
    return {"prop_owner": safe_div(F.col(line("B25003", 2)), total),
            "prop_renter": safe_div(F.col(line("B25003", 3)), total)}


def vacancy_columns() -> dict[str, Column]:
    for_rent, rented, for_sale, sold = (F.col(line("B25004", i)) for i in (2, 3, 4, 5))
    owners, renters = F.col(line("B25003", 2)), F.col(line("B25003", 3))
    return {"rental_vacancy_rate": safe_div(for_rent, renters + rented + for_rent),
            "owner_vacancy_rate": safe_div(for_sale, owners + sold + for_sale)}


def urban_columns() -> dict[str, Column]:
    total = F.col("P002001")
    return {"prop_rural": safe_div(F.col("P002005"), total),
            "prop_urban": safe_div(F.col("P002002"), total)}


def land_area_table(zones: DataFrame) -> DataFrame:
    """``(GEOID, land_area_sq_km)`` from the land area in square metres."""
    return zones.select("GEOID", (F.col("ALAND") / F.lit(1_000_000.0)).alias("land_area_sq_km"))


def with_county(wide: DataFrame, county: DataFrame) -> DataFrame:
    """Attach the county benchmark by the tract id's first five characters (broadcast)."""
    return (wide.withColumn("county", F.substring("GEOID", 1, 5))
            .join(F.broadcast(county), "county", "left"))


def topic_frame(wide: DataFrame, table: str, columns: dict[str, Column]) -> DataFrame:
    """Rows of tracts that had the table, with the topic's derived columns."""
    return wide.where(F.col(f"has_{table}")).select("GEOID", *[c.alias(n) for n, c in columns.items()])


def area_profile(wide: DataFrame, county: DataFrame, land: DataFrame, urban_wide: DataFrame,
                 bounds: list[tuple[str, float | None]], groups: list[tuple[str, str]]) -> DataFrame:
    """The 25-column profile: one row per tract with race lines.

    Topic columns are NULL for a tract that lacks the topic's table, exactly as
    left-joining each topic's own feature set would give, but computed from the
    one shared aggregate.
    """
    df = with_county(wide.where(F.col("has_B03002")), county).join(land, "GEOID", "left")
    df = df.join(urban_wide, "GEOID", "left")

    def gated(flag: Column, cols: dict[str, Column]) -> dict[str, Column]:
        return {n: F.when(flag, c) for n, c in cols.items()}

    cols: dict[str, Column] = {}
    cols.update(race_columns(F.col("land_area_sq_km")))
    cols.update(gated(F.col("has_B19001"), income_columns(bounds, F.col("ami"))))
    cols.update(gated(F.col("has_B15003"), education_columns(groups)))
    cols.update(gated(F.col("has_B25003"), tenure_columns()))
    cols.update(gated(F.col("has_B25004"), vacancy_columns()))
    cols.update(gated(F.col("has_rows").isNotNull(), urban_columns()))
    return df.select("GEOID", *[cols[n].alias(n) for n in PROFILE_COLUMNS[1:]])
