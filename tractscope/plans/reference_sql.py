"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<name>.sql`` file in ``sql/`` is the final SELECT of a query over views
named after the landed tables; shared CTEs live in prelude files.  The test
suite runs them in DuckDB and compares with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Which shared CTE files each query's SQL needs, in order.
PRELUDES = {
    "race_features": ["survey_values"],
    "income_features": ["survey_values"],
    "tenure_features": ["survey_values"],
    "education_features": ["survey_values"],
    "vacancy_features": ["survey_values"],
    "urban_features": ["survey_values"],
    "area_profile": ["survey_values"],
    "clean_outage_extract": ["outage_values"],
    "geocode_outages": ["survey_values", "outage_values"],
    "outage_hot_spots": ["survey_values", "outage_values"],
    "area_event_table": ["survey_values", "outage_values"],
    "split_model_tables": ["survey_values", "outage_values"],
    "tracts_without_outages": ["survey_values", "outage_values"],
    "outage_quality_report": ["outage_values"],
    "outage_cause_mix": ["survey_values", "outage_values"],
    "incomplete_area_rows": ["survey_values", "outage_values"],
    "model_frames": ["survey_values", "outage_values"],
    "summary_stats": ["survey_values", "outage_values", "train_values"],
    "constant_feature_columns": ["survey_values", "outage_values", "train_values"],
    "class_mean_profile": ["survey_values", "outage_values", "train_values"],
    "class_density_totals": ["survey_values", "outage_values", "train_values"],
    "class_balance": ["survey_values", "outage_values", "train_values"],
    "duration_histogram": ["survey_values", "outage_values", "train_values"],
    "standardize_features": ["survey_values", "outage_values", "train_values"],
    "column_histograms": ["survey_values", "outage_values", "train_values"],
    "correlation_pairs": ["survey_values", "outage_values", "train_values"],
}


def reference_sql(name: str) -> str:
    """Full SQL text for query ``name``: WITH preludes, then its SELECT."""
    body = (SQL_DIR / f"{name}.sql").read_text()
    parts = [(SQL_DIR / f"{p}.sql").read_text().strip().rstrip(",") for p in PRELUDES.get(name, [])]
    if not parts:
        return body
    lines = [ln for ln in body.splitlines() if not ln.startswith("--")]
    text = "\n".join(lines).lstrip()
    if text.upper().startswith("WITH "):
        return "WITH " + ",\n".join(parts) + ",\n" + text[5:]
    return "WITH " + ",\n".join(parts) + "\n" + text


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in {v for vs in PRELUDES.values() for v in vs})
