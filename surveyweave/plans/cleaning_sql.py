"""Reference SQL (DuckDB dialect) for the cleaning reports and feature queries."""

from .assembly_sql import (DERIVED_CTE, ENTERPRISE_CTE, GEO_CTE, HEAD_CTE, HOUSING_CTE, LABOUR_CTE, SCORE_CTE,
                           SHOCKS_CTE, with_ctes)

_OUT = ["head_age", "rooms", "hh_n_workers", "enterprise_asset_count", "housing_score", "n_shocks"]

FRAME = with_ctes(GEO_CTE, HOUSING_CTE, SCORE_CTE.replace("housing_rows AS", "housing_rows2 AS")
                  .replace("FROM housing_rows", "FROM housing_rows2"), HEAD_CTE, LABOUR_CTE, ENTERPRISE_CTE,
                  SHOCKS_CTE) + """,
frame AS (SELECT * FROM geo LEFT JOIN housing USING (household_id, wave) LEFT JOIN score USING (household_id, wave)
  LEFT JOIN head USING (household_id, wave) LEFT JOIN labour USING (household_id, wave)
  LEFT JOIN enterprise USING (household_id, wave) LEFT JOIN shocks USING (household_id, wave)),
fences AS (SELECT wave, """ + ", ".join(
    f"quantile_cont({c}, 0.25) - 3 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) AS lo_{c}, "
    f"quantile_cont({c}, 0.75) + 3 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) AS hi_{c}" for c in _OUT) + """
  FROM frame GROUP BY wave)"""

OUTLIER_REPORT_SQL = FRAME + " SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, f.wave, count(*) FILTER (WHERE {c} < lo_{c} OR {c} > hi_{c}) AS n_outliers, "
    f"any_value(lo_{c}) AS lower_bound, any_value(hi_{c}) AS upper_bound FROM frame JOIN fences f USING (wave) GROUP BY f.wave"
    for c in _OUT) + ") WHERE n_outliers > 0"

_CLIP = {c: f"CASE WHEN {c} IS NULL OR lo_{c} IS NULL THEN CAST({c} AS DOUBLE) ELSE least(greatest({c}, lo_{c}), hi_{c}) END"
         for c in _OUT}
OUTLIER_CLIP_BY_WAVE_SQL = FRAME + """,
clipped AS (SELECT household_id, wave, """ + ", ".join(f"{e} AS {c}" for c, e in _CLIP.items()) + ", " + " + ".join(
    f"coalesce(CAST(CAST({c} AS DOUBLE) <> {e} AS BIGINT), 0)" for c, e in _CLIP.items()) + """ AS changed
  FROM frame LEFT JOIN fences USING (wave))
SELECT household_id, wave, """ + ", ".join(_OUT) + """, CAST(sum(changed) OVER () AS BIGINT) AS n_capped FROM clipped"""

ZSCORE_OUTLIER_FLAGS_SQL = with_ctes(GEO_CTE) + """,
st AS (SELECT avg(hh_size) AS mu, stddev_pop(hh_size) AS sd FROM geo)
SELECT household_id, wave, CASE WHEN hh_size IS NOT NULL AND sd > 0 THEN (hh_size - mu) / sd END AS z,
  CAST(coalesce(abs(CASE WHEN hh_size IS NOT NULL AND sd > 0 THEN (hh_size - mu) / sd END) > 3, false) AS INTEGER) AS is_outlier
FROM geo, st"""

_VAR_COLS = ["settlement", "hh_size", "adulteq", "survey_weight", "rooms", "roof", "wall", "floor", "water", "toilet",
             "fuel", "has_electricity", "owns_phone", "owns_tv", "owns_fridge", "asset_count", "housing_score",
             "head_sex", "head_age", "head_age_sq", "is_female_headed", "head_edu_level", "head_literate",
             "hh_any_wage_earner", "hh_n_workers", "hh_avg_weeks_worked", "has_nonfarm_enterprise",
             "enterprise_asset_count", "n_shocks", "experienced_drought", "experienced_illness", "experienced_death",
             "experienced_crop_loss", "log_hh_size", "dependency_ratio", "assets_per_member", "post_covid",
             "is_conflict", "has_full_housing", "has_enterprise_data"]
DROP_ZERO_VARIANCE_SQL = FRAME + "," + DERIVED_CTE + """,
f2 AS (SELECT * FROM frame LEFT JOIN derived USING (household_id, wave))
SELECT column_name, variance, variance > 0.0001 AS kept FROM (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, var_pop(coalesce(CAST({c} AS DOUBLE), 0)) AS variance FROM f2" for c in _VAR_COLS) + ")"

COMPOSITION_FEATURES_SQL = with_ctes(GEO_CTE) + """
SELECT household_id, wave,
  CASE WHEN hh_size IS NULL OR hh_size = 0 OR adulteq IS NULL THEN NULL ELSE least(greatest(adulteq / hh_size, 0), 1) END AS adults_ratio,
  CAST(coalesce(hh_size >= 7, false) AS INTEGER) AS is_large_hh,
  CAST(coalesce(hh_size = 1, false) AS INTEGER) AS is_single_person
FROM geo"""

_ROOF = "CASE WHEN roof IS NULL THEN NULL ELSE (6 - least(greatest(roof, 1), 6)) / 5 END"
_FLOOR = ("CASE WHEN floor = 1 THEN 0.0 WHEN floor = 2 THEN 0.25 WHEN floor = 3 THEN 0.0 WHEN floor = 4 THEN 1.0 "
          "WHEN floor = 5 THEN 1.0 WHEN floor = 6 THEN 0.5 ELSE 0.25 END")
_WATER = "CAST(water <= 4 AS DOUBLE)"
_TOILET = "CAST(toilet <= 3 AS DOUBLE)"
_FUEL = "CAST(fuel <= 3 AS DOUBLE)"
_P = [_ROOF, _FLOOR, _WATER, _TOILET, _FUEL]
HOUSING_QUALITY_FEATURES_SQL = with_ctes(HOUSING_CTE) + f"""
SELECT household_id, wave, {_ROOF} AS roof_quality, {_FLOOR} AS floor_quality, {_WATER} AS improved_water,
  {_TOILET} AS improved_sanitation, {_FUEL} AS clean_fuel,
  CASE WHEN ({' + '.join(f'CAST(({p}) IS NOT NULL AS INT)' for p in _P)}) > 0
       THEN ({' + '.join(f'coalesce({p}, 0)' for p in _P)}) / ({' + '.join(f'CAST(({p}) IS NOT NULL AS INT)' for p in _P)})
  END AS housing_quality_idx
FROM housing"""

ASSET_FEATURES_SQL = with_ctes(HOUSING_CTE) + """
SELECT household_id, wave, coalesce(owns_phone, 0) + 2 * coalesce(owns_tv, 0) + 3 * coalesce(owns_fridge, 0) AS modern_asset_score,
  CAST(coalesce(owns_phone, 0) + 2 * coalesce(owns_tv, 0) + 3 * coalesce(owns_fridge, 0) > 0 AS INTEGER) AS has_any_modern_asset
FROM housing"""

LABOUR_FEATURES_SQL = with_ctes(GEO_CTE, LABOUR_CTE) + """
SELECT household_id, wave,
  CASE WHEN hh_size IS NULL OR hh_size = 0 OR hh_n_workers IS NULL THEN 0.0 ELSE least(greatest(hh_n_workers / hh_size, 0), 1) END AS labour_intensity,
  CAST(coalesce(hh_any_wage_earner = 0, false) AS INTEGER) AS is_fully_dependent
FROM geo LEFT JOIN labour USING (household_id, wave)"""

SHOCK_FEATURES_SQL = with_ctes(GEO_CTE, SHOCKS_CTE) + """
SELECT household_id, wave, CAST(coalesce(experienced_drought, 0) + coalesce(experienced_illness, 0)
  + coalesce(experienced_death, 0) + coalesce(experienced_crop_loss, 0) AS INTEGER) AS shock_breadth,
  CAST(coalesce(experienced_drought, 0) + coalesce(experienced_illness, 0) + coalesce(experienced_death, 0)
  + coalesce(experienced_crop_loss, 0) >= 2 AS INTEGER) AS is_multi_shock
FROM geo LEFT JOIN shocks USING (household_id, wave)"""

GEOGRAPHIC_FEATURES_SQL = with_ctes(GEO_CTE, HOUSING_CTE, DERIVED_CTE) + """
SELECT household_id, wave, CAST(coalesce(settlement = 0, false) AS INTEGER) AS is_urban,
  CAST(EXISTS (SELECT 1 FROM region_codes r WHERE r.region_name = g.region AND r.is_capital = 1) AS INTEGER) AS is_capital,
  CAST(EXISTS (SELECT 1 FROM region_codes r WHERE r.region_name = g.region AND r.is_remote = 1) AS INTEGER) AS is_peripheral,
  CAST(coalesce(settlement = 0, false) AS INTEGER) * is_conflict AS urban_conflict
FROM derived JOIN geo g USING (household_id, wave)"""

HEAD_AGE_FEATURES_SQL = with_ctes(HEAD_CTE) + """
SELECT household_id, wave, CAST(coalesce(head_age BETWEEN 25 AND 55, false) AS INTEGER) AS head_prime_working_age,
  CAST(coalesce(head_age >= 60, false) AS INTEGER) AS head_elderly,
  CAST(coalesce(head_edu_level >= 3 AND head_age BETWEEN 25 AND 55, false) AS INTEGER) AS educated_prime_head
FROM head"""
