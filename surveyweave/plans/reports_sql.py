"""Reference SQL (DuckDB dialect) for the profiling reports."""

from ..sources.sections import SECTION_SCHEMAS, SECTIONS
from .assembly_sql import GEO_CTE, HEAD_CTE, HOUSING_CTE, LABOUR_CTE, SCORE_CTE, SHOCKS_CTE, with_ctes

PROFILE_COLS = ["region", "settlement", "zone_id", "hh_size", "adulteq", "survey_weight", "cons_quint",
                "household_id_w1", "rooms", "roof", "wall", "floor", "water", "toilet", "fuel", "has_electricity",
                "owns_phone", "owns_tv", "owns_fridge", "asset_count", "head_sex", "head_age", "head_age_sq",
                "is_female_headed", "head_edu_level", "head_literate", "hh_any_wage_earner", "hh_n_workers",
                "hh_avg_weeks_worked"]
SHOCK_COLS = ["n_shocks", "experienced_drought", "experienced_illness", "experienced_death", "experienced_crop_loss"]
NUMERIC_CORR = [c for c in PROFILE_COLS if c not in ("region", "zone_id", "household_id_w1")] + SHOCK_COLS

PROFILE = with_ctes(GEO_CTE, HOUSING_CTE, HEAD_CTE, LABOUR_CTE) + """,
frame AS (SELECT * FROM geo LEFT JOIN housing USING (household_id, wave) LEFT JOIN head USING (household_id, wave)
          LEFT JOIN labour USING (household_id, wave))"""

CORR = with_ctes(GEO_CTE, HOUSING_CTE, HEAD_CTE, LABOUR_CTE, SHOCKS_CTE) + """,
frame AS (SELECT * FROM geo LEFT JOIN housing USING (household_id, wave) LEFT JOIN head USING (household_id, wave)
          LEFT JOIN labour USING (household_id, wave) LEFT JOIN shocks USING (household_id, wave))"""

RATE = with_ctes(GEO_CTE, HOUSING_CTE, SHOCKS_CTE) + """,
frame AS (SELECT * FROM geo JOIN housing USING (household_id, wave) LEFT JOIN shocks USING (household_id, wave))"""

WAVE_SUMMARY_SQL = with_ctes(GEO_CTE) + """
SELECT wave, count(*) AS n_households,
  100.0 * avg(CAST(settlement = 1 AS DOUBLE)) AS pct_rural,
  100.0 * avg((CAST(region IS NULL AS INT) + CAST(settlement IS NULL AS INT) + CAST(zone_id IS NULL AS INT)
     + CAST(hh_size IS NULL AS INT) + CAST(adulteq IS NULL AS INT) + CAST(survey_weight IS NULL AS INT)
     + CAST(cons_quint IS NULL AS INT) + CAST(household_id_w1 IS NULL AS INT)) / 8.0) AS pct_missing,
  avg(cons_quint) AS mean_target
FROM geo GROUP BY wave ORDER BY wave"""

MISSING_REPORT_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(*) AS n_rows, "
    f"count(*) - count({f.name}) AS n_missing, "
    f"CASE WHEN count(*) > 0 THEN 100.0 * (count(*) - count({f.name})) / count(*) ELSE 0.0 END AS pct_missing FROM {t}"
    for t in SECTIONS for f in SECTION_SCHEMAS[t].fields) + ") ORDER BY pct_missing DESC, table_name, column_name"

_STRINGS = ("region", "zone_id", "household_id_w1")
MISSING_STRATEGY_REPORT_SQL = PROFILE + """,
m AS (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS n_missing, "
    f"100.0 * (count(*) - count({c})) / count(*) AS pct_missing, count(DISTINCT {c}) AS n_distinct FROM frame"
    for c in PROFILE_COLS) + """)
SELECT column_name, n_missing, pct_missing, n_distinct,
  CASE WHEN n_distinct <= 2 OR column_name IN ('has_electricity', 'owns_phone', 'owns_tv', 'owns_fridge') THEN 'flag_and_fill'
       WHEN column_name IN ('roof', 'wall', 'floor', 'water', 'toilet', 'fuel', 'settlement') THEN 'mode_by_settlement'
       WHEN column_name IN ('head_age', 'rooms', 'head_edu_level') THEN 'group_median'
       WHEN column_name = 'hh_avg_weeks_worked' THEN 'zero_then_group_median'
       WHEN column_name IN """ + str(_STRINGS) + """ THEN 'mode'
       ELSE 'knn_or_median' END AS strategy
FROM m WHERE n_missing > 0 ORDER BY pct_missing DESC, column_name"""

WAVE_GAP_REPORT_SQL = PROFILE + """,
g AS (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, 100.0 * avg(CASE WHEN wave = 2 THEN CAST({c} IS NULL AS DOUBLE) END) AS pct_in, "
    f"100.0 * avg(CASE WHEN wave <> 2 THEN CAST({c} IS NULL AS DOUBLE) END) AS pct_out FROM frame"
    for c in PROFILE_COLS) + """)
SELECT column_name, pct_in, pct_out, pct_in - pct_out AS gap FROM g ORDER BY gap DESC NULLS LAST, column_name"""

COMPARE_WAVES_STAT_SQL = with_ctes(GEO_CTE) + """
SELECT wave, count(hh_size) AS n, avg(hh_size) AS mean, quantile_cont(hh_size, 0.5) AS median,
  stddev_samp(hh_size) AS std, min(hh_size) AS min, max(hh_size) AS max, coalesce(sum(hh_size), 0) AS total,
  100.0 * avg(CAST(hh_size IS NULL AS DOUBLE)) AS pct_missing
FROM geo GROUP BY wave ORDER BY wave"""

REGION_TARGET_SUMMARY_SQL = with_ctes(GEO_CTE) + """
SELECT region, count(*) AS n, avg(cons_quint) AS mean_quintile, stddev_samp(cons_quint) AS std_quintile
FROM geo WHERE region IS NOT NULL AND cons_quint IS NOT NULL GROUP BY region ORDER BY mean_quintile, region"""

_HOUSING_COLS = ["rooms", "roof", "wall", "floor", "water", "toilet", "fuel", "has_electricity", "owns_phone",
                 "owns_tv", "owns_fridge", "asset_count"]
FEATURE_COVERAGE_BY_WAVE_SQL = with_ctes(HOUSING_CTE) + " " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, wave, 100.0 * avg(CAST({c} IS NOT NULL AS DOUBLE)) AS pct_present "
    f"FROM housing GROUP BY ROLLUP (wave)" for c in _HOUSING_COLS)

NUMERIC_DESCRIBE_SQL = with_ctes(GEO_CTE) + " " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM geo"
    for c in ["settlement", "hh_size", "adulteq", "survey_weight", "cons_quint"])

QUINTILE_FREQUENCY_TABLE_SQL = with_ctes(GEO_CTE) + """
SELECT cons_quint, n, pct, sum(pct) OVER (ORDER BY cons_quint ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_pct,
  CASE cons_quint WHEN 1 THEN 'Q1 Poorest 20%' WHEN 2 THEN 'Q2' WHEN 3 THEN 'Q3' WHEN 4 THEN 'Q4'
                  WHEN 5 THEN 'Q5 Wealthiest 20%' ELSE 'Unknown' END AS label
FROM (SELECT cons_quint, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct
      FROM geo WHERE cons_quint IS NOT NULL GROUP BY cons_quint) t ORDER BY cons_quint"""

QUINTILE_CROSSTAB_SQL = with_ctes(GEO_CTE) + " " + " UNION ALL ".join(
    f"SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS level, "
    + ", ".join(f"count(*) FILTER (WHERE cons_quint = {q}) AS q{q}" for q in range(1, 6))
    + ", count(*) FILTER (WHERE cons_quint BETWEEN 1 AND 5) AS total "
    f"FROM geo WHERE cons_quint IS NOT NULL GROUP BY {d}" for d in ("wave", "settlement"))

_IND = ["has_electricity", "owns_phone", "owns_tv", "owns_fridge", "experienced_drought", "experienced_illness",
        "experienced_death", "experienced_crop_loss"]
INDICATOR_PREVALENCE_SQL = with_ctes(HOUSING_CTE, SHOCKS_CTE) + """,
frame AS (SELECT * FROM housing FULL OUTER JOIN shocks USING (household_id, wave))
SELECT * FROM (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS indicator, count({c}) AS n, 100.0 * avg({c}) AS pct FROM frame" for c in _IND) + """)
ORDER BY pct DESC NULLS LAST, indicator"""

_RATES = ("count(*) AS n, 100.0 * avg(has_electricity) AS pct_electricity, 100.0 * avg(owns_phone) AS pct_phone, "
          "100.0 * avg(owns_tv) AS pct_tv, 100.0 * avg(owns_fridge) AS pct_fridge, "
          "100.0 * avg(experienced_drought) AS pct_drought")
ASSET_RATE_BY_GROUP_SQL = RATE + f"""
SELECT 'quintile' AS dimension, CAST(cons_quint AS VARCHAR) AS level, {_RATES} FROM frame WHERE cons_quint IS NOT NULL GROUP BY cons_quint
UNION ALL
SELECT 'region' AS dimension, region AS level, {_RATES} FROM frame WHERE region IS NOT NULL GROUP BY region"""

REGION_SETTLEMENT_PIVOT_SQL = with_ctes(GEO_CTE) + """
SELECT region, count(*) AS n, """ + ", ".join(
    f"avg(CASE WHEN settlement = {s} THEN cons_quint END) AS mean_s{s}" for s in range(4)) + """
FROM geo WHERE region IS NOT NULL AND cons_quint IS NOT NULL GROUP BY region"""

INDICATOR_TREND_BY_WAVE_SQL = RATE + """
SELECT wave, count(*) AS n, 100.0 * avg(has_electricity) AS pct_electricity, 100.0 * avg(owns_phone) AS pct_phone,
  100.0 * avg(experienced_drought) AS pct_drought, 100.0 * avg(experienced_illness) AS pct_illness
FROM frame GROUP BY wave ORDER BY wave"""


def _corr_sel(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return (f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) FILTER (WHERE {both}) AS n, "
            f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 "
            f"AND var_pop(CASE WHEN {both} THEN {a} END) > 0 AND var_pop(CASE WHEN {both} THEN {b} END) > 0 "
            f"THEN greatest(-1.0, least(1.0, corr(CASE WHEN {both} THEN {a} END, CASE WHEN {both} THEN {b} END))) END AS corr "
            f"FROM frame")


CORRELATION_WITH_TARGET_SQL = CORR + """
SELECT feature_a AS feature, n, corr, abs(corr) AS abs_corr FROM (""" + " UNION ALL ".join(
    _corr_sel(c, "cons_quint") for c in NUMERIC_CORR if c != "cons_quint") + """)
ORDER BY abs_corr DESC NULLS LAST, feature"""

CORRELATION_MATRIX_SQL = CORR + " " + " UNION ALL ".join(_corr_sel(a, b) for a in NUMERIC_CORR for b in NUMERIC_CORR)

HISTOGRAM_BY_QUINTILE_SQL = with_ctes(GEO_CTE) + """,
base AS (SELECT cons_quint, hh_size AS x FROM geo WHERE cons_quint IS NOT NULL AND hh_size IS NOT NULL),
st AS (SELECT cons_quint, min(x) AS lo, max(x) AS hi, count(*) AS n_group,
         CASE WHEN max(x) > min(x) THEN (max(x) - min(x)) / 25 ELSE 1.0 END AS width FROM base GROUP BY cons_quint),
j AS (SELECT b.cons_quint, b.x, s.lo, s.hi, s.width, CAST(floor((b.x - s.lo) / s.width) AS INTEGER) AS raw
      FROM base b JOIN st s USING (cons_quint)),
binned AS (SELECT cons_quint,
    CASE WHEN hi <= lo THEN 0 ELSE least(greatest(
      CASE WHEN x < lo + raw * width THEN raw - 1 WHEN x >= lo + (raw + 1) * width THEN raw + 1 ELSE raw END, 0), 24) END AS bin
    FROM j),
counts AS (SELECT cons_quint, bin, count(*) AS n FROM binned GROUP BY cons_quint, bin),
grid AS (SELECT s.*, CAST(g.bin AS INTEGER) AS bin FROM st s, range(0, 25) g(bin))
SELECT g.cons_quint, g.bin, g.lo + g.bin * g.width AS bin_lo, g.lo + (g.bin + 1) * g.width AS bin_hi,
  coalesce(c.n, 0) AS n, coalesce(c.n, 0) / (g.n_group * g.width) AS density
FROM grid g LEFT JOIN counts c USING (cons_quint, bin)"""

BOXPLOT_STATS_BY_QUINTILE_SQL = with_ctes(GEO_CTE) + """,
base AS (SELECT cons_quint, hh_size AS x FROM geo WHERE cons_quint IS NOT NULL AND hh_size IS NOT NULL),
q AS (SELECT cons_quint, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
        quantile_cont(x, 0.75) AS q3 FROM base GROUP BY cons_quint)
SELECT q.cons_quint, q.n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
  min(CASE WHEN b.x >= q.q1 - 1.5 * (q.q3 - q.q1) THEN b.x END) AS whisker_lo,
  max(CASE WHEN b.x <= q.q3 + 1.5 * (q.q3 - q.q1) THEN b.x END) AS whisker_hi,
  count(*) FILTER (WHERE b.x < q.q1 - 1.5 * (q.q3 - q.q1) OR b.x > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM base b JOIN q USING (cons_quint) GROUP BY q.cons_quint, q.n, q.q1, q.median, q.q3"""

_HEAD_FEATS = ["region", "settlement", "zone_id", "hh_size", "adulteq", "survey_weight", "household_id_w1"] + _HOUSING_COLS
DATASET_HEADLINE_SQL = with_ctes(GEO_CTE, HOUSING_CTE) + """,
frame AS (SELECT * FROM geo LEFT JOIN housing USING (household_id, wave))
SELECT count(*) AS n_rows, count(DISTINCT wave) AS n_waves, count(DISTINCT region) AS n_regions,
  """ + str(len(_HEAD_FEATS)) + """ AS n_features,
  CAST(""" + " + ".join(f"count(*) - count({c})" for c in _HEAD_FEATS) + """ AS BIGINT) AS null_cells,
  count(cons_quint) AS labelled
FROM frame"""

CLASS_BALANCE_SQL = with_ctes(GEO_CTE) + """
SELECT cons_quint, n, pct, min(pct) OVER () AS min_pct, min(pct) OVER () < 15 AS imbalanced
FROM (SELECT cons_quint, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct
      FROM geo WHERE cons_quint IS NOT NULL GROUP BY cons_quint) t"""

MEDIAN_BY_QUINTILE_SQL = with_ctes(GEO_CTE, HOUSING_CTE) + """
SELECT cons_quint, count(*) AS n, quantile_cont(hh_size, 0.5) AS hh_size, quantile_cont(adulteq, 0.5) AS adulteq,
  quantile_cont(rooms, 0.5) AS rooms, quantile_cont(asset_count, 0.5) AS asset_count
FROM geo JOIN housing USING (household_id, wave) WHERE cons_quint IS NOT NULL GROUP BY cons_quint ORDER BY cons_quint"""
