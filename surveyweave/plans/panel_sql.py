"""Reference SQL (DuckDB dialect) for panel loss, shocks and weighted regional estimates."""

from .assembly_sql import GEO_CTE, SHOCKS_CTE, with_ctes

VISITS_CTE = """
visits AS (
  SELECT 1 AS base_wave, household_id_w1 AS base_id, * FROM geo WHERE wave = 2 AND household_id_w1 IS NOT NULL
  UNION ALL SELECT 4, household_id, * FROM geo WHERE wave = 5)"""

PANEL_ATTRITION_SQL = with_ctes(GEO_CTE, VISITS_CTE) + """
SELECT wave AS base_wave, region, count(*) AS n_households, count(*) FILTER (seen) AS n_followed,
  100.0 * count(*) FILTER (NOT seen) / count(*) AS pct_lost,
  avg(cons_quint) FILTER (seen) AS quintile_followed, avg(cons_quint) FILTER (NOT seen) AS quintile_lost
FROM (SELECT g.*, EXISTS (SELECT 1 FROM visits v WHERE v.base_wave = g.wave AND v.base_id = g.household_id) AS seen
      FROM geo g WHERE g.wave IN (1, 4))
GROUP BY wave, region"""

SHOCK_QUINTILE_CHANGE_SQL = with_ctes(GEO_CTE, VISITS_CTE, SHOCKS_CTE) + """,
pairs AS (
  SELECT v.wave, v.cons_quint - g.cons_quint AS change, s.*  EXCLUDE (wave, household_id)
  FROM visits v JOIN geo g ON g.wave = v.base_wave AND g.household_id = v.base_id
  JOIN shocks s ON s.household_id = v.household_id AND s.wave = v.wave
  WHERE v.cons_quint IS NOT NULL AND g.cons_quint IS NOT NULL),
kinds AS (
  SELECT wave, change, 'drought' AS shock, experienced_drought = 1 AS hit FROM pairs
  UNION ALL SELECT wave, change, 'illness', experienced_illness = 1 FROM pairs
  UNION ALL SELECT wave, change, 'death', experienced_death = 1 FROM pairs
  UNION ALL SELECT wave, change, 'crop_loss', experienced_crop_loss = 1 FROM pairs
  UNION ALL SELECT wave, change, 'any', n_shocks > 0 FROM pairs)
SELECT w.wave, s.shock, count(*) FILTER (hit) AS n_hit, count(*) FILTER (NOT hit) AS n_spared,
  avg(change) FILTER (hit) AS change_hit, avg(change) FILTER (NOT hit) AS change_spared,
  avg(change) FILTER (hit) - avg(change) FILTER (NOT hit) AS gap
FROM (VALUES (2), (5)) w(wave) CROSS JOIN (VALUES ('drought'), ('illness'), ('death'), ('crop_loss'), ('any')) s(shock)
LEFT JOIN kinds k ON k.wave = w.wave AND k.shock = s.shock
GROUP BY w.wave, s.shock"""

WEIGHTED_REGIONAL_PROFILE_SQL = with_ctes(GEO_CTE) + """,
rows AS (
  SELECT g.wave, g.region, g.cons_quint AS y, g.survey_weight AS w, coalesce(trim(c.ea_id), '') AS area
  FROM geo g JOIN cover c USING (household_id, wave)
  WHERE g.region IS NOT NULL AND g.cons_quint IS NOT NULL AND g.survey_weight > 0),
total AS (
  SELECT wave, region, count(*) AS n_households, sum(w) AS population, sum(w * y) / sum(w) AS mean_quintile,
    100.0 * coalesce(sum(w) FILTER (y = 1), 0) / sum(w) AS pct_poorest,
    100.0 * coalesce(sum(w) FILTER (y = 5), 0) / sum(w) AS pct_wealthiest
  FROM rows GROUP BY wave, region),
areas AS (
  SELECT wave, region, area, sum(w * (y - mean_quintile)) AS t FROM rows JOIN total USING (wave, region) GROUP BY ALL),
spread AS (
  SELECT wave, region, CASE WHEN count(*) > 1 THEN sqrt(count(*) / (count(*) - 1) * sum(t * t)) END AS e FROM areas GROUP BY ALL)
SELECT wave, region, n_households, population, mean_quintile, e / population AS se_mean, pct_poorest, pct_wealthiest,
  row_number() OVER (PARTITION BY wave ORDER BY round(mean_quintile, 3) DESC, region) AS wealth_rank,
  CASE WHEN round(mean_quintile, 3) >= 4 THEN 'q5' WHEN round(mean_quintile, 3) >= 3.2 THEN 'q4'
       WHEN round(mean_quintile, 3) >= 2.5 THEN 'q3' WHEN round(mean_quintile, 3) >= 1.8 THEN 'q2' ELSE 'q1' END AS band
FROM total JOIN spread USING (wave, region)"""
