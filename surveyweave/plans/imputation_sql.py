"""Reference SQL (DuckDB dialect) for the imputation queries."""

from .assembly_sql import ENTERPRISE_CTE, GEO_CTE, HEAD_CTE, HOUSING_CTE, LABOUR_CTE, SCORE_CTE, SHOCKS_CTE, with_ctes

_C = ["hh_size", "adulteq", "rooms", "head_age", "head_edu_level", "hh_avg_weeks_worked"]
CONT = with_ctes(GEO_CTE, HOUSING_CTE, HEAD_CTE, LABOUR_CTE) + """,
frame AS (SELECT household_id, wave, """ + ", ".join(_C) + """ FROM geo LEFT JOIN housing USING (household_id, wave)
  LEFT JOIN head USING (household_id, wave) LEFT JOIN labour USING (household_id, wave))"""

MEDIAN_IMPUTE_SQL = CONT + """,
st AS (SELECT """ + ", ".join(f"quantile_cont({c}, 0.5) AS m_{c}" for c in _C) + """ FROM frame)
SELECT household_id, wave, """ + ", ".join(f"coalesce(CAST({c} AS DOUBLE), m_{c}) AS {c}" for c in _C) + " FROM frame, st"

MEAN_IMPUTE_SQL = CONT + """,
st AS (SELECT """ + ", ".join(f"avg({c}) AS m_{c}" for c in _C) + """ FROM frame)
SELECT household_id, wave, """ + ", ".join(f"coalesce(CAST({c} AS DOUBLE), m_{c}) AS {c}" for c in _C) + " FROM frame, st"

_O = ["roof", "wall", "floor", "water", "toilet", "fuel"]


def _mode(c: str, group: str | None) -> str:
    g = f"{group}, " if group else ""
    part = f"PARTITION BY {group} " if group else ""
    return (f"SELECT {g}{c} AS v FROM (SELECT {g}{c}, row_number() OVER ({part}ORDER BY count(*) DESC, {c}) AS rn "
            f"FROM frame WHERE {c} IS NOT NULL GROUP BY {g}{c}) t WHERE rn = 1")


MODE_IMPUTE_SQL = with_ctes(GEO_CTE, HOUSING_CTE) + """,
frame AS (SELECT household_id, wave, settlement, """ + ", ".join(_O) + """ FROM geo JOIN housing USING (household_id, wave)),
""" + ",\n".join(f"g_{c} AS ({_mode(c, 'settlement')}), o_{c} AS ({_mode(c, None)}), "
                 f"m_{c} AS (SELECT quantile_cont({c}, 0.5) AS v FROM frame)" for c in _O) + """
SELECT household_id, wave, """ + ", ".join(
    f"coalesce({c}, (SELECT v FROM g_{c} WHERE g_{c}.settlement IS NOT DISTINCT FROM f.settlement), "
    f"(SELECT v FROM o_{c}), (SELECT v FROM m_{c})) AS {c}" for c in _O) + " FROM frame f"

_COV = ["owns_phone", "owns_tv", "owns_fridge", "has_electricity", "hh_any_wage_earner", "hh_n_workers",
        "has_nonfarm_enterprise", "enterprise_asset_count", "experienced_drought", "experienced_illness",
        "experienced_death", "experienced_crop_loss", "n_shocks"]
CONSTANT_IMPUTE_SQL = with_ctes(GEO_CTE, HOUSING_CTE, LABOUR_CTE, ENTERPRISE_CTE, SHOCKS_CTE) + """
SELECT household_id, wave, """ + ", ".join(f"coalesce(CAST({c} AS DOUBLE), 0.0) AS {c}" for c in _COV) + """
FROM geo LEFT JOIN housing USING (household_id, wave) LEFT JOIN labour USING (household_id, wave)
  LEFT JOIN enterprise USING (household_id, wave) LEFT JOIN shocks USING (household_id, wave)"""

NEIGH = with_ctes(GEO_CTE, HOUSING_CTE, SCORE_CTE.replace("housing_rows AS", "housing_rows2 AS")
                  .replace("FROM housing_rows", "FROM housing_rows2"), HEAD_CTE) + """,
frame AS (SELECT * FROM geo LEFT JOIN housing USING (household_id, wave) LEFT JOIN score USING (household_id, wave)
  LEFT JOIN head USING (household_id, wave))"""

GROUP_MEDIAN_IMPUTE_SQL = NEIGH + """,
g1 AS (SELECT wave, region, quantile_cont(head_age, 0.5) AS v FROM frame
       WHERE head_age IS NOT NULL AND region IS NOT NULL GROUP BY wave, region),
l1 AS (SELECT f.household_id, f.wave, coalesce(f.head_age, g1.v) AS x FROM frame f LEFT JOIN g1
       ON f.wave = g1.wave AND f.region = g1.region),
g2 AS (SELECT wave, quantile_cont(x, 0.5) AS v FROM l1 WHERE x IS NOT NULL GROUP BY wave),
l2 AS (SELECT l1.household_id, l1.wave, coalesce(l1.x, g2.v) AS x FROM l1 LEFT JOIN g2 USING (wave)),
g3 AS (SELECT quantile_cont(x, 0.5) AS v FROM l2)
SELECT household_id, wave, coalesce(x, (SELECT v FROM g3)) AS value FROM l2"""

_F = ["has_electricity", "enterprise_asset_count", "has_nonfarm_enterprise"]
FLAG_AND_FILL_SQL = with_ctes(GEO_CTE, HOUSING_CTE, ENTERPRISE_CTE) + """,
frame AS (SELECT * FROM geo LEFT JOIN housing USING (household_id, wave) LEFT JOIN enterprise USING (household_id, wave))
SELECT household_id, wave, """ + ", ".join(
    f"coalesce(CAST({c} AS DOUBLE), 0.0) AS {c}, CAST({c} IS NULL AS INTEGER) AS {c}_was_missing" for c in _F) + " FROM frame"

_D = ["head_age", "head_age_sq", "head_edu_level", "rooms", "housing_score", "hh_n_workers"]
WAVE_GAP_DONOR_FILL_SQL = NEIGH.replace("LEFT JOIN head USING (household_id, wave))",
                                        "LEFT JOIN head USING (household_id, wave) LEFT JOIN labour USING (household_id, wave))"
                                        ).replace(HEAD_CTE, HEAD_CTE + "," + LABOUR_CTE) + """,
dg AS (SELECT region, settlement, """ + ", ".join(f"quantile_cont({c}, 0.5) AS g_{c}" for c in _D) + """
       FROM frame WHERE wave IN (1, 3) AND region IS NOT NULL AND settlement IS NOT NULL GROUP BY region, settlement),
dall AS (SELECT """ + ", ".join(f"quantile_cont({c}, 0.5) AS o_{c}" for c in _D) + """ FROM frame WHERE wave IN (1, 3))
SELECT f.household_id, f.wave,
  CASE WHEN f.wave = 2 THEN coalesce(f.hh_avg_weeks_worked, 0.0) ELSE f.hh_avg_weeks_worked END AS hh_avg_weeks_worked, """ + ", ".join(
    f"CASE WHEN f.wave = 2 THEN coalesce(CAST(f.{c} AS DOUBLE), dg.g_{c}, dall.o_{c}) ELSE CAST(f.{c} AS DOUBLE) END AS {c}"
    for c in _D) + """
FROM frame f LEFT JOIN dg ON f.region = dg.region AND f.settlement = dg.settlement CROSS JOIN dall"""

FORWARD_FILL_PANEL_SQL = with_ctes(GEO_CTE, HOUSING_CTE) + """,
frame AS (SELECT household_id, wave, CASE WHEN wave = 2 AND household_id_w1 IS NOT NULL THEN household_id_w1
                                          ELSE household_id END AS panel_id, rooms, floor, toilet
          FROM geo LEFT JOIN housing USING (household_id, wave)),
pw AS (SELECT panel_id, wave, """ + ", ".join(
    f"arg_max({c}, household_id) FILTER (WHERE {c} IS NOT NULL) AS v_{c}" for c in ["rooms", "floor", "toilet"]) + """
       FROM frame GROUP BY panel_id, wave),
carry AS (SELECT panel_id, wave, """ + ", ".join(
    f"last(v_{c} IGNORE NULLS) OVER (PARTITION BY panel_id ORDER BY wave ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS c_{c}"
    for c in ["rooms", "floor", "toilet"]) + """ FROM pw)
SELECT household_id, wave, panel_id, """ + ", ".join(f"coalesce({c}, c_{c}) AS {c}" for c in ["rooms", "floor", "toilet"]) + """
FROM frame LEFT JOIN carry USING (panel_id, wave)"""

INTERPOLATE_REGION_SERIES_SQL = with_ctes(GEO_CTE, HOUSING_CTE) + """,
s AS (SELECT region, wave, avg(has_electricity) AS raw, row_number() OVER (PARTITION BY region ORDER BY wave) AS pos
      FROM geo JOIN housing USING (household_id, wave) WHERE region IS NOT NULL GROUP BY region, wave),
t AS (SELECT *, last(raw IGNORE NULLS) OVER (PARTITION BY region ORDER BY wave ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
        last(CASE WHEN raw IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY region ORDER BY wave ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pp,
        first(raw IGNORE NULLS) OVER (PARTITION BY region ORDER BY wave ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv,
        first(CASE WHEN raw IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY region ORDER BY wave ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS np
      FROM s)
SELECT region, wave, raw, CASE WHEN raw IS NOT NULL THEN raw
  WHEN pv IS NOT NULL AND nv IS NOT NULL THEN pv + (nv - pv) * (pos - pp) / (np - pp)
  WHEN pv IS NOT NULL THEN pv END AS filled FROM t"""
