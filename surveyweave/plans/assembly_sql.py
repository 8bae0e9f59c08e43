"""Reference SQL (DuckDB dialect) stating what the assembly queries return.

The section tables are expected as views under their own names.  Tests run
each statement next to the Spark query and compare the rows.  Shared common
table expressions are composed into one statement per query.
"""

COVER_CTE = """
cover AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT c.* REPLACE (trim(c.household_id) AS household_id),
           row_number() OVER (PARTITION BY trim(c.household_id), c.wave ORDER BY c.upload_ts DESC) AS rn
    FROM hh_consumption c WHERE c.wave BETWEEN 1 AND 5) t
  WHERE rn = 1)"""

GEO_CTE = COVER_CTE + """,
geo AS (
  SELECT c.household_id, c.wave,
    CASE WHEN c.wave IN (1, 2, 3) THEN rc.region_name ELSE upper(trim(c.saq01)) END AS region,
    CAST(CASE WHEN c.wave IN (1, 2, 3) THEN coalesce(c.rural, 1)
              WHEN upper(trim(c.saq14)) = 'RURAL' THEN 1 ELSE 0 END AS INTEGER) AS settlement,
    CASE WHEN trim(c.ea_id) IS NULL OR trim(c.ea_id) = '' THEN substr(c.household_id, 1, 4)
         WHEN length(trim(c.ea_id)) <= 11 THEN substr(trim(c.ea_id), 1, 4)
         ELSE substr(trim(c.ea_id), 1, 5) END AS zone_id,
    c.hh_size, c.adulteq,
    CASE WHEN c.wave IN (1, 2) THEN c.pw WHEN c.wave = 3 THEN c.pw_w3
         WHEN c.wave = 4 THEN c.pw_w4 WHEN c.wave = 5 THEN c.pw_w5 END AS survey_weight,
    c.cons_quint,
    nullif(trim(c.household_id_w1), '') AS household_id_w1
  FROM cover c
  LEFT JOIN region_codes rc ON c.wave IN (1, 2, 3) AND try_cast(trim(c.saq01) AS INTEGER) = rc.region_code)"""

HEAD_CTE = """
head_rows AS (
  SELECT trim(household_id) AS household_id, wave, individual_id,
    CAST(CASE WHEN wave IN (1, 2, 3) THEN CASE WHEN hh_s1q03 IS NULL THEN NULL WHEN hh_s1q03 = 1 THEN 1 ELSE 0 END
              ELSE CASE WHEN s1q02 IS NULL THEN NULL WHEN starts_with(trim(s1q02), '1') THEN 1 ELSE 0 END
         END AS DOUBLE) AS head_sex,
    CAST(CASE wave WHEN 1 THEN hh_s1q04_a WHEN 2 THEN hh_s1q04 WHEN 3 THEN hh_s1q04a ELSE s1q03a END AS DOUBLE) AS head_age,
    CAST(CASE WHEN wave IN (1, 2, 3) THEN hh_s1q07
              ELSE CASE WHEN s1q07 IS NULL THEN NULL WHEN starts_with(trim(s1q07), '1') THEN 1 ELSE 0 END
         END AS DOUBLE) AS head_edu_level
  FROM hh_roster
  WHERE (wave IN (1, 2, 3) AND hh_s1q02 = 1) OR (wave IN (4, 5) AND starts_with(trim(s1q01), '1.'))),
head AS (
  SELECT household_id, wave, head_sex, head_age, head_age * head_age AS head_age_sq,
    CASE WHEN head_sex = 0.0 THEN 1.0 ELSE 0.0 END AS is_female_headed,
    head_edu_level,
    CASE WHEN wave IN (1, 2, 3) THEN CASE WHEN head_edu_level IS NULL THEN NULL
                                          WHEN head_edu_level >= 2 THEN 1.0 ELSE 0.0 END
         ELSE head_edu_level END AS head_literate
  FROM (SELECT *, row_number() OVER (PARTITION BY household_id, wave
          ORDER BY individual_id, head_sex NULLS FIRST, head_age NULLS FIRST, head_edu_level NULLS FIRST) AS rn
        FROM head_rows) t WHERE rn = 1)"""

LABOUR_CTE = """
labour AS (
  SELECT household_id, wave, CAST(max(worked) AS DOUBLE) AS hh_any_wage_earner,
    CAST(coalesce(sum(worked), 0) AS DOUBLE) AS hh_n_workers, avg(weeks) AS hh_avg_weeks_worked
  FROM (SELECT trim(household_id) AS household_id, wave,
          CASE WHEN wave IN (1, 2, 3) THEN CASE WHEN hh_s3q18 IS NULL THEN NULL WHEN hh_s3q18 = 1 THEN 1 ELSE 0 END
               WHEN wave IN (4, 5) THEN CASE WHEN s3q14 IS NULL THEN NULL WHEN starts_with(trim(s3q14), '1') THEN 1 ELSE 0 END
          END AS worked,
          CASE WHEN wave IN (1, 3) THEN hh_s3q21_a WHEN wave = 2 THEN hh_s3q21 WHEN wave IN (4, 5) THEN s3q18 END AS weeks
        FROM hh_labour) t
  GROUP BY household_id, wave)"""

ENTERPRISE_CTE = """
enterprise AS (
  SELECT household_id, wave, has_nonfarm_enterprise, enterprise_asset_count FROM (
    SELECT *, row_number() OVER (PARTITION BY household_id, wave
             ORDER BY has_nonfarm_enterprise NULLS FIRST, enterprise_asset_count NULLS FIRST) AS rn
    FROM (SELECT trim(household_id) AS household_id, wave,
            CAST(CASE WHEN hh_s7q01 IS NULL THEN NULL WHEN hh_s7q01 = 1 THEN 1 ELSE 0 END AS DOUBLE) AS has_nonfarm_enterprise,
            CAST(coalesce(hh_s7q02_a > 0, false)::INT + coalesce(hh_s7q02_b > 0, false)::INT
               + coalesce(hh_s7q02_c > 0, false)::INT + coalesce(hh_s7q02_d > 0, false)::INT
               + coalesce(hh_s7q02_e > 0, false)::INT + coalesce(hh_s7q02_f > 0, false)::INT
               + coalesce(hh_s7q02_g > 0, false)::INT + coalesce(hh_s7q02_h > 0, false)::INT AS INTEGER)
              AS enterprise_asset_count
          FROM hh_enterprise WHERE wave IN (1, 2, 3)) r) t
  WHERE rn = 1)"""

HOUSING_ROWS_CTE = """
housing_rows AS (
  SELECT household_id, wave, rooms, roof, wall, floor, water, toilet, fuel, has_electricity,
    owns_phone, owns_tv, owns_fridge,
    CAST(coalesce(owns_phone = 1.0, false)::INT + coalesce(owns_tv = 1.0, false)::INT
       + coalesce(owns_fridge = 1.0, false)::INT AS DOUBLE) AS asset_count
  FROM (SELECT trim(household_id) AS household_id, wave,
      CASE WHEN wave IN (1, 2, 3) THEN hh_s9q02_a WHEN wave IN (4, 5) THEN s8q02a END AS rooms,
      CASE WHEN wave IN (1, 2, 3) THEN hh_s9q04 END AS roof,
      CASE WHEN wave IN (1, 2, 3) THEN hh_s9q05 END AS wall,
      CASE WHEN wave IN (1, 2, 3) THEN hh_s9q06 WHEN wave IN (4, 5) THEN s8q03a END AS floor,
      CASE WHEN wave IN (1, 2, 3) THEN hh_s9q07 END AS water,
      CASE WHEN wave IN (1, 2) THEN hh_s9q08 WHEN wave = 3 THEN hh_s9q10 WHEN wave IN (4, 5) THEN s8q04 END AS toilet,
      CASE WHEN wave IN (1, 2) THEN hh_s9q10 WHEN wave = 3 THEN hh_s9q13 END AS fuel,
      CAST(CASE WHEN wave IN (1, 2) THEN CASE WHEN hh_s9q11 = 1 THEN 1 ELSE 0 END
                WHEN wave = 3 THEN NULL
                WHEN wave IN (4, 5) THEN CASE WHEN s8q06 IS NULL THEN NULL WHEN starts_with(trim(s8q06), '1') THEN 1 ELSE 0 END
           END AS DOUBLE) AS has_electricity,
      CAST(CASE WHEN hh_s9q15 IS NULL THEN NULL WHEN hh_s9q15 = 1 THEN 1 ELSE 0 END AS DOUBLE) AS owns_phone,
      CAST(CASE WHEN wave = 3 THEN CASE WHEN hh_s9q16_a IS NULL THEN NULL WHEN hh_s9q16_a = 1 THEN 1 ELSE 0 END
                ELSE CASE WHEN hh_s9q16 IS NULL THEN NULL WHEN hh_s9q16 = 1 THEN 1 ELSE 0 END END AS DOUBLE) AS owns_tv,
      CAST(CASE WHEN hh_s9q17 IS NULL THEN NULL WHEN hh_s9q17 = 1 THEN 1 ELSE 0 END AS DOUBLE) AS owns_fridge
    FROM hh_housing) r)"""

HOUSING_CTE = HOUSING_ROWS_CTE + """,
housing AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY household_id, wave ORDER BY
      rooms NULLS FIRST, roof NULLS FIRST, wall NULLS FIRST, floor NULLS FIRST, water NULLS FIRST,
      toilet NULLS FIRST, fuel NULLS FIRST, has_electricity NULLS FIRST, owns_phone NULLS FIRST,
      owns_tv NULLS FIRST, owns_fridge NULLS FIRST, asset_count NULLS FIRST) AS rn
    FROM housing_rows) t WHERE rn = 1)"""


def _part(c: str, invert: bool) -> str:
    expr = f"(r.{c} - s.min_{c}) / (s.max_{c} - s.min_{c})"
    if invert:
        expr = f"1 - {expr}"
    return f"CASE WHEN s.n_{c} > 10 AND s.max_{c} > s.min_{c} THEN {expr} END"


_ORD = ["roof", "wall", "floor", "water", "toilet", "fuel"]
_PARTS = [_part(c, c != "floor") for c in _ORD] + [
    "CASE WHEN s.n_elec > 0 THEN r.has_electricity END",
    "CASE WHEN s.n_rooms > 0 AND r.rooms IS NOT NULL THEN least(greatest(r.rooms, 1), 10) / 10 END",
    "least(r.asset_count / 3, 1)",
]
_SUM = " + ".join(f"coalesce({p}, 0)" for p in _PARTS)
_CNT = " + ".join(f"CAST(({p}) IS NOT NULL AS INT)" for p in _PARTS)

SCORE_CTE = HOUSING_ROWS_CTE + """,
wave_stats AS (
  SELECT wave, """ + ", ".join(f"min({c}) AS min_{c}, max({c}) AS max_{c}, count({c}) AS n_{c}" for c in _ORD) + """,
    count(has_electricity) AS n_elec, count(rooms) AS n_rooms
  FROM housing_rows GROUP BY wave),
score AS (
  SELECT household_id, wave, min(housing_score) AS housing_score FROM (
    SELECT r.household_id, r.wave,
      CASE WHEN (""" + _CNT + """) > 0 THEN (""" + _SUM + """) / (""" + _CNT + """) END AS housing_score
    FROM housing_rows r JOIN wave_stats s USING (wave)) t
  GROUP BY household_id, wave)"""

SHOCKS_CTE = """
shocks AS (
  SELECT household_id, wave, count(*) FILTER (WHERE affected) AS n_shocks,
    CAST(max(CASE WHEN affected AND (contains(code, '106') OR contains(code, 'DROUGHT')) THEN 1 ELSE 0 END) AS INTEGER) AS experienced_drought,
    CAST(max(CASE WHEN affected AND (contains(code, '104') OR contains(code, 'ILLNESS')) THEN 1 ELSE 0 END) AS INTEGER) AS experienced_illness,
    CAST(max(CASE WHEN affected AND (contains(code, '101') OR contains(code, 'DEATH')) THEN 1 ELSE 0 END) AS INTEGER) AS experienced_death,
    CAST(max(CASE WHEN affected AND (contains(code, '108') OR contains(code, '109') OR contains(code, 'CROP')
                   OR contains(code, 'HARVEST') OR contains(code, 'LIVESTOCK DISEASE')) THEN 1 ELSE 0 END) AS INTEGER) AS experienced_crop_loss
  FROM (SELECT trim(household_id) AS household_id, wave,
          coalesce(CASE WHEN wave IN (1, 2, 3) THEN hh_s8q01 = 1
                        WHEN wave IN (4, 5) THEN starts_with(trim(s9q01), '1') END, false) AS affected,
          CASE WHEN wave IN (1, 2, 3) THEN CAST(hh_s8q00 AS VARCHAR) WHEN wave IN (4, 5) THEN upper(shock_type) END AS code
        FROM hh_shocks) t
  GROUP BY household_id, wave)"""

DERIVED_CTE = """
derived AS (
  SELECT g.household_id, g.wave,
    CASE WHEN g.hh_size > -1 THEN ln(1 + g.hh_size) END AS log_hh_size,
    CASE WHEN g.hh_size IS NULL OR g.hh_size = 0 OR g.adulteq IS NULL THEN 0.0
         ELSE greatest(g.hh_size - g.adulteq, 0) / g.hh_size END AS dependency_ratio,
    CASE WHEN g.hh_size IS NULL OR g.hh_size = 0 THEN 0.0 ELSE coalesce(h.asset_count, 0) / g.hh_size END AS assets_per_member,
    CAST(g.wave = 5 AS INTEGER) AS post_covid,
    CAST(EXISTS (SELECT 1 FROM region_codes rc WHERE rc.region_name = g.region
                 AND rc.conflict_from_wave IS NOT NULL AND g.wave >= rc.conflict_from_wave) AS INTEGER) AS is_conflict,
    CAST(g.wave <= 3 AS INTEGER) AS has_full_housing,
    CAST(g.wave <= 3 AS INTEGER) AS has_enterprise_data
  FROM geo g LEFT JOIN housing h USING (household_id, wave))"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


LATEST_SUBMISSIONS_SQL = with_ctes(COVER_CTE) + " SELECT * FROM cover"
GEOGRAPHY_DECODE_SQL = with_ctes(GEO_CTE) + " SELECT * FROM geo"
HEAD_CHARACTERISTICS_SQL = with_ctes(HEAD_CTE) + " SELECT * FROM head"
LABOUR_ROLLUP_SQL = with_ctes(LABOUR_CTE) + " SELECT * FROM labour"
ENTERPRISE_ROLLUP_SQL = with_ctes(ENTERPRISE_CTE) + " SELECT * FROM enterprise"
HOUSING_DECODE_SQL = with_ctes(HOUSING_CTE) + " SELECT * FROM housing"
HOUSING_SCORE_SQL = with_ctes(SCORE_CTE) + " SELECT * FROM score"
SHOCK_ROLLUP_SQL = with_ctes(SHOCKS_CTE) + " SELECT * FROM shocks"
DERIVED_HOUSEHOLD_COLUMNS_SQL = with_ctes(GEO_CTE, HOUSING_CTE, DERIVED_CTE) + " SELECT * FROM derived"
LEAKAGE_GUARD_SQL = """
SELECT column_name,
  CASE WHEN reason = 'ok' THEN true ELSE false END AS allowed, reason
FROM (SELECT column_name,
        CASE WHEN lower(column_name) LIKE '%\\_cons\\_ann' ESCAPE '\\' OR lower(column_name) LIKE '%\\_cons\\_aeq' ESCAPE '\\'
                  OR contains(lower(column_name), 'totcons') THEN 'leak'
             WHEN lower(column_name) = 'cons_quint' THEN 'target'
             WHEN lower(column_name) IN ('household_id', 'household_id_w1', 'upload_ts', 'interview_ts', 'ea_id') THEN 'identifier'
             ELSE 'ok' END AS reason
      FROM (SELECT unnest(list(column_name)) AS column_name FROM (DESCRIBE hh_consumption)) d) t"""

_KEY = {"hh_roster": "trim(household_id) || '|' || CAST(wave AS VARCHAR) || '|' || individual_id",
        "hh_labour": "trim(household_id) || '|' || CAST(wave AS VARCHAR) || '|' || individual_id",
        "hh_shocks": "trim(household_id) || '|' || CAST(wave AS VARCHAR) || '|' || coalesce(CAST(hh_s8q00 AS VARCHAR), upper(trim(shock_type)), '')"}
_SECTIONS = ["hh_consumption", "hh_roster", "hh_labour", "hh_enterprise", "hh_housing", "hh_shocks"]


def _rules(t: str) -> list[tuple[str, str]]:
    r = [("blank_id", "coalesce(trim(household_id), '') = ''"), ("bad_wave", "NOT coalesce(wave IN (1, 2, 3, 4, 5), false)")]
    if t == "hh_enterprise":
        r.append(("enterprise_wave", "wave IN (4, 5)"))
    if t == "hh_consumption":
        r += [("bad_target", "cons_quint IS NOT NULL AND (cons_quint < 1 OR cons_quint > 5)"),
              ("bad_size", "hh_size IS NOT NULL AND hh_size < 1")]
    if t == "hh_housing":
        r.append(("bad_rooms", "(hh_s9q02_a IS NOT NULL AND (hh_s9q02_a < 1 OR hh_s9q02_a > 30)) OR "
                               "(s8q02a IS NOT NULL AND (s8q02a < 1 OR s8q02a > 30))"))
    if t != "hh_consumption":
        r.append(("orphan", "NOT EXISTS (SELECT 1 FROM hh_consumption c WHERE trim(c.household_id) = trim(x.household_id) "
                            "AND c.wave = x.wave)"))
    return r


VALIDATE_SECTIONS_SQL = "SELECT section, row_key, rule, count(*) AS n_rows FROM (" + " UNION ALL ".join(
    f"SELECT '{t}' AS section, {_KEY.get(t, chr(32) + 'trim(household_id) || ' + chr(39) + '|' + chr(39) + ' || CAST(wave AS VARCHAR)')} AS row_key, '{rule}' AS rule FROM {t} x WHERE {cond}"
    for t in _SECTIONS for rule, cond in _rules(t)) + ") GROUP BY section, row_key, rule"
