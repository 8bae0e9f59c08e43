"""Reference SQL (DuckDB dialect) for the evaluation, regional and test queries."""

from .assembly_sql import ENTERPRISE_CTE, GEO_CTE, HEAD_CTE, HOUSING_CTE, LABOUR_CTE, SCORE_CTE, SHOCKS_CTE, with_ctes

PAIRS = with_ctes(GEO_CTE) + """,
pairs AS (
  SELECT l.household_id, l.wave, l.region, l.cons_quint AS y, e.cons_quint AS pred
  FROM geo l JOIN geo e ON e.household_id = CASE WHEN l.wave = 2 THEN l.household_id_w1 ELSE l.household_id END
                       AND e.wave = CASE WHEN l.wave = 2 THEN 1 ELSE 4 END
  WHERE l.wave IN (2, 5) AND l.cons_quint IS NOT NULL AND e.cons_quint IS NOT NULL),
conf AS (SELECT y, pred, count(*) AS n FROM pairs GROUP BY y, pred)"""

_PER_CLASS = """
cls AS (SELECT y AS c FROM conf UNION SELECT pred FROM conf),
pc AS (SELECT c, coalesce((SELECT sum(n) FROM conf WHERE y = c), 0) AS n_true,
              coalesce((SELECT sum(n) FROM conf WHERE pred = c), 0) AS n_pred,
              coalesce((SELECT sum(n) FROM conf WHERE y = c AND pred = c), 0) AS tp FROM cls),
pc2 AS (SELECT *, CASE WHEN n_pred > 0 THEN tp / n_pred ELSE 0 END AS p, CASE WHEN n_true > 0 THEN tp / n_true ELSE 0 END AS r FROM pc),
pc3 AS (SELECT *, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END AS f1 FROM pc2)"""

CLASSIFICATION_METRICS_SQL = PAIRS + "," + _PER_CLASS + """
SELECT CAST(sum(n_true) AS BIGINT) AS n, sum(tp) / sum(n_true) AS accuracy, sum(p * n_true) / sum(n_true) AS precision_w,
  sum(r * n_true) / sum(n_true) AS recall_w, sum(f1 * n_true) / sum(n_true) AS f1_w, avg(f1) AS f1_macro FROM pc3"""

CLASSIFICATION_REPORT_SQL = PAIRS + "," + _PER_CLASS.replace(
    "cls AS (SELECT y AS c FROM conf UNION SELECT pred FROM conf)", "cls AS (SELECT range::INT AS c FROM range(1, 6))") + """,
t AS (SELECT sum(n_true) AS n, sum(tp) AS tp, avg(p) AS mp, avg(r) AS mr, avg(f1) AS mf,
        sum(p * n_true) AS wp, sum(r * n_true) AS wr, sum(f1 * n_true) AS wf FROM pc3)
SELECT label, precision, recall, f1, support FROM (
  SELECT CAST(c AS VARCHAR) AS label, p AS precision, r AS recall, f1, CAST(n_true AS BIGINT) AS support, c AS o FROM pc3
  UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n > 0 THEN tp / n ELSE 0 END, CAST(n AS BIGINT), 100 FROM t
  UNION ALL SELECT 'macro avg', mp, mr, mf, CAST(n AS BIGINT), 101 FROM t
  UNION ALL SELECT 'weighted avg', CASE WHEN n > 0 THEN wp / n ELSE 0 END, CASE WHEN n > 0 THEN wr / n ELSE 0 END,
                   CASE WHEN n > 0 THEN wf / n ELSE 0 END, CAST(n AS BIGINT), 102 FROM t) ORDER BY o"""

CONFUSION_MATRIX_SQL = PAIRS + """,
grid AS (SELECT a.range::INT AS y, b.range::INT AS pred FROM range(1, 6) a, range(1, 6) b),
g AS (SELECT grid.y, grid.pred, coalesce(conf.n, 0) AS n FROM grid LEFT JOIN conf USING (y, pred))
SELECT y, pred, CAST(n AS BIGINT) AS n, CASE WHEN sum(n) OVER (PARTITION BY y) > 0
  THEN 100.0 * n / sum(n) OVER (PARTITION BY y) ELSE 0 END AS row_pct FROM g"""

ROC_AUC_ONE_VS_REST_SQL = PAIRS + """,
sc AS (SELECT c.range::INT AS class, p.y, -abs(p.pred - c.range) AS s FROM pairs p, range(1, 6) c),
per AS (SELECT cl.range::INT AS class,
   (SELECT count(*) FROM sc WHERE sc.class = cl.range AND y = class) AS n_pos,
   (SELECT count(*) FROM sc WHERE sc.class = cl.range AND y <> class) AS n_neg,
   (SELECT sum(CASE WHEN a.s > b.s THEN 1.0 WHEN a.s = b.s THEN 0.5 ELSE 0 END)
      FROM sc a JOIN sc b ON a.class = b.class WHERE a.class = cl.range AND a.y = a.class AND b.y <> b.class) AS u
   FROM range(1, 6) cl),
per2 AS (SELECT class, CAST(n_pos AS BIGINT) AS n_pos, CAST(n_neg AS BIGINT) AS n_neg,
   CASE WHEN n_pos > 0 AND n_neg > 0 THEN u / (n_pos * n_neg) END AS auc FROM per)
SELECT * FROM per2 UNION ALL SELECT 0, CAST(sum(n_pos) AS BIGINT), CAST(sum(n_neg) AS BIGINT), avg(auc) FROM per2"""

ORDINAL_ERROR_METRICS_SQL = PAIRS + """
SELECT count(*) AS n, avg(abs(pred - y)) AS mae, sqrt(avg((pred - y) * (pred - y))) AS rmse,
  CASE WHEN var_pop(y) * count(*) > 0 THEN 1 - sum((pred - y) * (pred - y)) / (var_pop(y) * count(*)) END AS r2 FROM pairs"""

_REGIONAL = PAIRS + """,
rconf AS (SELECT region, y, pred, count(*) AS n FROM pairs WHERE region IS NOT NULL GROUP BY region, y, pred),
rcls AS (SELECT region, y AS c FROM rconf UNION SELECT region, pred FROM rconf),
rpc AS (SELECT k.region, k.c,
   coalesce((SELECT sum(n) FROM rconf f WHERE f.region = k.region AND f.y = k.c), 0) AS n_true,
   coalesce((SELECT sum(n) FROM rconf f WHERE f.region = k.region AND f.pred = k.c), 0) AS n_pred,
   coalesce((SELECT sum(n) FROM rconf f WHERE f.region = k.region AND f.y = k.c AND f.pred = k.c), 0) AS tp FROM rcls k),
rpc2 AS (SELECT *, CASE WHEN n_pred > 0 THEN tp / n_pred ELSE 0 END AS p, CASE WHEN n_true > 0 THEN tp / n_true ELSE 0 END AS r FROM rpc),
rpc3 AS (SELECT *, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END AS f1 FROM rpc2),
rm AS (SELECT region, sum(n_true) AS n, sum(tp) / sum(n_true) AS accuracy, sum(f1 * n_true) / sum(n_true) AS weighted_f1
       FROM rpc3 GROUP BY region),
rs AS (SELECT region, avg(pred) AS mean_pred_quintile, 100.0 * avg(CAST(pred = 1 AS DOUBLE)) AS pct_q1_poorest,
         100.0 * avg(CAST(pred = 5 AS DOUBLE)) AS pct_q5_wealthiest FROM pairs WHERE region IS NOT NULL GROUP BY region),
ranking AS (SELECT rm.region, CAST(rm.n AS BIGINT) AS n_households, accuracy, weighted_f1, mean_pred_quintile,
   CAST(floor(rank() OVER (ORDER BY mean_pred_quintile DESC) + (count(*) OVER (PARTITION BY mean_pred_quintile) - 1) / 2.0) AS INTEGER) AS wealth_rank,
   pct_q1_poorest, pct_q5_wealthiest FROM rm JOIN rs USING (region))"""

REGIONAL_RANKING_SQL = _REGIONAL + " SELECT * FROM ranking"

REGION_PAIR_GAPS_SQL = _REGIONAL + """
SELECT a.region AS region_a, b.region AS region_b, a.mean_pred_quintile - b.mean_pred_quintile AS gap,
  CASE WHEN a.mean_pred_quintile > b.mean_pred_quintile THEN a.region
       WHEN a.mean_pred_quintile < b.mean_pred_quintile THEN b.region ELSE 'tie' END AS winner
FROM ranking a JOIN ranking b ON a.region <> b.region"""

COMPARE_TWO_REGIONS_SQL = PAIRS + """,
s AS (SELECT region, avg(pred) AS mean_quintile, 100.0 * avg(CAST(pred = 1 AS DOUBLE)) AS pct_q1,
        100.0 * avg(CAST(pred = 5 AS DOUBLE)) AS pct_q5, CAST(count(*) AS DOUBLE) AS n_households
      FROM pairs WHERE region IN ('CAPITAL CITY', 'GREAT RIFT') GROUP BY region),
l AS (UNPIVOT s ON mean_quintile, pct_q1, pct_q5, n_households INTO NAME metric VALUE value)
SELECT metric, max(CASE WHEN region = 'CAPITAL CITY' THEN value END) AS value_a,
  max(CASE WHEN region = 'GREAT RIFT' THEN value END) AS value_b,
  max(CASE WHEN region = 'CAPITAL CITY' THEN value END) - max(CASE WHEN region = 'GREAT RIFT' THEN value END) AS diff
FROM l GROUP BY metric"""

HEUR = with_ctes(GEO_CTE, HOUSING_CTE, SCORE_CTE.replace("housing_rows AS", "housing_rows2 AS")
                 .replace("FROM housing_rows", "FROM housing_rows2"), HEAD_CTE, LABOUR_CTE, ENTERPRISE_CTE,
                 SHOCKS_CTE) + """,
hf AS (SELECT * FROM geo LEFT JOIN housing USING (household_id, wave) LEFT JOIN score USING (household_id, wave)
  LEFT JOIN head USING (household_id, wave) LEFT JOIN labour USING (household_id, wave)
  LEFT JOIN enterprise USING (household_id, wave) LEFT JOIN shocks USING (household_id, wave)),
hs AS (SELECT household_id, wave,
  2.5 * coalesce(housing_score, 0) + 0.4 * (coalesce(owns_phone, 0) + 2 * coalesce(owns_tv, 0) + 3 * coalesce(owns_fridge, 0))
  + 0.6 * coalesce(has_electricity, 0) + 0.25 * coalesce(head_edu_level - 1, 0) + 0.4 * coalesce(hh_any_wage_earner, 0)
  + 0.3 * coalesce(has_nonfarm_enterprise, 0) + 0.5 * CAST(coalesce(settlement = 0, false) AS DOUBLE)
  + 0.8 * CAST(EXISTS (SELECT 1 FROM region_codes r WHERE r.region_name = hf.region AND r.is_capital = 1) AS DOUBLE)
  - 0.3 * coalesce(experienced_crop_loss, 0) - 0.2 * coalesce(experienced_drought, 0)
  - coalesce(greatest(0, 0.05 * (hh_size - 5)), 0) AS score FROM hf)"""

HEURISTIC_SCORE_SQL = HEUR + """
SELECT household_id, wave, score, CAST(round_even(least(greatest(1.6 * score, 1), 5), 0) AS INTEGER) AS pred_quintile FROM hs"""

KRUSKAL_WALLIS_TEST_SQL = with_ctes(GEO_CTE) + """,
b AS (SELECT hh_size AS v, cons_quint AS g FROM geo WHERE cons_quint IS NOT NULL AND hh_size IS NOT NULL),
rk AS (SELECT v, g, rank() OVER (ORDER BY v) + (count(*) OVER (PARTITION BY v) - 1) / 2.0 AS r FROM b),
per AS (SELECT g, count(*) AS n, sum(r) AS rs FROM rk GROUP BY g),
tot AS (SELECT sum(n) AS N, count(*) AS groups, sum(rs * rs / n) AS s FROM per),
ties AS (SELECT sum(t * t * t - t) AS tie FROM (SELECT count(*) AS t FROM b GROUP BY v))
SELECT CAST(N AS BIGINT) AS n, CAST(groups AS INTEGER) AS groups,
  (12.0 / (N * (N + 1)) * s - 3 * (N + 1)) / (1 - tie / (N * N * N - N)) AS h, CAST(groups - 1 AS INTEGER) AS dof
FROM tot, ties"""

MANN_WHITNEY_TEST_SQL = with_ctes(GEO_CTE, HOUSING_CTE) + """,
b AS (SELECT rooms AS v, CAST(settlement <> 1 AS INTEGER) AS g FROM geo JOIN housing USING (household_id, wave) WHERE rooms IS NOT NULL),
rk AS (SELECT v, g, rank() OVER (ORDER BY v) + (count(*) OVER (PARTITION BY v) - 1) / 2.0 AS r FROM b),
a AS (SELECT CAST(count(*) FILTER (WHERE g = 1) AS DOUBLE) AS n1, CAST(count(*) FILTER (WHERE g = 0) AS DOUBLE) AS n2,
        sum(r) FILTER (WHERE g = 1) AS r1 FROM rk),
ties AS (SELECT sum(t * t * t - t) AS tie FROM (SELECT count(*) AS t FROM b GROUP BY v)),
z AS (SELECT n1, n2, r1 - n1 * (n1 + 1) / 2 AS u1,
        sqrt(n1 * n2 / 12.0 * ((n1 + n2 + 1) - tie / ((n1 + n2) * (n1 + n2 - 1)))) AS sigma FROM a, ties)
SELECT CAST(n1 AS BIGINT) AS n1, CAST(n2 AS BIGINT) AS n2, u1, (u1 - n1 * n2 / 2 - 0.5) / sigma AS z FROM z"""

CHI_SQUARE_TEST_SQL = with_ctes(GEO_CTE) + """,
o AS (SELECT settlement AS r, cons_quint AS c, count(*) AS o FROM geo WHERE cons_quint IS NOT NULL GROUP BY 1, 2),
rt AS (SELECT r, sum(o) AS rt FROM o GROUP BY r), ct AS (SELECT c, sum(o) AS ct FROM o GROUP BY c),
d AS (SELECT sum(o) AS N, count(DISTINCT r) AS nr, count(DISTINCT c) AS nc FROM o),
cells AS (SELECT rt.r, ct.c, rt.rt, ct.ct, d.N, d.nr, d.nc, coalesce(o.o, 0) AS o
          FROM rt CROSS JOIN ct CROSS JOIN d LEFT JOIN o ON o.r = rt.r AND o.c = ct.c)
SELECT CAST(N AS BIGINT) AS n, sum(power(CASE WHEN (nr - 1) * (nc - 1) = 1 THEN greatest(abs(o - rt * ct / N) - 0.5, 0)
                                    ELSE abs(o - rt * ct / N) END, 2) / (rt * ct / N)) AS chi2,
  CAST((nr - 1) * (nc - 1) AS INTEGER) AS dof FROM cells GROUP BY N, nr, nc"""
