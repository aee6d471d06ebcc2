"""DuckDB SQL for the named queries, written independently of the Spark plans.

Each constant computes the same table as the query of the same name, over views named after the
raw tables (``climate_daily``, ``yield_history``, ``department_shapes``, ``yield_forecasts``).
The tests run both and compare. Where possible the SQL takes another route than the Spark plan
(gaps-and-islands for dry spells, joins instead of windows for winter totals).
"""

from __future__ import annotations

_WS = r"'^\s+|\s+$'"
_LIT = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _num(col: str) -> str:
    t = f"regexp_replace(CAST({col} AS VARCHAR), {_WS}, '', 'g')"
    return f"(CASE WHEN regexp_matches({t}, {_LIT}) THEN TRY_CAST({t} AS DOUBLE) END)"


def _int(col: str) -> str:
    d = _num(col)
    return f"(CASE WHEN {d} = floor({d}) THEN CAST({d} AS INTEGER) END)"


def _trim(col: str) -> str:
    return f"regexp_replace({col}, {_WS}, '', 'g')"


TYPED_YIELDS = f"""
SELECT unnamed_0, department, {_int('year')} AS year, {_num('"yield"')} AS "yield",
       {_num('area')} AS area, {_num('production')} AS production
FROM yield_history"""

COERCE_YIELD_NUMBERS = TYPED_YIELDS

RECOVER_YIELD = f"""
WITH t AS ({TYPED_YIELDS})
SELECT unnamed_0, department, year,
       CASE WHEN "yield" IS NULL AND production IS NOT NULL AND area > 0 THEN production / area ELSE "yield" END AS "yield",
       area, production,
       ("yield" IS NULL AND production IS NOT NULL AND area > 0) AS recovered
FROM t"""

RESTRICT_YIELD_TO_CLIMATE = f"""
WITH r AS ({RECOVER_YIELD})
SELECT * FROM r
WHERE {_trim('department')} IN (SELECT nom_dep FROM climate_daily WHERE scenario = 'historical')
  AND year IN (SELECT year FROM climate_daily WHERE scenario = 'historical')"""

CLEAN_YIELD_SILVER = f"""
WITH r AS ({RESTRICT_YIELD_TO_CLIMATE})
SELECT department AS nom_dep, year, "yield", area, production FROM r WHERE "yield" IS NOT NULL"""

LOAD_HISTORY = f"""
SELECT {_trim('department')} AS department, {_int('year')} AS year, {_num('"yield"')} AS "yield",
       {_num('area')} AS area, {_num('production')} AS production
FROM yield_history WHERE {_int('year')} IS NOT NULL"""

LOAD_FORECASTS = f"""
SELECT {_trim('nom_dep')} AS department, year, scenario, predicted_yield AS yield_pred
FROM yield_forecasts
WHERE nom_dep IS NOT NULL AND year IS NOT NULL AND predicted_yield IS NOT NULL AND NOT isnan(predicted_yield)"""

REGION_NAMES = """
SELECT feature_index, properties.code AS code, properties.nom AS name FROM department_shapes"""

CLIMATE_SILVER = """
WITH r AS (
  SELECT scenario, nom_dep, code_dep, year, time,
         CASE metric WHEN 'precipitation' THEN 'precip'
                     WHEN 'daily_maximum_near_surface_air_temperature' THEN 'temp_max'
                     WHEN 'near_surface_air_temperature' THEN 'temp_mean' END AS col,
         value
  FROM climate_daily
  WHERE value IS NOT NULL AND NOT isnan(value)
), w AS (
  SELECT scenario, nom_dep, code_dep, year, time,
         avg(value) FILTER (WHERE col = 'precip') AS p,
         avg(value) FILTER (WHERE col = 'temp_max') AS temp_max,
         avg(value) FILTER (WHERE col = 'temp_mean') AS temp_mean
  FROM r WHERE col IS NOT NULL
  GROUP BY ALL
)
SELECT scenario, nom_dep, code_dep, year, time,
       CASE WHEN p < 0 THEN 0.0 ELSE p END AS precip, temp_max, temp_mean
FROM w"""

SCENARIO_METRIC_GAPS = f"""
WITH s AS ({CLIMATE_SILVER})
SELECT nom_dep, CAST(count(*) AS BIGINT) AS missing_days
FROM s WHERE scenario = 'ssp2_4_5' AND temp_max IS NULL GROUP BY nom_dep"""

# Dry spells as gaps and islands: a run is a group of dry rows sharing (row number − dry row number).
DRY_SPELLS = f"""
WITH s AS ({CLIMATE_SILVER}),
o AS (
  SELECT scenario, nom_dep, year, time, coalesce(precip < 0.1, false) AS dry,
         row_number() OVER (PARTITION BY scenario, nom_dep, year ORDER BY time) AS rn
  FROM s
),
d AS (
  SELECT scenario, nom_dep, year,
         rn - row_number() OVER (PARTITION BY scenario, nom_dep, year ORDER BY time) AS island
  FROM o WHERE dry
),
runs AS (SELECT scenario, nom_dep, year, island, count(*) AS len FROM d GROUP BY ALL),
keys AS (SELECT DISTINCT scenario, nom_dep, year FROM s)
SELECT k.scenario, k.nom_dep, k.year,
       CAST(count(r.len) FILTER (WHERE r.len >= 7) AS BIGINT) AS dry_periods_count,
       CAST(coalesce(max(r.len), 0) AS BIGINT) AS max_dry_spell_days
FROM keys k LEFT JOIN runs r USING (scenario, nom_dep, year)
GROUP BY ALL"""

DRY_SPELL_RUNS = f"""
WITH s AS ({CLIMATE_SILVER}),
o AS (
  SELECT scenario, nom_dep, year, time, coalesce(precip < 0.1, false) AS dry,
         row_number() OVER (PARTITION BY scenario, nom_dep, year ORDER BY time) AS rn
  FROM s
),
d AS (
  SELECT scenario, nom_dep, year, time,
         rn - row_number() OVER (PARTITION BY scenario, nom_dep, year ORDER BY time) AS island
  FROM o WHERE dry
)
SELECT scenario, nom_dep, year, min(time) AS first_day, max(time) AS last_day, CAST(count(*) AS BIGINT) AS days
FROM d GROUP BY scenario, nom_dep, year, island HAVING count(*) >= 7"""

EXTREME_DAYS = f"""
WITH s AS ({CLIMATE_SILVER})
SELECT scenario, nom_dep, year,
       CAST(count(*) FILTER (WHERE temp_max < 273.15) AS BIGINT) AS freeze_days_count,
       CAST(count(*) FILTER (WHERE temp_max > 303.15) AS BIGINT) AS heat_days_count,
       CAST(count(*) FILTER (WHERE precip > 20.0) AS BIGINT) AS heavy_rain_days_count
FROM s GROUP BY ALL"""

WINTER_PRECIP = f"""
WITH s AS ({CLIMATE_SILVER}),
w AS (
  SELECT scenario, nom_dep, CASE WHEN month(time) >= 9 THEN year + 1 ELSE year END AS wy, precip
  FROM s WHERE month(time) IN (1, 2, 9, 10, 11, 12)
)
SELECT scenario, nom_dep, CAST(wy AS INTEGER) AS year, coalesce(sum(precip), 0.0) AS winter_precip_total
FROM w GROUP BY ALL"""


def _season(name: str, cond: str) -> str:
    return f"""
       max(temp_mean) FILTER (WHERE {cond}) AS temp_max_{name},
       avg(temp_mean) FILTER (WHERE {cond}) AS temp_mean_{name},
       min(temp_mean) FILTER (WHERE {cond}) AS temp_min_{name},
       stddev_samp(temp_mean) FILTER (WHERE {cond}) AS temp_std_{name},
       CASE WHEN count(*) FILTER (WHERE {cond}) > 0 THEN coalesce(sum(precip) FILTER (WHERE {cond}), 0.0) END
         AS total_precip_{name}"""


SEASONAL_STATS = f"""
WITH s AS ({CLIMATE_SILVER})
SELECT scenario, nom_dep, year,
       temp_max_growing, temp_max_non_growing, temp_mean_growing, temp_mean_non_growing,
       temp_min_growing, temp_min_non_growing, temp_std_growing, temp_std_non_growing,
       total_precip_growing, total_precip_non_growing
FROM (
  SELECT scenario, nom_dep, year, {_season('growing', 'month(time) BETWEEN 3 AND 7')},
         {_season('non_growing', 'month(time) NOT BETWEEN 3 AND 7')}
  FROM s GROUP BY scenario, nom_dep, year
)"""

GOLD_FEATURES = f"""
WITH d AS ({DRY_SPELLS}), e AS ({EXTREME_DAYS}), s AS ({SEASONAL_STATS}), w AS ({WINTER_PRECIP})
SELECT d.scenario, d.nom_dep, d.year, dry_periods_count, max_dry_spell_days,
       freeze_days_count, heat_days_count, heavy_rain_days_count,
       temp_max_growing, temp_max_non_growing, temp_mean_growing, temp_mean_non_growing,
       temp_min_growing, temp_min_non_growing, temp_std_growing, temp_std_non_growing,
       total_precip_growing, total_precip_non_growing, winter_precip_total
FROM d JOIN e USING (scenario, nom_dep, year) JOIN s USING (scenario, nom_dep, year)
LEFT JOIN w USING (scenario, nom_dep, year)"""

_FEATURES = (
    "dry_periods_count, max_dry_spell_days, freeze_days_count, heat_days_count, heavy_rain_days_count, "
    "temp_max_growing, temp_max_non_growing, temp_mean_growing, temp_mean_non_growing, temp_min_growing, "
    "temp_min_non_growing, temp_std_growing, temp_std_non_growing, total_precip_growing, "
    "total_precip_non_growing, winter_precip_total"
)

TRAINING_SPLIT = f"""
WITH y AS ({CLEAN_YIELD_SILVER}), g AS ({GOLD_FEATURES})
SELECT y.nom_dep, y.year, y."yield", {_FEATURES},
       CASE WHEN y.year <= 2011 THEN 'train' ELSE 'validation' END AS split
FROM y JOIN g ON g.scenario = 'historical' AND g.nom_dep = y.nom_dep AND g.year = y.year"""

ANNUAL_METRIC_WIDE = f"""
WITH r AS (
  SELECT {_trim('nom_dep')} AS nom_dep, year, metric,
         CASE WHEN isnan(value) THEN NULL WHEN metric = 'precipitation' AND value < 0 THEN 0.0 ELSE value END AS v
  FROM climate_daily
  WHERE scenario = 'historical'
    AND metric IN ('near_surface_air_temperature', 'daily_maximum_near_surface_air_temperature', 'precipitation')
)
SELECT nom_dep, year,
  avg(v) FILTER (WHERE metric = 'near_surface_air_temperature') AS tmean_mean,
  max(v) FILTER (WHERE metric = 'near_surface_air_temperature') AS tmean_max,
  avg(v) FILTER (WHERE metric = 'daily_maximum_near_surface_air_temperature') AS tmax_mean,
  max(v) FILTER (WHERE metric = 'daily_maximum_near_surface_air_temperature') AS tmax_max,
  avg(v) FILTER (WHERE metric = 'precipitation') AS precip_mean,
  max(v) FILTER (WHERE metric = 'precipitation') AS precip_max
FROM r GROUP BY nom_dep, year"""

POOLED_ANNUAL_FEATURES = """
WITH r AS (
  SELECT nom_dep, CAST(year(time) AS INTEGER) AS year, month(time) BETWEEN 3 AND 7 AS grow,
         contains(metric, 'temperature') AS is_t, contains(metric, 'precip') AS is_p,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS v
  FROM climate_daily WHERE scenario = 'historical'
)
SELECT nom_dep, year,
  avg(v) FILTER (WHERE is_t) AS temp_mean,
  stddev_samp(v) FILTER (WHERE is_t) AS temp_std,
  max(v) FILTER (WHERE is_t) AS temp_max,
  avg(v) FILTER (WHERE is_t AND grow) AS temp_growing_mean,
  max(v) FILTER (WHERE is_t AND grow) AS temp_growing_max,
  CASE WHEN count(*) FILTER (WHERE is_p) > 0 THEN coalesce(sum(v) FILTER (WHERE is_p), 0.0) END AS precip_total,
  CASE WHEN count(*) FILTER (WHERE is_p AND grow) > 0 THEN coalesce(sum(v) FILTER (WHERE is_p AND grow), 0.0) END
    AS precip_growing_total
FROM r GROUP BY nom_dep, year
HAVING count(*) FILTER (WHERE is_t) > 0"""

GROWING_WINTER_FEATURES = """
WITH r AS (
  SELECT nom_dep, year, month(time) AS m,
         contains(metric, 'temperature') AS is_t, contains(metric, 'precip') AS is_p,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS v
  FROM climate_daily WHERE scenario = 'historical'
), f AS (
  SELECT nom_dep, year,
    avg(v) FILTER (WHERE is_t AND m BETWEEN 3 AND 7) AS temp_growing,
    avg(v) FILTER (WHERE is_t AND m IN (10, 11, 12, 1, 2)) AS temp_winter,
    coalesce(sum(greatest(v, 0.0)) FILTER (WHERE is_p AND m BETWEEN 3 AND 7), 0.0) AS precip_growing,
    coalesce(sum(greatest(v, 0.0)) FILTER (WHERE is_p AND m IN (10, 11, 12, 1, 2)), 0.0) AS precip_winter,
    count(*) FILTER (WHERE is_t AND m BETWEEN 3 AND 7) AS tg, count(*) FILTER (WHERE is_t AND m IN (10, 11, 12, 1, 2)) AS tw,
    count(*) FILTER (WHERE is_p AND m BETWEEN 3 AND 7) AS pg, count(*) FILTER (WHERE is_p AND m IN (10, 11, 12, 1, 2)) AS pw
  FROM r GROUP BY nom_dep, year
)
SELECT nom_dep, year, temp_growing, temp_winter, precip_growing, precip_winter
FROM f WHERE tg > 0 AND tw > 0 AND pg > 0 AND pw > 0"""

LAG_FEATURES = f"""
WITH p AS ({POOLED_ANNUAL_FEATURES})
SELECT nom_dep, year, temp_mean, precip_total,
       lag(temp_mean) OVER (PARTITION BY nom_dep ORDER BY year) AS temp_mean_lag1,
       lag(precip_total) OVER (PARTITION BY nom_dep ORDER BY year) AS precip_total_lag1
FROM p"""

NULL_PATTERNS = f"""
WITH t AS ({TYPED_YIELDS})
SELECT "yield" IS NULL AS yield_missing, area IS NULL AS area_missing, production IS NULL AS production_missing,
       CAST(count(*) AS BIGINT) AS n
FROM t GROUP BY ALL"""

NULL_CROSSTAB = f"""
WITH t AS ({TYPED_YIELDS})
SELECT "yield" IS NULL AS yield_missing, area IS NULL AS area_missing, CAST(count(*) AS BIGINT) AS n
FROM t GROUP BY CUBE ("yield" IS NULL, area IS NULL)"""

RECOVERABILITY = f"""
WITH t AS ({TYPED_YIELDS})
SELECT CAST(count(*) FILTER (WHERE "yield" IS NULL) AS BIGINT) AS n_missing,
       CAST(count(*) FILTER (WHERE "yield" IS NULL AND production IS NOT NULL AND area > 0) AS BIGINT) AS n_recoverable,
       CAST(count(*) FILTER (WHERE "yield" IS NULL AND NOT (production IS NOT NULL AND area > 0 AND area IS NOT NULL)) AS BIGINT)
         AS n_unrecoverable,
       avg(production / area) FILTER (WHERE "yield" IS NULL AND production IS NOT NULL AND area > 0) AS recovered_mean,
       min(production / area) FILTER (WHERE "yield" IS NULL AND production IS NOT NULL AND area > 0) AS recovered_min,
       max(production / area) FILTER (WHERE "yield" IS NULL AND production IS NOT NULL AND area > 0) AS recovered_max
FROM t"""

RATIO_CONSISTENCY = f"""
WITH t AS ({TYPED_YIELDS}),
c AS (
  SELECT CASE WHEN "yield" <> 0 THEN 100.0 * abs("yield" - production / area) / "yield" END AS diff_pct
  FROM t WHERE "yield" IS NOT NULL AND area IS NOT NULL AND production IS NOT NULL AND area > 0
)
SELECT lv.level, (SELECT CAST(count(*) AS BIGINT) FROM c) AS n_compared,
       CAST((SELECT count(*) FROM c WHERE diff_pct > lv.level) AS BIGINT) AS n_above,
       (SELECT max(diff_pct) FROM c) AS max_diff_pct
FROM (VALUES (1), (5), (10)) lv(level)"""

MISSING_BY_YEAR = f"""
WITH t AS ({TYPED_YIELDS})
SELECT year, CAST(count(department) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE "yield" IS NULL) AS BIGINT) AS yield_missing,
       CAST(count(*) FILTER (WHERE area IS NULL) AS BIGINT) AS area_missing,
       CAST(count(*) FILTER (WHERE production IS NULL) AS BIGINT) AS prod_missing,
       CASE WHEN count(department) > 0 THEN
         round_even(100.0 * count(*) FILTER (WHERE "yield" IS NULL) / count(department) * 10, 0) / 10 END AS yield_miss_pct
FROM t WHERE year IS NOT NULL GROUP BY year"""

MISSING_BY_DEPARTMENT = f"""
WITH t AS ({TYPED_YIELDS})
SELECT department, CAST(count(year) AS BIGINT) AS n_years,
       CAST(count(*) FILTER (WHERE "yield" IS NULL) AS BIGINT) AS yield_missing,
       CAST(count(*) FILTER (WHERE area IS NULL) AS BIGINT) AS area_missing,
       CAST(count(*) FILTER (WHERE production IS NULL) AS BIGINT) AS prod_missing,
       CASE WHEN count(year) > 0 THEN
         round_even(100.0 * count(*) FILTER (WHERE "yield" IS NULL) / count(year) * 10, 0) / 10 END AS yield_miss_pct,
       avg("yield") AS yield_mean, avg(area) AS area_mean
FROM t WHERE department IS NOT NULL GROUP BY department"""

MISSING_TIERS = f"""
WITH m AS ({MISSING_BY_DEPARTMENT}),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY yield_missing DESC, department ASC) AS INTEGER) AS rank FROM m)
SELECT department, yield_missing, yield_miss_pct, coalesce(yield_miss_pct > 20, false) AS high_missing,
       (yield_missing = n_years AND n_years > 0) AS always_missing, yield_missing = 0 AS never_missing,
       rank, rank <= 30 AS in_top30
FROM r"""

MISSING_MATRIX = f"""
WITH t AS (SELECT * FROM ({TYPED_YIELDS}) WHERE department IS NOT NULL AND year IS NOT NULL),
deps AS (SELECT DISTINCT department FROM t WHERE "yield" IS NULL),
yrs AS (SELECT DISTINCT year FROM t)
SELECT d.department, y.year,
       CAST((SELECT count(*) FROM t WHERE t.department = d.department AND t.year = y.year AND t."yield" IS NULL) AS BIGINT)
         AS n_missing
FROM deps d, yrs y"""

IQR_OUTLIERS = f"""
WITH t AS (SELECT * FROM ({TYPED_YIELDS}) WHERE "yield" IS NOT NULL),
q AS (SELECT quantile_cont("yield", 0.25) AS q1, quantile_cont("yield", 0.75) AS q3 FROM t),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT unnamed_0, department, year, "yield", lower_fence, upper_fence
FROM t, f WHERE "yield" < lower_fence OR "yield" > upper_fence"""

BOX_STATS = f"""
WITH t AS (SELECT "yield" AS v FROM ({TYPED_YIELDS}) WHERE "yield" IS NOT NULL),
q AS (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM t)
SELECT q1, median, q3, q3 - q1 AS iqr,
       (SELECT min(v) FROM t WHERE v >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       (SELECT max(v) FROM t WHERE v <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       CAST((SELECT count(*) FROM t WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS n_outliers
FROM q"""

SUSPECT_ROWS = f"""
WITH t AS ({TYPED_YIELDS})
SELECT unnamed_0, department, year, area, production,
       coalesce(area = 0, false) AS zero_area, coalesce(production = 0, false) AS zero_production,
       coalesce(area > 0 AND area < 100, false) AS small_area
FROM t WHERE coalesce(area = 0, false) OR coalesce(production = 0, false) OR coalesce(area > 0 AND area < 100, false)"""

NUMERIC_SUMMARY = f"""
WITH t AS ({TYPED_YIELDS}),
l AS (
  SELECT 'year' AS column_name, CAST(year AS DOUBLE) AS v FROM t UNION ALL
  SELECT 'yield', "yield" FROM t UNION ALL SELECT 'area', area FROM t UNION ALL SELECT 'production', production FROM t
)
SELECT column_name, CAST(count(v) AS BIGINT) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM l GROUP BY column_name"""

NULL_PROFILE = f"""
WITH t AS ({TYPED_YIELDS}), n AS (SELECT count(*) AS rows FROM t),
y AS (
  SELECT 'department' AS column_name, count(*) FILTER (WHERE department IS NULL) AS n_null FROM t UNION ALL
  SELECT 'year', count(*) FILTER (WHERE year IS NULL) FROM t UNION ALL
  SELECT 'yield', count(*) FILTER (WHERE "yield" IS NULL) FROM t UNION ALL
  SELECT 'area', count(*) FILTER (WHERE area IS NULL) FROM t UNION ALL
  SELECT 'production', count(*) FILTER (WHERE production IS NULL) FROM t UNION ALL
  SELECT '*any', count(*) FILTER (WHERE department IS NULL OR year IS NULL OR "yield" IS NULL OR area IS NULL
                                   OR production IS NULL) FROM t UNION ALL
  SELECT '*all_measures', count(*) FILTER (WHERE "yield" IS NULL AND area IS NULL AND production IS NULL) FROM t
)
SELECT 'yield_history' AS table_name, column_name, CAST(n_null AS BIGINT) AS n_null, 100.0 * n_null / rows AS pct_null
FROM y, n
UNION ALL
SELECT 'climate_daily', 'value', CAST(count(*) FILTER (WHERE value IS NULL OR isnan(value)) AS BIGINT),
       100.0 * count(*) FILTER (WHERE value IS NULL OR isnan(value)) / count(*)
FROM climate_daily"""

SCENARIO_COVERAGE = """
SELECT scenario, min(year) AS min_year, max(year) AS max_year, min(time) AS min_time, max(time) AS max_time,
       CAST(count(DISTINCT nom_dep) AS BIGINT) AS n_departments, CAST(count(DISTINCT metric) AS BIGINT) AS n_metrics,
       CAST(count(*) AS BIGINT) AS n_rows
FROM climate_daily GROUP BY scenario"""

PERIOD_COMPLETENESS = """
SELECT scenario, nom_dep, year, metric, CAST(count(*) AS BIGINT) AS n_rows, count(*) < 365 AS incomplete
FROM climate_daily GROUP BY ALL"""

COVERAGE_GAPS = """
WITH deps AS (SELECT DISTINCT nom_dep FROM climate_daily WHERE scenario = 'historical'),
grid AS (SELECT nom_dep, CAST(y AS INTEGER) AS year FROM deps, range(1982, 2015) r(y)),
gaps AS (
  SELECT * FROM grid g
  WHERE NOT EXISTS (SELECT 1 FROM climate_daily c WHERE c.scenario = 'historical' AND c.nom_dep = g.nom_dep
                    AND c.year = g.year)
)
SELECT nom_dep, year, CAST(count(*) OVER (PARTITION BY nom_dep) AS BIGINT) AS n_missing_years FROM gaps"""

VALUE_QUALITY = """
SELECT metric, CAST(count(*) AS BIGINT) AS n,
  CAST(count(*) FILTER (WHERE value IS NULL OR isnan(value)) AS BIGINT) AS n_null,
  CAST(count(*) FILTER (WHERE isinf(value)) AS BIGINT) AS n_inf,
  CAST(count(*) FILTER (WHERE value < 0) AS BIGINT) AS n_negative,
  min(value) FILTER (WHERE isfinite(value)) AS min_value,
  max(value) FILTER (WHERE isfinite(value)) AS max_value,
  avg(value) FILTER (WHERE isfinite(value)) AS mean_value,
  stddev_samp(value) FILTER (WHERE isfinite(value)) AS std_value,
  min(value) FILTER (WHERE value < 0) AS min_negative,
  max(value) FILTER (WHERE value < 0) AS max_negative
FROM climate_daily WHERE scenario = 'historical' GROUP BY metric"""

HISTOGRAM = f"""
WITH v AS (SELECT "yield" AS v FROM ({TYPED_YIELDS}) WHERE "yield" IS NOT NULL),
r AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM v),
b AS (SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * (hi - lo) / 50 AS lower, lo + i * (hi - lo) / 50 AS upper
      FROM r, range(1, 51) t(i) WHERE lo IS NOT NULL)
SELECT bin, lower, upper,
  CAST((SELECT count(*) FROM v WHERE v.v >= b.lower AND (v.v < b.upper OR (b.bin = 50 AND v.v <= b.upper))) AS BIGINT) AS n
FROM b"""

KEY_OVERLAP = f"""
WITH l AS (SELECT DISTINCT {_trim('department')} AS name FROM yield_history WHERE department IS NOT NULL),
r AS (SELECT DISTINCT {_trim('nom_dep')} AS name FROM climate_daily WHERE scenario = 'historical'),
u AS (SELECT name FROM l UNION SELECT name FROM r)
SELECT name, name IN (SELECT name FROM l) AS in_yield, name IN (SELECT name FROM r) AS in_climate,
       CASE WHEN name IN (SELECT name FROM l) AND name IN (SELECT name FROM r) THEN 'both'
            WHEN name IN (SELECT name FROM l) THEN 'yield_only' ELSE 'climate_only' END AS status
FROM u"""

SCENARIO_KEY_DIFF = """
WITH p AS (SELECT DISTINCT scenario, nom_dep FROM climate_daily),
h AS (SELECT nom_dep FROM p WHERE scenario = 'historical'),
s AS (SELECT DISTINCT scenario FROM p WHERE scenario <> 'historical')
SELECT s.scenario, h.nom_dep, 'missing' AS status FROM s, h
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.scenario = s.scenario AND p.nom_dep = h.nom_dep)
UNION ALL
SELECT p.scenario, p.nom_dep, 'extra' FROM p
WHERE p.scenario <> 'historical' AND p.nom_dep NOT IN (SELECT nom_dep FROM h)"""

MISMATCH_IMPACT = f"""
WITH t AS ({TYPED_YIELDS}),
r AS (SELECT DISTINCT {_trim('nom_dep')} AS name FROM climate_daily WHERE scenario = 'historical'),
f AS (SELECT coalesce({_trim('department')} IN (SELECT name FROM r), false) AS m, "yield" FROM t),
c AS (
  SELECT 'matched' AS category, count(*) FILTER (WHERE m) AS n FROM f UNION ALL
  SELECT 'unmatched_with_yield', count(*) FILTER (WHERE NOT m AND "yield" IS NOT NULL) FROM f UNION ALL
  SELECT 'unmatched_null_yield', count(*) FILTER (WHERE NOT m AND "yield" IS NULL) FROM f
)
SELECT category, CAST(n AS BIGINT) AS n_rows, 100.0 * n / (SELECT count(*) FROM t) AS pct FROM c"""

YEAR_OVERLAP = f"""
WITH t AS ({TYPED_YIELDS}),
y AS (SELECT year, count(*) AS n FROM t WHERE year IS NOT NULL GROUP BY year),
c AS (SELECT DISTINCT year FROM climate_daily WHERE scenario = 'historical'),
u AS (SELECT year FROM y UNION SELECT year FROM c)
SELECT u.year, y.year IS NOT NULL AS in_yield, u.year IN (SELECT year FROM c) AS in_climate,
       CAST(coalesce(y.n, 0) AS BIGINT) AS yield_rows
FROM u LEFT JOIN y USING (year)"""

USABLE_ROWS = f"""
WITH t AS ({TYPED_YIELDS}),
m AS (
  SELECT nom_dep, year,
    avg(value) FILTER (WHERE metric = 'near_surface_air_temperature' AND NOT isnan(value)) AS a,
    avg(value) FILTER (WHERE metric = 'daily_maximum_near_surface_air_temperature' AND NOT isnan(value)) AS b,
    avg(value) FILTER (WHERE metric = 'precipitation' AND NOT isnan(value)) AS c
  FROM climate_daily WHERE scenario = 'historical' GROUP BY nom_dep, year
),
j AS (SELECT t."yield", (m.a IS NOT NULL AND m.b IS NOT NULL AND m.c IS NOT NULL) AS ok
      FROM t LEFT JOIN m ON t.department = m.nom_dep AND t.year = m.year)
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(count("yield") AS BIGINT) AS with_yield,
       CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS with_climate,
       CAST(count(*) FILTER (WHERE ok AND "yield" IS NOT NULL) AS BIGINT) AS with_both,
       CAST(count(*) - count(*) FILTER (WHERE ok AND "yield" IS NOT NULL) AS BIGINT) AS lost
FROM j"""

CLEANING_FUNNEL = f"""
WITH r AS ({RECOVER_YIELD}),
names AS (
  SELECT DISTINCT {_trim('department')} AS n FROM yield_history WHERE department IS NOT NULL
  INTERSECT SELECT DISTINCT {_trim('nom_dep')} FROM climate_daily WHERE scenario = 'historical'
),
f AS (
  SELECT "yield" IS NOT NULL AS s2,
         coalesce({_trim('department')} IN (SELECT n FROM names), false) AS dep,
         coalesce(year IN (SELECT year FROM climate_daily WHERE scenario = 'historical'), false) AS yr,
         coalesce(area > 0, false) AS pos
  FROM r
),
c AS (
  SELECT 1 AS step_order, 'original' AS step, count(*) AS n FROM f UNION ALL
  SELECT 2, 'non_null_yield', count(*) FILTER (WHERE s2) FROM f UNION ALL
  SELECT 3, 'known_department', count(*) FILTER (WHERE s2 AND dep) FROM f UNION ALL
  SELECT 4, 'known_year', count(*) FILTER (WHERE s2 AND dep AND yr) FROM f UNION ALL
  SELECT 5, 'positive_area', count(*) FILTER (WHERE s2 AND dep AND yr AND pos) FROM f
)
SELECT step_order, step, CAST(n AS BIGINT) AS n_rows, 100.0 * n / (SELECT count(*) FROM f) AS pct FROM c"""

BASELINE_AREA = f"""
WITH h AS (
  SELECT unnamed_0, {_trim('department')} AS department, {_int('year')} AS year, {_num('area')} AS area
  FROM yield_history
)
SELECT department, arg_min(area, unnamed_0) AS area_baseline
FROM h WHERE year = 2014 AND area IS NOT NULL AND department IS NOT NULL GROUP BY department"""

PROJECT_GROWTH = f"""
WITH f AS ({LOAD_FORECASTS}), b AS ({BASELINE_AREA})
SELECT f.department, f.year, f.scenario, f.yield_pred, b.area_baseline,
       b.area_baseline AS area_adj, f.yield_pred * b.area_baseline AS production_pred
FROM f LEFT JOIN b USING (department)"""

ORPHAN_FORECAST_DEPARTMENTS = f"""
WITH f AS ({LOAD_FORECASTS}), b AS ({BASELINE_AREA})
SELECT department, CAST(count(*) AS BIGINT) AS n_forecast_rows
FROM f WHERE department NOT IN (SELECT department FROM b) GROUP BY department"""

HISTORICAL_KPIS = f"""
WITH h AS ({LOAD_HISTORY})
SELECT year, coalesce(sum(production), 0.0) AS total_production, coalesce(sum(area), 0.0) AS total_area,
       coalesce(sum("yield" * area), 0.0) / greatest(coalesce(sum(area), 0.0), 1e-9) AS weighted_yield
FROM h GROUP BY year"""

SCENARIO_TREND = f"""
WITH p AS ({PROJECT_GROWTH})
SELECT year, coalesce(sum(production_pred), 0.0) AS total_production, coalesce(sum(area_adj), 0.0) AS total_area
FROM p WHERE scenario = 'ssp1_2_6' GROUP BY year"""

SCENARIO_COMPARISON = f"""
WITH p AS ({PROJECT_GROWTH})
SELECT scenario, year, coalesce(sum(production_pred), 0.0) AS total_production FROM p GROUP BY scenario, year"""

DEPARTMENT_SERIES = f"""
WITH h AS ({LOAD_HISTORY})
SELECT department, year, "yield", area, production FROM h
WHERE department = (SELECT min(department) FROM h)
ORDER BY department, year"""

DEPARTMENT_RANKING = f"""
WITH t AS ({TYPED_YIELDS}),
d AS (SELECT department, CAST(count("yield") AS BIGINT) AS n, avg("yield") AS mean, quantile_cont("yield", 0.5) AS median
      FROM t WHERE department IS NOT NULL GROUP BY department),
r AS (SELECT CAST(row_number() OVER (ORDER BY mean DESC NULLS LAST, department ASC) AS INTEGER) AS rank, * FROM d)
SELECT rank, department, n, mean, median FROM r WHERE rank <= 20"""

YEARLY_DISTRIBUTION = """
WITH r AS (SELECT scenario, code_dep, nom_dep, year, metric, CASE WHEN isnan(value) THEN NULL ELSE value END AS v
           FROM climate_daily)
SELECT scenario, code_dep, nom_dep, year, metric, CAST(count(v) AS BIGINT) AS n, avg(v) AS mean,
       stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.05) AS p05, quantile_cont(v, 0.5) AS p50,
       quantile_cont(v, 0.95) AS p95, max(v) AS max
FROM r GROUP BY ALL"""

NATIONAL_TREND = f"""
WITH d AS ({YEARLY_DISTRIBUTION})
SELECT scenario, metric, year, avg(mean) AS national_mean, CAST(count(*) AS BIGINT) AS n_departments
FROM d WHERE mean IS NOT NULL GROUP BY scenario, metric, year"""

STRATEGY_MODEL_TABLE = f"""
WITH y AS ({CLEAN_YIELD_SILVER}), w AS ({ANNUAL_METRIC_WIDE})
SELECT {_trim('y.nom_dep')} AS nom_dep, y.year, y."yield", w.tmean_mean, w.tmean_max, w.tmax_mean, w.tmax_max,
       w.precip_mean, w.precip_max,
       (y."yield" IS NOT NULL AND w.tmean_mean IS NOT NULL AND w.tmean_max IS NOT NULL AND w.tmax_mean IS NOT NULL
        AND w.tmax_max IS NOT NULL AND w.precip_mean IS NOT NULL AND w.precip_max IS NOT NULL) AS complete
FROM y LEFT JOIN w ON w.nom_dep = {_trim('y.nom_dep')} AND w.year = y.year"""

DEPARTMENT_VARIABILITY = f"""
WITH s AS ({STRATEGY_MODEL_TABLE})
SELECT nom_dep, CAST(count("yield") AS BIGINT) AS n_obs, avg("yield") AS mean, stddev_samp("yield") AS std,
       count("yield") < 20 AS few_obs, coalesce(stddev_samp("yield") > 1.5, false) AS high_std
FROM s GROUP BY nom_dep"""

AREA_BASELINES = f"""
WITH y AS ({CLEAN_YIELD_SILVER}),
d AS (SELECT avg(m) AS a_dep FROM (SELECT nom_dep, avg(area) AS m FROM y GROUP BY nom_dep)),
t AS (SELECT avg(s) AS a_year FROM (SELECT year, coalesce(sum(area), 0.0) AS s FROM y GROUP BY year))
SELECT a_dep, a_year, CASE WHEN a_dep <> 0 THEN a_year / a_dep END AS n_deps_needed FROM d, t"""

TOP_K_UPLIFT = """
WITH m AS (SELECT scenario, nom_dep, avg(CASE WHEN isnan(predicted_yield) THEN NULL ELSE predicted_yield END) AS mean
           FROM yield_forecasts GROUP BY scenario, nom_dep HAVING mean IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY scenario ORDER BY mean DESC, nom_dep) AS rn FROM m)
SELECT scenario, avg(mean) FILTER (WHERE rn <= 70) AS best_mean, avg(mean) AS avg_mean,
       CAST(count(*) AS BIGINT) AS n_departments
FROM r GROUP BY scenario"""

FINANCIAL_IMPACT = f"""
WITH u AS ({TOP_K_UPLIFT}), b AS ({AREA_BASELINES}),
s AS (SELECT scenario, best_mean, avg_mean, (best_mean - avg_mean) * a_dep * 120.0 * n_deps_needed AS impact FROM u, b)
SELECT * FROM s
UNION ALL SELECT 'average', NULL, NULL, avg(impact) FROM s"""

PERIOD_CHANGE = f"""
WITH y AS ({CLEAN_YIELD_SILVER}),
h AS (SELECT nom_dep, avg("yield") AS hist_yield FROM y WHERE year BETWEEN 2010 AND 2014 GROUP BY nom_dep),
f AS (SELECT nom_dep, avg(CASE WHEN isnan(predicted_yield) THEN NULL ELSE predicted_yield END) AS future_yield
      FROM yield_forecasts WHERE scenario = 'ssp5_8_5' AND year BETWEEN 2040 AND 2050 GROUP BY nom_dep)
SELECT nom_dep, hist_yield, future_yield, future_yield - hist_yield AS abs_change,
       CASE WHEN hist_yield <> 0 THEN 100.0 * (future_yield - hist_yield) / hist_yield END AS pct_change
FROM h JOIN f USING (nom_dep)"""

VULNERABILITY = f"""
WITH c AS (SELECT * FROM ({PERIOD_CHANGE}) WHERE pct_change IS NOT NULL),
r AS (SELECT CAST(row_number() OVER (ORDER BY pct_change, nom_dep) AS INTEGER) AS rank, nom_dep, pct_change FROM c)
SELECT rank, nom_dep, pct_change, (SELECT CAST(count(*) AS BIGINT) FROM c) AS n_compared,
       (SELECT CAST(count(*) FILTER (WHERE pct_change < 0) AS BIGINT) FROM c) AS n_declining,
       (SELECT avg(pct_change) FROM c) AS mean_pct_change
FROM r WHERE rank <= 20"""

LAND_USE = f"""
WITH c AS ({PERIOD_CHANGE}), y AS ({CLEAN_YIELD_SILVER}),
a AS (SELECT nom_dep, avg(area) AS hist_area FROM y WHERE year BETWEEN 2010 AND 2014 GROUP BY nom_dep)
SELECT c.nom_dep, hist_yield, future_yield, hist_area, hist_yield * hist_area AS hist_production,
       CASE WHEN future_yield <> 0 THEN hist_yield * hist_area / future_yield END AS future_area_needed,
       CASE WHEN future_yield <> 0 THEN hist_yield * hist_area / future_yield END - hist_area AS extra_land_ha
FROM c LEFT JOIN a USING (nom_dep)"""

CARBON_COST = f"""
WITH l AS ({LAND_USE}),
s AS (SELECT sum(hist_area) AS total_hist_area, sum(future_area_needed) AS total_area_needed,
             sum(extra_land_ha) AS extra_land_ha FROM l)
SELECT total_hist_area, total_area_needed, extra_land_ha, extra_land_ha / 100.0 AS extra_land_km2,
       CASE WHEN total_hist_area <> 0 THEN 100.0 * extra_land_ha / total_hist_area END AS area_increase_pct,
       extra_land_ha * 100.0 AS co2_t, extra_land_ha * 100.0 / 1e6 AS co2_mt
FROM s"""

TOP_LAND_EXPANSION = f"""
WITH l AS (SELECT * FROM ({LAND_USE}) WHERE extra_land_ha IS NOT NULL),
r AS (SELECT CAST(row_number() OVER (ORDER BY extra_land_ha DESC, nom_dep) AS INTEGER) AS rank, nom_dep, extra_land_ha
      FROM l)
SELECT rank, nom_dep, extra_land_ha, extra_land_ha * 100.0 AS co2_t FROM r WHERE rank <= 15"""

REALLOCATION_GAIN = f"""
WITH l AS (SELECT * FROM ({LAND_USE}) WHERE hist_production IS NOT NULL AND future_yield > 0),
r AS (SELECT *, row_number() OVER (ORDER BY future_yield ASC, nom_dep DESC) AS rn FROM l),
k AS (SELECT avg(future_yield) AS m FROM r WHERE rn > 20),
s AS (
  SELECT sum(hist_production / future_yield) AS without_area,
         coalesce(sum(hist_production / future_yield) FILTER (WHERE rn > 20), 0.0)
           + coalesce(sum(hist_production) FILTER (WHERE rn <= 20), 0.0) / (SELECT m FROM k) AS with_area,
         coalesce(sum(hist_area) FILTER (WHERE rn <= 20), 0.0) AS freed_land,
         sum(hist_area) AS hist_total, count(*) AS n
  FROM r
)
SELECT without_area, with_area, freed_land, hist_total, without_area - with_area AS land_saved,
       (without_area - with_area) * 100.0 AS co2_saved_t,
       CASE WHEN without_area - hist_total <> 0 THEN 100.0 * (without_area - with_area) / (without_area - hist_total) END
         AS share_pct
FROM s WHERE n > 20"""

BY_QUERY = {
    "coerce_yield_numbers": COERCE_YIELD_NUMBERS,
    "recover_yield": RECOVER_YIELD,
    "restrict_yield_to_climate": RESTRICT_YIELD_TO_CLIMATE,
    "clean_yield_silver": CLEAN_YIELD_SILVER,
    "load_history": LOAD_HISTORY,
    "load_forecasts": LOAD_FORECASTS,
    "region_names": REGION_NAMES,
    "climate_silver": CLIMATE_SILVER,
    "scenario_metric_gaps": SCENARIO_METRIC_GAPS,
    "dry_spells": DRY_SPELLS,
    "extreme_days": EXTREME_DAYS,
    "dry_spell_runs": DRY_SPELL_RUNS,
    "winter_precip": WINTER_PRECIP,
    "seasonal_stats": SEASONAL_STATS,
    "gold_features": GOLD_FEATURES,
    "training_split": TRAINING_SPLIT,
    "annual_metric_wide": ANNUAL_METRIC_WIDE,
    "pooled_annual_features": POOLED_ANNUAL_FEATURES,
    "growing_winter_features": GROWING_WINTER_FEATURES,
    "lag_features": LAG_FEATURES,
    "null_patterns": NULL_PATTERNS,
    "null_crosstab": NULL_CROSSTAB,
    "recoverability": RECOVERABILITY,
    "ratio_consistency": RATIO_CONSISTENCY,
    "missing_by_year": MISSING_BY_YEAR,
    "missing_by_department": MISSING_BY_DEPARTMENT,
    "missing_tiers": MISSING_TIERS,
    "missing_matrix": MISSING_MATRIX,
    "iqr_outliers": IQR_OUTLIERS,
    "box_stats": BOX_STATS,
    "suspect_rows": SUSPECT_ROWS,
    "numeric_summary": NUMERIC_SUMMARY,
    "null_profile": NULL_PROFILE,
    "scenario_coverage": SCENARIO_COVERAGE,
    "period_completeness": PERIOD_COMPLETENESS,
    "coverage_gaps": COVERAGE_GAPS,
    "value_quality": VALUE_QUALITY,
    "histogram": HISTOGRAM,
    "key_overlap": KEY_OVERLAP,
    "scenario_key_diff": SCENARIO_KEY_DIFF,
    "mismatch_impact": MISMATCH_IMPACT,
    "year_overlap": YEAR_OVERLAP,
    "usable_rows": USABLE_ROWS,
    "cleaning_funnel": CLEANING_FUNNEL,
    "baseline_area": BASELINE_AREA,
    "project_growth": PROJECT_GROWTH,
    "orphan_forecast_departments": ORPHAN_FORECAST_DEPARTMENTS,
    "historical_kpis": HISTORICAL_KPIS,
    "scenario_trend": SCENARIO_TREND,
    "scenario_comparison": SCENARIO_COMPARISON,
    "department_series": DEPARTMENT_SERIES,
    "department_ranking": DEPARTMENT_RANKING,
    "yearly_distribution": YEARLY_DISTRIBUTION,
    "national_trend": NATIONAL_TREND,
    "strategy_model_table": STRATEGY_MODEL_TABLE,
    "department_variability": DEPARTMENT_VARIABILITY,
    "area_baselines": AREA_BASELINES,
    "top_k_uplift": TOP_K_UPLIFT,
    "financial_impact": FINANCIAL_IMPACT,
    "period_change": PERIOD_CHANGE,
    "vulnerability": VULNERABILITY,
    "land_use": LAND_USE,
    "carbon_cost": CARBON_COST,
    "top_land_expansion": TOP_LAND_EXPANSION,
    "reallocation_gain": REALLOCATION_GAIN,
    "stream_climate_silver": CLIMATE_SILVER,
    "stream_gold_features": GOLD_FEATURES,
    "stream_value_quality": VALUE_QUALITY,
    "stream_dry_spell_runs": DRY_SPELL_RUNS,
}


# ---------------------------------------------------------------- names and dashboard


def _squeeze(t: str) -> str:
    return _trim(f"regexp_replace({t}, '\\s+', ' ', 'g')")


def _dashboard(col: str) -> str:
    t = f"lower(strip_accents({_trim(f'coalesce({col}, {chr(39)}{chr(39)})')}))"
    t = _squeeze(f"regexp_replace({t}, '[_\\-''‘’]', ' ', 'g')")
    t = f"replace(replace({t}, 'sainte ', 'ste '), 'saint ', 'st ')"
    return f"(CASE WHEN {t} IN ('seine seineoise', 'seine et oise') THEN 'yvelines' ELSE {t} END)"


def _map(col: str) -> str:
    t = f"lower(strip_accents({_trim(col)}))"
    t = _squeeze(f"regexp_replace(replace({t}, '’', ''''), '[_\\-]', ' ', 'g')")
    return (
        f"(CASE {t} WHEN 'cotes d armor' THEN 'cotes d''armor' WHEN 'cote d or' THEN 'cote d''or' "
        f"WHEN 'corse du sud' THEN 'corse-du-sud' WHEN 'haute corse' THEN 'haute-corse' ELSE {t} END)"
    )


def _simple(col: str) -> str:
    return _trim(f"regexp_replace(lower({col}), '[_\\-'']', ' ', 'g')")


NORMALIZE_NAMES = f"""
WITH n AS (
  SELECT department AS name FROM yield_history UNION SELECT nom_dep FROM climate_daily
  UNION SELECT nom_dep FROM yield_forecasts UNION SELECT properties.nom FROM department_shapes
)
SELECT name, 'dashboard' AS profile, {_dashboard('name')} AS normalized FROM n WHERE name IS NOT NULL
UNION ALL SELECT name, 'map', {_map('name')} FROM n WHERE name IS NOT NULL
UNION ALL SELECT name, 'simple', {_simple('name')} FROM n WHERE name IS NOT NULL"""

NAME_LOOKUP = f"""
WITH f AS (SELECT feature_index, properties.nom AS name, {_dashboard('properties.nom')} AS k
           FROM department_shapes WHERE properties.nom IS NOT NULL)
SELECT k AS name_key, arg_max(name, feature_index) AS official_name, CAST(count(DISTINCT name) AS BIGINT) AS n_names,
       count(DISTINCT name) > 1 AS collision
FROM f GROUP BY k"""

ALIGN_NAMES = f"""
WITH d AS (
  SELECT DISTINCT 'history' AS source, department FROM ({LOAD_HISTORY})
  UNION ALL SELECT DISTINCT 'forecast', department FROM ({LOAD_FORECASTS})
), l AS ({NAME_LOOKUP})
SELECT source, department, {_dashboard('department')} AS dep_norm, l.official_name AS department_geo,
       l.official_name IS NOT NULL AS matched
FROM d LEFT JOIN l ON l.name_key = {_dashboard('department')}"""

DASHBOARD_PROJECTION = f"""
WITH p AS ({PROJECT_GROWTH}), l AS ({NAME_LOOKUP})
SELECT department, year, scenario, yield_pred, area_baseline, area_adj, production_pred,
       {_dashboard('department')} AS dep_norm, l.official_name AS department_geo
FROM p LEFT JOIN l ON l.name_key = {_dashboard('department')}"""

PROJECTED_KPIS = f"""
WITH p AS (SELECT * FROM ({DASHBOARD_PROJECTION}) WHERE production_pred IS NOT NULL AND department_geo IS NOT NULL)
SELECT scenario, year, coalesce(sum(production_pred), 0.0) AS total_production, coalesce(sum(area_adj), 0.0) AS total_area,
       coalesce(sum(yield_pred * area_adj), 0.0) / greatest(coalesce(sum(area_adj), 0.0), 1e-9) AS weighted_yield
FROM p GROUP BY scenario, year"""

YEAR_SLICE = f"""
WITH p AS ({DASHBOARD_PROJECTION})
SELECT department_geo, department, production_pred AS value FROM p
WHERE scenario = (SELECT min(scenario) FROM p) AND year = (SELECT min(year) FROM p)
  AND production_pred IS NOT NULL AND department_geo IS NOT NULL"""

DIMENSION_DOMAIN = f"""
WITH h AS ({LOAD_HISTORY}), f AS ({LOAD_FORECASTS})
SELECT 'history_year' AS dimension, CAST(min(year) AS VARCHAR) AS min_value, CAST(max(year) AS VARCHAR) AS max_value,
       CAST(NULL AS VARCHAR[]) AS "values" FROM h
UNION ALL SELECT 'forecast_year', CAST(min(year) AS VARCHAR), CAST(max(year) AS VARCHAR), NULL FROM f
UNION ALL SELECT 'history_department', min(department), max(department), list_sort(list_distinct(list(department))) FROM h
UNION ALL SELECT 'forecast_scenario', min(scenario), max(scenario), list_sort(list_distinct(list(scenario))) FROM f"""

REGION_YEAR_VALUES = f"""
WITH t AS (SELECT * FROM ({TYPED_YIELDS}) WHERE year = 2014 AND department IS NOT NULL),
v AS (SELECT {_map('department')} AS k, avg("yield") AS value FROM t GROUP BY 1)
SELECT s.feature_index, s.properties.nom AS nom, {_map('s.properties.nom')} AS name_key, v.value,
       v.k IS NOT NULL AS matched
FROM department_shapes s LEFT JOIN v ON v.k = {_map('s.properties.nom')}"""

# ---------------------------------------------------------------- profiles and keys

CATEGORICAL_SUMMARY = """
WITH c AS (
  SELECT 'climate_daily' AS t, 'scenario' AS c, scenario AS v FROM climate_daily UNION ALL
  SELECT 'climate_daily', 'nom_dep', nom_dep FROM climate_daily UNION ALL
  SELECT 'climate_daily', 'code_dep', code_dep FROM climate_daily UNION ALL
  SELECT 'climate_daily', 'metric', metric FROM climate_daily UNION ALL
  SELECT 'yield_history', 'department', department FROM yield_history
), g AS (SELECT t, c, v, count(*) AS n FROM c GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY t, c ORDER BY n DESC, v ASC NULLS LAST) AS rk,
             count(v) OVER (PARTITION BY t, c) AS nd FROM g)
SELECT t AS table_name, c AS column_name, CAST(rk AS INTEGER) AS rank, v AS value, CAST(n AS BIGINT) AS n,
       CAST(nd AS BIGINT) AS n_distinct
FROM r WHERE rk <= 15"""

DUPLICATE_ROWS_OVERVIEW = """
SELECT 'climate_daily' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, 7 AS n_columns,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM climate_daily)) AS BIGINT) AS n_duplicate_rows
FROM climate_daily
UNION ALL SELECT 'yield_history', count(*), 6, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM yield_history))
FROM yield_history
UNION ALL SELECT 'department_shapes', count(*), 4,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM department_shapes)) FROM department_shapes
UNION ALL SELECT 'yield_forecasts', count(*), 4,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM yield_forecasts)) FROM yield_forecasts"""

UNMATCHED_KEY_PROFILE = f"""
WITH o AS (SELECT * FROM ({KEY_OVERLAP}) WHERE status <> 'both'),
t AS ({TYPED_YIELDS}),
y AS (SELECT {_trim('department')} AS name, count(*) AS n_rows, count("yield") AS n_yield, avg("yield") AS yield_mean,
             avg(area) AS area_mean, list_sort(list_distinct(list(year))) AS years FROM t GROUP BY 1),
c AS (SELECT {_trim('nom_dep')} AS name, list_sort(list_distinct(list(year))) AS years
      FROM climate_daily WHERE scenario = 'historical' GROUP BY 1)
SELECT o.status, o.name,
       CASE WHEN o.status = 'yield_only' THEN CAST(y.n_rows AS BIGINT) END AS n_rows,
       CASE WHEN o.status = 'yield_only' THEN CAST(y.n_yield AS BIGINT) END AS n_yield,
       CASE WHEN o.status = 'yield_only' THEN y.yield_mean END AS yield_mean,
       CASE WHEN o.status = 'yield_only' THEN y.area_mean END AS area_mean,
       CAST(CASE WHEN o.status = 'yield_only' THEN y.years ELSE c.years END AS INTEGER[]) AS years
FROM o LEFT JOIN y USING (name) LEFT JOIN c USING (name)"""

FUZZY_KEY_CANDIDATES = f"""
WITH l AS (SELECT name AS yield_name, {_simple('name')} AS yn FROM ({KEY_OVERLAP}) WHERE status = 'yield_only'),
r AS (SELECT DISTINCT {_trim('nom_dep')} AS climate_name FROM climate_daily WHERE scenario = 'historical'),
rr AS (SELECT climate_name, {_simple('climate_name')} AS cn FROM r)
SELECT yield_name, climate_name, CASE WHEN yn = cn THEN 'same' ELSE 'similar' END AS kind
FROM l, rr WHERE yn = cn OR contains(yn, cn) OR contains(cn, yn)"""

JOIN_LOSS_REASONS = f"""
WITH t AS ({TYPED_YIELDS}),
m AS (
  SELECT nom_dep, year,
    avg(value) FILTER (WHERE metric = 'near_surface_air_temperature' AND NOT isnan(value)) AS a,
    avg(value) FILTER (WHERE metric = 'daily_maximum_near_surface_air_temperature' AND NOT isnan(value)) AS b,
    avg(value) FILTER (WHERE metric = 'precipitation' AND NOT isnan(value)) AS c
  FROM climate_daily WHERE scenario = 'historical' GROUP BY nom_dep, year
),
yo AS (SELECT name FROM ({KEY_OVERLAP}) WHERE status = 'yield_only'),
lost AS (SELECT t.department, t.year FROM t LEFT JOIN m ON t.department = m.nom_dep AND t.year = m.year
         WHERE m.a IS NULL OR m.b IS NULL OR m.c IS NULL)
SELECT CASE WHEN {_trim('department')} IN (SELECT name FROM yo) THEN 'dept_not_in_climate'
            WHEN NOT coalesce(year IN (SELECT year FROM climate_daily WHERE scenario = 'historical'), false)
              THEN 'year_not_in_climate'
            ELSE 'unknown' END AS reason,
       CAST(count(*) AS BIGINT) AS n_rows
FROM lost GROUP BY 1"""

SCENARIO_SILVER_GAP_COUNT = f"SELECT count(DISTINCT nom_dep) FROM ({CLIMATE_SILVER}) WHERE scenario = 'ssp2_4_5' AND temp_max IS NULL"

BRONZE_TO_SILVER = f"""
WITH r AS ({RECOVER_YIELD}),
f AS (
  SELECT recovered,
         coalesce({_trim('department')} IN (SELECT nom_dep FROM climate_daily WHERE scenario = 'historical'), false) AS dep,
         coalesce(year IN (SELECT year FROM climate_daily WHERE scenario = 'historical'), false) AS yr
  FROM r
)
SELECT 'read' AS step, CAST(count(*) AS BIGINT) AS rows FROM f UNION ALL
SELECT 'recovered', count(*) FILTER (WHERE recovered) FROM f UNION ALL
SELECT 'known_department', count(*) FILTER (WHERE dep) FROM f UNION ALL
SELECT 'known_year', count(*) FILTER (WHERE dep AND yr) FROM f UNION ALL
SELECT 'kept', (SELECT count(*) FROM ({CLEAN_YIELD_SILVER})) UNION ALL
SELECT 'climate_rows', (SELECT count(*) FROM ({CLIMATE_SILVER})) UNION ALL
SELECT 'gap_departments', ({SCENARIO_SILVER_GAP_COUNT})"""

CLEANING_ORPHAN_CHECK = f"""
WITH y AS (SELECT DISTINCT nom_dep, year FROM ({CLEAN_YIELD_SILVER})),
c AS (SELECT DISTINCT nom_dep, year FROM ({CLIMATE_SILVER}) WHERE scenario = 'historical')
SELECT nom_dep, year FROM y EXCEPT SELECT nom_dep, year FROM c"""

VALIDATE_BRONZE_INPUTS = f"""
WITH y AS (
  SELECT unnamed_0,
    CASE WHEN department IS NULL THEN 'null_department'
         WHEN {_int('year')} IS NULL THEN 'bad_year'
         WHEN (coalesce({_trim('CAST("yield" AS VARCHAR)')}, '') NOT IN ('', 'NA', 'nan') AND {_num('"yield"')} IS NULL)
           OR (coalesce({_trim('CAST(area AS VARCHAR)')}, '') NOT IN ('', 'NA', 'nan') AND {_num('area')} IS NULL)
           OR (coalesce({_trim('CAST(production AS VARCHAR)')}, '') NOT IN ('', 'NA', 'nan') AND {_num('production')} IS NULL)
           THEN 'bad_number' END AS reason
  FROM yield_history
)
SELECT 'yield_history' AS source, unnamed_0 AS row_ref, reason FROM y WHERE reason IS NOT NULL
UNION ALL
SELECT 'climate_daily', CAST(NULL AS BIGINT),
       CASE WHEN metric NOT IN ('near_surface_air_temperature', 'daily_maximum_near_surface_air_temperature', 'precipitation')
            THEN 'unknown_metric' ELSE 'year_mismatch' END
FROM climate_daily
WHERE metric NOT IN ('near_surface_air_temperature', 'daily_maximum_near_surface_air_temperature', 'precipitation')
   OR year <> year(time)"""

# ---------------------------------------------------------------- statistics and model inputs

MODEL_TABLE = f"""
WITH y AS (
  SELECT department AS nom_dep, {_int('year')} AS year, {_num('"yield"')} AS "yield" FROM yield_history
), k AS (SELECT * FROM y WHERE nom_dep IS NOT NULL AND year IS NOT NULL AND "yield" IS NOT NULL),
p AS ({POOLED_ANNUAL_FEATURES})
SELECT k.nom_dep, k.year, k."yield", temp_mean, temp_std, temp_max, temp_growing_mean, temp_growing_max,
       precip_total, precip_growing_total
FROM k LEFT JOIN p USING (nom_dep, year)"""

_POOLED = ("temp_mean", "temp_std", "temp_max", "temp_growing_mean", "temp_growing_max", "precip_total", "precip_growing_total")


def _corr(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return (
        f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND stddev_pop({a}) FILTER (WHERE {both}) > 0 "
        f"AND stddev_pop({b}) FILTER (WHERE {both}) > 0 THEN corr({a}, {b}) FILTER (WHERE {both}) END"
    )


TARGET_CORRELATIONS = f"""
WITH m AS ({MODEL_TABLE}),
c AS (
  {' UNION ALL '.join(
      f"SELECT '{c}' AS column_name, {_corr(f'CAST({c} AS DOUBLE)', 'm.yield')} AS r, "
      f"CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND m.yield IS NOT NULL) AS BIGINT) AS n FROM m"
      for c in ('year',) + _POOLED)}
)
SELECT column_name, r, n, CAST(row_number() OVER (ORDER BY r DESC NULLS LAST, column_name) AS INTEGER) AS rank FROM c"""

_STRAT = ("yield", "tmean_mean", "tmean_max", "tmax_mean", "tmax_max", "precip_mean", "precip_max")
_PAIRS = [(a, b) for i, a in enumerate(sorted(_STRAT)) for b in sorted(_STRAT)[i + 1:]]

CORRELATION_PAIRS = f"""
WITH s AS (SELECT * FROM ({STRATEGY_MODEL_TABLE}) WHERE complete),
c AS ({' UNION ALL '.join(f"SELECT '{a}' AS col_a, '{b}' AS col_b, {_corr(f's.{a}', f's.{b}')} AS r FROM s" for a, b in _PAIRS)})
SELECT col_a, col_b, r FROM c WHERE abs(r) > 0.7"""

REGION_SUMMARY = f"""
WITH s AS (SELECT * FROM ({STRATEGY_MODEL_TABLE}) WHERE complete),
c AS (SELECT DISTINCT nom_dep, code_dep FROM climate_daily WHERE scenario = 'historical'),
j AS (SELECT s.*, c.code_dep FROM s LEFT JOIN c USING (nom_dep))
SELECT CASE WHEN coalesce(TRY_CAST(code_dep AS INTEGER) < 40, false) THEN 'North/Center' ELSE 'South' END AS region,
       CAST(count(*) AS BIGINT) AS n_rows, avg("yield") AS mean_yield, avg(tmax_mean - 273.15) AS mean_temp_c
FROM j GROUP BY 1"""

ENCODE_DEPARTMENTS = f"""
WITH t AS (SELECT DISTINCT nom_dep FROM ({TRAINING_SPLIT}))
SELECT nom_dep, CAST(row_number() OVER (ORDER BY nom_dep) - 1 AS INTEGER) AS dep_code FROM t"""

IMPUTE_FEATURES = f"""
WITH t AS (SELECT * FROM ({MODEL_TABLE}) WHERE year <= 2012)
{' UNION ALL '.join(
    f"SELECT '{c}' AS column_name, CAST(quantile_cont(CAST({c} AS DOUBLE), 0.5) AS DOUBLE) AS fill_number, "
    f"CAST(NULL AS VARCHAR) AS fill_text FROM t"
    for c in ('year',) + _POOLED)}
UNION ALL SELECT 'nom_dep', NULL,
  (SELECT nom_dep FROM t WHERE nom_dep IS NOT NULL GROUP BY nom_dep ORDER BY count(*) DESC, nom_dep LIMIT 1)"""

ONE_HOT_DEPARTMENTS = f"""
WITH m AS ({MODEL_TABLE}),
c AS (SELECT nom_dep, CAST(row_number() OVER (ORDER BY nom_dep) - 1 AS INTEGER) AS hot_index
      FROM (SELECT DISTINCT nom_dep FROM m WHERE year <= 2012 AND nom_dep IS NOT NULL))
SELECT m.nom_dep, m.year, c.hot_index, CAST((SELECT count(*) FROM c) AS INTEGER) AS width
FROM m LEFT JOIN c USING (nom_dep)"""

BY_QUERY.update({
    "normalize_names": NORMALIZE_NAMES,
    "name_lookup": NAME_LOOKUP,
    "align_names": ALIGN_NAMES,
    "dashboard_projection": DASHBOARD_PROJECTION,
    "projected_kpis": PROJECTED_KPIS,
    "year_slice": YEAR_SLICE,
    "dimension_domain": DIMENSION_DOMAIN,
    "region_year_values": REGION_YEAR_VALUES,
    "categorical_summary": CATEGORICAL_SUMMARY,
    "duplicate_rows_overview": DUPLICATE_ROWS_OVERVIEW,
    "unmatched_key_profile": UNMATCHED_KEY_PROFILE,
    "fuzzy_key_candidates": FUZZY_KEY_CANDIDATES,
    "join_loss_reasons": JOIN_LOSS_REASONS,
    "bronze_to_silver": BRONZE_TO_SILVER,
    "silver_to_gold": GOLD_FEATURES,
    "cleaning_orphan_check": CLEANING_ORPHAN_CHECK,
    "validate_bronze_inputs": VALIDATE_BRONZE_INPUTS,
    "model_table_build": MODEL_TABLE,
    "target_correlations": TARGET_CORRELATIONS,
    "correlation_pairs": CORRELATION_PAIRS,
    "region_summary": REGION_SUMMARY,
    "dry_spell_runs": DRY_SPELL_RUNS,
    "upsert_silver_climate": CLIMATE_SILVER,
    "upsert_gold_features": GOLD_FEATURES,
})


_DRIFT_FEATURES = ("dry_periods_count", "max_dry_spell_days", "freeze_days_count", "heat_days_count", "heavy_rain_days_count", "temp_max_growing", "temp_max_non_growing", "temp_mean_growing", "temp_mean_non_growing", "temp_min_growing", "temp_min_non_growing", "temp_std_growing", "temp_std_non_growing", "total_precip_growing", "total_precip_non_growing", "winter_precip_total")

FEATURE_DRIFT = f"""
WITH g AS ({GOLD_FEATURES}),
h AS (SELECT nom_dep, {", ".join(f"avg(CAST({c} AS DOUBLE)) AS {c}" for c in _DRIFT_FEATURES)}
      FROM g WHERE scenario = 'historical' AND year BETWEEN 1982 AND 2014 GROUP BY nom_dep),
f AS (SELECT scenario, nom_dep, {", ".join(f"avg(CAST({c} AS DOUBLE)) AS {c}" for c in _DRIFT_FEATURES)}
      FROM g WHERE scenario <> 'historical' AND year BETWEEN 2040 AND 2050 GROUP BY scenario, nom_dep)
{" UNION ALL ".join(
    f"SELECT f.scenario, f.nom_dep, '{c}' AS feature, h.{c} AS hist_mean, f.{c} AS future_mean, f.{c} - h.{c} AS change "
    f"FROM f LEFT JOIN h USING (nom_dep)" for c in _DRIFT_FEATURES)}"""

BY_QUERY["feature_drift"] = FEATURE_DRIFT

REGRESSION_METRICS = f"""
WITH t AS ({TRAINING_SPLIT}),
tr AS (SELECT * FROM t WHERE split = 'train'),
va AS (SELECT * FROM t WHERE split = 'validation'),
d AS (SELECT nom_dep, avg("yield") AS m FROM tr GROUP BY nom_dep),
p AS (SELECT va."yield" AS y, coalesce(d.m, (SELECT avg("yield") FROM tr)) AS pr FROM va LEFT JOIN d USING (nom_dep)),
s AS (SELECT avg(y) AS my FROM p)
SELECT CAST(count(*) AS BIGINT) AS n, sqrt(avg((y - pr) * (y - pr))) AS rmse, avg(abs(y - pr)) AS mae,
       CASE WHEN sum((y - my) * (y - my)) <> 0 THEN 1 - sum((y - pr) * (y - pr)) / sum((y - my) * (y - my)) END AS r2,
       avg(abs(y - pr) / greatest(abs(y), 2.220446049250313e-16)) AS mape, stddev_pop(y - pr) AS residual_std
FROM p, s"""

NATIONAL_YIELD_TREND = f"""
WITH k AS ({KEY_OVERLAP}), r AS ({RECOVER_YIELD}),
i AS (SELECT year, "yield", {_trim('department')} AS name FROM r
      WHERE "yield" IS NOT NULL AND year IS NOT NULL AND {_trim('department')} IN (SELECT name FROM k WHERE status = 'both'))
SELECT year, avg("yield") AS mean_yield, count(*) AS n_rows, count(DISTINCT name) AS n_departments,
       (SELECT corr("yield", year) FROM i) AS r_year
FROM i GROUP BY year"""

INCONSISTENT_YIELDS = f"""
WITH t AS ({TYPED_YIELDS})
SELECT unnamed_0, department, year, "yield", area, production, production / area AS yield_computed,
       100 * abs("yield" - production / area) / "yield" AS diff_pct
FROM t WHERE area > 0 AND "yield" <> 0 AND 100 * abs("yield" - production / area) / "yield" > 5"""

SEASONAL_CORRELATIONS = f"""
WITH m AS ({STRATEGY_MODEL_TABLE}), g AS ({GROWING_WINTER_FEATURES}),
j AS (SELECT * FROM m JOIN g USING (nom_dep, year) WHERE complete)
{" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CASE WHEN count({c}) > 1 THEN corr({c}, \"yield\") END AS r, count({c}) AS n FROM j"
    for c in ("temp_growing", "temp_winter", "precip_growing", "precip_winter"))}"""

_READINGS = f"""
SELECT scenario, nom_dep, year, count(temp_max) AS n_temp, count(precip) AS n_precip FROM ({CLIMATE_SILVER}) GROUP BY ALL"""


def _observed(feature: str) -> str:
    if feature in ("freeze_days_count", "heat_days_count"):
        return f"CASE WHEN n_temp > 0 THEN {feature} END"
    if "dry" in feature or "precip" in feature or "rain" in feature:
        return f"CASE WHEN n_precip > 0 THEN {feature} END"
    return feature


CLIMATE_ANOMALIES = f"""
WITH g AS ({GOLD_FEATURES}), c AS ({_READINGS}), j AS (SELECT * FROM g JOIN c USING (scenario, nom_dep, year)),
l AS ({" UNION ALL ".join(
    f"SELECT scenario, nom_dep, year, '{c}' AS feature, CAST({_observed(c)} AS DOUBLE) AS value FROM j" for c in _DRIFT_FEATURES)}),
h AS (SELECT nom_dep, feature, avg(value) AS hist_mean, stddev_samp(value) AS s
      FROM l WHERE scenario = 'historical' AND year BETWEEN 1982 AND 2014 GROUP BY ALL),
z AS (SELECT l.*, hist_mean, CASE WHEN s < 1e-9 * abs(hist_mean) THEN 0 ELSE s END AS hist_std FROM l LEFT JOIN h USING (nom_dep, feature))
SELECT scenario, nom_dep, year, feature, value, hist_mean, hist_std,
       CASE WHEN hist_std > 0 THEN (value - hist_mean) / hist_std END AS z,
       coalesce(hist_std > 0 AND abs((value - hist_mean) / hist_std) > 2, false) AS extreme
FROM z"""

EXPLAIN_HARVESTS = f"""
WITH t AS ({TRAINING_SPLIT}), a AS ({CLIMATE_ANOMALIES}),
h AS (SELECT nom_dep, year, avg("yield") AS "yield" FROM t GROUP BY ALL),
d AS (SELECT nom_dep, count(*) AS n, regr_slope("yield", year) AS slope, avg("yield") AS my, avg(year) AS mx FROM h GROUP BY ALL),
x AS (SELECT nom_dep, year, count(*) FILTER (WHERE extreme) AS n_extreme, max(abs(z)) AS most
      FROM a WHERE scenario = 'historical' GROUP BY ALL),
f AS (SELECT a.nom_dep, a.year, min(feature) AS top_feature, arg_min(z, feature) AS top_z
      FROM a JOIN x USING (nom_dep, year) WHERE scenario = 'historical' AND abs(z) >= most - 1e-9 GROUP BY ALL)
SELECT nom_dep, year, "yield", CASE WHEN n >= 3 THEN my + slope * (year - mx) END AS trend_yield,
       CASE WHEN n >= 3 THEN "yield" - my - slope * (year - mx) END AS gap, coalesce(n_extreme, 0) AS n_extreme, top_feature, top_z
FROM h JOIN d USING (nom_dep) LEFT JOIN x USING (nom_dep, year) LEFT JOIN f USING (nom_dep, year)"""

EXTRAPOLATION_CHECK = f"""
WITH g AS ({GOLD_FEATURES}), t AS ({TRAINING_SPLIT}),
l AS ({" UNION ALL ".join(
    f"SELECT scenario, nom_dep, year, '{c}' AS feature, {c} AS value, (SELECT min({c}) FROM t) AS lo, (SELECT max({c}) FROM t) AS hi "
    "FROM g WHERE scenario <> 'historical'" for c in _DRIFT_FEATURES)}),
o AS (SELECT *, coalesce(value < lo AND lo - value >= 1e-9 * abs(lo), false) AS b,
             coalesce(value > hi AND value - hi >= 1e-9 * abs(hi), false) AS a FROM l)
SELECT scenario, nom_dep, year, count(*) FILTER (WHERE a OR b) AS n_outside,
       coalesce(list(feature ORDER BY feature) FILTER (WHERE b), []) AS below,
       coalesce(list(feature ORDER BY feature) FILTER (WHERE a), []) AS above,
       nom_dep IN (SELECT nom_dep FROM t) AS known_department
FROM o GROUP BY ALL"""


def _precip_unit(scale: float) -> str:
    dry = DRY_SPELLS.replace("precip < 0.1", f"precip * {scale} < 0.1")
    rain = EXTREME_DAYS.replace("precip > 20.0", f"precip * {scale} > 20.0")
    return f"""
SELECT scenario, CAST({scale} AS DOUBLE) AS precip_scale, count(*) AS n, avg(total * {scale}) AS mean_total,
       avg(dry_periods_count) AS mean_dry_periods, avg(max_dry_spell_days) AS mean_max_dry_spell,
       avg(heavy_rain_days_count) AS mean_heavy_rain_days
FROM ({dry}) JOIN ({rain}) USING (scenario, nom_dep, year)
JOIN (SELECT scenario, nom_dep, year, sum(precip) AS total FROM ({CLIMATE_SILVER}) GROUP BY ALL) USING (scenario, nom_dep, year)
WHERE total IS NOT NULL GROUP BY scenario"""


PRECIP_UNIT_CHECK = f"{_precip_unit(1)} UNION ALL {_precip_unit(1000)}"

_ANALOGUE = ("temp_mean_growing", "temp_mean_non_growing", "total_precip_growing", "total_precip_non_growing")
_NO_NULL = " AND ".join(f"{c} IS NOT NULL" for c in _ANALOGUE)

# every future against every past, which only small tables allow
CLIMATE_ANALOGUES = f"""
WITH g AS (SELECT * FROM ({GOLD_FEATURES}) JOIN ({_READINGS}) USING (scenario, nom_dep, year) WHERE n_precip > 0),
p AS (SELECT * FROM (SELECT nom_dep, {", ".join(f"avg({c}) AS {c}" for c in _ANALOGUE)} FROM g
      WHERE scenario = 'historical' AND year BETWEEN 1982 AND 2014 GROUP BY ALL) WHERE {_NO_NULL}),
f AS (SELECT * FROM (SELECT scenario, nom_dep, {", ".join(f"avg({c}) AS {c}" for c in _ANALOGUE)} FROM g
      WHERE scenario <> 'historical' AND year BETWEEN 2040 AND 2050 GROUP BY ALL) WHERE {_NO_NULL}),
s AS (SELECT {", ".join(f"stddev_samp({c}) AS {c}" for c in _ANALOGUE)} FROM p),
x AS (SELECT f.scenario, f.nom_dep, p.nom_dep AS other,
             sqrt({" + ".join(f"power((f.{c} - p.{c}) / s.{c}, 2)" for c in _ANALOGUE)}) AS distance
      FROM f, p, s WHERE {" AND ".join(f"s.{c} > 0" for c in _ANALOGUE)}),
b AS (SELECT scenario, nom_dep, min(distance) AS best FROM x GROUP BY ALL),
n AS (SELECT scenario, nom_dep, min(other) AS analogue FROM x JOIN b USING (scenario, nom_dep) WHERE distance <= best + 1e-9 GROUP BY ALL),
y AS (SELECT {_trim('nom_dep')} AS dep, avg("yield") AS m FROM ({CLEAN_YIELD_SILVER}) GROUP BY ALL)
SELECT n.scenario, n.nom_dep, analogue, x.distance, o.distance AS own_distance, y.m AS own_yield, z.m AS analogue_yield
FROM n JOIN x ON x.scenario = n.scenario AND x.nom_dep = n.nom_dep AND x.other = analogue
LEFT JOIN x o ON o.scenario = n.scenario AND o.nom_dep = n.nom_dep AND o.other = n.nom_dep
LEFT JOIN y ON y.dep = {_trim('n.nom_dep')} LEFT JOIN y z ON z.dep = {_trim('analogue')}"""

BY_QUERY |= {
    "national_yield_trend": NATIONAL_YIELD_TREND,
    "inconsistent_yields": INCONSISTENT_YIELDS,
    "seasonal_correlations": SEASONAL_CORRELATIONS,
    "climate_anomalies": CLIMATE_ANOMALIES,
    "explain_harvests": EXPLAIN_HARVESTS,
    "extrapolation_check": EXTRAPOLATION_CHECK,
    "precip_unit_check": PRECIP_UNIT_CHECK,
    "climate_analogues": CLIMATE_ANALOGUES,
}
