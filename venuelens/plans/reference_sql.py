"""Reference SQL (DuckDB dialect) stating what each analysis query returns.

Each constant is a complete query over the raw inputs registered as views
named ``businesses``, ``reviews``, ``survey_export``, ``housing_prices``,
``zip_county``, ``counties`` and ``business_categories``. The tests run them in DuckDB and compare the
rows with the Spark queries of the same name; they are an independent
statement of the rules, not a second implementation used at run time.
"""

from __future__ import annotations

import math
from itertools import accumulate

from venuelens.schemas import (
    AREA_SUCCESS_SHARE,
    ATTRIBUTE_SCREEN,
    BUSINESS_FEATURES,
    CENSUS_COLUMNS,
    CENSUS_SCREEN,
    EXCLUDED_MAP_STATES,
    FACT_COLUMNS,
    FLAG_SOURCES,
    FLAGS,
    HOUSING_PRICE_SOURCES,
    MAP_COLORS,
    POPULATION_TERMS,
    SHARE_SOURCES,
    SUCCESS_THRESHOLD,
    SURVEY_ESTIMATES,
    SURVEY_RAW_COLUMNS,
)


def _q(name: str) -> str:
    return f'"{name}"'


_STRIP = r"regexp_replace({0}, '^\s+|\s+$', '', 'g')"
_MARKS = """regexp_replace({0}, '[\\[\\]"]', '', 'g')"""
_T = f"{SUCCESS_THRESHOLD!r}e0"  # a double literal, not a decimal
_TRAIN_CUT = "3006477107.2"  # 0.7 * 2^32
_FLAG_CASES = ",\n    ".join(
    f"CASE WHEN {path} THEN 1 ELSE 0 END AS {name}" for name, path in FLAG_SOURCES
)
_POPULATION = "CAST(" + " + ".join(f"c.{t}" for t in POPULATION_TERMS) + " AS BIGINT)"

# The chain from raw inputs to the fact table, as common table expressions.
SUCCESS_CHAIN_CTES = f"""
survey_clean AS (
  SELECT {_MARKS.format('geo_name')} AS geo_name,
    {', '.join(SURVEY_RAW_COLUMNS)},
    {_MARKS.format('zip_code_tabulation_area')} AS zip_code_tabulation_area
  FROM survey_export
),
census AS (
  SELECT CAST(h.regionid AS VARCHAR) AS regionid,
    s.zip_code_tabulation_area AS regionname,
    h.city, h.state, h.metro, h.countyname,
    {', '.join(f'CAST(round(h.{src}) AS DECIMAL(10,0)) AS {_q(dst)}' for src, dst in HOUSING_PRICE_SOURCES)},
    {', '.join(f"TRY_CAST({_STRIP.format('s.' + raw)} AS DECIMAL(10,0)) AS {name}" for raw, name in SURVEY_ESTIMATES)}
  FROM survey_clean s LEFT JOIN housing_prices h ON s.zip_code_tabulation_area = h.regionname
),
flags AS (
  SELECT business_id, zipcode, "open", review_count, name, stars,
    attributes.PriceRange AS pricerange,
    {_FLAG_CASES}
  FROM businesses
),
review_days AS (
  SELECT business_id, stars,
    CASE WHEN regexp_matches({_STRIP.format('date')}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
         THEN CAST(TRY_STRPTIME({_STRIP.format('date')}, '%Y-%m-%d') AS DATE) END AS d
  FROM reviews
),
summary AS (
  SELECT business_id,
    CAST(datediff('day', min(d), max(d)) AS INTEGER) AS days_open,
    count(*) AS total_reviews,
    count_if(stars = 1) AS one_star, count_if(stars = 2) AS two_stars, count_if(stars = 3) AS three_stars,
    count_if(stars = 4) AS four_stars, count_if(stars = 5) AS five_stars
  FROM review_days GROUP BY business_id
),
span AS (
  SELECT f.*, s.days_open FROM flags f JOIN summary s ON f.business_id = s.business_id
),
merged AS (
  SELECT sp.*, c.*,
    CASE WHEN sp."open" THEN
      CAST(TRY_CAST({_STRIP.format('sp.stars')} AS DECIMAL(38,18)) AS DOUBLE) * sp.review_count / (sp.days_open + 1)
    ELSE 0.0 END AS success_metric,
    {_POPULATION} AS population
  FROM span sp JOIN census c ON sp.zipcode = c.regionname
),
fact AS (
  SELECT *, CASE WHEN success_metric > {_T} THEN 1 ELSE 0 END AS success_class FROM merged
),
area AS (
  SELECT zipcode, count(*) AS num_restaurants, avg(success_class) AS success_avg,
    CASE WHEN avg(success_class) > {AREA_SUCCESS_SHARE} THEN 1 ELSE 0 END AS success_class
  FROM fact GROUP BY zipcode
),
area_means AS (
  SELECT avg(success_metric) AS success_metric, "2016_02", zipcode FROM fact GROUP BY zipcode, "2016_02"
),
area_rows AS (
  SELECT zipcode, CAST("2016_02" AS DOUBLE) AS x, success_metric AS y,
    CASE WHEN CAST(('0x' || substr(md5('11:' || zipcode), 1, 8)) AS UBIGINT) < {_TRAIN_CUT}
         THEN 'train' ELSE 'test' END AS split
  FROM area_means WHERE success_metric IS NOT NULL AND "2016_02" IS NOT NULL
),
area_moments AS (
  SELECT count(*) AS n_train, avg(x) AS mx, avg(y) AS my, var_pop(x) AS vx, stddev_pop(x) AS sx,
    stddev_pop(y) AS sy, covar_pop(x, y) AS cxy
  FROM area_rows WHERE split = 'train'
),
area_fits AS (
  SELECT 'ols' AS model, n_train, cxy / nullif(vx, 0) AS slope, mx, my FROM area_moments
  UNION ALL
  SELECT 'ridge', n_train, cxy / nullif(vx, 0) / (1 + 1.0 / nullif(sy, 0)), mx, my FROM area_moments
  UNION ALL
  SELECT 'lasso', n_train,
    CASE WHEN abs(cxy) / nullif(sx, 0) - 1.0 <= 0 THEN 0.0
         ELSE sign(cxy) * (abs(cxy) / nullif(sx, 0) - 1.0) / nullif(sx, 0) END,
    mx, my
  FROM area_moments
),
area_coefficients AS (
  SELECT model, n_train, my - slope * mx AS intercept, slope FROM area_fits
),
area_predictions AS (
  SELECT c.model, r.zipcode, r.split, r.y AS label, c.intercept + c.slope * r.x AS prediction
  FROM area_rows r JOIN area_coefficients c ON c.model IN ('ols', 'ridge')
),
county_scores AS (
  SELECT z.county, f.zipcode, f.business_id, f.success_metric FROM fact f JOIN zip_county z ON f.zipcode = z.zip
),
county_means AS (
  SELECT county, count(*) AS "rows", avg(success_metric) AS mean_score FROM county_scores GROUP BY county
),
county_normalized AS (
  SELECT county, mean_score, (mean_score - lo) / nullif(hi - lo, 0) AS norm
  FROM county_means, (SELECT min(mean_score) AS lo, max(mean_score) AS hi FROM county_means)
)"""


def with_chain(body: str) -> str:
    """A complete query: the shared chain followed by ``body``."""
    return f"WITH {SUCCESS_CHAIN_CTES}\n{body}"


def _unpivot_counts(source: str, columns: list[str]) -> str:
    items = ", ".join(f"count({_q(c)}) AS {_q(c)}" for c in columns)
    return f"SELECT * FROM (UNPIVOT (SELECT {items} FROM {source}) ON COLUMNS(*) INTO NAME column_name VALUE non_null)"


def _pearson(x: str, y: str) -> str:
    sxx, syy, sxy = f"regr_sxx({y}, {x})", f"regr_syy({y}, {x})", f"regr_sxy({y}, {x})"
    return f"CASE WHEN {sxx} * {syy} > 0 THEN greatest(-1.0, least(1.0, {sxy} / sqrt({sxx} * {syy}))) END"


def _screen(source: str, features: list[str], target: str) -> str:
    parts = []
    for f in features:
        x, y = f"CAST({_q(f)} AS DOUBLE)", f"CAST({target} AS DOUBLE)"
        parts.append(f"SELECT '{f}' AS feature, regr_count({y}, {x}) AS n, {_pearson(x, y)} AS r FROM {source}")
    return "\nUNION ALL\n".join(parts)


def _report_screen(screen: str, source: str, features: list[str], target: str) -> str:
    parts = []
    for f in features:
        x, y = f"CAST({_q(f)} AS DOUBLE)", f"CAST({target} AS DOUBLE)"
        parts.append(
            f"SELECT '{screen}' AS screen, '{f}' AS feature, '{target}' AS target, "
            f"regr_count({y}, {x}) AS n, {_pearson(x, y)} AS r FROM {source}"
        )
    return "\nUNION ALL\n".join(parts)


_SHARES = ", ".join(
    f"CAST({src} AS DOUBLE) / nullif(CAST(population AS DOUBLE), 0) AS {name}" for name, src in SHARE_SOURCES
)
_FEATURE_ROWS = f"""(
  SELECT * FROM (SELECT *, {_SHARES} FROM fact WHERE days_open > 365) WHERE COLUMNS(*) IS NOT NULL
)"""
_FEATURE_LIST = "[" + ", ".join(f"CAST({_q(c)} AS DOUBLE)" for c in BUSINESS_FEATURES) + "]"
_BUSINESS_SPLIT = (
    "CASE WHEN CAST(('0x' || substr(md5('11:' || business_id), 1, 8)) AS UBIGINT) < "
    f"{_TRAIN_CUT} THEN 'train' ELSE 'test' END"
)
_MAP_COLOR = (
    "CASE bin "
    + " ".join(f"WHEN {i} THEN '{c}'" for i, c in enumerate(MAP_COLORS))
    + " ELSE 'black' END"
)
_EXCLUDED = ", ".join(f"'{s}'" for s in EXCLUDED_MAP_STATES)
_FLAG_RATES = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS flag, {f} AS value, count(*) AS businesses, avg(success_class) AS success_share, "
    f"avg(success_metric) AS mean_score FROM fact GROUP BY {f}"
    for f in FLAGS
)
_REGRESSION_METRICS = """
SELECT model,
  count_if(split = 'train') AS n_train,
  count_if(split = 'test') AS n_test,
  avg(CASE WHEN split = 'train' THEN (prediction - label) ^ 2 END) AS train_mse,
  avg(CASE WHEN split = 'test' THEN (prediction - label) ^ 2 END) AS test_mse,
  sqrt(avg(CASE WHEN split = 'test' THEN (prediction - label) ^ 2 END)) AS test_rmse,
  1 - sum(CASE WHEN split = 'test' THEN (label - prediction) ^ 2 END)
      / nullif(sum(CASE WHEN split = 'test' THEN (label - m) ^ 2 END), 0) AS test_r2,
  avg(CASE WHEN split = 'test' THEN (prediction - m) ^ 2 END) AS test_explained_variance
FROM area_predictions, (SELECT avg(y) AS m FROM area_rows WHERE split = 'test')
GROUP BY model"""

REVIEW_SUMMARY_SQL = with_chain(
    "SELECT business_id, days_open, total_reviews, one_star, two_stars, three_stars, four_stars, five_stars FROM summary"
)
BUSINESS_FLAGS_SQL = with_chain("SELECT * FROM flags")
BUSINESS_REVIEW_SPAN_SQL = with_chain("SELECT * FROM span")
BUSINESS_CENSUS_MERGE_SQL = with_chain("SELECT * FROM merged")
SUCCESS_TABLE_SQL = with_chain("SELECT * FROM fact")
AREA_SUCCESS_SQL = with_chain("SELECT * FROM area")
AREA_CENSUS_MERGE_SQL = with_chain(
    "SELECT a.*, c.*, " + _POPULATION + " AS population FROM area a JOIN census c ON a.zipcode = c.regionname"
)
CENSUS_SQL = with_chain("SELECT * FROM census")
CLEAN_SURVEY_EXPORT_SQL = with_chain("SELECT * FROM survey_clean")
CENSUS_NON_NULL_COUNTS_SQL = with_chain(_unpivot_counts("census", CENSUS_COLUMNS))
FACT_NON_NULL_COUNTS_SQL = with_chain(_unpivot_counts("fact", FACT_COLUMNS))
WIDE_BUSINESS_SCORE_SQL = f"""
SELECT CASE WHEN "open" THEN CAST(TRY_CAST({_STRIP.format('stars')} AS DECIMAL(38,18)) AS DOUBLE) * review_count
            ELSE 0.0 END AS success, business_id
FROM businesses"""
POPULATION_SHARES_SQL = with_chain(f"SELECT business_id, zipcode, population, {_SHARES} FROM fact")
ESTABLISHED_BUSINESSES_SQL = with_chain(
    "SELECT business_id, zipcode, days_open, success_metric, success_class FROM fact WHERE days_open > 365"
)
PREVIEW_FACT_SQL = with_chain(
    "SELECT business_id, zipcode, success_metric, success_class FROM fact "
    "ORDER BY business_id, success_metric NULLS FIRST, zipcode LIMIT 5"
)
CLASS_SCATTER_POINTS_SQL = with_chain(
    "SELECT business_id, CAST(\"2016_02\" AS DOUBLE) AS price, success_metric, "
    "CASE WHEN success_class = 1 THEN 'success' ELSE 'fail' END AS series FROM fact"
)
PRICE_RANGE_SUCCESS_SQL = with_chain(
    "SELECT pricerange, count(*) AS businesses, avg(success_class) AS success_share, "
    "avg(success_metric) AS mean_score FROM fact GROUP BY pricerange"
)
FLAG_SUCCESS_RATES_SQL = with_chain(_FLAG_RATES)
SUCCESS_THRESHOLD_EXACT_SQL = with_chain(
    "SELECT quantile_cont(success_metric, 0.7) AS threshold, count(success_metric) AS n_scored FROM merged"
)
CORR_ATTRIBUTES_METRIC_SQL = with_chain(_screen("fact", ATTRIBUTE_SCREEN, "success_metric"))
CORR_ATTRIBUTES_CLASS_SQL = with_chain(_screen("fact", ATTRIBUTE_SCREEN, "success_class"))
CORR_CENSUS_CLASS_SQL = with_chain(_screen("fact", CENSUS_SCREEN, "success_class"))
CORR_CENSUS_METRIC_SQL = with_chain(_screen("fact", CENSUS_SCREEN, "success_metric"))
CORR_AREA_CLASS_SQL = with_chain(
    "SELECT * FROM (WITH area_merge AS (SELECT a.*, c.*, "
    + _POPULATION
    + " AS population FROM area a JOIN census c ON a.zipcode = c.regionname)\n"
    + _screen("area_merge", CENSUS_SCREEN, "success_class")
    + ")"
)
CORRELATION_REPORT_SQL = with_chain(
    "\nUNION ALL\n".join(
        [
            _report_screen("attributes_metric", "fact", ATTRIBUTE_SCREEN, "success_metric"),
            _report_screen("attributes_class", "fact", ATTRIBUTE_SCREEN, "success_class"),
            _report_screen("census_class", "fact", CENSUS_SCREEN, "success_class"),
            _report_screen("census_metric", "fact", CENSUS_SCREEN, "success_metric"),
        ]
    )
)
CORR_PRICE_MEAN_SCORE_SQL = with_chain(
    "SELECT regr_count(success_metric, CAST(\"2016_02\" AS DOUBLE)) AS n, "
    + _pearson('CAST("2016_02" AS DOUBLE)', "success_metric")
    + " AS r FROM area_means"
)
AREA_MEAN_SCORE_SQL = with_chain("SELECT * FROM area_means")
AREA_CLASS_BY_MEAN_SQL = with_chain(
    f"SELECT CASE WHEN success_metric > {_T} THEN 1 ELSE 0 END AS success_class, \"2016_02\", zipcode FROM area_means"
)
AREA_REGRESSION_SPLIT_SQL = with_chain("SELECT zipcode, x, y, split FROM area_rows")
FIT_AREA_OLS_SQL = with_chain("SELECT n_train, intercept, slope FROM area_coefficients WHERE model = 'ols'")
FIT_AREA_RIDGE_SQL = with_chain("SELECT n_train, intercept, slope FROM area_coefficients WHERE model = 'ridge'")
FIT_AREA_LASSO_SQL = with_chain("SELECT n_train, intercept, slope FROM area_coefficients WHERE model = 'lasso'")
AREA_REGRESSION_PREDICTIONS_SQL = with_chain("SELECT * FROM area_predictions")
AREA_REGRESSION_METRICS_SQL = with_chain(_REGRESSION_METRICS)
AREA_PRICE_REGRESSION_JOB_SQL = with_chain(
    "SELECT c.model, c.intercept, c.slope, m.n_train, m.n_test, m.train_mse, m.test_mse, m.test_rmse, "
    "m.test_r2, m.test_explained_variance FROM area_coefficients c JOIN ("
    + _REGRESSION_METRICS
    + ") m ON c.model = m.model"
)
SAVE_AND_RELOAD_MODEL_SQL = with_chain("SELECT model, zipcode, prediction FROM area_predictions")
BUSINESS_FEATURE_VECTORS_SQL = with_chain(
    f"SELECT business_id, success_class AS label, {_FEATURE_LIST} AS features FROM {_FEATURE_ROWS}"
)
TRAIN_TEST_SPLIT_FACT_SQL = with_chain(f"SELECT business_id, {_BUSINESS_SPLIT} AS split FROM {_FEATURE_ROWS}")
BUSINESS_SCORES_BY_COUNTY_SQL = with_chain("SELECT * FROM county_scores")
COUNTY_MEAN_SCORE_SQL = with_chain("SELECT * FROM county_means")
COUNTY_SCORE_NORMALIZED_SQL = with_chain("SELECT * FROM county_normalized")
COUNTY_SUCCESS_MAP_SQL = with_chain(
    f"""SELECT county, state, mean_score, norm, bin, {_MAP_COLOR} AS color FROM (
  SELECT k.county, k.state, n.mean_score, n.norm,
    CASE WHEN n.norm IS NOT NULL THEN CAST(least(floor(7 * n.norm), 5) AS INTEGER) END AS bin
  FROM counties k LEFT JOIN county_normalized n ON k.county = n.county
  WHERE lower(k.state) NOT IN ({_EXCLUDED})
)"""
)
EXPORT_ZIP_SUCCESS_FILE_SQL = with_chain("SELECT zipcode, num_restaurants, success_avg FROM area")
EXPORT_MEAN_SUCCESS_HOUSING_SQL = with_chain('SELECT success_metric AS _c0, "2016_02", zipcode FROM area_means')
EXPORT_BUSINESS_SCORES_SQL = with_chain("SELECT success_metric, zipcode FROM fact")
REGISTER_SOURCE_TABLES_SQL = with_chain(
    "SELECT 'restaurants' AS table_name, (SELECT count(*) FROM businesses) AS row_count "
    "UNION ALL SELECT 'reviews', (SELECT count(*) FROM reviews) "
    "UNION ALL SELECT 'census_data', (SELECT count(*) FROM census)"
)
BUILD_ALL_TABLES_SQL = with_chain(
    "\nUNION ALL ".join(
        f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {view}) AS row_count"
        for table, view in [
            ("census_data", "census"),
            ("trunc_rest", "flags"),
            ("reviews_agg", "summary"),
            ("rest_rev_merge", "span"),
            ("census_rest_merge", "merged"),
            ("census_rest_success", "fact"),
            ("zipcode_success", "area"),
            ("zipcode_merge", "area a JOIN census c ON a.zipcode = c.regionname"),
        ]
    )
)
REVIEWS_SQL = "SELECT review_id, business_id, user_id, stars, date, text, votes FROM reviews"
SUCCESS_BY_STATE_SQL = with_chain(
    "SELECT state, count(*) AS businesses, avg(success_class) AS success_share, "
    "avg(success_metric) AS mean_score FROM fact GROUP BY state"
)
COUNTY_SUCCESS_WEIGHTED_SQL = with_chain(
    """SELECT z.county, count(*) AS "rows",
  sum(CASE WHEN f.success_metric IS NOT NULL AND z.bus_ratio IS NOT NULL THEN z.bus_ratio END) AS weight,
  sum(CASE WHEN f.success_metric IS NOT NULL AND z.bus_ratio IS NOT NULL THEN z.bus_ratio * f.success_metric END)
    / nullif(sum(CASE WHEN f.success_metric IS NOT NULL AND z.bus_ratio IS NOT NULL THEN z.bus_ratio END), 0)
    AS weighted_mean_score
FROM fact f JOIN zip_county z ON f.zipcode = z.zip GROUP BY z.county"""
)
_VOTES = """votes_rows AS (
  SELECT f.success_metric, f.success_class, v.funny_votes, v.useful_votes, v.cool_votes
  FROM fact f LEFT JOIN (
    SELECT business_id, CAST(sum(votes.funny) AS BIGINT) AS funny_votes,
      CAST(sum(votes.useful) AS BIGINT) AS useful_votes, CAST(sum(votes.cool) AS BIGINT) AS cool_votes
    FROM reviews GROUP BY business_id
  ) v ON f.business_id = v.business_id
)"""
REVIEW_VOTES_SUCCESS_SQL = with_chain(
    "SELECT * FROM (WITH " + _VOTES + "\n"
    + _report_screen("votes_metric", "votes_rows", ["funny_votes", "useful_votes", "cool_votes"], "success_metric")
    + "\nUNION ALL\n"
    + _report_screen("votes_class", "votes_rows", ["funny_votes", "useful_votes", "cool_votes"], "success_class")
    + ")"
)
REVIEW_RATING_DRIFT_SQL = f"""
WITH per_year AS (
  SELECT business_id, year(d) AS year, avg(stars) AS mean_stars
  FROM (
    SELECT business_id, stars,
      CASE WHEN regexp_matches({_STRIP.format('date')}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
           THEN CAST(TRY_STRPTIME({_STRIP.format('date')}, '%Y-%m-%d') AS DATE) END AS d
    FROM reviews
  ) WHERE d IS NOT NULL AND stars BETWEEN 1 AND 5
  GROUP BY business_id, year(d)
)
SELECT business_id, min(year) AS first_year, max(year) AS last_year,
  arg_min(mean_stars, year) AS first_mean_stars, arg_max(mean_stars, year) AS last_mean_stars,
  arg_max(mean_stars, year) - arg_min(mean_stars, year) AS change
FROM per_year GROUP BY business_id"""
AREA_SUCCESS_BY_PRICE_BAND_SQL = with_chain(
    'SELECT CAST(floor(CAST("2016_02" AS DOUBLE) / 50) * 50 AS INTEGER) AS price_band, '
    "count(DISTINCT zipcode) AS postal_codes, count(*) AS restaurants, "
    "avg(success_class) AS success_share, avg(success_metric) AS mean_score "
    "FROM fact GROUP BY 1"
)

_DAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _is_open(day: str) -> str:
    return f'(b.hours."{day}"."open" IS NOT NULL AND b.hours."{day}"."close" IS NOT NULL)'


def _minutes(day: str, end: str) -> str:
    time = _STRIP.format(f'b.hours."{day}"."{end}"')
    return (
        f"CASE WHEN regexp_full_match({time}, '([01]?[0-9]|2[0-3]):[0-5][0-9]') THEN "
        f"CAST(split_part({time}, ':', 1) AS INTEGER) * 60 + CAST(split_part({time}, ':', 2) AS INTEGER) END"
    )


_LATE = " OR ".join(f"coalesce({_minutes(day, 'close')} <= {_minutes(day, 'open')}, false)" for day in _DAYS)
HOURS_SUCCESS_SQL = with_chain(f"""
SELECT days_per_week, open_weekend, open_late, count(*) AS businesses,
  avg(CASE WHEN success_metric > {_T} THEN 1 ELSE 0 END) AS success_share, avg(success_metric) AS mean_score
FROM (
  SELECT
    CASE WHEN b.hours IS NOT NULL THEN {' + '.join(f'CAST({_is_open(day)} AS INTEGER)' for day in _DAYS)} END AS days_per_week,
    CASE WHEN b.hours IS NOT NULL THEN {_is_open('Saturday')} OR {_is_open('Sunday')} END AS open_weekend,
    CASE WHEN b.hours IS NOT NULL THEN {_LATE} END AS open_late,
    CASE WHEN b."open" THEN
      CAST(TRY_CAST({_STRIP.format('b.stars')} AS DECIMAL(38,18)) AS DOUBLE) * b.review_count / (s.days_open + 1)
    ELSE 0.0 END AS success_metric
  FROM businesses b JOIN summary s ON b.business_id = s.business_id JOIN census c ON b.zipcode = c.regionname
) GROUP BY ALL""")
LOST_BUSINESSES_SQL = with_chain(f"""
SELECT business_id, zipcode, reason, CASE WHEN plain IN (SELECT regionname FROM census) THEN plain END AS matching_zipcode
FROM (
  SELECT business_id, zipcode, regexp_replace({_STRIP.format('zipcode')}, '^([0-9]{{5}})-[0-9]{{4}}$', '\\1') AS plain,
    CASE WHEN business_id NOT IN (SELECT business_id FROM reviews) THEN 'no_reviews'
      WHEN zipcode IS NULL THEN 'no_postal_code'
      WHEN zipcode NOT IN (SELECT regionname FROM census WHERE regionname IS NOT NULL) THEN 'no_census' END AS reason
  FROM businesses
) WHERE reason IS NOT NULL""")
REVIEW_WORDS_BY_SUCCESS_SQL = with_chain(r"""
SELECT * FROM (
  WITH known AS (
    SELECT f.business_id, f.successful, r.texts
    FROM (SELECT business_id, max(success_class) = 1 AS successful FROM fact GROUP BY business_id) f
    JOIN (SELECT business_id, count(text) AS texts FROM reviews GROUP BY business_id HAVING count(text) > 0) r
      ON f.business_id = r.business_id
  ),
  words AS (
    SELECT business_id, unnest(list_distinct(regexp_extract_all(lower(text), '[\p{L}\p{M}]+'))) AS word FROM reviews
  ),
  rates AS (
    SELECT w.word, k.successful, count(*) / any_value(k.texts) AS rate
    FROM words w JOIN known k ON w.business_id = k.business_id GROUP BY w.business_id, w.word, k.successful
  )
  SELECT word, count(*) AS businesses,
    coalesce(sum(rate) FILTER (successful), 0) / nullif((SELECT count_if(successful) FROM known), 0) AS rate_successful,
    coalesce(sum(rate) FILTER (NOT successful), 0) / nullif((SELECT count_if(NOT successful) FROM known), 0) AS rate_other
  FROM rates GROUP BY word
)""")
FLAG_EFFECT_WITHIN_AREA_SQL = with_chain("\nUNION ALL\n".join(
    f"""SELECT '{name}' AS flag, count(*) AS areas, CAST(coalesce(sum(a + b), 0) AS BIGINT) AS businesses,
  sum(a * b / (a + b) * (p - q)) / sum(a * b / (a + b)) AS effect
FROM (
  SELECT count_if({name} = 1) AS a, count_if({name} = 0) AS b,
    avg(success_class) FILTER ({name} = 1) AS p, avg(success_class) FILTER ({name} = 0) AS q
  FROM fact GROUP BY zipcode
) WHERE a > 0 AND b > 0"""
    for name in FLAGS
))
DUPLICATE_BUSINESSES_SQL = r"""
WITH RECURSIVE records AS (
  SELECT business_id, full_address,
    list_distinct(regexp_extract_all(lower(concat_ws(' ', name, full_address)), '[\p{L}\p{M}\p{Nd}]+')) AS words
  FROM businesses
),
alike AS (
  SELECT DISTINCT a.business_id AS one, b.business_id AS other
  FROM records a JOIN records b ON a.business_id = b.business_id OR (
    a.full_address IS NOT NULL AND b.full_address IS NOT NULL AND len(list_intersect(a.words, b.words)) > 0
    AND 10 * len(list_intersect(a.words, b.words)) >= 6 * len(list_distinct(list_concat(a.words, b.words))))
),
reach AS (
  SELECT one, other FROM alike UNION SELECT r.one, a.other FROM reach r JOIN alike a ON r.other = a.one
),
named AS (SELECT one AS business_id, min(other) AS restaurant_id FROM reach GROUP BY one),
counted AS (
  SELECT n.restaurant_id, count(DISTINCT n.business_id) AS ids, count(*) AS records
  FROM named n JOIN businesses b ON n.business_id = b.business_id GROUP BY n.restaurant_id
)
SELECT business_id, restaurant_id, ids, records FROM named JOIN counted USING (restaurant_id)"""
SIMILAR_RESTAURANTS_SQL = """
WITH pairs AS (SELECT DISTINCT user_id, business_id FROM reviews),
sizes AS (SELECT business_id, count(*) AS n FROM pairs GROUP BY business_id),
shared AS (
  SELECT a.business_id, b.business_id AS similar_id, count(*) AS shared
  FROM pairs a JOIN pairs b ON a.user_id = b.user_id AND a.business_id <> b.business_id GROUP BY ALL
),
ranked AS (
  SELECT s.*, x.n AS own, y.n AS others,
    row_number() OVER (PARTITION BY s.business_id ORDER BY s.shared * s.shared / y.n DESC, s.similar_id) AS rank
  FROM shared s JOIN sizes x ON s.business_id = x.business_id JOIN sizes y ON s.similar_id = y.business_id
)
SELECT business_id, CAST(rank AS INTEGER) AS rank, similar_id, shared, shared / sqrt(own * others) AS similarity
FROM ranked WHERE rank <= 10"""
BUSINESS_SURVIVAL_SQL = with_chain("""
SELECT pricerange, days, at_risk, closed,
  product(1 - closed / at_risk) OVER (PARTITION BY pricerange ORDER BY days) AS survival
FROM (
  SELECT c.pricerange, c.days, c.closed,
    (SELECT count(*) FROM span s WHERE s."open" IS NOT NULL AND s.days_open >= c.days
      AND s.pricerange IS NOT DISTINCT FROM c.pricerange) AS at_risk
  FROM (SELECT pricerange, days_open AS days, count(*) AS closed FROM span
    WHERE NOT "open" AND days_open IS NOT NULL GROUP BY ALL) c
)""")
REVIEW_BURSTS_SQL = with_chain("""
SELECT business_id, min(d) AS first_date, max(d) AS last_date, count(*) AS reviews,
  count(*) / (datediff('day', min(d), max(d)) + 1) AS per_day,
  avg(CASE WHEN stars BETWEEN 1 AND 5 THEN stars END) AS mean_stars
FROM (
  SELECT *, sum(begins) OVER (PARTITION BY business_id ORDER BY d ROWS UNBOUNDED PRECEDING) AS spell
  FROM (
    SELECT business_id, stars, d, CASE WHEN datediff('day', lag(d) OVER w, d) <= 30 THEN 0 ELSE 1 END AS begins
    FROM review_days WHERE d IS NOT NULL WINDOW w AS (PARTITION BY business_id ORDER BY d)
  )
) GROUP BY business_id, spell""")


def _matched(flag: str) -> str:
    differing = " + ".join(f"CAST(a.{other} <> b.{other} AS INTEGER)" for other in FLAGS if other != flag)
    return f"""SELECT '{flag}' AS flag, count(matches) AS matched, count_if(id IS NOT NULL AND matches IS NULL) AS unmatched,
  avg(success_class - matches) AS effect
FROM (SELECT 1) LEFT JOIN (
  SELECT a.id, a.success_class, (
    SELECT avg(success_class) FROM (
      SELECT b.success_class, rank() OVER (ORDER BY {differing}) AS place FROM numbered b
      WHERE b.{flag} = 0 AND b.zipcode = a.zipcode AND b.pricerange IS NOT DISTINCT FROM a.pricerange
    ) WHERE place = 1) AS matches
  FROM numbered a WHERE a.{flag} = 1
) ON true"""


MATCHED_FLAG_EFFECT_SQL = with_chain(
    "SELECT * FROM (WITH numbered AS (SELECT *, row_number() OVER () AS id FROM fact)\n"
    + "\nUNION ALL\n".join(map(_matched, FLAGS))
    + ")"
)
_POISSON_CHANCES = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(20)))
_RESAMPLED = " + ".join(f"CAST(u >= {chance!r}e0 AS INTEGER)" for chance in _POISSON_CHANCES)
EFFECT_INTERVALS_SQL = with_chain(
    f"""SELECT * FROM (WITH drawn AS (
  SELECT f.*, r, CASE WHEN r = 0 THEN 1 ELSE {_RESAMPLED} END AS w
  FROM (SELECT *, CAST(('0x' || substr(md5('11:' || r || ':' || business_id), 1, 8)) AS UBIGINT) / 4294967296 AS u
    FROM fact, range(0, 201) t(r)) f
),
effects AS (
"""
    + "\nUNION ALL\n".join(
        f"""SELECT '{name}' AS flag, r, sum(a * b / (a + b) * (p / a - q / b)) / sum(a * b / (a + b)) AS effect
FROM (
  SELECT r, sum(w * {name}) AS a, sum(w * (1 - {name})) AS b,
    sum(w * success_class * {name}) AS p, sum(w * success_class * (1 - {name})) AS q
  FROM drawn GROUP BY r, zipcode
) WHERE a > 0 AND b > 0 GROUP BY r"""
        for name in FLAGS
    )
    + f"""
)
SELECT flag, max(effect) FILTER (r = 0) AS effect, count(effect) FILTER (r > 0) AS resamples,
  quantile_cont(effect, 0.025) FILTER (r > 0) AS low, quantile_cont(effect, 0.975) FILTER (r > 0) AS high
FROM (SELECT unnest({FLAGS!r}) AS flag) LEFT JOIN effects USING (flag) GROUP BY flag)"""
)
AREA_AUTOCORRELATION_SQL = with_chain("""
SELECT * FROM (WITH known AS (SELECT zipcode, success_avg AS x FROM area WHERE zipcode IN (SELECT zip FROM zip_county)),
weights AS (
  SELECT a.zip AS one, b.zip AS other, count(DISTINCT a.county) AS w
  FROM zip_county a JOIN zip_county b ON a.county = b.county AND a.zip <> b.zip GROUP BY ALL
),
pairs AS (
  SELECT one, w, p.x AS x1, q.x AS x2, (SELECT avg(x) FROM known) AS m
  FROM weights JOIN known p ON one = p.zipcode JOIN known q ON other = q.zipcode
),
near AS (SELECT one, sum(w) AS neighbours, sum(w * x2) / sum(w) AS neighbour_avg FROM pairs GROUP BY one)
SELECT zipcode, x AS success_avg, CAST(coalesce(neighbours, 0) AS BIGINT) AS neighbours, neighbour_avg,
  (SELECT count(*) FROM known) / (SELECT sum(w) FROM pairs) * (SELECT sum(w * (x1 - m) * (x2 - m)) FROM pairs)
    / nullif((SELECT var_pop(x) * count(*) FROM known), 0) AS moran_i
FROM known LEFT JOIN near ON zipcode = one)""")
_BITS = " + ".join(f"{name} * {1 << i}" for i, name in enumerate(FLAGS))
_NAMED = ", ".join(f"CASE WHEN m & {1 << i} > 0 THEN '{name}' END" for i, name in enumerate(FLAGS))
ATTRIBUTE_RULES_SQL = with_chain(f"""
SELECT concat_ws('+', {_NAMED}) AS attributes, CAST(sum(n) AS BIGINT) AS businesses, sum(s) / sum(n) AS success_share,
  sum(s) / sum(n) / nullif((SELECT avg(success_class) FROM fact), 0) AS lift
FROM range(1, {1 << len(FLAGS)}) t(m)
JOIN (SELECT {_BITS} AS bits, count(*) AS n, sum(success_class) AS s FROM fact GROUP BY 1) ON bits & m = m
GROUP BY m HAVING 100 * sum(n) >= (SELECT count(*) FROM fact)""")
CUISINE_SUCCESS_SQL = with_chain(f"""
SELECT category, count(*) AS businesses, avg(success_class) AS success_share, avg(success_metric) AS mean_score
FROM fact JOIN (
  SELECT business_id, unnest(entries) AS category FROM (
    SELECT business_id, list_distinct(list_filter(list_transform(categories,
      lambda x: {_STRIP.format('lower(x)')}), lambda x: x IS NOT NULL AND x <> '')) AS entries FROM business_categories
  ) WHERE list_contains(entries, 'restaurants')
) USING (business_id) GROUP BY category""")
PRICE_SCORE_POINTS_SQL = with_chain("""
SELECT zipcode, CAST("2016_02" AS DOUBLE) AS x, success_metric AS y FROM area_means
WHERE "2016_02" IS NOT NULL AND success_metric IS NOT NULL""")
