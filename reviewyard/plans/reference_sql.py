"""Reference SQL for DuckDB: each query restated over the landing tables.

These are independent restatements used to test the Spark jobs: DuckDB
parses the raw lines itself, resolves repeated keys to their last value
and derives every layer in plain SQL. The views they read are the landing
tables under their own names: landed_files, business_lines, user_lines,
review_lines and load_history.
"""

from __future__ import annotations

# First arrival of each (path, content_key); identical re-uploads drop out.
_FIRST_LANDINGS = """
first_landings AS (
  SELECT file_id, path, feed, size_bytes, last_modified, content_key FROM (
    SELECT *, row_number() OVER (PARTITION BY path, content_key
                                 ORDER BY last_modified, file_id) AS arrival
    FROM landed_files) WHERE arrival = 1)"""


def _feed_objects(feed: str, lines: str) -> str:
    """Valid lines of first landings, and objects rebuilt with the last value of each key."""
    return f"""
{feed}_valid AS (
  SELECT l.line_id, l.file_id, l.line_no, l.raw, f.path, f.last_modified
  FROM {lines} l JOIN first_landings f ON l.file_id = f.file_id
  WHERE json_valid(l.raw)),
{feed}_obj AS (
  SELECT line_id, any_value(file_id) AS file_id, any_value(line_no) AS line_no,
         any_value(path) AS path, any_value(last_modified) AS last_modified,
         json_group_object(key, value) AS j
  FROM (
    SELECT v.line_id, v.file_id, v.line_no, v.path, v.last_modified, e.key, e.value,
           row_number() OVER (PARTITION BY v.line_id, e.key ORDER BY e.id DESC) AS pick
    FROM {feed}_valid v, json_each(v.raw) e
    WHERE json_type(v.raw) = 'OBJECT')
  WHERE pick = 1
  GROUP BY line_id)"""


def _int(key: str) -> str:
    return f"(j->>'{key}')::DECIMAL(38,0)::BIGINT"


def _int0(key: str) -> str:
    return f"coalesce({_int(key)}, 0)"


def _tokens(expr: str) -> str:
    return f"list_filter(string_split({expr}, ','), lambda t: t <> '')"


_COMPLIMENTS = ["hot", "more", "profile", "cute", "list", "note", "plain", "cool", "funny",
                "writer", "photos"]

_SILVER = f"""
silver_business AS (
  SELECT j->>'business_id' AS business_id, j->>'name' AS business_name, j->>'address' AS address,
         j->>'city' AS city, j->>'state' AS state, j->>'postal_code' AS postal_code,
         (j->>'latitude')::DECIMAL(10,7) AS latitude, (j->>'longitude')::DECIMAL(11,7) AS longitude,
         (j->>'stars')::DECIMAL(2,1) AS stars, {_int('review_count')} AS review_count,
         (j->>'is_open')::DOUBLE = 1 AS is_open,
         json_exists(j, '$.attributes') AS has_attributes, json_exists(j, '$.hours') AS has_hours,
         {_tokens("regexp_replace(j->>'categories', ',\\s*', ',', 'g')")} AS categories,
         path AS _source_file, file_id, line_no, last_modified
  FROM business_obj WHERE json_exists(j, '$.business_id')),
silver_review AS (
  SELECT j->>'review_id' AS review_id, j->>'user_id' AS user_id, j->>'business_id' AS business_id,
         {_int('stars')} AS stars, (j->>'date')::TIMESTAMP::DATE AS review_date,
         j->>'text' AS review_text, length(j->>'text')::INTEGER AS review_text_length,
         len(string_split(j->>'text', ' '))::INTEGER AS review_word_count,
         {_int0('useful')} AS useful_votes, {_int0('funny')} AS funny_votes, {_int0('cool')} AS cool_votes,
         {_int0('useful')} + {_int0('funny')} + {_int0('cool')} AS total_votes,
         path AS _source_file, file_id, line_no, last_modified
  FROM reviews_obj WHERE json_exists(j, '$.review_id')),
silver_user AS (
  SELECT j->>'user_id' AS user_id, j->>'name' AS user_name, {_int('review_count')} AS review_count,
         (j->>'member_since')::TIMESTAMP::DATE AS member_since,
         {_int0('useful')} AS useful_votes_sent, {_int0('funny')} AS funny_votes_sent,
         {_int0('cool')} AS cool_votes_sent, {_int0('fans')} AS fans,
         (j->>'average_stars')::DECIMAL(3,2) AS average_stars,
         {' + '.join(_int0('compliment_' + c) for c in _COMPLIMENTS)} AS total_compliments,
         len({_tokens("j->>'friends'")})::INTEGER AS friend_count,
         {_tokens("j->>'elite'")} AS elite_years,
         len({_tokens("j->>'elite'")}) > 0 AS is_elite,
         path AS _source_file, file_id, line_no, last_modified
  FROM users_obj WHERE json_exists(j, '$.user_id'))"""

_GOLD = """
dim_business AS (
  SELECT business_id, business_name, address, city, state, postal_code, latitude, longitude,
         categories[1] AS primary_category, categories AS all_categories,
         coalesce(len(categories), 0)::INTEGER AS category_count,
         CASE WHEN categories IS NULL THEN NULL ELSE (
           contains(lower(array_to_string(categories, ' || ')), 'restaurant')
           OR contains(lower(array_to_string(categories, ' || ')), 'food')
           OR contains(lower(array_to_string(categories, ' || ')), 'dining')
           OR contains(lower(array_to_string(categories, ' || ')), 'cafe')
           OR contains(lower(array_to_string(categories, ' || ')), 'bar')) END AS is_restaurant,
         CASE WHEN categories IS NULL THEN NULL ELSE (
           contains(lower(array_to_string(categories, ' || ')), 'shopping')
           OR contains(lower(array_to_string(categories, ' || ')), 'retail')
           OR contains(lower(array_to_string(categories, ' || ')), 'store')
           OR contains(lower(array_to_string(categories, ' || ')), 'shop')) END AS is_retail,
         CASE WHEN categories IS NULL THEN NULL ELSE (
           contains(lower(array_to_string(categories, ' || ')), 'service')
           OR contains(lower(array_to_string(categories, ' || ')), 'repair')
           OR contains(lower(array_to_string(categories, ' || ')), 'salon')
           OR contains(lower(array_to_string(categories, ' || ')), 'spa')) END AS is_service,
         CASE WHEN categories IS NULL THEN NULL ELSE (
           contains(lower(array_to_string(categories, ' || ')), 'nightlife')
           OR contains(lower(array_to_string(categories, ' || ')), 'bar')
           OR contains(lower(array_to_string(categories, ' || ')), 'club')
           OR contains(lower(array_to_string(categories, ' || ')), 'lounge')) END AS is_nightlife,
         stars AS current_stars,
         CASE WHEN stars >= 4.5 THEN 'Excellent (4.5-5.0)' WHEN stars >= 4.0 THEN 'Very Good (4.0-4.4)'
              WHEN stars >= 3.0 THEN 'Good (3.0-3.9)' WHEN stars >= 2.0 THEN 'Fair (2.0-2.9)'
              WHEN stars IS NOT NULL THEN 'Poor (1.0-1.9)' ELSE 'No Rating' END AS star_rating_category,
         review_count AS current_review_count,
         CASE WHEN review_count >= 1000 THEN 'High (1000+)' WHEN review_count >= 100 THEN 'Medium (100-999)'
              WHEN review_count >= 10 THEN 'Low (10-99)' ELSE 'Very Low (0-9)' END AS review_volume_tier,
         is_open, has_attributes, has_hours,
         file_id, line_no, last_modified
  FROM silver_business),
user_scored AS (
  SELECT *, date_diff('day', member_since, DATE '2024-12-31')::INTEGER AS tenure_days,
         (2024 - year(member_since))::INTEGER AS tenure_years,
         0.4 * fans::DECIMAL(20,0) + 0.3 * total_compliments::DECIMAL(20,0)
           + 0.2 * review_count::DECIMAL(20,0) + 0.1 * friend_count::DECIMAL(20,0) AS score
  FROM silver_user),
dim_user AS (
  SELECT user_id, user_name, member_since, tenure_days, tenure_years,
         CASE WHEN tenure_years >= 10 THEN 'Veteran (10+ years)' WHEN tenure_years >= 5 THEN 'Experienced (5-9 years)'
              WHEN tenure_years >= 2 THEN 'Regular (2-4 years)' WHEN tenure_years >= 1 THEN 'Established (1-2 years)'
              ELSE 'New (< 1 year)' END AS tenure_bucket,
         review_count AS total_reviews, average_stars AS average_stars_given, friend_count,
         fans AS fan_count, is_elite, coalesce(len(elite_years), 0)::INTEGER AS elite_year_count,
         total_compliments AS total_compliments_received, useful_votes_sent, funny_votes_sent,
         cool_votes_sent, useful_votes_sent + funny_votes_sent + cool_votes_sent AS total_votes_sent,
         round(score, 2)::DECIMAL(26,2) AS user_influence_score,
         CASE WHEN score >= 500 THEN 'High Influence' WHEN score >= 100 THEN 'Medium Influence'
              ELSE 'Low Influence' END AS user_engagement_tier,
         CASE WHEN tenure_years = 0 THEN 'New User'
              WHEN review_count::DOUBLE / tenure_years >= 50 THEN 'Very Active (50+/year)'
              WHEN review_count::DOUBLE / tenure_years >= 12 THEN 'Active (12-49/year)'
              WHEN review_count::DOUBLE / tenure_years >= 4 THEN 'Moderate (4-11/year)'
              ELSE 'Occasional (< 4/year)' END AS review_frequency_category
  FROM user_scored),
dim_date AS (
  SELECT strftime(d, '%Y%m%d')::INTEGER AS date_key, d AS date_value, year(d)::INTEGER AS year,
         quarter(d)::INTEGER AS quarter, month(d)::INTEGER AS month, strftime(d, '%b') AS month_name,
         strftime(d, '%b') AS month_name_short, weekofyear(d)::INTEGER AS week_of_year,
         day(d)::INTEGER AS day_of_month, dayofweek(d)::INTEGER AS day_of_week,
         strftime(d, '%a') AS day_name, strftime(d, '%a') AS day_name_short,
         dayofweek(d) IN (0, 6) AS is_weekend, dayofweek(d) NOT IN (0, 6) AS is_weekday,
         strftime(d, '%Y-%m') AS year_month, year(d)::VARCHAR || '-Q' || quarter(d)::VARCHAR AS year_quarter,
         dayofyear(d)::INTEGER AS day_of_year
  FROM (SELECT (DATE '2004-01-01' + i::INTEGER) AS d FROM range(10000) t(i))
  WHERE d <= DATE '2025-12-31'),
review_scored AS (
  SELECT *, useful_votes::DECIMAL(20,0) + 0.5 * funny_votes::DECIMAL(20,0)
              + 0.5 * cool_votes::DECIMAL(20,0) AS score
  FROM silver_review),
fact_review AS (
  SELECT review_id, user_id, business_id, strftime(review_date, '%Y%m%d')::INTEGER AS review_date_key,
         review_date, year(review_date)::INTEGER AS review_year,
         quarter(review_date)::INTEGER AS review_quarter, month(review_date)::INTEGER AS review_month,
         strftime(review_date, '%Y-%m') AS review_year_month, stars,
         CASE WHEN stars = 5 THEN '5 Stars - Excellent' WHEN stars = 4 THEN '4 Stars - Good'
              WHEN stars = 3 THEN '3 Stars - Average' WHEN stars = 2 THEN '2 Stars - Poor'
              WHEN stars = 1 THEN '1 Star - Terrible' ELSE 'No Rating' END AS star_category,
         stars >= 4 AS is_positive, stars <= 2 AS is_negative, stars = 3 AS is_neutral,
         review_text, review_text_length, review_word_count,
         CASE WHEN review_word_count >= 200 THEN 'Very Long (200+ words)'
              WHEN review_word_count >= 100 THEN 'Long (100-199 words)'
              WHEN review_word_count >= 50 THEN 'Medium (50-99 words)'
              WHEN review_word_count >= 20 THEN 'Short (20-49 words)'
              ELSE 'Very Short (< 20 words)' END AS review_length_category,
         useful_votes, funny_votes, cool_votes, total_votes, total_votes > 0 AS has_engagement,
         round(score, 2)::DECIMAL(26,2) AS engagement_score,
         CASE WHEN score >= 20 THEN 'High Engagement' WHEN score >= 5 THEN 'Medium Engagement'
              WHEN score > 0 THEN 'Low Engagement' ELSE 'No Engagement' END AS engagement_tier
  FROM review_scored),
fact_on_calendar AS (
  SELECT f.*, d.* FROM fact_review f JOIN dim_date d ON f.review_date_key = d.date_key)"""

_CURRENT = """
current_business AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY business_id
                                 ORDER BY last_modified DESC, file_id DESC, line_no DESC) AS newest
    FROM dim_business WHERE business_id IS NOT NULL) WHERE newest = 1)"""

LAYERS = ("WITH" + _FIRST_LANDINGS + ","
          + _feed_objects("business", "business_lines") + ","
          + _feed_objects("users", "user_lines") + ","
          + _feed_objects("reviews", "review_lines") + ","
          + _SILVER + "," + _GOLD + "," + _CURRENT + "\n")


def _mean(expr: str) -> str:
    return f"(sum({expr})::DOUBLE / nullif(count({expr}), 0))"


QUARTERLY_REVIEW_TRENDS_SQL = LAYERS + f"""
SELECT year, quarter, count(review_id) AS total_reviews, {_mean('stars')} AS avg_rating,
       count(*) FILTER (WHERE is_positive) AS positive_reviews,
       count(*) FILTER (WHERE is_negative) AS negative_reviews,
       {_mean('engagement_score')} AS avg_engagement
FROM fact_on_calendar GROUP BY year, quarter ORDER BY year, quarter"""

WEEKEND_REVIEW_PATTERNS_SQL = LAYERS + f"""
SELECT is_weekend, count(review_id) AS review_count, {_mean('stars')} AS avg_rating,
       {_mean('review_word_count')} AS avg_word_count, {_mean('total_votes')} AS avg_votes
FROM fact_on_calendar GROUP BY is_weekend"""

MONTHLY_REVIEW_TRENDS_SQL = LAYERS + f"""
SELECT year_month, count(review_id) AS reviews, {_mean('stars')} AS avg_rating,
       (count(*) FILTER (WHERE is_positive))::DOUBLE / nullif(count(stars), 0) AS positive_share
FROM fact_on_calendar GROUP BY year_month ORDER BY year_month"""

DAY_OF_WEEK_REVIEW_PATTERNS_SQL = LAYERS + f"""
SELECT day_of_week, day_name, count(review_id) AS reviews, {_mean('stars')} AS avg_rating,
       {_mean('total_votes')} AS avg_votes
FROM fact_on_calendar GROUP BY day_of_week, day_name"""

QUARTERLY_REVIEW_VOLUME_SQL = LAYERS + f"""
SELECT review_year, review_quarter, count(*) AS total_reviews, {_mean('stars')} AS avg_rating
FROM fact_review GROUP BY review_year, review_quarter
ORDER BY review_year NULLS LAST, review_quarter NULLS LAST"""

REVIEW_LENGTH_DISTRIBUTION_SQL = LAYERS + f"""
SELECT review_length_category, star_category, count(*) AS reviews,
       {_mean('review_word_count')} AS avg_word_count
FROM fact_review GROUP BY review_length_category, star_category"""

ENGAGEMENT_BY_STAR_CATEGORY_SQL = LAYERS + f"""
SELECT star_category, count(*) AS reviews, count(*) FILTER (WHERE has_engagement) AS engaged_reviews,
       {_mean('engagement_score')} AS avg_engagement_score,
       count(*) FILTER (WHERE engagement_tier = 'High Engagement') AS high_engagement
FROM fact_review GROUP BY star_category"""

CALENDAR_DROPPED_REVIEWS_SQL = LAYERS + """
SELECT reason, count(*) AS reviews FROM (
  SELECT CASE WHEN review_date IS NULL THEN 'no_date'
              WHEN review_date < DATE '2004-01-01' THEN 'before_calendar'
              WHEN review_date > DATE '2025-12-31' THEN 'after_calendar' END AS reason
  FROM fact_review) WHERE reason IS NOT NULL GROUP BY reason"""

TOP_RATED_BUSINESSES_SQL = LAYERS + """
SELECT business_name, city, state, primary_category, current_stars, current_review_count,
       star_rating_category
FROM dim_business WHERE is_open AND current_review_count >= 100
ORDER BY current_stars DESC NULLS FIRST, current_review_count DESC NULLS FIRST, business_id
LIMIT 10"""

CATEGORY_PERFORMANCE_SQL = LAYERS + f"""
SELECT primary_category, business_count, avg_rating, total_reviews, open_count,
       (((20000 * open_count + n) // (2 * n))::DECIMAL(38,0) / 100)::DECIMAL(38,2) AS open_pct
FROM (
  SELECT primary_category, count(DISTINCT business_id) AS business_count,
         {_mean('current_stars')} AS avg_rating, sum(current_review_count)::BIGINT AS total_reviews,
         count(*) FILTER (WHERE is_open) AS open_count, count(*) AS n
  FROM dim_business WHERE primary_category IS NOT NULL GROUP BY primary_category)
WHERE business_count >= 10 ORDER BY business_count DESC, primary_category LIMIT 20"""

OPEN_BUSINESS_RANKING_SQL = LAYERS + """
SELECT primary_category, business_name, current_stars, current_review_count
FROM dim_business WHERE is_open
ORDER BY current_stars DESC NULLS FIRST, current_review_count DESC NULLS FIRST, business_id"""

CITY_BUSINESS_SUMMARY_SQL = LAYERS + f"""
SELECT state, city, count(*) AS businesses, count(*) FILTER (WHERE is_open) AS open_businesses,
       {_mean('current_stars')} AS avg_stars, sum(current_review_count)::BIGINT AS total_reviews
FROM dim_business GROUP BY state, city"""

BUSINESS_TYPE_SUMMARY_SQL = LAYERS + """
SELECT business_type, count(*) AS businesses, count(*) FILTER (WHERE is_open) AS open_businesses,
       sum(current_stars)::DOUBLE / nullif(count(current_stars), 0) AS avg_stars
FROM (
  SELECT 'restaurant' AS business_type, * FROM dim_business WHERE is_restaurant
  UNION ALL SELECT 'retail', * FROM dim_business WHERE is_retail
  UNION ALL SELECT 'service', * FROM dim_business WHERE is_service
  UNION ALL SELECT 'nightlife', * FROM dim_business WHERE is_nightlife)
GROUP BY business_type"""

CATEGORY_TOP_BUSINESSES_SQL = LAYERS + """
SELECT primary_category, rank::INTEGER AS rank, business_id, business_name, current_stars,
       current_review_count
FROM (
  SELECT *, row_number() OVER (PARTITION BY primary_category
      ORDER BY current_stars DESC NULLS FIRST, current_review_count DESC NULLS FIRST, business_id) AS rank
  FROM current_business WHERE is_open AND primary_category IS NOT NULL)
WHERE rank <= 5"""

USER_ENGAGEMENT_BY_TENURE_SQL = LAYERS + f"""
SELECT user_engagement_tier, tenure_bucket, count(*) AS user_count,
       {_mean('total_reviews')} AS avg_reviews, {_mean('user_influence_score')} AS avg_influence_score
FROM dim_user GROUP BY user_engagement_tier, tenure_bucket
ORDER BY user_engagement_tier, tenure_bucket"""

ELITE_USER_COMPARISON_SQL = LAYERS + f"""
SELECT is_elite, count(DISTINCT user_id) AS user_count, {_mean('total_reviews')} AS avg_reviews,
       {_mean('average_stars_given')} AS avg_stars_given, {_mean('fan_count')} AS avg_fans,
       {_mean('user_influence_score')} AS avg_influence_score
FROM dim_user GROUP BY is_elite"""

ENGAGEMENT_TIER_SUMMARY_SQL = LAYERS + f"""
SELECT user_engagement_tier, count(*) AS user_count,
       {_mean('user_influence_score')} AS avg_influence_score
FROM dim_user GROUP BY user_engagement_tier"""

USER_TENURE_COHORTS_SQL = LAYERS + f"""
SELECT year(member_since)::INTEGER AS member_year, count(*) AS users,
       {_mean('total_reviews')} AS avg_reviews, count(*) FILTER (WHERE is_elite) AS elite_users,
       {_mean('user_influence_score')} AS avg_influence_score
FROM dim_user GROUP BY year(member_since)"""

TOP_INFLUENCERS_SQL = LAYERS + """
SELECT rank::INTEGER AS rank, user_id, user_name, user_influence_score, user_engagement_tier FROM (
  SELECT *, row_number() OVER (ORDER BY user_influence_score DESC, user_id,
                               total_reviews DESC NULLS LAST, user_name NULLS FIRST) AS rank
  FROM dim_user WHERE user_id IS NOT NULL AND user_influence_score IS NOT NULL)
WHERE rank <= 100 ORDER BY rank"""

ELITE_YEAR_COUNTS_SQL = LAYERS + """
SELECT elite_year, count(*) AS users
FROM (SELECT unnest(list_distinct(elite_years)) AS elite_year FROM silver_user)
GROUP BY elite_year"""

CATEGORY_QUARTERLY_TRENDS_SQL = LAYERS + f"""
SELECT c.primary_category, f.year, f.quarter, count(*) AS reviews, {_mean('f.stars')} AS avg_rating
FROM fact_on_calendar f JOIN current_business c ON f.business_id = c.business_id
WHERE c.primary_category IS NOT NULL
GROUP BY c.primary_category, f.year, f.quarter"""

BUSINESS_RATING_DRIFT_SQL = LAYERS + f"""
SELECT c.business_id, c.current_stars AS stored_stars, count(f.business_id) AS review_rows,
       {_mean('f.stars')} AS avg_review_stars,
       {_mean('f.stars')} - c.current_stars::DOUBLE AS drift
FROM current_business c LEFT JOIN fact_review f ON f.business_id = c.business_id
GROUP BY c.business_id, c.current_stars"""

USER_ACTIVITY_DRIFT_SQL = LAYERS + """
SELECT u.user_id, u.claimed_reviews, count(f.user_id) AS loaded_reviews,
       count(DISTINCT f.business_id) AS distinct_businesses
FROM (SELECT user_id, max(total_reviews) AS claimed_reviews FROM dim_user
      WHERE user_id IS NOT NULL GROUP BY user_id) u
LEFT JOIN fact_review f ON f.user_id = u.user_id
GROUP BY u.user_id, u.claimed_reviews"""

ELITE_REVIEWER_SHARE_SQL = LAYERS + """
SELECT review_year, count(*) AS reviews, count(*) FILTER (WHERE e.user_id IS NOT NULL) AS elite_reviews,
       (count(*) FILTER (WHERE e.user_id IS NOT NULL))::DOUBLE / count(*) AS elite_share
FROM fact_review f
LEFT JOIN (SELECT DISTINCT user_id FROM silver_user WHERE is_elite AND user_id IS NOT NULL) e
  ON f.user_id = e.user_id
WHERE review_year IS NOT NULL GROUP BY review_year"""

ORPHAN_REVIEW_REPORT_SQL = LAYERS + """
SELECT 'business' AS kind, business_id AS missing_id, count(*) AS reviews FROM fact_review
WHERE business_id IS NOT NULL
  AND business_id NOT IN (SELECT business_id FROM silver_business WHERE business_id IS NOT NULL)
GROUP BY business_id
UNION ALL
SELECT 'user', user_id, count(*) FROM fact_review
WHERE user_id IS NOT NULL
  AND user_id NOT IN (SELECT user_id FROM silver_user WHERE user_id IS NOT NULL)
GROUP BY user_id"""

BUSINESS_CURRENT_STATE_SQL = LAYERS + """
SELECT business_id, file_id AS source_file_id, line_no AS source_line_no, versions,
       current_stars, current_review_count, is_open
FROM (
  SELECT *, row_number() OVER (PARTITION BY business_id
                               ORDER BY last_modified DESC, file_id DESC, line_no DESC) AS newest,
         count(*) OVER (PARTITION BY business_id) AS versions
  FROM dim_business WHERE business_id IS NOT NULL)
WHERE newest = 1"""

REVIEW_CURRENT_STATE_SQL = LAYERS + """
SELECT review_id, file_id AS source_file_id, line_no AS source_line_no, versions,
       user_id, business_id, stars, review_date, useful_votes, funny_votes, cool_votes
FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id
                               ORDER BY last_modified DESC, file_id DESC, line_no DESC) AS newest,
         count(*) OVER (PARTITION BY review_id) AS versions
  FROM silver_review WHERE review_id IS NOT NULL)
WHERE newest = 1"""

DIM_USER_SQL = LAYERS + "SELECT * FROM dim_user"

FACT_REVIEW_SQL = LAYERS + "SELECT * FROM fact_review"

DIM_BUSINESS_SQL = LAYERS + """
SELECT * EXCLUDE (file_id, line_no, last_modified) FROM dim_business"""

_ALL_LINES = """
all_lines AS (
  SELECT 'business' AS feed, line_id, file_id, line_no, raw FROM business_lines
  UNION ALL SELECT 'users', line_id, file_id, line_no, raw FROM user_lines
  UNION ALL SELECT 'reviews', line_id, file_id, line_no, raw FROM review_lines)"""

JSONL_VALIDATE_SQL = "WITH" + _ALL_LINES + """
SELECT feed, line_id, file_id, line_no, json_valid(raw) AS is_valid FROM all_lines"""

LANDING_LIST_SQL = """
SELECT file_id, path, size_bytes, content_key, last_modified FROM landed_files
WHERE starts_with(path, 'reviews/')"""

LOAD_ERROR_REPORT_SQL = "WITH" + _ALL_LINES + """,
counts AS (
  SELECT file_id, count(*) AS lines_parsed, count(*) FILTER (WHERE json_valid(raw)) AS lines_loaded
  FROM all_lines GROUP BY file_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY path, content_key ORDER BY last_modified, file_id) AS arrival
  FROM landed_files)
SELECT r.file_id, r.feed, r.path, coalesce(c.lines_parsed, 0) AS lines_parsed,
       coalesce(c.lines_loaded, 0) AS lines_loaded,
       coalesce(c.lines_parsed, 0) - coalesce(c.lines_loaded, 0) AS lines_rejected,
       CASE WHEN r.arrival > 1 THEN 'SKIPPED'
            WHEN coalesce(c.lines_parsed, 0) - coalesce(c.lines_loaded, 0) = 0 THEN 'LOADED'
            WHEN coalesce(c.lines_loaded, 0) = 0 THEN 'LOAD_FAILED'
            ELSE 'PARTIALLY_LOADED' END AS status
FROM ranked r LEFT JOIN counts c ON r.file_id = c.file_id"""

PENDING_FILES_SQL = "WITH" + _FIRST_LANDINGS + """
SELECT f.file_id, f.feed, f.path,
       CASE WHEN EXISTS (SELECT 1 FROM load_history h WHERE h.path = f.path AND h.content_key = f.content_key)
            THEN 'failed'
            WHEN EXISTS (SELECT 1 FROM load_history h WHERE h.path = f.path) THEN 'changed'
            ELSE 'new' END AS reason
FROM first_landings f
WHERE NOT EXISTS (SELECT 1 FROM load_history h WHERE h.path = f.path
                  AND h.content_key = f.content_key AND h.status = 'LOADED')"""

BRONZE_LOAD_RESUME_SQL = "WITH" + _FIRST_LANDINGS + "," + _ALL_LINES + """
SELECT f.file_id, f.feed, f.path, f.content_key,
       count(l.line_id) FILTER (WHERE json_valid(l.raw)) AS lines_loaded,
       count(l.line_id) FILTER (WHERE NOT json_valid(l.raw)) AS lines_rejected
FROM first_landings f LEFT JOIN all_lines l ON l.file_id = f.file_id
WHERE NOT EXISTS (SELECT 1 FROM load_history h WHERE h.path = f.path
                  AND h.content_key = f.content_key AND h.status = 'LOADED')
GROUP BY f.file_id, f.feed, f.path, f.content_key"""

LANDING_DAILY_ARRIVALS_SQL = "WITH" + _ALL_LINES + """,
counts AS (
  SELECT file_id, count(*) AS n, count(*) FILTER (WHERE json_valid(raw)) AS valid
  FROM all_lines GROUP BY file_id)
SELECT f.feed, (f.last_modified AT TIME ZONE 'UTC')::DATE AS arrival_day, count(*) AS landings,
       coalesce(sum(c.n), 0)::BIGINT AS lines, coalesce(sum(c.valid), 0)::BIGINT AS valid_lines,
       (coalesce(sum(c.n), 0) - coalesce(sum(c.valid), 0))::BIGINT AS rejected_lines
FROM landed_files f LEFT JOIN counts c ON c.file_id = f.file_id
GROUP BY f.feed, (f.last_modified AT TIME ZONE 'UTC')::DATE"""

FEED_QUALITY_SUMMARY_SQL = LAYERS.rstrip() + "," + _ALL_LINES + """,
loaded AS (
  SELECT l.feed, count(*) AS lines, count(*) FILTER (WHERE NOT json_valid(l.raw)) AS rejected_lines
  FROM all_lines l JOIN first_landings f ON l.file_id = f.file_id GROUP BY l.feed),
judged AS (
  SELECT 'business' AS feed, json_type(v.raw) = 'OBJECT' AS obj,
         coalesce(json_exists(o.j, '$.business_id'), false) AS keyed,
         coalesce(json_type(o.j, '$.business_id') = 'NULL', false) AS null_id
  FROM business_valid v LEFT JOIN business_obj o ON o.line_id = v.line_id
  UNION ALL
  SELECT 'users', json_type(v.raw) = 'OBJECT', coalesce(json_exists(o.j, '$.user_id'), false),
         coalesce(json_type(o.j, '$.user_id') = 'NULL', false)
  FROM users_valid v LEFT JOIN users_obj o ON o.line_id = v.line_id
  UNION ALL
  SELECT 'reviews', json_type(v.raw) = 'OBJECT', coalesce(json_exists(o.j, '$.review_id'), false),
         coalesce(json_type(o.j, '$.review_id') = 'NULL', false)
  FROM reviews_valid v LEFT JOIN reviews_obj o ON o.line_id = v.line_id),
per_feed AS (
  SELECT feed, count(*) FILTER (WHERE NOT obj) AS non_object_values,
         count(*) FILTER (WHERE obj AND NOT keyed) AS missing_id,
         count(*) FILTER (WHERE obj AND keyed AND null_id) AS null_id
  FROM judged GROUP BY feed)
SELECT l.feed, l.lines, l.rejected_lines, coalesce(p.non_object_values, 0) AS non_object_values,
       coalesce(p.missing_id, 0) AS missing_id, coalesce(p.null_id, 0) AS null_id,
       l.lines - l.rejected_lines - coalesce(p.non_object_values, 0) - coalesce(p.missing_id, 0)
         AS silver_rows
FROM loaded l LEFT JOIN per_feed p ON p.feed = l.feed"""

UNKNOWN_KEY_REPORT_SQL = LAYERS + """
SELECT feed, key, count(*) AS records FROM (
  SELECT 'business' AS feed, unnest(json_keys(j)) AS key FROM business_obj
  UNION ALL SELECT 'users', unnest(json_keys(j)) FROM users_obj
  UNION ALL SELECT 'reviews', unnest(json_keys(j)) FROM reviews_obj)
WHERE NOT (feed = 'business' AND key IN ('business_id', 'name', 'address', 'city', 'state',
             'postal_code', 'latitude', 'longitude', 'stars', 'review_count', 'is_open',
             'attributes', 'categories', 'hours'))
  AND NOT (feed = 'users' AND (key IN ('user_id', 'name', 'review_count', 'member_since',
             'useful', 'funny', 'cool', 'fans', 'average_stars', 'friends', 'elite')
             OR key IN ('compliment_hot', 'compliment_more', 'compliment_profile',
             'compliment_cute', 'compliment_list', 'compliment_note', 'compliment_plain',
             'compliment_cool', 'compliment_funny', 'compliment_writer', 'compliment_photos')))
  AND NOT (feed = 'reviews' AND key IN ('review_id', 'user_id', 'business_id', 'stars', 'date',
             'text', 'useful', 'funny', 'cool'))
GROUP BY feed, key"""

FILE_LINEAGE_COUNTS_SQL = LAYERS + """
SELECT l.feed, l.path, l.loads, coalesce(r.raw_rows, 0) AS raw_rows, coalesce(s.silver_rows, 0) AS silver_rows
FROM (SELECT feed, path, count(*) AS loads FROM first_landings GROUP BY feed, path) l
LEFT JOIN (
  SELECT 'business' AS feed, path, count(*) AS raw_rows FROM business_valid GROUP BY path
  UNION ALL SELECT 'users', path, count(*) FROM users_valid GROUP BY path
  UNION ALL SELECT 'reviews', path, count(*) FROM reviews_valid GROUP BY path) r
  ON r.feed = l.feed AND r.path = l.path
LEFT JOIN (
  SELECT 'business' AS feed, _source_file AS path, count(*) AS silver_rows FROM silver_business GROUP BY 2
  UNION ALL SELECT 'users', _source_file, count(*) FROM silver_user GROUP BY 2
  UNION ALL SELECT 'reviews', _source_file, count(*) FROM silver_review GROUP BY 2) s
  ON s.feed = l.feed AND s.path = l.path"""

GOLD_FULL_BUILD_SQL = LAYERS + """
SELECT 'bronze' AS layer, 'business_raw' AS table_name, (SELECT count(*) FROM business_valid) AS row_count
UNION ALL SELECT 'bronze', 'users_raw', (SELECT count(*) FROM users_valid)
UNION ALL SELECT 'bronze', 'reviews_raw', (SELECT count(*) FROM reviews_valid)
UNION ALL SELECT 'silver', 'business', (SELECT count(*) FROM silver_business)
UNION ALL SELECT 'silver', 'user', (SELECT count(*) FROM silver_user)
UNION ALL SELECT 'silver', 'review', (SELECT count(*) FROM silver_review)
UNION ALL SELECT 'gold', 'dim_business', (SELECT count(*) FROM dim_business)
UNION ALL SELECT 'gold', 'dim_user', (SELECT count(*) FROM dim_user)
UNION ALL SELECT 'gold', 'dim_date', (SELECT count(*) FROM dim_date)
UNION ALL SELECT 'gold', 'fact_review', (SELECT count(*) FROM fact_review)"""

# Every query with a reference statement, by query name.
REFERENCE_SQL = {
    "quarterly_review_trends": QUARTERLY_REVIEW_TRENDS_SQL,
    "weekend_review_patterns": WEEKEND_REVIEW_PATTERNS_SQL,
    "monthly_review_trends": MONTHLY_REVIEW_TRENDS_SQL,
    "day_of_week_review_patterns": DAY_OF_WEEK_REVIEW_PATTERNS_SQL,
    "quarterly_review_volume": QUARTERLY_REVIEW_VOLUME_SQL,
    "review_length_distribution": REVIEW_LENGTH_DISTRIBUTION_SQL,
    "engagement_by_star_category": ENGAGEMENT_BY_STAR_CATEGORY_SQL,
    "calendar_dropped_reviews": CALENDAR_DROPPED_REVIEWS_SQL,
    "top_rated_businesses": TOP_RATED_BUSINESSES_SQL,
    "category_performance": CATEGORY_PERFORMANCE_SQL,
    "open_business_ranking": OPEN_BUSINESS_RANKING_SQL,
    "city_business_summary": CITY_BUSINESS_SUMMARY_SQL,
    "business_type_summary": BUSINESS_TYPE_SUMMARY_SQL,
    "category_top_businesses": CATEGORY_TOP_BUSINESSES_SQL,
    "user_engagement_by_tenure": USER_ENGAGEMENT_BY_TENURE_SQL,
    "elite_user_comparison": ELITE_USER_COMPARISON_SQL,
    "engagement_tier_summary": ENGAGEMENT_TIER_SUMMARY_SQL,
    "user_tenure_cohorts": USER_TENURE_COHORTS_SQL,
    "top_influencers": TOP_INFLUENCERS_SQL,
    "elite_year_counts": ELITE_YEAR_COUNTS_SQL,
    "category_quarterly_trends": CATEGORY_QUARTERLY_TRENDS_SQL,
    "business_rating_drift": BUSINESS_RATING_DRIFT_SQL,
    "user_activity_drift": USER_ACTIVITY_DRIFT_SQL,
    "elite_reviewer_share": ELITE_REVIEWER_SHARE_SQL,
    "orphan_review_report": ORPHAN_REVIEW_REPORT_SQL,
    "business_current_state": BUSINESS_CURRENT_STATE_SQL,
    "review_current_state": REVIEW_CURRENT_STATE_SQL,
    "dim_user": DIM_USER_SQL,
    "fact_review": FACT_REVIEW_SQL,
    "dim_business": DIM_BUSINESS_SQL,
    "jsonl_validate": JSONL_VALIDATE_SQL,
    "landing_list": LANDING_LIST_SQL,
    "load_error_report": LOAD_ERROR_REPORT_SQL,
    "pending_files": PENDING_FILES_SQL,
    "bronze_load_resume": BRONZE_LOAD_RESUME_SQL,
    "landing_daily_arrivals": LANDING_DAILY_ARRIVALS_SQL,
    "feed_quality_summary": FEED_QUALITY_SUMMARY_SQL,
    "unknown_key_report": UNKNOWN_KEY_REPORT_SQL,
    "file_lineage_counts": FILE_LINEAGE_COUNTS_SQL,
    "gold_full_build": GOLD_FULL_BUILD_SQL,
}
