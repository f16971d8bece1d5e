"""Independent SQL statements of what the reports of :mod:`likewise.plans.campaigns` return."""

from likewise.plans.reference_sql import _WINDOW, DAILY_APP_SETS_SQL, EXTRACT_AD_EVENTS_SQL, FEATURE_TABLE_SQL, TOP_K_DEVICES_SQL


def _month(sql: str, days_ago: int) -> str:
    """The statement over 30 days that end ``days_ago`` days before the latest."""
    window = _WINDOW.replace("max(day) AS hi, max(day) - 59 AS lo", f"max(day) - {days_ago} AS hi, max(day) - {days_ago + 29} AS lo")
    return sql.replace(_WINDOW, window)


EXPORT_AUDIENCE_IDENTIFIERS_SQL = f"""WITH best AS ({TOP_K_DEVICES_SQL}),
owned AS (
  SELECT 'mac' AS type, deviceId, lower(unnest(mac)) AS value FROM device_registry
  UNION ALL SELECT 'imei', deviceId, lower(unnest(imei)) FROM device_registry
  UNION ALL SELECT 'idfa', deviceId, lower(unnest(idfa)) FROM device_registry)
SELECT type, value, count(DISTINCT deviceId) AS devices, min(rank)::INTEGER AS best_rank
FROM owned JOIN best ON deviceId = device_id
WHERE value <> '' AND (type <> 'mac' OR left(value, 8) IN (SELECT value FROM mac_prefixes))
GROUP BY type, value"""

INSTALL_TRAINING_SET_SQL = f"""WITH features AS ({_month(FEATURE_TABLE_SQL, 30)}),
target AS (SELECT regexp_split_to_array(line, '\\s+')[3]::BIGINT AS app FROM top_app_dict WHERE line_no = 1),
cut AS (SELECT max(day) - 30 AS day FROM device_log),
apps AS ({DAILY_APP_SETS_SQL}),
seen AS (
  SELECT device_id, bool_or(list_contains(items, app)) FILTER (a.day <= cut.day) AS before,
         bool_or(list_contains(items, app)) FILTER (a.day > cut.day) AS after
  FROM apps a, target, cut GROUP BY device_id)
SELECT device_id, after::INTEGER AS label,
       concat_ws(' ', CASE WHEN after THEN '+1' ELSE '-1' END, array_to_string(list_transform(features, lambda f: f || ':1'), ' ')) AS line
FROM features JOIN seen USING (device_id) WHERE NOT coalesce(before, false) AND after IS NOT NULL"""

AUDIENCE_REACH_PLAN_SQL = f"""WITH best AS ({TOP_K_DEVICES_SQL}),
population AS ({FEATURE_TABLE_SQL}),
events AS (
  SELECT app_name, hour(event_time)::INTEGER AS hour, device_id, device_id IN (SELECT device_id FROM best) AS member
  FROM ({EXTRACT_AD_EVENTS_SQL})
  WHERE app_name IS NOT NULL AND device_id IN (SELECT device_id FROM population)
    AND day > (SELECT max(day) - 60 FROM device_log) AND day <= (SELECT max(day) FROM device_log)),
apps AS (SELECT app_name, count(DISTINCT device_id) FILTER (member) AS app_audience FROM events GROUP BY app_name),
hours AS (
  SELECT app_name, hour, count(DISTINCT device_id) AS population, count(DISTINCT device_id) FILTER (member) AS audience
  FROM events GROUP BY app_name, hour)
SELECT app_name, hour, population, audience, app_audience,
       (audience / (SELECT count(*) FROM best)) / (population / (SELECT count(*) FROM population)) AS lift
FROM hours JOIN apps USING (app_name)"""

SCORE_DRIFT_REPORT_SQL = f"""WITH old AS ({_month(FEATURE_TABLE_SQL, 30)}),
new AS ({_month(FEATURE_TABLE_SQL, 0)}),
o AS (SELECT f AS feature, count(*) / (SELECT count(*) FROM old) AS share FROM (SELECT unnest(features) AS f FROM old) GROUP BY f),
n AS (SELECT f AS feature, count(*) / (SELECT count(*) FROM new) AS share FROM (SELECT unnest(features) AS f FROM new) GROUP BY f),
shares AS (
  SELECT feature, coalesce(o.share, 0)::DOUBLE AS old_share, coalesce(n.share, 0)::DOUBLE AS new_share FROM o FULL JOIN n USING (feature))
SELECT feature, old_share, new_share, trim(line)::DOUBLE AS weight, trim(line)::DOUBLE * (new_share - old_share) AS effect
FROM shares JOIN model_weights ON line_no = feature"""
