"""Independent SQL statements of what the reports of :mod:`likewise.plans.reviews` return."""

from likewise.plans.reference_sql import _FEATURE_TABLE_CTES, _H, _WINDOW, RANK_DEVICES_SQL, TOP_K_DEVICES_SQL

_NO_NULL_PACKAGE = "len(list_filter(seq, lambda p: p.packageName IS NULL)) = 0"

_COUNTED_APPS = f""",
usable AS (
  SELECT * FROM dev WHERE deviceId IS NOT NULL AND seq IS NOT NULL AND apps IS NOT NULL AND {_NO_NULL_PACKAGE}),
named AS (SELECT deviceId, unnest(list_transform(seq, lambda p: p.packageName)) AS name FROM usable),
mentions AS (
  SELECT deviceId, unnest(map_keys(apps)) AS key, NULL::VARCHAR AS name FROM usable
  UNION ALL SELECT deviceId, {_H.format(x="name")}, name FROM named),
counted AS (SELECT key, min(name) AS name, count(DISTINCT deviceId) AS devices FROM mentions GROUP BY key)
"""

BUILD_TOP_APP_DICTIONARY_SQL = (
    _FEATURE_TABLE_CTES
    + _COUNTED_APPS
    + """SELECT (row_number() OVER (ORDER BY devices DESC, key))::INTEGER AS rank, name AS package, key AS app, devices
FROM counted ORDER BY rank LIMIT 50000"""
)

DICTIONARY_GAP_REPORT_SQL = (
    _FEATURE_TABLE_CTES
    + _COUNTED_APPS
    + """SELECT 'app' AS family, key::VARCHAR AS key, name, devices FROM counted
WHERE key NOT IN (SELECT key FROM app_dict)
UNION ALL
SELECT 'aoi', label, label, count(DISTINCT device_id) FROM aoi_rows
WHERE label IS NOT NULL AND label NOT IN (SELECT key FROM aoi_dict_p) GROUP BY label
UNION ALL
SELECT 'model', key, key, count(DISTINCT device_id) FROM model_keys
WHERE key <> 'null' AND key NOT IN (SELECT key FROM model_dict_p) GROUP BY key"""
)

EVALUATE_LOOKALIKE_MODEL_SQL = f"""WITH ranked AS ({RANK_DEVICES_SQL}),
placed AS (
  SELECT ((rank::BIGINT - 1) * 10 // (SELECT count(*) FROM ranked) + 1)::INTEGER AS tenth, score,
         (device_id IN (SELECT value FROM seed_list))::INTEGER AS seed
  FROM ranked),
tenths AS (
  SELECT tenth, count(*) AS devices, sum(seed)::BIGINT AS seeds, max(score) AS max_score, min(score) AS min_score
  FROM placed GROUP BY tenth),
total AS (SELECT sum(devices)::DOUBLE AS n, sum(seeds)::DOUBLE AS s FROM tenths)
SELECT tenth, devices, seeds, max_score, min_score,
       CASE WHEN s > 0 THEN (seeds / devices) / (s / n) END AS lift,
       CASE WHEN s > 0 THEN sum(seeds) OVER (ORDER BY tenth) / s END AS recall
FROM tenths, total"""

AUDIENCE_REFRESH_DELTA_SQL = f"""WITH old AS ({TOP_K_DEVICES_SQL.replace("max(day)", "max(day) - 7")}),
new AS ({TOP_K_DEVICES_SQL})
SELECT coalesce(o.device_id, n.device_id) AS device_id,
       CASE WHEN o.device_id IS NULL THEN 'entered' WHEN n.device_id IS NULL THEN 'left' ELSE 'stayed' END AS change,
       o.rank AS old_rank, n.rank AS new_rank
FROM old o FULL JOIN new n ON o.device_id = n.device_id"""

AUDIT_SEED_UPLOAD_SQL = (
    _FEATURE_TABLE_CTES
    + """, listed AS (
  SELECT value, count(*) AS lines,
         length(value) >= 8 AND substr(value, 1, 8) IN (SELECT value FROM mac_prefixes) AS genuine
  FROM raw_identifiers GROUP BY value),
owned AS (
  SELECT DISTINCT deviceId AS device_id, lower(m) AS m
  FROM (SELECT deviceId, unnest(mac) AS m FROM device_registry) WHERE m IS NOT NULL),
traced AS (
  SELECT l.value, any_value(lines) AS lines, bool_or(genuine) AS genuine, count(o.device_id) AS devices,
         count(t.device_id) AS with_features
  FROM listed l
  LEFT JOIN owned o ON genuine AND l.value = o.m
  LEFT JOIN feature_table t ON t.device_id = o.device_id
  GROUP BY l.value)
SELECT value, lines,
       CASE WHEN NOT genuine THEN 'prefix' WHEN devices = 0 THEN 'unregistered'
            WHEN with_features = 0 THEN 'no_features' ELSE 'matched' END AS outcome,
       devices, with_features
FROM traced"""
)

APP_RETENTION_COHORTS_SQL = f"""WITH {_WINDOW},
ta AS (SELECT device_log.* FROM device_log, till WHERE source = 'ta' AND day BETWEEN lo AND hi),
launches AS (
  SELECT DISTINCT deviceId, day, unnest(list_transform(seq, lambda p: p.packageName)) AS package
  FROM ta WHERE deviceId IS NOT NULL AND seq IS NOT NULL AND {_NO_NULL_PACKAGE}),
firsts AS (SELECT package, deviceId, min(day) AS first_day FROM launches GROUP BY ALL),
cohorts AS (
  SELECT package, first_day, count(DISTINCT deviceId) AS devices,
         count(*) FILTER (day = first_day + 1) AS day_1,
         count(*) FILTER (day = first_day + 7) AS day_7,
         count(*) FILTER (day = first_day + 30) AS day_30
  FROM firsts JOIN launches USING (package, deviceId) GROUP BY package, first_day)
SELECT package, first_day, devices,
       CASE WHEN first_day + 1 IN (SELECT day FROM ta) THEN day_1 END AS day_1,
       CASE WHEN first_day + 7 IN (SELECT day FROM ta) THEN day_7 END AS day_7,
       CASE WHEN first_day + 30 IN (SELECT day FROM ta) THEN day_30 END AS day_30
FROM cohorts"""
