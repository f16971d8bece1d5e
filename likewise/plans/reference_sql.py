"""Independent SQL statements of what the catalog's reports return.

Each constant is a DuckDB query over the input tables registered as views
under their table names. They restate the rules in plain SQL, without any of
the Spark code, and serve as the test oracle for the matching catalog report.
Windows end on the latest device-log day, as in the catalog.
"""

# H(s): integer of the first 15 hex digits of the MD5 of s.
_H = "('0x' || substr(md5({x}), 1, 15))::BIGINT"

_WINDOW = """
till AS (SELECT max(day) AS hi, max(day) - 59 AS lo FROM device_log)
"""

_DICTS = """
app_dict AS (
  SELECT key, arg_max(features, line_no) AS features FROM (
    SELECT line_no, split_part(line, ',', 1)::BIGINT AS key,
           list_transform(string_split(split_part(line, ',', 2), ' '), lambda t: t::INTEGER) AS features
    FROM app_tag_dict) GROUP BY key),
aoi_dict_p AS (
  SELECT key, arg_max(features, line_no) AS features FROM (
    SELECT line_no, split_part(line, ',', 1) AS key,
           list_transform(string_split(split_part(line, ',', 2), ' '), lambda t: t::INTEGER) AS features
    FROM aoi_dict) GROUP BY key),
model_dict_p AS (
  SELECT key, arg_max(features, line_no) AS features FROM (
    SELECT line_no, split_part(line, chr(9), 1) AS key,
           list_transform(string_split(split_part(line, chr(9), 2), ' '), lambda t: t::INTEGER) AS features
    FROM model_dict) GROUP BY key)
"""

# Rows of device_log usable for app extraction, with their items unnested.
_APP_ITEMS = (
    """
app_items AS (
  SELECT DISTINCT device_id, day, item FROM (
    SELECT deviceId AS device_id, day,
           unnest(list_concat(map_keys(apps),
                  list_transform(seq, lambda p: """
    + _H.format(x="p.packageName")
    + """))) AS item
    FROM {log}
    WHERE deviceId IS NOT NULL AND seq IS NOT NULL AND apps IS NOT NULL
      AND len(list_filter(seq, lambda p: p.packageName IS NULL)) = 0))
"""
)

_FEATURE_TABLE_CTES = (
    "WITH "
    + _WINDOW
    + ","
    + _DICTS
    + """,
dev_days AS (
  SELECT day FROM device_log, till
  WHERE day BETWEEN lo AND hi AND source IN ('ta', 'ad', 'ga')
  GROUP BY day HAVING count(DISTINCT source) = 3),
days AS (
  SELECT day FROM dev_days
  WHERE day IN (SELECT l.day FROM location_log l, till WHERE l.day BETWEEN lo AND hi)),
dev AS (SELECT * FROM device_log WHERE day IN (SELECT day FROM days)),
loc AS (SELECT * FROM location_log WHERE day IN (SELECT day FROM days)),
"""
    + _APP_ITEMS.format(log="dev")
    + """,
tag_feats AS (
  SELECT DISTINCT device_id, f FROM (
    SELECT a.device_id, unnest(d.features) AS f FROM app_items a JOIN app_dict d ON a.item = d.key)),
aoi_rows AS (
  SELECT tdid AS device_id,
         CASE WHEN aoiLabel IN ('', 'null') THEN NULL ELSE aoiLabel END AS label
  FROM loc WHERE tdid IS NOT NULL),
aoi_keys AS (
  SELECT DISTINCT device_id, label AS key FROM aoi_rows WHERE label IS NOT NULL
  UNION
  SELECT device_id, 'null' FROM aoi_rows GROUP BY device_id HAVING count(label) = 0),
aoi_feats AS (
  SELECT k.device_id, unnest(d.features) AS f FROM aoi_keys k JOIN aoi_dict_p d ON k.key = d.key),
model_keys AS (
  SELECT DISTINCT deviceId AS device_id, coalesce(nullif(trim(info.model), ''), 'null') AS key
  FROM dev WHERE deviceId IS NOT NULL),
model_feats AS (
  SELECT m.device_id, unnest(d.features) AS f FROM model_keys m JOIN model_dict_p d ON m.key = d.key),
all_feats AS (
  SELECT device_id, f FROM tag_feats
  UNION SELECT device_id, f FROM aoi_feats
  UNION SELECT device_id, f FROM model_feats),
feature_table AS (
  SELECT device_id, list_sort(list_distinct(list(f))) AS features FROM all_feats
  WHERE device_id IN (SELECT device_id FROM tag_feats)
  GROUP BY device_id)
"""
)

FEATURE_TABLE_SQL = _FEATURE_TABLE_CTES + "SELECT device_id, features FROM feature_table"

RECORD_COUNT_SQL = _FEATURE_TABLE_CTES + "SELECT count(*)::BIGINT AS n FROM feature_table"

FEATURE_FREQUENCIES_SQL = (
    _FEATURE_TABLE_CTES
    + """, flat AS (SELECT unnest(features) AS feature FROM feature_table)
SELECT feature, count(*)::BIGINT AS n, (SELECT count(*) FROM feature_table)::BIGINT AS total
FROM flat GROUP BY feature"""
)

FEATURE_PAIR_COUNTS_SQL = (
    _FEATURE_TABLE_CTES
    + """, flat AS (
  SELECT device_id, unnest(features) AS f FROM feature_table)
SELECT a.f AS feature_a, b.f AS feature_b, count(*)::BIGINT AS n
FROM flat a JOIN flat b ON a.device_id = b.device_id AND a.f < b.f
GROUP BY a.f, b.f"""
)

_WEIGHTS = """,
weights AS (SELECT line_no::INTEGER AS feature, trim(line)::DOUBLE AS weight FROM model_weights),
scores AS (
  SELECT t.device_id, coalesce(sum(w.weight), 0)::DOUBLE AS score
  FROM feature_table t
  LEFT JOIN (SELECT device_id, unnest(features) AS feature FROM feature_table) x ON x.device_id = t.device_id
  LEFT JOIN weights w ON w.feature = x.feature
  GROUP BY t.device_id)
"""

SCORE_DEVICES_SQL = _FEATURE_TABLE_CTES + _WEIGHTS + "SELECT device_id, score FROM scores"

RANK_DEVICES_SQL = (
    _FEATURE_TABLE_CTES
    + _WEIGHTS
    + """SELECT device_id, score,
       (row_number() OVER (ORDER BY score DESC, device_id ASC))::INTEGER AS rank
FROM scores"""
)

TOP_K_DEVICES_SQL = (
    "SELECT * FROM ("
    + RANK_DEVICES_SQL
    + ") WHERE rank <= 1000"
)

MATCH_SEEDS_SQL = (
    _FEATURE_TABLE_CTES
    + """SELECT t.device_id, t.features FROM seed_list s JOIN feature_table t ON s.value = t.device_id"""
)

SAMPLE_DEVICES_SQL = (
    _FEATURE_TABLE_CTES
    + "SELECT device_id, features FROM feature_table WHERE "
    + _H.format(x="'s1:' || device_id")
    + " % 1000 < 100"
)

SEED_FEATURE_LIFT_SQL = (
    _FEATURE_TABLE_CTES
    + """,
seed_rows AS (SELECT * FROM feature_table WHERE device_id IN (SELECT value FROM seed_list)),
n_all AS (SELECT f AS feature, count(*) AS n FROM (SELECT unnest(features) AS f FROM feature_table) GROUP BY f),
n_seed AS (SELECT f AS feature, count(*) AS n FROM (SELECT unnest(features) AS f FROM seed_rows) GROUP BY f)
SELECT a.feature, a.n::BIGINT AS n_all, coalesce(s.n, 0)::BIGINT AS n_seed,
       CASE WHEN (SELECT count(*) FROM seed_rows) = 0 THEN NULL
            ELSE (coalesce(s.n, 0) / (SELECT count(*) FROM seed_rows)::DOUBLE)
                 / (a.n / (SELECT count(*) FROM feature_table)::DOUBLE) END AS lift
FROM n_all a LEFT JOIN n_seed s ON a.feature = s.feature"""
)

EXPORT_LIBSVM_SQL = (
    _FEATURE_TABLE_CTES
    + """SELECT device_id,
       concat_ws(' ', CASE WHEN device_id IN (SELECT value FROM seed_list) THEN '+1' ELSE '-1' END,
                 array_to_string(list_transform(features, lambda f: f::VARCHAR || ':1'), ' ')) AS line
FROM feature_table"""
)

EXTRACT_APPS_SQL = (
    """SELECT deviceId AS device_id, day, source,
       list_sort(list_distinct(list_concat(map_keys(apps),
            list_transform(seq, lambda p: """
    + _H.format(x="p.packageName")
    + """)))) AS items
FROM device_log
WHERE deviceId IS NOT NULL AND seq IS NOT NULL AND apps IS NOT NULL
  AND len(list_filter(seq, lambda p: p.packageName IS NULL)) = 0
  AND len(map_keys(apps)) + len(seq) > 0"""
)

EXTRACT_MODELS_SQL = """SELECT deviceId AS device_id, day, source, nullif(trim(info.model), '') AS model
FROM device_log WHERE deviceId IS NOT NULL"""

EXTRACT_AOIS_SQL = """SELECT tdid AS device_id, day,
       CASE WHEN aoiLabel IN ('', 'null') THEN NULL ELSE aoiLabel END AS label
FROM location_log WHERE tdid IS NOT NULL"""

DAILY_APP_SETS_SQL = (
    "WITH "
    + _APP_ITEMS.format(log="device_log")
    + "SELECT device_id, day, list_sort(list(item)) AS items FROM app_items GROUP BY device_id, day"
)

DAILY_AOI_SETS_SQL = """SELECT tdid AS device_id, day,
       list_sort(coalesce(list(DISTINCT CASE WHEN aoiLabel IN ('', 'null') THEN NULL ELSE aoiLabel END)
                          FILTER (WHERE aoiLabel IS NOT NULL AND aoiLabel NOT IN ('', 'null')), [])) AS items
FROM location_log WHERE tdid IS NOT NULL GROUP BY tdid, day"""

DAILY_MODEL_SETS_SQL = """SELECT deviceId AS device_id, day,
       list_sort(list(DISTINCT coalesce(nullif(trim(info.model), ''), 'null'))) AS items
FROM device_log WHERE deviceId IS NOT NULL GROUP BY deviceId, day"""

PERIOD_APP_SETS_SQL = (
    "WITH "
    + _WINDOW
    + ", win_log AS (SELECT device_log.* FROM device_log, till WHERE day BETWEEN lo AND hi),"
    + _APP_ITEMS.format(log="win_log")
    + "SELECT device_id, list_sort(list(DISTINCT item)) AS items FROM app_items GROUP BY device_id"
)

PERIOD_AOI_SETS_SQL = (
    "WITH "
    + _WINDOW
    + """SELECT tdid AS device_id,
       list_sort(coalesce(list(DISTINCT aoiLabel)
                          FILTER (WHERE aoiLabel IS NOT NULL AND aoiLabel NOT IN ('', 'null')), [])) AS items
FROM location_log, till WHERE tdid IS NOT NULL AND day BETWEEN lo AND hi GROUP BY tdid"""
)

PERIOD_MODEL_SETS_SQL = (
    "WITH "
    + _WINDOW
    + """SELECT deviceId AS device_id,
       list_sort(list(DISTINCT coalesce(nullif(trim(info.model), ''), 'null'))) AS items
FROM device_log, till WHERE deviceId IS NOT NULL AND day BETWEEN lo AND hi GROUP BY deviceId"""
)

SCAN_ALIGNED_SOURCES_SQL = (
    "WITH "
    + _WINDOW
    + """,
dev_days AS (
  SELECT day FROM device_log, till
  WHERE day BETWEEN lo AND hi AND source IN ('ta', 'ad', 'ga')
  GROUP BY day HAVING count(DISTINCT source) = 3),
days AS (
  SELECT day FROM dev_days
  WHERE day IN (SELECT l.day FROM location_log l, till WHERE l.day BETWEEN lo AND hi))
SELECT day, (row_number() OVER (ORDER BY day))::INTEGER AS day_index FROM days"""
)

UNION_SOURCES_SQL = (
    "WITH "
    + _WINDOW
    + """SELECT deviceId, day, source, len(seq)::INTEGER AS n_seq
FROM device_log, till WHERE day BETWEEN lo AND hi AND source IN ('ta', 'ad', 'ga')"""
)

READ_APP_TAG_DICTIONARY_SQL = "WITH " + _DICTS + "SELECT key, features FROM app_dict"
READ_AOI_DICTIONARY_SQL = "WITH " + _DICTS + "SELECT key, features FROM aoi_dict_p"
READ_MODEL_DICTIONARY_SQL = "WITH " + _DICTS + "SELECT key, features FROM model_dict_p"

READ_TOP_APP_DICTIONARY_SQL = """SELECT key, arg_max(features, line_no) AS features FROM (
  SELECT line_no, string_split_regex(line, '[ \\t]+')[3]::BIGINT AS key,
         [string_split_regex(line, '[ \\t]+')[1]::INTEGER] AS features
  FROM top_app_dict) GROUP BY key"""

READ_MODEL_WEIGHTS_SQL = "SELECT line_no::INTEGER AS feature, trim(line)::DOUBLE AS weight FROM model_weights"

FILTER_GENUINE_MACS_SQL = """SELECT value FROM raw_identifiers
WHERE length(value) >= 8 AND substr(value, 1, 8) IN (SELECT value FROM mac_prefixes)"""

RESOLVE_DEVICE_IDS_SQL = """SELECT DISTINCT deviceId AS device_id FROM (
  SELECT deviceId, unnest(mac) AS m FROM device_registry)
WHERE m IS NOT NULL AND lower(m) IN (SELECT value FROM raw_identifiers)"""

SEED_MACS_TO_DEVICES_SQL = """SELECT DISTINCT deviceId AS device_id FROM (
  SELECT deviceId, unnest(mac) AS m FROM device_registry)
WHERE m IS NOT NULL AND lower(m) IN (
  SELECT value FROM raw_identifiers
  WHERE length(value) >= 8 AND substr(value, 1, 8) IN (SELECT value FROM mac_prefixes))"""

QUARANTINE_BAD_LOG_ROWS_SQL = (
    """SELECT deviceId, day, source,
  CASE WHEN deviceId IS NULL THEN 'null_id'
       WHEN seq IS NULL THEN 'null_seq'
       WHEN len(list_filter(seq, lambda p: p.packageName IS NULL)) > 0 THEN 'null_package'
       WHEN apps IS NULL THEN 'null_apps'
       WHEN len(map_keys(apps)) + len(seq) = 0 THEN 'empty' END AS reason
FROM device_log
WHERE deviceId IS NULL OR seq IS NULL OR apps IS NULL
   OR len(list_filter(seq, lambda p: p.packageName IS NULL)) > 0
   OR len(map_keys(apps)) + len(seq) = 0"""
)


def _feature_ctes(aligned: bool) -> str:
    """The feature-table CTEs over aligned days, or over every day of the window."""
    if aligned:
        return _FEATURE_TABLE_CTES
    return _FEATURE_TABLE_CTES.replace(
        "dev AS (SELECT * FROM device_log WHERE day IN (SELECT day FROM days)),\n"
        "loc AS (SELECT * FROM location_log WHERE day IN (SELECT day FROM days)),",
        "dev AS (SELECT device_log.* FROM device_log, till WHERE day BETWEEN lo AND hi),\n"
        "loc AS (SELECT location_log.* FROM location_log, till WHERE day BETWEEN lo AND hi),",
    )


ASSEMBLE_FEATURES_SQL = _feature_ctes(False) + "SELECT device_id, features FROM feature_table"

ENCODE_APP_TAGS_SQL = (
    _feature_ctes(False)
    + "SELECT device_id, list_sort(list(f)) AS features FROM tag_feats GROUP BY device_id"
)

ENCODE_AOIS_SQL = (
    _feature_ctes(False)
    + """SELECT r.device_id, list_sort(coalesce(list(DISTINCT f.f) FILTER (WHERE f.f IS NOT NULL), [])) AS features
FROM (SELECT DISTINCT device_id FROM aoi_rows) r LEFT JOIN aoi_feats f ON f.device_id = r.device_id
GROUP BY r.device_id"""
)

ENCODE_MODELS_SQL = (
    _feature_ctes(False)
    + """SELECT r.device_id, list_sort(coalesce(list(DISTINCT f.f) FILTER (WHERE f.f IS NOT NULL), [])) AS features
FROM (SELECT DISTINCT device_id FROM model_keys) r LEFT JOIN model_feats f ON f.device_id = r.device_id
GROUP BY r.device_id"""
)

_TOP_APPS = """,
top_dict AS (
  SELECT key, arg_max(idx, line_no) AS idx FROM (
    SELECT line_no, string_split_regex(line, '[ \\t]+')[3]::BIGINT AS key,
           string_split_regex(line, '[ \\t]+')[1]::INTEGER AS idx
    FROM top_app_dict) GROUP BY key)
SELECT a.device_id, list_sort(list(DISTINCT t.idx)) AS features
FROM app_items a JOIN top_dict t ON a.item = t.key GROUP BY a.device_id"""

ENCODE_TOP_APPS_SQL = _feature_ctes(False) + _TOP_APPS
BUILD_TOP_APP_FEATURE_TABLE_SQL = _FEATURE_TABLE_CTES + _TOP_APPS

SCAN_DAY_WINDOW_SQL = """SELECT deviceId, seq, apps, info, day, source FROM device_log
WHERE day BETWEEN (SELECT max(day) - 29 FROM device_log) AND (SELECT max(day) FROM device_log)"""

_DAY_START_MS = "epoch_ms(day::TIMESTAMP)"

_AD_ROWS = (
    "FROM ad_events WHERE tdid IS NOT NULL AND receiveTime >= "
    + _DAY_START_MS
    + " AND receiveTime < "
    + _DAY_START_MS
    + " + 86400000"
)

EXTRACT_AD_EVENTS_SQL = (
    "SELECT day, tdid AS device_id, app.appName AS app_name, make_timestamp(receiveTime * 1000) AS event_time "
    + _AD_ROWS
)

ACTIVE_HOURS_SQL = (
    "SELECT day, tdid AS device_id, app.appName AS app_name, "
    "list_sort(list(DISTINCT floor((receiveTime - " + _DAY_START_MS + ") / 3600000)::INTEGER)) AS hours "
    + _AD_ROWS
    + " GROUP BY 1, 2, 3"
)

DEVICE_HOUR_PROFILE_SQL = (
    "SELECT day, device_id, list_sort(flatten(list(hours))) AS hours FROM ("
    + ACTIVE_HOURS_SQL
    + ") GROUP BY day, device_id"
)

DAY_ORDINALS_SQL = (
    "WITH "
    + _WINDOW
    + """, d AS (SELECT DISTINCT day FROM device_log, till WHERE source = 'ta' AND day BETWEEN lo AND hi)
SELECT day, (row_number() OVER (ORDER BY day))::INTEGER AS day_index FROM d"""
)

_LAUNCH_ROWS = (
    """SELECT deviceId AS device_id, day, source,
       list_transform(list_sort(list_distinct(h)),
                      lambda a: {'app': a, 'n': len(list_filter(h, lambda y: y = a))::INTEGER}) AS counts
FROM (SELECT *, list_transform(seq, lambda p: """
    + _H.format(x="p.packageName")
    + """) AS h
      FROM device_log
      WHERE deviceId IS NOT NULL AND seq IS NOT NULL
        AND len(list_filter(seq, lambda p: p.packageName IS NULL)) = 0)"""
)

PACKAGE_LAUNCH_COUNTS_SQL = _LAUNCH_ROWS

LAUNCH_TIMELINE_SQL = (
    "WITH "
    + _WINDOW
    + """, d AS (SELECT DISTINCT day FROM device_log, till WHERE source = 'ta' AND day BETWEEN lo AND hi),
ords AS (SELECT day, (row_number() OVER (ORDER BY day))::INTEGER AS day_index FROM d),
counted AS ("""
    + _LAUNCH_ROWS
    + """)
SELECT c.device_id, list_sort(list({'day_index': o.day_index, 'counts': c.counts})) AS timeline
FROM counted c JOIN ords o ON c.day = o.day WHERE c.source = 'ta'
GROUP BY c.device_id"""
)

EXPORT_TIMELINE_SQL = (
    """SELECT device_id, device_id || chr(9) || array_to_string(list_transform(timeline,
         lambda e: e.day_index::VARCHAR || '|' || array_to_string(list_transform(e.counts,
               lambda c: c.app::VARCHAR || ':' || c.n::VARCHAR), ' ')), ',') AS line
FROM ("""
    + LAUNCH_TIMELINE_SQL
    + ")"
)

APP_SETS_TEXT_IO_SQL = PERIOD_APP_SETS_SQL
MODEL_SETS_TEXT_IO_SQL = PERIOD_MODEL_SETS_SQL
MERGE_SET_TABLES_SQL = PERIOD_APP_SETS_SQL

AOI_SETS_TEXT_IO_SQL = (
    """SELECT device_id, list_sort(list_distinct(list_filter(
         flatten(list_transform(items, lambda l: string_split(l, ' '))),
         lambda t: t <> '' AND t <> 'null'))) AS items
FROM ("""
    + PERIOD_AOI_SETS_SQL
    + ")"
)

_AS_TEXT = "list_sort(list_transform(items, lambda x: x::VARCHAR))"

INCREMENTAL_PERIOD_REFRESH_SQL = (
    "SELECT 'app' AS family, device_id, " + _AS_TEXT + " AS items FROM (" + PERIOD_APP_SETS_SQL + ")"
    " UNION ALL SELECT 'aoi', device_id, " + _AS_TEXT + " FROM (" + PERIOD_AOI_SETS_SQL + ")"
    " UNION ALL SELECT 'model', device_id, " + _AS_TEXT + " FROM (" + PERIOD_MODEL_SETS_SQL + ")"
)

DAILY_STORE_ROUNDTRIP_SQL = (
    "SELECT 'app' AS family, device_id, day, " + _AS_TEXT + " AS items FROM (" + DAILY_APP_SETS_SQL + ")"
    " UNION ALL SELECT 'aoi', device_id, day, " + _AS_TEXT + " FROM (" + DAILY_AOI_SETS_SQL + ")"
    " UNION ALL SELECT 'model', device_id, day, " + _AS_TEXT + " FROM (" + DAILY_MODEL_SETS_SQL + ")"
)

DESCRIBE_FEATURES_SQL = (
    _FEATURE_TABLE_CTES
    + """, flat AS (SELECT device_id, unnest(features) AS f FROM feature_table)
SELECT 'records' AS kind, NULL::INTEGER AS feature_a, NULL::INTEGER AS feature_b, count(*)::BIGINT AS n
FROM feature_table
UNION ALL SELECT 'feature', f, NULL::INTEGER, count(*)::BIGINT FROM flat GROUP BY f
UNION ALL SELECT 'pair', a.f, b.f, count(*)::BIGINT FROM flat a JOIN flat b ON a.device_id = b.device_id AND a.f < b.f
GROUP BY a.f, b.f"""
)

EXPORT_FEATURE_REPORT_SQL = (
    _FEATURE_TABLE_CTES
    + """, flat AS (SELECT unnest(features) AS f FROM feature_table),
freq AS (SELECT f, count(*) AS n FROM flat GROUP BY f),
lines AS (
  SELECT 0 AS part, NULL::BIGINT AS n, NULL::INTEGER AS f, (SELECT count(*) FROM feature_table)::VARCHAR AS line
  UNION ALL SELECT 1, n, f, f::VARCHAR || ',' || n::VARCHAR FROM freq)
SELECT (row_number() OVER (ORDER BY part, n DESC, f))::INTEGER AS line_no, line FROM lines"""
)

EXPORT_PAIR_REPORT_SQL = (
    _FEATURE_TABLE_CTES
    + """, flat AS (SELECT device_id, unnest(features) AS f FROM feature_table),
pairs AS (SELECT a.f AS fa, b.f AS fb, count(*) AS n FROM flat a JOIN flat b
          ON a.device_id = b.device_id AND a.f < b.f GROUP BY a.f, b.f)
SELECT (row_number() OVER (ORDER BY n DESC, fa, fb))::INTEGER AS line_no,
       '(' || fa::VARCHAR || ',' || fb::VARCHAR || ') ' || n::VARCHAR AS line
FROM pairs"""
)

EXPORT_SCORES_SQL = "SELECT rank AS position, device_id, score FROM (" + RANK_DEVICES_SQL + ")"
LOOKALIKE_SCORING_SQL = RANK_DEVICES_SQL

_LINE = "concat_ws(' ', {sign}, array_to_string(list_transform(features, lambda f: f::VARCHAR || ':1'), ' '))"

BUILD_TRAINING_SET_SQL = (
    _FEATURE_TABLE_CTES
    + "SELECT device_id, "
    + _LINE.format(sign="'-1'")
    + " AS line FROM feature_table WHERE "
    + _H.format(x="'s1:' || device_id")
    + " % 1000 < 100"
)

LABELLED_TRAINING_EXPORT_SQL = (
    _FEATURE_TABLE_CTES
    + "SELECT device_id, "
    + _LINE.format(sign="'+1'")
    + " AS line FROM feature_table WHERE device_id IN (SELECT value FROM seed_list)"
    + " UNION ALL SELECT device_id, "
    + _LINE.format(sign="'-1'")
    + " FROM feature_table WHERE device_id NOT IN (SELECT value FROM seed_list) AND "
    + _H.format(x="'s1:' || device_id")
    + " % 1000 < 100"
)

SEED_MACS_TO_TRAINING_SET_SQL = (
    _FEATURE_TABLE_CTES
    + "SELECT device_id, "
    + _LINE.format(sign="'+1'")
    + " AS line FROM feature_table WHERE device_id IN ("
    + SEED_MACS_TO_DEVICES_SQL
    + ")"
)

ACTIVE_HOURS_TEXT_IO_SQL = ACTIVE_HOURS_SQL
BUILD_HOUR_PROFILES_SQL = DEVICE_HOUR_PROFILE_SQL
BUILD_ACTIVITY_FEATURES_SQL = LAUNCH_TIMELINE_SQL

# The feature table over the last 60 weekdays (Monday to Friday) up to the
# latest log day, aligned across logs as usual.
WEEKDAY_WINDOW_BUILD_SQL = (
    _FEATURE_TABLE_CTES.replace(
        "till AS (SELECT max(day) AS hi, max(day) - 59 AS lo FROM device_log)",
        """wk AS (
  SELECT CAST(d AS DATE) AS day
  FROM (SELECT unnest(generate_series(CAST((SELECT max(day) FROM device_log) AS TIMESTAMP) - INTERVAL 200 DAY,
                                      CAST((SELECT max(day) FROM device_log) AS TIMESTAMP), INTERVAL 1 DAY)) AS d)
  WHERE dayofweek(d) BETWEEN 1 AND 5
  ORDER BY d DESC LIMIT 60),
till AS (SELECT max(day) AS hi, (SELECT min(day) FROM wk) AS lo FROM device_log)""",
    ).replace(
        "WHERE day IN (SELECT l.day FROM location_log l, till WHERE l.day BETWEEN lo AND hi)),",
        "WHERE day IN (SELECT l.day FROM location_log l, till WHERE l.day BETWEEN lo AND hi)\n"
        "    AND day IN (SELECT day FROM wk)),",
    )
    + "SELECT device_id, features FROM feature_table"
)
