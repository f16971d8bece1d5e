"""Independent SQL statements of what the reports of :mod:`likewise.plans.upkeep` return."""

from likewise.plans.reference_sql import DAILY_STORE_ROUNDTRIP_SQL, SEED_MACS_TO_DEVICES_SQL

ROLL_PERIOD_WINDOW_SQL = f"""WITH daily AS ({DAILY_STORE_ROUNDTRIP_SQL}),
kept AS (SELECT * FROM daily WHERE day > (SELECT max(day) - 30 FROM device_log) AND day <= (SELECT max(day) FROM device_log)),
items AS (
  SELECT family, device_id, item, max(day) AS last_day
  FROM (SELECT family, device_id, day, unnest(items) AS item FROM kept) GROUP BY ALL),
lists AS (
  SELECT family, device_id, list({{'item': item, 'last_day': last_day}} ORDER BY item) AS items FROM items GROUP BY ALL)
SELECT k.family, k.device_id, coalesce(l.items, []) AS items
FROM (SELECT DISTINCT family, device_id FROM kept) k
LEFT JOIN lists l ON l.family = k.family AND l.device_id = k.device_id"""

ERASE_DEVICES_SQL = f"""WITH daily AS ({DAILY_STORE_ROUNDTRIP_SQL}),
erased AS ({SEED_MACS_TO_DEVICES_SQL})
SELECT family, day, count(*) FILTER (device_id IN (SELECT device_id FROM erased)) AS removed,
       count(*) FILTER (device_id NOT IN (SELECT device_id FROM erased)) AS kept
FROM daily GROUP BY family, day"""
