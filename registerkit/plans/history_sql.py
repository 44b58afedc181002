"""SQL (DuckDB dialect) stating what the jobs in ``plans.history`` return."""

from __future__ import annotations

from registerkit.plans.more_sql import with_loaded

# Each event that names an organisation, against the one that was known before it.
ORG_TRANSFERS_SQL = with_loaded(
    """, named AS (
  SELECT NULL AS update_id, house_id, NULL AS changed_at, communal_service_id AS org FROM loaded WHERE communal_service_id IS NOT NULL
  UNION ALL
  SELECT DISTINCT update_id, house_id, changed_at, communal_service_id FROM house_updates
  WHERE op = 'upsert' AND communal_service_id IS NOT NULL),
steps AS (SELECT *, lag(org) OVER (PARTITION BY house_id ORDER BY changed_at NULLS FIRST, update_id) AS before FROM named)
SELECT s.update_id, s.house_id, s.changed_at, s.before AS from_org_id, f.org_name AS from_org_name,
       s.org AS to_org_id, t.org_name AS to_org_name
FROM steps s LEFT JOIN service_orgs f ON f.org_id = s.before LEFT JOIN service_orgs t ON t.org_id = s.org
WHERE s.before <> s.org"""
)

# The whole register anew for the end of each month.
REGION_STOCK_HISTORY_SQL = with_loaded(
    """, months AS (SELECT unnest(generate_series(date_trunc('month', min(changed_at)), max(changed_at), INTERVAL 1 MONTH)) AS m
            FROM house_updates),
w AS (SELECT m, house_id, arg_max({'op': op, 'square': square}, {'at': changed_at, 'id': update_id}) AS e
      FROM months JOIN house_updates ON changed_at < m + INTERVAL 1 MONTH GROUP BY 1, 2),
s AS (SELECT months.m, l.house_id, l.region, l.square FROM months, loaded l
      WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.m = months.m AND w.house_id = l.house_id)
      UNION ALL
      SELECT w.m, w.house_id, l.region, w.e.square FROM w LEFT JOIN loaded l ON l.house_id = w.house_id WHERE w.e.op <> 'delete')
SELECT CAST(m AS DATE) AS month, region, count(*) AS buildings,
       coalesce(sum(square) FILTER (WHERE NOT isnan(square)), 0) AS total_area FROM s GROUP BY 1, 2"""
)
