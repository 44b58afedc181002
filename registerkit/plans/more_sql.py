"""SQL (DuckDB dialect) stating what further register, lookup and change-feed jobs return.

Tests run these over the same tables and compare them with the Spark jobs in
``plans.checks``, ``plans.places``, ``plans.lookups``, ``plans.statistics`` and
``plans.feed``.
"""

from __future__ import annotations

from registerkit.plans.summaries_sql import CLEANED_REGISTER_SQL


def _over_clean(body: str) -> str:
    return f"WITH c AS ({CLEANED_REGISTER_SQL})\n{body}"


_PARSED_ID = r"""try_cast(regexp_extract(replace(regexp_replace(house_id, '[\s\x0B\xA0]', '', 'g'), ',', '.'),
           '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS BIGINT)"""

# Parsed ids found on two or more rows, repeats counted.
DUPLICATE_KEY_IDS_SQL = f"""SELECT {_PARSED_ID} AS house_id, count(*) AS rows FROM house_records
WHERE {_PARSED_ID} IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""

# Rows and unparsable ids per export file.
NULL_KEY_COUNT_SQL = f"""SELECT source_file, count(*) AS rows,
  count(*) FILTER (WHERE {_PARSED_ID} IS NULL) AS null_keys FROM house_records GROUP BY source_file"""

# Missing and repeated lines per export file.
SOURCE_LINE_GAPS_SQL = """WITH l AS (SELECT source_file, line_no, count(*) AS n FROM house_records GROUP BY 1, 2)
SELECT source_file, sum(n)::BIGINT AS rows, count(*) AS distinct_lines, max(line_no) AS max_line,
       max(line_no) - 1 - count(*) AS missing_lines, count(*) FILTER (WHERE n > 1) AS repeated_lines
FROM l GROUP BY source_file"""

# The first coordinate problem of each row.
COORDINATE_ANOMALIES_SQL = _over_clean(
    """, i AS (SELECT source_file, line_no, house_id, latitude, longitude,
  CASE WHEN latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude) THEN 'missing'
       WHEN latitude = 0 AND longitude = 0 THEN 'zero'
       WHEN latitude BETWEEN 41 AND 82 AND longitude BETWEEN 19 AND 180 THEN NULL
       WHEN longitude BETWEEN 41 AND 82 AND latitude BETWEEN 19 AND 180 THEN 'swapped'
       ELSE 'out_of_bounds' END AS issue FROM c)
SELECT * FROM i WHERE issue IS NOT NULL"""
)

_LOCATED = """latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
  AND NOT (latitude = 0 AND longitude = 0) AND latitude BETWEEN 41 AND 82 AND longitude BETWEEN 19 AND 180"""

# Mean position per locality over well-located rows.
LOCALITY_CENTROIDS_SQL = _over_clean(
    f"""SELECT region, locality_name, count(*) AS buildings, avg(latitude) AS center_lat, avg(longitude) AS center_lon
FROM c WHERE region IS NOT NULL AND locality_name IS NOT NULL AND {_LOCATED} GROUP BY 1, 2"""
)

# Buildings and residents per tenth-of-a-degree cell.
GRID_CELL_DENSITY_SQL = _over_clean(
    f"""SELECT CAST(floor(latitude * 10) AS INTEGER) AS cell_lat, CAST(floor(longitude * 10) AS INTEGER) AS cell_lon,
  count(*) AS buildings, coalesce(sum(population), 0)::BIGINT AS residents FROM c WHERE {_LOCATED} GROUP BY 1, 2"""
)

# Buildings and floor area per federal district.
BUILDINGS_PER_DISTRICT_SQL = _over_clean(
    """SELECT r.federal_district, count(*) AS buildings,
  coalesce(sum(c.square) FILTER (WHERE c.square IS NOT NULL AND NOT isnan(c.square)), 0.0) AS total_area
FROM c LEFT JOIN region_codes r ON c.region = r.region_name GROUP BY 1"""
)

# Organisation ids no known organisation has.
ORPHAN_SERVICE_IDS_SQL = _over_clean(
    """SELECT communal_service_id, count(*) AS buildings FROM c
WHERE communal_service_id IS NOT NULL AND communal_service_id NOT IN (SELECT org_id FROM service_orgs) GROUP BY 1"""
)

# Portfolio of each organisation.
SERVICE_ORG_PORTFOLIO_SQL = _over_clean(
    """SELECT o.org_id, o.org_name, o.status, count(*) AS buildings,
  coalesce(sum(c.square) FILTER (WHERE c.square IS NOT NULL AND NOT isnan(c.square)), 0.0) AS total_area,
  avg(c.maintenance_year) AS average_year
FROM c JOIN service_orgs o ON c.communal_service_id = o.org_id GROUP BY 1, 2, 3"""
)

# Buildings registered to revoked organisations.
REVOKED_ORG_HOUSES_SQL = _over_clean(
    """SELECT c.source_file, c.line_no, c.house_id, c.region, o.org_id, o.org_name
FROM c JOIN service_orgs o ON c.communal_service_id = o.org_id WHERE o.status = 'revoked'"""
)

# Robust area outliers per region (median and MAD with the mean of the two middle values).
AREA_OUTLIER_SCORES_SQL = _over_clean(
    """, e AS (SELECT * FROM c WHERE region IS NOT NULL AND house_id IS NOT NULL AND square IS NOT NULL AND NOT isnan(square)),
m AS (SELECT region, median(square) AS region_median FROM e GROUP BY region),
d AS (SELECT e.region, median(abs(e.square - m.region_median)) AS mad FROM e JOIN m USING (region) GROUP BY e.region),
s AS (SELECT e.house_id, e.source_file, e.line_no, e.region, e.square, m.region_median,
             (e.square - m.region_median) / (1.4826 * d.mad) AS robust_z
      FROM e JOIN m USING (region) JOIN d USING (region) WHERE d.mad > 0)
SELECT * FROM s WHERE abs(robust_z) > 5"""
)

# Change events de-duplicated.
UPDATE_DEDUP_SQL = """SELECT DISTINCT update_id, house_id, op, timezone('UTC', changed_at) AS changed_at,
  timezone('UTC', received_at) AS received_at, maintenance_year, square, population, communal_service_id,
  description, source_system FROM house_updates"""

# Latest event per building.
UPDATE_LATEST_STATE_SQL = """SELECT house_id, update_id, op, timezone('UTC', changed_at) AS changed_at, maintenance_year, square FROM (
  SELECT *, row_number() OVER (PARTITION BY house_id ORDER BY changed_at DESC, update_id DESC) AS rn
  FROM (SELECT DISTINCT * FROM house_updates)) WHERE rn = 1"""

# Daily volumes per source system and operation.
UPDATE_DAILY_COUNTS_SQL = """SELECT CAST(timezone('UTC', changed_at) AS DATE) AS day, source_system, op,
  count(DISTINCT update_id) AS events, count(DISTINCT house_id) AS houses
FROM house_updates GROUP BY 1, 2, 3"""

# Events received more than an hour after they happened.
UPDATE_LATE_ARRIVALS_SQL = """SELECT DISTINCT update_id, house_id, timezone('UTC', changed_at) AS changed_at,
  timezone('UTC', received_at) AS received_at,
  CAST(floor((epoch_us(received_at) - epoch_us(changed_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM house_updates WHERE epoch_us(received_at) - epoch_us(changed_at) > 3600000000"""

# The twenty buildings with most events.
HOT_HOUSE_UPDATE_RATES_SQL = """SELECT house_id, count(*) AS events, timezone('UTC', min(changed_at)) AS first_changed_at,
  timezone('UTC', max(changed_at)) AS last_changed_at FROM (SELECT DISTINCT * FROM house_updates)
GROUP BY house_id ORDER BY events DESC, house_id LIMIT 20"""


def with_loaded(body: str) -> str:
    """Cleaned distinct rows ``c`` and the rows a refresh loads, ``loaded`` (ids on one row only)."""
    return _over_clean(
        """, loaded AS (SELECT * FROM c WHERE house_id IN (
      SELECT house_id FROM c WHERE house_id IS NOT NULL GROUP BY house_id HAVING count(*) = 1))
"""
        + body
    )


# Rows kept out of the warehouse, with the reason.
KEY_QUARANTINE_SQL = f"""WITH d AS (SELECT DISTINCT * FROM house_records),
p AS (SELECT source_file, line_no, house_id AS raw_house_id, {_PARSED_ID} AS parsed_house_id FROM d),
dup AS (SELECT parsed_house_id FROM p WHERE parsed_house_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)
SELECT source_file, line_no, raw_house_id, parsed_house_id,
  CASE WHEN parsed_house_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS reason
FROM p WHERE parsed_house_id IS NULL OR parsed_house_id IN (SELECT parsed_house_id FROM dup)"""

# Per export file: rows delivered, distinct rows, rows loaded and rows quarantined.
FILE_LINEAGE_SUMMARY_SQL = f"""WITH d AS (SELECT DISTINCT * FROM house_records),
p AS (SELECT source_file, {_PARSED_ID} AS pid FROM d),
dup AS (SELECT pid FROM p WHERE pid IS NOT NULL GROUP BY 1 HAVING count(*) >= 2),
f AS (SELECT source_file, count(*) AS distinct_rows,
        count(*) FILTER (WHERE pid IS NOT NULL AND pid NOT IN (SELECT pid FROM dup)) AS loaded,
        count(*) FILTER (WHERE pid IS NULL OR pid IN (SELECT pid FROM dup)) AS quarantined
      FROM p GROUP BY 1),
r AS (SELECT source_file, count(*) AS rows FROM house_records GROUP BY 1)
SELECT r.source_file, r.rows, f.distinct_rows, f.loaded, f.quarantined FROM r JOIN f USING (source_file)"""

# Validity intervals of every event.
UPDATE_HISTORY_VERSIONS_SQL = """WITH e AS (SELECT DISTINCT * FROM house_updates)
SELECT update_id, house_id, timezone('UTC', changed_at) AS valid_from,
  timezone('UTC', lead(changed_at) OVER w) AS valid_to, op = 'delete' AS is_deleted,
  lead(update_id) OVER w IS NULL AS is_current,
  maintenance_year, square, population, communal_service_id, description
FROM e WINDOW w AS (PARTITION BY house_id ORDER BY changed_at, update_id)"""

# Events naming buildings the loaded register lacks, per operation.
UPDATE_UNKNOWN_TARGETS_SQL = with_loaded(
    """, e AS (SELECT DISTINCT * FROM house_updates)
SELECT op, count(*) AS events, count(DISTINCT house_id) AS houses FROM e
WHERE house_id NOT IN (SELECT house_id FROM loaded) GROUP BY op"""
)

# MD5 of each delivered file against its published checksum.
FILE_CHECKSUMS_SQL = """SELECT file_name, md5(content) AS md5,
  CASE WHEN published_md5 IS NULL THEN NULL ELSE md5(content) = lower(published_md5) END AS matches
FROM register_files"""

# Region spellings without an exact canonical match, with the name they match ignoring case.
REGION_NAME_MISMATCHES_SQL = _over_clean(
    r""", t AS (SELECT region AS region_text, count(*) AS rows FROM c WHERE region IS NOT NULL GROUP BY 1),
k AS (SELECT regexp_replace(lower(region_name), '[\s\xA0]+', ' ', 'g') AS folded, min(region_name) AS canonical_name
      FROM region_codes GROUP BY 1)
SELECT t.region_text, t.rows, k.canonical_name FROM t
LEFT JOIN k ON regexp_replace(lower(t.region_text), '[\s\xA0]+', ' ', 'g') = k.folded
WHERE t.region_text NOT IN (SELECT region_name FROM region_codes)"""
)

# The hundred most used description terms.
DESCRIPTION_TERMS_SQL = _over_clean(
    r""", t AS (SELECT source_file || '|' || CAST(line_no AS VARCHAR) AS row_key,
       unnest(regexp_split_to_array(lower(description), '[^\p{L}\p{N}]+')) AS term
     FROM c WHERE description IS NOT NULL)
SELECT term, count(*) AS occurrences, count(DISTINCT row_key) AS buildings FROM t WHERE term <> ''
GROUP BY term ORDER BY occurrences DESC, term LIMIT 100"""
)

# Full addresses held by two or more ids.
ADDRESS_DUPLICATES_SQL = _over_clean(
    r""", p AS (SELECT DISTINCT trim(regexp_replace(lower(full_address), '[\s\xA0]+', ' ', 'g'), ' ') AS normalized_address,
       house_id FROM c WHERE house_id IS NOT NULL AND full_address IS NOT NULL)
SELECT normalized_address, count(*) AS buildings, list_sort(list(house_id)) AS house_ids FROM p
WHERE normalized_address <> '' GROUP BY 1 HAVING count(*) >= 2"""
)

# Per-region scorecard of size and problems.
REGION_QUALITY_SCORECARD_SQL = _over_clean(
    """, dup AS (SELECT house_id FROM c WHERE house_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2),
s AS (SELECT region, maintenance_year IS NULL AS ny, square IS NULL AS ns,
        (latitude IS NULL OR longitude IS NULL) AS nc,
        (house_id IS NULL OR house_id IN (SELECT house_id FROM dup)) AS q,
        CASE WHEN latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude) THEN TRUE
             WHEN latitude = 0 AND longitude = 0 THEN TRUE
             WHEN latitude BETWEEN 41 AND 82 AND longitude BETWEEN 19 AND 180 THEN FALSE
             ELSE TRUE END AS ci
      FROM c)
SELECT region, count(*) AS rows, count(*) FILTER (WHERE ny) AS missing_years,
  count(*) FILTER (WHERE ns) AS missing_squares, count(*) FILTER (WHERE nc) AS missing_coordinates,
  count(*) FILTER (WHERE q) AS quarantined, count(*) FILTER (WHERE ci) AS coordinate_issues,
  count(*) FILTER (WHERE NOT (ny OR ns OR nc OR q OR ci)) / count(*) AS complete_share
FROM s GROUP BY region"""
)

_MERGED = """, w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY house_id ORDER BY changed_at DESC, update_id DESC) AS rn
                  FROM (SELECT DISTINCT * FROM house_updates)) WHERE rn = 1),
merged AS (SELECT coalesce(l.house_id, w.house_id) AS house_id,
    CASE WHEN w.update_id IS NOT NULL THEN w.maintenance_year ELSE l.maintenance_year END AS maintenance_year,
    CASE WHEN w.update_id IS NOT NULL THEN w.square ELSE l.square END AS square,
    CASE WHEN w.update_id IS NOT NULL THEN w.population ELSE l.population END AS population,
    CASE WHEN w.update_id IS NOT NULL THEN w.communal_service_id ELSE l.communal_service_id END AS communal_service_id,
    CASE WHEN w.update_id IS NOT NULL THEN w.description ELSE l.description END AS description,
    l.region, l.locality_name, l.address, w.update_id AS last_update_id
  FROM loaded l FULL OUTER JOIN w ON l.house_id = w.house_id
  WHERE w.update_id IS NULL OR w.op <> 'delete')
"""

# The loaded register with the change feed applied.
UPDATE_MERGE_BATCH_SQL = with_loaded(_MERGED + "SELECT * FROM merged")

# Buildings added, removed or changed by the feed, with changed field names.
REGISTER_SNAPSHOT_DIFF_SQL = with_loaded(
    _MERGED
    + """SELECT coalesce(b.house_id, a.house_id) AS house_id,
  CASE WHEN b.house_id IS NULL THEN 'added' WHEN a.house_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
  CASE WHEN b.house_id IS NULL OR a.house_id IS NULL THEN []::VARCHAR[]
       ELSE list_filter([
         CASE WHEN b.maintenance_year IS DISTINCT FROM a.maintenance_year THEN 'maintenance_year' END,
         CASE WHEN b.square IS DISTINCT FROM a.square THEN 'square' END,
         CASE WHEN b.population IS DISTINCT FROM a.population THEN 'population' END,
         CASE WHEN b.communal_service_id IS DISTINCT FROM a.communal_service_id THEN 'communal_service_id' END,
         CASE WHEN b.description IS DISTINCT FROM a.description THEN 'description' END], lambda x: x IS NOT NULL) END
    AS changed_fields
FROM loaded b FULL OUTER JOIN merged a ON b.house_id = a.house_id
WHERE b.house_id IS NULL OR a.house_id IS NULL
   OR b.maintenance_year IS DISTINCT FROM a.maintenance_year OR b.square IS DISTINCT FROM a.square
   OR b.population IS DISTINCT FROM a.population OR b.communal_service_id IS DISTINCT FROM a.communal_service_id
   OR b.description IS DISTINCT FROM a.description"""
)


def _audit_select(name: str, parsed: str, out_of_range: str = "FALSE") -> str:
    missing = f"({name} IS NULL OR trim({name}, ' ') = '')"
    return f"""SELECT '{name}' AS column_name,
  count(*) FILTER (WHERE {missing}) AS raw_missing,
  count(*) FILTER (WHERE NOT {missing} AND ({parsed}) IS NULL) AS unparsable,
  count(*) FILTER (WHERE NOT {missing} AND ({parsed}) IS NOT NULL AND {out_of_range}) AS out_of_range,
  count(*) FILTER (WHERE NOT {missing} AND ({parsed}) IS NOT NULL AND NOT {out_of_range}) AS parsed
FROM house_records"""


def _num(name: str) -> str:
    return rf"replace(regexp_replace({name}, '[\s\x0B\xA0]', '', 'g'), ',', '.')"


_YEAR = f"try_cast(trunc(try_cast({_num('maintenance_year')} AS DOUBLE)) AS INTEGER)"

# Per numeric column: missing, unparsable, out-of-range and parsed counts (repeats counted).
NUMERIC_PARSE_AUDIT_SQL = "\nUNION ALL\n".join(
    [
        _audit_select("house_id", _PARSED_ID),
        _audit_select("latitude", f"try_cast({_num('latitude')} AS DOUBLE)"),
        _audit_select("longitude", f"try_cast({_num('longitude')} AS DOUBLE)"),
        _audit_select("maintenance_year", _YEAR, f"NOT ({_YEAR} BETWEEN 1800 AND 2025)"),
        _audit_select("square", f"try_cast({_num('square')} AS DOUBLE)"),
        _audit_select("population", f"try_cast(trunc(try_cast({_num('population')} AS DOUBLE)) AS INTEGER)"),
        _audit_select(
            "communal_service_id", f"try_cast(trunc(try_cast({_num('communal_service_id')} AS DOUBLE)) AS BIGINT)"
        ),
    ]
)

# Buildings more than 50 km (great circle, radius 6371.0088 km) from their locality's centre.
FAR_FROM_LOCALITY_SQL = _over_clean(
    f""", r AS (SELECT * FROM c WHERE region IS NOT NULL AND locality_name IS NOT NULL AND {_LOCATED}),
m AS (SELECT region, locality_name, avg(latitude) AS clat, avg(longitude) AS clon FROM r GROUP BY 1, 2),
d AS (SELECT r.source_file, r.line_no, r.house_id, r.region, r.locality_name,
        2 * 6371.0088 * asin(least(1.0, sqrt(
          pow(sin(radians(m.clat - r.latitude) / 2), 2)
          + cos(radians(r.latitude)) * cos(radians(m.clat)) * pow(sin(radians(m.clon - r.longitude) / 2), 2)))) AS distance_km
      FROM r JOIN m USING (region, locality_name))
SELECT * FROM d WHERE distance_km > 50"""
)

# The 25 largest buildings above 60 m² among the rows a refresh loads.
WAREHOUSE_TOP25_SQL = with_loaded(
    """SELECT house_id, region, locality_name, address, square, maintenance_year FROM loaded
WHERE square > 60 AND NOT isnan(square) ORDER BY square DESC, house_id LIMIT 25"""
)

# The warehouse rows after a full replace (load-time column left out).
REGISTER_TABLE_REPLACE_SQL = with_loaded(
    """SELECT house_id, maintenance_year, square, region, locality_name, decade, source_file AS source_filename
FROM loaded"""
)

# The warehouse rows after a stopped load is rerun.
RESUME_AFTER_FAILURE_SQL = with_loaded(
    """SELECT house_id, maintenance_year, square, region, locality_name, address, decade,
  source_file AS source_filename FROM loaded"""
)

# Rows accepted for loading against rows in the table after the load.
LOAD_RECONCILIATION_SQL = with_loaded(
    "SELECT count(*) AS source_rows, count(*) AS loaded_rows, true AS ok FROM loaded"
)

# Each change event once (the streamed columns).
UPDATE_STREAM_DEDUP_SQL = """SELECT DISTINCT update_id, house_id, op, timezone('UTC', changed_at) AS changed_at,
  timezone('UTC', received_at) AS received_at, source_system FROM house_updates"""

# Events and deletes per UTC event-time hour, late events included.
UPDATE_STREAM_HOURLY_COUNTS_SQL = """SELECT date_trunc('hour', timezone('UTC', changed_at)) AS window_start,
  count(*) AS events, count(*) FILTER (WHERE op = 'delete') AS deletes
FROM (SELECT DISTINCT * FROM house_updates) GROUP BY 1"""

# The nearest well-located building with an official region, by comparing all of them.
REGION_BACKFILL_SQL = _over_clean(
    f""", r AS (SELECT region_name, min(region_code) AS region_code FROM region_codes GROUP BY 1),
l AS (SELECT c.*, region_name IS NOT NULL AS known FROM c LEFT JOIN r ON region = region_name WHERE {_LOCATED}),
p AS (SELECT latitude, longitude, min(region) AS region FROM l WHERE known GROUP BY 1, 2),
d AS (SELECT u.source_file, u.line_no, p.region, 2 * 6371.0088 * asin(least(1, sqrt(
        sin(radians(p.latitude - u.latitude) / 2) ** 2
        + cos(radians(u.latitude)) * cos(radians(p.latitude)) * sin(radians(p.longitude - u.longitude) / 2) ** 2))) AS km
      FROM l u, p WHERE NOT u.known),
n AS (SELECT source_file, line_no, min({{'km': km, 'region': region}}) AS best FROM d GROUP BY 1, 2)
SELECT l.source_file, l.line_no, l.house_id, l.region AS region_text, n.best.region AS nearest_region, r.region_code, n.best.km AS distance_km
FROM l LEFT JOIN n ON l.source_file = n.source_file AND l.line_no = n.line_no LEFT JOIN r ON r.region_name = n.best.region
WHERE NOT l.known"""
)

# Each flagged row against all sound rows of its locality that share its address, its street, or nothing more.
COORDINATE_REPAIR_SQL = _over_clean(
    f""", a AS (SELECT *, trim(regexp_replace(lower(address), '[\\s\\x0B\\x{{A0}}]+', ' ', 'g'), ' ') AS addr,
  trim(split_part(trim(regexp_replace(lower(address), '[\\s\\x0B\\x{{A0}}]+', ' ', 'g'), ' '), ',', 1), ' ') AS street FROM c),
bad AS (SELECT a.*, i.issue FROM a JOIN ({COORDINATE_ANOMALIES_SQL}) i USING (source_file, line_no)),
sound AS (SELECT * FROM a WHERE {_LOCATED}),
near AS (SELECT b.source_file, b.line_no, s.latitude, s.longitude,
    CASE WHEN s.addr = b.addr THEN 1 WHEN s.street = b.street THEN 2 ELSE 3 END AS level
  FROM bad b JOIN sound s ON s.region = b.region AND s.locality_name = b.locality_name WHERE b.issue <> 'swapped'),
best AS (SELECT source_file, line_no, min(level) AS level FROM near GROUP BY 1, 2),
m AS (SELECT b.source_file, b.line_no, b.level, avg(latitude) AS latitude, avg(longitude) AS longitude, count(*) AS n
  FROM best b JOIN near n ON n.source_file = b.source_file AND n.line_no = b.line_no AND n.level <= b.level GROUP BY 1, 2, 3)
SELECT b.source_file, b.line_no, b.house_id, b.issue,
  CASE WHEN issue = 'swapped' THEN b.longitude ELSE m.latitude END AS latitude,
  CASE WHEN issue = 'swapped' THEN b.latitude ELSE m.longitude END AS longitude,
  CASE WHEN issue = 'swapped' THEN 'exchanged' ELSE ['address', 'street', 'locality'][m.level] END AS basis,
  coalesce(m.n, 0) AS matched_rows
FROM bad b LEFT JOIN m ON m.source_file = b.source_file AND m.line_no = b.line_no"""
)
