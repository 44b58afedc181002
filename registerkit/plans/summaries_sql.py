"""SQL (DuckDB dialect) stating what the register summary jobs return.

Tests run these over the same tables, registered as views under their names, and
compare the rows with the Spark jobs in ``plans.summaries``. The cleaning rules are
spelled out once, in ``CLEANED_REGISTER_SQL``.
"""

from __future__ import annotations

# Distinct register rows with the cleaning rules applied (year range 1800..2025).
CLEANED_REGISTER_SQL = r"""
SELECT
  try_cast(regexp_extract(replace(regexp_replace(house_id, '[\s\x0B\xA0]', '', 'g'), ',', '.'),
           '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS BIGINT) AS house_id,
  try_cast(replace(regexp_replace(latitude, '[\s\x0B\xA0]', '', 'g'), ',', '.') AS DOUBLE) AS latitude,
  try_cast(replace(regexp_replace(longitude, '[\s\x0B\xA0]', '', 'g'), ',', '.') AS DOUBLE) AS longitude,
  CASE WHEN y BETWEEN 1800 AND 2025 THEN y END AS maintenance_year,
  try_cast(replace(regexp_replace(square, '[\s\x0B\xA0]', '', 'g'), ',', '.') AS DOUBLE) AS square,
  try_cast(trunc(try_cast(replace(regexp_replace(population, '[\s\x0B\xA0]', '', 'g'), ',', '.') AS DOUBLE)) AS INTEGER) AS population,
  nullif(trim(region, ' '), '') AS region,
  nullif(trim(locality_name, ' '), '') AS locality_name,
  nullif(trim(address, ' '), '') AS address,
  nullif(trim(full_address, ' '), '') AS full_address,
  try_cast(trunc(try_cast(replace(regexp_replace(communal_service_id, '[\s\x0B\xA0]', '', 'g'), ',', '.') AS DOUBLE)) AS BIGINT) AS communal_service_id,
  nullif(trim(description, ' '), '') AS description,
  CAST(floor(CASE WHEN y BETWEEN 1800 AND 2025 THEN y END / 10) * 10 AS INTEGER) AS decade,
  source_file,
  line_no
FROM (
  SELECT *, try_cast(trunc(try_cast(replace(regexp_replace(maintenance_year, '[\s\x0B\xA0]', '', 'g'), ',', '.') AS DOUBLE)) AS INTEGER) AS y
  FROM (SELECT DISTINCT * FROM house_records)
)
"""


def _over_clean(body: str) -> str:
    return f"WITH c AS ({CLEANED_REGISTER_SQL})\n{body}"


# Rows and missing year / area / coordinate counts.
MISSING_PROFILE_SQL = _over_clean(
    """SELECT count(*) AS rows,
       count(*) FILTER (WHERE maintenance_year IS NULL) AS missing_years,
       count(*) FILTER (WHERE square IS NULL) AS missing_squares,
       count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS missing_coordinates
FROM c"""
)

# The same profile per region, NULL region as a group of its own.
MISSING_PROFILE_BY_REGION_SQL = _over_clean(
    """SELECT region, count(*) AS rows,
       count(*) FILTER (WHERE maintenance_year IS NULL) AS missing_years,
       count(*) FILTER (WHERE square IS NULL) AS missing_squares,
       count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS missing_coordinates
FROM c GROUP BY region"""
)

# Mean year and lower median (the year at rank ceil(n/2)).
YEAR_STATISTICS_SQL = _over_clean(
    """SELECT avg(maintenance_year) AS average_year,
       CAST(quantile_disc(maintenance_year, 0.5) AS INTEGER) AS median_year
FROM c WHERE maintenance_year IS NOT NULL"""
)

# Per region: dated buildings, mean and lower median year.
YEAR_STATISTICS_BY_REGION_SQL = _over_clean(
    """SELECT region, count(*) AS buildings, avg(maintenance_year) AS average_year,
       CAST(quantile_disc(maintenance_year, 0.5) AS INTEGER) AS median_year
FROM c WHERE region IS NOT NULL AND maintenance_year IS NOT NULL GROUP BY region"""
)

# Ten regions with most rows, ties by name.
TOP_REGIONS_SQL = _over_clean(
    """SELECT region, count(*) AS count FROM c WHERE region IS NOT NULL
GROUP BY region ORDER BY count DESC, region LIMIT 10"""
)

# Ten most common locality names, counted by name alone.
TOP_LOCALITIES_SQL = _over_clean(
    """SELECT locality_name, count(*) AS count FROM c WHERE locality_name IS NOT NULL
GROUP BY locality_name ORDER BY count DESC, locality_name LIMIT 10"""
)

# Rows per non-NULL region.
BUILDINGS_PER_REGION_SQL = _over_clean(
    """SELECT region, count(*) AS count FROM c WHERE region IS NOT NULL GROUP BY region"""
)

# Largest and smallest area per region; NaN above every number; lowest id wins ties.
AREA_EXTREMES_BY_REGION_SQL = _over_clean(
    """, e AS (SELECT * FROM c WHERE region IS NOT NULL AND square IS NOT NULL AND house_id IS NOT NULL),
mx AS (SELECT region, 'max' AS extreme, house_id, locality_name, address, square,
              row_number() OVER (PARTITION BY region ORDER BY square DESC, house_id ASC) AS rn FROM e),
mn AS (SELECT region, 'min' AS extreme, house_id, locality_name, address, square,
              row_number() OVER (PARTITION BY region ORDER BY square ASC, house_id ASC) AS rn FROM e)
SELECT region, extreme, house_id, locality_name, address, square FROM mx WHERE rn = 1
UNION ALL
SELECT region, extreme, house_id, locality_name, address, square FROM mn WHERE rn = 1"""
)

# Rows per decade with at least one building.
DECADE_HISTOGRAM_SQL = _over_clean(
    """SELECT decade, count(*) AS count FROM c WHERE decade IS NOT NULL GROUP BY decade ORDER BY decade"""
)

# Decade histogram with chart labels.
DECADE_LABELS_SQL = _over_clean(
    """SELECT decade, CAST(decade AS VARCHAR) || '-е' AS label, count(*) AS count
FROM c WHERE decade IS NOT NULL GROUP BY decade ORDER BY decade"""
)

# Running stock by decade and its share of all dated buildings.
CUMULATIVE_STOCK_BY_DECADE_SQL = _over_clean(
    """, h AS (SELECT decade, count(*) AS count FROM c WHERE decade IS NOT NULL GROUP BY decade)
SELECT decade, count, CAST(sum(count) OVER (ORDER BY decade) AS BIGINT) AS cumulative,
       sum(count) OVER (ORDER BY decade) / sum(count) OVER () AS share
FROM h ORDER BY decade"""
)

# Rows per (region, decade).
DECADE_BY_REGION_SQL = _over_clean(
    """SELECT region, decade, count(*) AS count FROM c
WHERE region IS NOT NULL AND decade IS NOT NULL GROUP BY region, decade"""
)

# The 25 largest areas strictly above 60 (NULL and NaN excluded).
LARGEST_OVER_60_SQL = _over_clean(
    """SELECT house_id, region, locality_name, address, square, maintenance_year FROM c
WHERE house_id IS NOT NULL AND square > 60 AND NOT isnan(square)
ORDER BY square DESC, house_id ASC LIMIT 25"""
)

# Both top-ten rankings as one long table.
RANKING_SERIES_SQL = _over_clean(
    """, r AS (SELECT region AS label, count(*) AS value FROM c WHERE region IS NOT NULL
           GROUP BY region ORDER BY value DESC, label LIMIT 10),
l AS (SELECT locality_name AS label, count(*) AS value FROM c WHERE locality_name IS NOT NULL
      GROUP BY locality_name ORDER BY value DESC, label LIMIT 10)
SELECT 'regions' AS series, CAST(row_number() OVER (ORDER BY value DESC, label) AS INTEGER) AS position, label, value FROM r
UNION ALL
SELECT 'localities', CAST(row_number() OVER (ORDER BY value DESC, label) AS INTEGER), label, value FROM l"""
)

# Smallest and largest area per region, raised to 0.01.
AREA_RANGE_BY_REGION_SQL = _over_clean(
    """, e AS (SELECT region, square FROM c WHERE region IS NOT NULL AND square IS NOT NULL AND house_id IS NOT NULL)
SELECT region, greatest(min(square), 0.01) AS min_area, greatest(max(square), 0.01) AS max_area
FROM e GROUP BY region ORDER BY max_area, region"""
)

# Top ten localities within each region.
LOCALITIES_BY_REGION_SQL = _over_clean(
    """, g AS (SELECT region, locality_name, count(*) AS count FROM c
           WHERE region IS NOT NULL AND locality_name IS NOT NULL GROUP BY region, locality_name),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY region ORDER BY count DESC, locality_name) AS INTEGER) AS position FROM g)
SELECT region, position, locality_name, count FROM r WHERE position <= 10"""
)

# Regions ranked by total floor area.
REGION_AREA_RANKING_SQL = _over_clean(
    """, g AS (SELECT region, count(*) AS buildings,
                  coalesce(sum(square) FILTER (WHERE square IS NOT NULL AND NOT isnan(square)), 0.0) AS total_area
           FROM c WHERE region IS NOT NULL GROUP BY region)
SELECT region, buildings, total_area, CAST(rank() OVER (ORDER BY total_area DESC) AS INTEGER) AS area_rank FROM g"""
)

# Every register row with the cleaning rules applied (nothing removed or merged).
CLEAN_REGISTER_SQL = CLEANED_REGISTER_SQL.replace("FROM (SELECT DISTINCT * FROM house_records)", "FROM house_records")
