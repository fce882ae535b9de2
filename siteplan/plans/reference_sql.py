"""Plain SQL statements of jobs whose result SQL can state exactly.

They run in DuckDB over the landed tables (registered as views under their
table names) and serve as independent checks of the Spark jobs.  Constants
are written as doubles because both engines read ``0.4`` as a decimal.
"""

RAW_POI_ROWS_SQL = """
SELECT CAST(osm_id AS VARCHAR) AS osm_id, osm_type, latitude, longitude, tags
FROM map_nodes
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  AND latitude BETWEEN -90.0 AND 90.0 AND longitude BETWEEN -180.0 AND 180.0
  AND len(list_intersect(map_keys(tags), ['amenity','shop','leisure','tourism','office',
                                          'public_transport','railway','natural','building'])) > 0
"""

POI_NODE_FILTER_SQL = """
SELECT * FROM map_nodes
WHERE tags IS NOT NULL
  AND len(list_intersect(map_keys(tags), ['amenity','shop','leisure','tourism','office',
                                          'public_transport','railway','natural','building'])) > 0
"""

RAW_POI_PROFILE_SQL = f"""
WITH raw AS ({RAW_POI_ROWS_SQL})
SELECT count(*) AS total_rows,
       count(DISTINCT osm_id) AS distinct_osm_ids,
       count(DISTINCT osm_type) AS distinct_osm_types,
       count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS rows_with_coordinates,
       count(*) FILTER (WHERE tags IS NOT NULL AND cardinality(tags) > 0) AS rows_with_tags,
       count(*) FILTER (WHERE NOT (tags IS NOT NULL AND cardinality(tags) > 0)) AS rows_without_tags
FROM raw
"""

# Tag values stripped of white space of any kind at both ends.
_STRIP = r"regexp_replace(regexp_replace(tags[{k}], '^[\s\p{{Z}}\x{{1c}}-\x{{1f}}\x{{85}}]+', ''), '[\s\p{{Z}}\x{{1c}}-\x{{1f}}\x{{85}}]+$', '')"


def _stripped(key: str) -> str:
    return _STRIP.format(k=f"'{key}'")


_CATEGORIES = ["shop", "amenity", "leisure", "tourism", "office", "public_transport", "railway"]
_CATEGORY_CASE = "CASE " + " ".join(f"WHEN {_stripped(c)} <> '' THEN '{c}'" for c in _CATEGORIES) + " END"
_VALUE_CASE = "CASE " + " ".join(f"WHEN {_stripped(c)} <> '' THEN {_stripped(c)}" for c in _CATEGORIES) + " END"
_ADDRESS = "NULLIF(concat_ws(', ', " + ", ".join(
    f"NULLIF(tags['{k}'], '')" for k in ["addr:housenumber", "addr:street", "addr:city", "addr:state", "addr:postcode"]
) + "), '')"

CLEAN_POI_ROWS_SQL = f"""
WITH raw AS ({RAW_POI_ROWS_SQL})
SELECT * FROM (
  SELECT 'poi_' || osm_id AS poi_id,
         tags['name'] AS name,
         {_CATEGORY_CASE} AS poi_category,
         {_VALUE_CASE} AS poi_subcategory,
         latitude, longitude,
         {_ADDRESS} AS address,
         osm_id, osm_type
  FROM raw
) WHERE poi_category IS NOT NULL
"""

CLEAN_POI_PROFILE_SQL = f"""
WITH p AS ({CLEAN_POI_ROWS_SQL})
SELECT count(*) AS total_rows,
       count(DISTINCT poi_category) AS distinct_categories,
       count(DISTINCT poi_subcategory) AS distinct_subcategories,
       count(DISTINCT osm_type) AS distinct_osm_types,
       count(name) AS rows_with_name,
       count(address) AS rows_with_address
FROM p
"""

SITE_NORMALIZE_SQL = """
SELECT 'store_sites' AS source, store_number, latitude, longitude, store_type, city, state
FROM store_sites WHERE latitude IS NOT NULL AND longitude IS NOT NULL
UNION ALL
SELECT 'competitor_sites' AS source, location_id AS store_number, latitude, longitude, store_type, city, state
FROM competitor_sites WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

SALES_OVERVIEW_SQL = """
SELECT count(*) AS store_count, avg(annual_sales) AS avg_sales, min(annual_sales) AS min_sales,
       max(annual_sales) AS max_sales, stddev_samp(annual_sales) AS std_sales
FROM store_sales
WHERE annual_sales IS NOT NULL AND store_number IN (SELECT store_number FROM store_sites)
"""

_HAVERSINE_MILES = (
    "2.0 * 3959.0 * asin(sqrt(least(1.0, pow(sin(radians({lat2} - {lat1}) / 2.0), 2) "
    "+ cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2.0), 2))))"
)

COMPETITOR_PRESSURE_SQL = f"""
WITH s AS (
  SELECT store_number, arg_min(latitude, (latitude, longitude)) AS lat, arg_min(longitude, (latitude, longitude)) AS lon
  FROM store_sites
  WHERE latitude BETWEEN -90.0 AND 90.0 AND longitude BETWEEN -180.0 AND 180.0
  GROUP BY store_number
), c AS (
  SELECT store_type, latitude AS clat, longitude AS clon FROM competitor_sites
  WHERE latitude BETWEEN -90.0 AND 90.0 AND longitude BETWEEN -180.0 AND 180.0
), near AS (
  SELECT s.store_number, c.store_type FROM s JOIN c
    ON {_HAVERSINE_MILES.format(lat1='s.lat', lon1='s.lon', lat2='c.clat', lon2='c.clon')} <= 2.0
)
SELECT s.store_number,
       count(near.store_number) AS competitors_within,
       count(*) FILTER (WHERE near.store_type = 'ValueMart') AS competitors_within_ValueMart,
       count(*) FILTER (WHERE near.store_type = 'QuickShop Market') AS competitors_within_QuickShop_Market,
       count(*) FILTER (WHERE near.store_type = 'SaveMore') AS competitors_within_SaveMore,
       count(*) FILTER (WHERE near.store_type = 'FreshChoice') AS competitors_within_FreshChoice,
       count(*) FILTER (WHERE near.store_type = 'BudgetPlus') AS competitors_within_BudgetPlus
FROM s LEFT JOIN near ON s.store_number = near.store_number
GROUP BY s.store_number
"""

_HAVERSINE_M = (
    "2.0 * 6371008.8 * asin(sqrt(least(1.0, pow(sin(radians({lat2} - {lat1}) / 2.0), 2) "
    "+ cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2.0), 2))))"
)

ROAD_EDGES_SQL = f"""
WITH pos AS (
  SELECT osm_id AS node_id, arg_max(struct_pack(lat := latitude, lon := longitude), (version, edited_at)) AS p
  FROM map_nodes GROUP BY osm_id
), good AS (
  SELECT node_id, p.lat AS lat, p.lon AS lon FROM pos
  WHERE p.lat BETWEEN -90.0 AND 90.0 AND p.lon BETWEEN -180.0 AND 180.0
), roads AS (
  SELECT node_ids, tags['oneway'] AS oneway,
         CASE WHEN tags['highway'] IN ('motorway','trunk','primary','secondary',
                                       'motorway_link','trunk_link','primary_link','secondary_link')
              THEN 60.0 ELSE 30.0 END AS kmh
  FROM map_ways
  WHERE tags['highway'] IN ('motorway','trunk','primary','secondary','tertiary','unclassified',
                            'residential','living_street','service','motorway_link','trunk_link',
                            'primary_link','secondary_link','tertiary_link')
), pairs AS (
  SELECT node_ids[i] AS a, node_ids[i + 1] AS b, oneway, kmh
  FROM roads, range(1, len(node_ids)) AS t(i)
), located AS (
  SELECT p.a, p.b, p.oneway,
         greatest(1, CAST(ceil({_HAVERSINE_M.format(lat1='pa.lat', lon1='pa.lon', lat2='pb.lat', lon2='pb.lon')} / (p.kmh / 3.6)) AS BIGINT)) AS seconds
  FROM pairs p JOIN good pa ON pa.node_id = p.a JOIN good pb ON pb.node_id = p.b
  WHERE p.a <> p.b
), directed AS (
  SELECT a AS src, b AS dst, seconds FROM located WHERE coalesce(oneway, '') <> '-1'
  UNION ALL
  SELECT b AS src, a AS dst, seconds FROM located WHERE coalesce(oneway, '') NOT IN ('yes', '1', 'true')
)
SELECT src, dst, min(seconds) AS seconds FROM directed GROUP BY src, dst
"""

LAYER_READ_SQL = "SELECT * FROM map_nodes"

# Query name -> SQL whose result equals the job's.
ORACLES: dict[str, str] = {
    "map_poi_extract": RAW_POI_ROWS_SQL,
    "poi_node_filter": POI_NODE_FILTER_SQL,
    "raw_poi_profile": RAW_POI_PROFILE_SQL,
    "clean_poi_profile": CLEAN_POI_PROFILE_SQL,
    "site_normalize": SITE_NORMALIZE_SQL,
    "sales_overview": SALES_OVERVIEW_SQL,
    "store_competitor_pressure": COMPETITOR_PRESSURE_SQL,
    "road_edge_build": ROAD_EDGES_SQL,
    "layer_read_checked": LAYER_READ_SQL,
}
