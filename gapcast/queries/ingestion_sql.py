"""DuckDB reference SQL for the queries on raw source data."""

from gapcast.layout import TARGETS
from gapcast.operators.harmonise import MEASURE_OF_PARAM
from gapcast.operators.satellite import PANEL_SENSORS
from gapcast.queries.shared_sql import (
    clean_name,
    format_each,
    finite_or_null,
    parse_iso_timestamp,
)
from gapcast.sources.areas import AREA_PARAMS, SYSTEM_BY_CODE
from gapcast.sources.pixels import (
    CLASS_MEASURE,
    KEY_MEASURES,
    MEASURES,
    CONTINUOUS_MEASURES,
)
from gapcast.sources.stations import STATION_VALUES

_MEASURES = format_each("{0}", MEASURES)
_IN_PERIOD = "datetime_utc BETWEEN TIMESTAMP '2015-01-01' AND TIMESTAMP '2025-01-01'"
_IN_REGIONS = "region IN ('ovrenmark', 'teskmoor')"

TYPED_PIXELS = f"""all_pixels AS (
    SELECT file_name, pixel_id, split_part(file_name, '_', 1) AS region, site, sat_system, net,
        {parse_iso_timestamp("pixel_time")} AS datetime_utc,
        {format_each("CASE WHEN NOT isnan({0}) THEN {0} END AS {0}", CONTINUOUS_MEASURES)}, {CLASS_MEASURE}
    FROM pixel_extracts
), pixels AS (SELECT * EXCLUDE (file_name) FROM all_pixels WHERE ends_with(file_name, 'pixels.csv'))"""

_LINES = r"""texts AS (
    SELECT file_name, [line FOR line IN regexp_split_to_array(file_text, '\r?\n') IF line <> ''] AS lines
    FROM insitu_files
), numbered AS (
    SELECT file_name, unnest(lines) AS line, (generate_subscripts(lines, 1) - 1)::INT AS line_no FROM texts
), lines AS (
    SELECT file_name, line_no, [
        CASE WHEN field[1] = '"'
            THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                || regexp_replace(field, '^"(?:[^"]|"")*"?', '')
            ELSE field END
        FOR field IN regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)
    ] AS fields
    FROM numbered
)"""
_CELL = "trim(l.fields[1 + list_position(h.fields[2:], '{0}')], ' ' || chr(9))"
_PARSE_NUMBER = f"CASE WHEN {_CELL} ~ '[-+.eE0-9]+' THEN {finite_or_null(f'try_cast({_CELL} AS DOUBLE)')} END AS {{0}}"
_MEASUREMENTS = f"""{_LINES}, named AS (
    SELECT *, string_split(file_name[:-5], '_') AS pieces FROM lines WHERE ends_with(file_name, '.csv')
), measurements AS (
    SELECT file_name, l.line_no, l.pieces[1] AS region,
        CASE WHEN len(l.pieces) > 2 THEN l.pieces[2] END AS site,
        l.pieces[least(len(l.pieces), 3)] AS file_version, len(l.pieces) = 4 AS is_interpolated,
        {parse_iso_timestamp("l.fields[1]")} AS datetime_utc, {format_each(_PARSE_NUMBER, STATION_VALUES)}
    FROM named l JOIN lines h USING (file_name)
    WHERE h.line_no = 0 AND l.line_no > 0 AND (len(l.pieces) IN (2, 3) OR l.pieces[4:] = ['daily'])
)"""

_SYSTEM_NAME_CASES = " ".join(
    f"WHEN '{code}' THEN '{name}'" for code, name in SYSTEM_BY_CODE.items()
)
_AREAS = f"""wide AS (
    SELECT file_name, source_system, region_type, region_id, {parse_iso_timestamp("stat_date")} AS datetime_utc,
        {format_each("avg(median_value) FILTER (param = '{0}') AS {0}", AREA_PARAMS)}
    FROM area_stats
    WHERE ends_with(file_name, 'stats.csv') AND flag = 'ok' AND param IN {AREA_PARAMS} AND isfinite(median_value)
    GROUP BY ALL
), areas AS (
    SELECT wide.* EXCLUDE ({format_each("{0}", AREA_PARAMS)}), split_part(file_name, '_', 1) AS region,
        CASE source_system {_SYSTEM_NAME_CASES} END AS sat_system, site, {format_each("{0}", AREA_PARAMS)}
    FROM wide LEFT JOIN area_sites USING (region_id)
    WHERE source_system || region_type || region_id IS NOT NULL AND datetime_utc IS NOT NULL
)"""

_PREFERRED_NET = (
    "coalesce([p.net FOR p IN param_nets IF p.column_name = '{0}'][1], default_net)"
)
_MERGED_PIXELS = f"""{TYPED_PIXELS}, ruled AS (
    SELECT all_pixels.*, default_net, param_nets,
        CASE WHEN default_net IS NULL OR datetime_utc IS NULL THEN pixel_id END AS loner
    FROM all_pixels LEFT JOIN net_rules USING (site, sat_system)
    WHERE %s
), ranked AS (
    SELECT *, count(*) OVER overpass AS n_merged,
        pixel_id = max(pixel_id) OVER (PARTITION BY site, sat_system, datetime_utc, loner, net) AS is_last
    FROM ruled WINDOW overpass AS (PARTITION BY site, sat_system, datetime_utc, loner)
), merged AS (
    SELECT pixel_id, region, site, sat_system, datetime_utc, net, n_merged,
        {format_each(f"max({{0}}) FILTER (n_merged = 1 OR is_last AND net = {_PREFERRED_NET}) OVER overpass AS {{0}}", MEASURES)}
    FROM ranked WINDOW overpass AS (PARTITION BY site, sat_system, datetime_utc, loner)
    QUALIFY pixel_id = coalesce(max(pixel_id) FILTER (net = default_net) OVER overpass, min(pixel_id) OVER overpass)
)"""

STATION_MEASUREMENTS_SQL = f"WITH {_MEASUREMENTS} SELECT * FROM measurements"

TYPED_PIXELS_SQL = f"WITH {TYPED_PIXELS} SELECT * FROM pixels"

WIDE_AREA_STATS_SQL = f"WITH {_AREAS} SELECT * FROM areas"

HARMONISED_SQL = f"""
WITH {_MERGED_PIXELS % f"ends_with(file_name, 'pixels.csv') AND sat_system IN ('S2', 'S3') AND {_IN_PERIOD}"}, {_AREAS}
SELECT * FROM (
    SELECT 'pixels' AS provider, datetime_utc, region, site, sat_system,
        {format_each(finite_or_null("{0}") + " AS {0}", KEY_MEASURES)}
    FROM merged
    UNION ALL
    SELECT 'areas', datetime_utc, region, site, sat_system, {format_each("{0}", MEASURE_OF_PARAM)} FROM areas
)
WHERE coalesce({format_each("{0}", KEY_MEASURES)}) IS NOT NULL
"""

STUDY_AREA_PIXELS_SQL = f"""
WITH {TYPED_PIXELS}
SELECT pixel_id, site, region, sat_system, datetime_utc, {_MEASURES}, net
FROM pixels WHERE {_IN_REGIONS} AND site IS NOT NULL AND sat_system IN ('S2', 'S3') AND {_IN_PERIOD}
"""

REQUEST_STATUS_SQL = f"""
WITH {TYPED_PIXELS}, facts AS (
    SELECT rule_id, r.site, r.sat_system, list_sort(list_distinct(list(region))) AS site_regions,
        count(*) FILTER (p.sat_system = r.sat_system AND {_IN_REGIONS} AND {_IN_PERIOD}) AS n_rows
    FROM net_rules r LEFT JOIN pixels p ON p.site = r.site GROUP BY ALL
)
SELECT *, CASE WHEN NOT EXISTS (FROM pixels p WHERE p.sat_system = facts.sat_system) THEN 'unknown_system'
    WHEN len(site_regions) = 0 THEN 'unknown_site'
    WHEN NOT list_has_any(site_regions, ['ovrenmark', 'teskmoor']) THEN 'outside_regions'
    WHEN n_rows = 0 THEN 'system_absent' ELSE 'ok' END AS status
FROM facts
"""

MERGED_NETS_SQL = (
    f"WITH {_MERGED_PIXELS % 'true'} SELECT * EXCLUDE (region) FROM merged"
)

HEADER_NAMES_SQL = f"""
WITH {_LINES}, headers AS (
    SELECT file_name, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS raw_name
    FROM lines WHERE line_no = 0 AND ends_with(file_name, '.csv')
)
SELECT *, count(*) OVER (PARTITION BY file_name, clean_name) > 1 AS collides
FROM (SELECT *, {clean_name("raw_name")} AS clean_name FROM headers)
"""

FILE_FINGERPRINTS_SQL = f"""
WITH {_LINES}
SELECT file_name, sha256(file_text) AS content_hash, strlen(file_text) AS n_bytes,
    coalesce(len(fields), 0)::INT AS n_columns, count(*) OVER copies AS n_copies,
    min(file_name) OVER copies AS first_copy
FROM insitu_files LEFT JOIN (FROM lines WHERE line_no = 0) USING (file_name)
WINDOW copies AS (PARTITION BY file_text)
"""

SERIES_OVERVIEW_SQL = f"""
WITH {TYPED_PIXELS}
SELECT region, site, sat_system, measure_name, count(*) AS n_values, count(DISTINCT datetime_utc::DATE) AS n_days,
    min(datetime_utc) AS first_time, max(datetime_utc) AS last_time,
    min(value) AS min_value, avg(value) AS mean_value, max(value) AS max_value
FROM pixels UNPIVOT (value FOR measure_name IN ({format_each("{0}", KEY_MEASURES)}))
WHERE isfinite(value) AND datetime_utc IS NOT NULL AND sat_system IS NOT NULL
GROUP BY ALL
"""

_DAILY_MEANS = ", ".join(
    f"avg({finite_or_null(measure)}) FILTER (sat_system = '{system}') AS {sensor}"
    for sensor, (system, measure) in PANEL_SENSORS.items()
)
DAILY_SENSORS_SQL = f"""
WITH {TYPED_PIXELS}
SELECT site, datetime_utc::DATE AS obs_date, count(*) AS n_pixels, {_DAILY_MEANS}
FROM pixels
WHERE site IS NOT NULL AND sat_system IN ('S2', 'S3') AND datetime_utc IS NOT NULL
    AND (isfinite(conc_chl) OR isfinite(tur_865) OR isfinite(iop_agelb))
GROUP BY ALL
"""

CHLOROPHYLL_MATCHUP_SQL = f"""
WITH {_MEASUREMENTS}, {TYPED_PIXELS}, station AS (
    SELECT site, datetime_utc::DATE AS day, avg(chl_ug_per_l) AS measured
    FROM measurements WHERE NOT is_interpolated AND chl_ug_per_l IS NOT NULL GROUP BY ALL
), satellite AS (
    SELECT site, sat_system, datetime_utc::DATE AS day, avg(conc_chl) AS seen
    FROM pixels WHERE sat_system IS NOT NULL AND isfinite(conc_chl) GROUP BY ALL
)
SELECT site, sat_system, count(*) AS n_days, avg(seen - measured) AS bias, avg(abs(seen - measured)) AS mae,
    sqrt(avg((seen - measured) ** 2)) AS rmse
FROM satellite JOIN station USING (site, day) GROUP BY ALL
"""

_PANEL_VALUES = ("lstm_lswt_c", *PANEL_SENSORS, *TARGETS)
_SENSOR_READINGS = ", ".join(
    f"CASE WHEN sat_system = '{system}' THEN {finite_or_null(measure)} END AS {sensor}"
    for sensor, (system, measure) in PANEL_SENSORS.items()
)

ASSEMBLED_PANEL_SQL = f"""
WITH {TYPED_PIXELS}, {_MEASUREMENTS}, readings AS (
    SELECT site, {parse_iso_timestamp("stat_date")} AS datetime_utc, {finite_or_null("median_value")} AS lstm_lswt_c
    FROM area_stats JOIN area_sites USING (region_id)
    WHERE param = 'sst' AND flag = 'ok' AND ends_with(file_name, 'stats.csv')
    UNION ALL BY NAME SELECT site, datetime_utc, {_SENSOR_READINGS} FROM pixels
    UNION ALL BY NAME SELECT site, datetime_utc, {format_each("{0}", TARGETS)} FROM measurements
)
SELECT site, datetime_utc::DATE AS obs_date, {format_each("avg({0}) AS {0}", _PANEL_VALUES)}
FROM readings
WHERE site IS NOT NULL AND datetime_utc IS NOT NULL AND coalesce({format_each("{0}", _PANEL_VALUES)}) IS NOT NULL
GROUP BY ALL
"""
