"""CTEs and SQL expressions shared by the DuckDB queries."""

STRICT_LINKS_EXPR = (
    r"""regexp_extract_all(coalesce(body, ''), '<a HREF="(\p{Nd}+\.html)"', 1)"""
)

LENIENT_LINKS_EXPR = r"""regexp_extract_all(body, '(?i)<a[\t-\r\x{85}\p{Z}]+HREF="(\p{Nd}+\.html)"', 1)"""

# DuckDB drops the dot when lowercasing a dotted capital I; Unicode keeps it as a combining mark.
WORDS_EXPR = """regexp_extract_all(
    lower(replace(regexp_replace(coalesce(body, ''), '<[^>]+>', ' ', 'g'), 'İ', 'i' || chr(775))),
    '[a-z]+')"""

STRICT_GRAPH_CTE = f"""
graph AS (
    SELECT string_split(object_name, '/')[-1] AS page, {STRICT_LINKS_EXPR} AS targets
    FROM site_objects
    WHERE starts_with(object_name, 'site/') AND ends_with(object_name, '.html')
    QUALIFY row_number() OVER (PARTITION BY page ORDER BY object_name DESC) = 1),
links AS (
    SELECT page, generate_subscripts(targets, 1)::INT AS link_no, unnest(targets) AS target
    FROM graph),
degrees AS (
    SELECT page, len(targets) AS out_links,
           (SELECT count(*) FROM links WHERE target = graph.page) AS in_links
    FROM graph)"""

NUMBERED_PAGES_CTE = r"""
numbered AS (
    SELECT substr(object_name, 6) AS page, body
    FROM site_objects
    WHERE regexp_full_match(object_name, 'site/(0|[1-9][0-9]*)\.html') AND body <> '')"""

LENIENT_GRAPH_CTE = f"""{NUMBERED_PAGES_CTE},
graph AS (SELECT page, {LENIENT_LINKS_EXPR} AS targets FROM numbered),
links AS (
    SELECT page, generate_subscripts(targets, 1)::INT AS link_no, unnest(targets) AS target
    FROM graph)"""

UPLOADS_CTE = """
uploads AS (
    SELECT 'site/' || file_path AS object_name, body
    FROM staged_files
    WHERE NOT contains(file_path, '/') AND ends_with(file_path, '.html'))"""

LOGGED_FILE_NAME_EXPR = "string_split(trim(requested_file, '/'), '/')[-1]"

BANNED_COUNTRIES_EXPR = "['North Korea', 'Iran', 'Cuba', 'Myanmar', 'Iraq', 'Libya', 'Sudan', 'Zimbabwe', 'Syria']"

PARSED_CTE = f"""
delivered AS (
    SELECT DISTINCT ON (request_id) *, [lower(h.header_name) FOR h IN headers] AS header_names
    FROM raw_requests),
parsed AS (
    SELECT delivered.*,
           coalesce(headers[list_position(header_names, 'x-country')].header_value, '') AS country,
           CASE WHEN list_contains(header_names, 'x-client-ip')
                THEN coalesce(headers[list_position(header_names, 'x-client-ip')].header_value, '')
                ELSE peer_addr END AS client_ip,
           coalesce(headers[list_position(header_names, 'x-gender')].header_value, '') AS gender,
           coalesce(headers[list_position(header_names, 'x-age')].header_value, '') AS age,
           coalesce(headers[list_position(header_names, 'x-income')].header_value, '') AS income,
           coalesce(headers[list_position(header_names, 'x-time')].header_value, '') AS time_of_day,
           string_split(trim(url_path, '/'), '/')[-1] AS file_name,
           list_contains({BANNED_COUNTRIES_EXPR}, country)::INT AS is_banned,
           url_path AS requested_file,
           date_trunc('millisecond', received_at) AS created_at,
           (received_at AT TIME ZONE 'UTC')::DATE AS log_date,
           coalesce(string_split(zone_path, '/')[-1], 'unknown') AS server_zone,
           coalesce(backends.pod_name, 'unknown') AS pod_name
    FROM delivered LEFT JOIN backends USING (backend_id))"""

CLASSIFIED_CTE = f"""{PARSED_CTE},
classified AS (
    SELECT parsed.*,
           CASE WHEN http_method <> 'GET' THEN 'method'
                WHEN is_banned = 1 THEN 'banned'
                WHEN file_name = '' THEN 'no_name'
                WHEN storage_error IS NOT NULL THEN 'storage'
                WHEN object_name IS NULL THEN 'not_found'
                ELSE 'ok' END AS reason,
           CASE reason WHEN 'method' THEN 501 WHEN 'banned' THEN 403 WHEN 'no_name' THEN 400
                WHEN 'storage' THEN 500 WHEN 'not_found' THEN 404 ELSE 200 END AS http_status,
           CASE reason WHEN 'ok' THEN size_bytes END AS served_bytes
    FROM parsed LEFT JOIN site_objects ON object_name = 'site/' || file_name)"""

ROUTED_CTE = f"""{CLASSIFIED_CTE},
routed AS (
    SELECT log_date, http_status, unnest([
        CASE WHEN http_status NOT IN (200, 403) THEN NULL
             WHEN length(country) > 100 OR length(client_ip) > 45 OR length(gender) > 20
               OR length(age) > 50 OR length(income) > 50 OR length(time_of_day) > 20
               OR length(url_path) > 512 THEN 'quarantine'
             ELSE 'requests' END,
        CASE WHEN http_status NOT IN (400, 403, 404, 500) THEN NULL
             WHEN length(url_path) > 512 THEN 'quarantine'
             ELSE 'errors' END,
        CASE WHEN http_status = 403 THEN 'alerts' END,
        CASE WHEN http_status IN (403, 404, 500, 501) THEN 'audit' END,
        CASE WHEN http_status <> 501 THEN 'timings' END]) AS destination
    FROM classified)"""

LOG_GROUPS_CTE = """
spellings AS (
    SELECT is_banned, unnest(['country', 'gender', 'age', 'income']) AS dimension,
           unnest([country, gender, age, income]) AS spelling
    FROM request_log),
log_groups AS (
    SELECT dimension, min(spelling) AS label, count(*) AS request_count,
           count(*) FILTER (is_banned = 1) AS banned_count
    FROM spellings GROUP BY dimension, lower(strip_accents(spelling)))"""

PROBES_CTE = "probes AS (SELECT DISTINCT * FROM probe_results)"
