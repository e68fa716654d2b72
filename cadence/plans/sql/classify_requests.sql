-- Log level, message and metadata of each request record.
WITH h AS (
    SELECT record_id, status_code, duration_ns, duration_ns > 1000000000 AS slow,
           (SELECT list_sort(list(e)) FROM (SELECT unnest(map_entries(headers)) AS e) WHERE lower(e.key) = 'x-request-id') AS rid,
           (SELECT list_sort(list(e)) FROM (SELECT unnest(map_entries(headers)) AS e) WHERE lower(e.key) = 'hx-request') AS hx
    FROM request_record
)
SELECT record_id,
       CASE WHEN slow THEN 'warning' WHEN status_code >= 500 THEN 'error' WHEN status_code >= 400 THEN 'warning' ELSE 'info' END AS level,
       CASE WHEN slow THEN 'Slow HTTP request completed'
            WHEN status_code >= 500 THEN 'HTTP request completed with server error'
            WHEN status_code >= 400 THEN 'HTTP request completed with client error'
            WHEN status_code >= 300 THEN 'HTTP request completed with redirect'
            ELSE 'HTTP request completed successfully' END AS message,
       slow,
       CAST(duration_ns // 1000000 AS BIGINT) AS duration_ms,
       nullif(flatten(list_transform(rid, lambda x: x.value))[1], '') AS request_id,
       coalesce(flatten(list_transform(hx, lambda x: x.value))[1] = 'true', false) AS htmx
FROM h
