-- Session status and attributed user of each request record.
SELECT r.record_id,
       CASE WHEN r.session_token IS NULL OR r.session_token = '' THEN 'no_token'
            WHEN s.session_token IS NULL THEN 'unknown_token'
            WHEN r.ts > s.expires_at THEN 'expired'
            WHEN u.id IS NULL THEN 'unknown_user'
            ELSE 'valid' END AS session_status,
       CASE WHEN r.session_token <> '' AND s.session_token IS NOT NULL AND r.ts <= s.expires_at AND u.id IS NOT NULL
            THEN s.user_id END AS user_id
FROM request_record r
LEFT JOIN user_sessions s ON s.session_token = r.session_token
LEFT JOIN app_user u ON u.id = s.user_id
