-- Sessions that have not expired before 2025-06-01 00:00 UTC.
SELECT id, user_id, expires_at FROM user_sessions WHERE expires_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00'
