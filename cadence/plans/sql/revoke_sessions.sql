-- Stored sessions whose token was presented on a logout request.
SELECT id, user_id, session_token FROM user_sessions
WHERE session_token IN (SELECT session_token FROM request_record WHERE path = '/logout' AND session_token <> '')
