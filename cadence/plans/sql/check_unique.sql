-- Sign-up requests whose trimmed username (exact) or trimmed email (ignoring case) clashes
-- with a stored account or another request.
WITH r AS (
    SELECT DISTINCT signup_id,
           nullif(trim(username, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '') AS u,
           lower(nullif(trim(email, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '')) AS e
    FROM signup
),
f AS (
    SELECT signup_id,
           u IS NOT NULL AND (u IN (SELECT username FROM app_user WHERE username IS NOT NULL)
                              OR (SELECT count(*) FROM r r2 WHERE r2.u = r.u) > 1) AS username_clash,
           e IS NOT NULL AND (e IN (SELECT lower(email) FROM app_user WHERE email IS NOT NULL)
                              OR (SELECT count(*) FROM r r2 WHERE r2.e = r.e) > 1) AS email_clash
    FROM r
)
SELECT * FROM f WHERE username_clash OR email_clash
