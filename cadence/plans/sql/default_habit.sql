-- Each user's newest active habit (ties to the larger id), NULL when there is none.
SELECT u.id AS user_id,
       (SELECT h.id FROM habit h WHERE h.user_id = u.id AND h.is_active
        ORDER BY h.created_at DESC, h.id DESC LIMIT 1) AS habit_id
FROM app_user u
