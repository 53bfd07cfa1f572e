-- The index set members of the 2024-03-06 snapshot's users.
SELECT DISTINCT 'user_id' AS set_name, 'user:' || user_id AS member FROM user_snapshots
WHERE taken_at = TIMESTAMPTZ '2024-03-06 00:00:00+00' AND user_id IS NOT NULL
