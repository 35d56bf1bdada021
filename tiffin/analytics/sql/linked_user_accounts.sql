WITH RECURSIVE links AS (
    SELECT a._id AS one, b._id AS other FROM user_versions a JOIN user_versions b USING (login) WHERE login <> ''
    UNION SELECT a._id, b._id FROM user_versions a JOIN user_versions b USING (device_id) WHERE device_id <> ''
),
reachable(user_id, member) AS (
    SELECT _id, _id FROM user_versions
    UNION SELECT user_id, other FROM reachable JOIN links ON one = member
)
SELECT user_id, min(member) AS group_id, count(*) AS group_size FROM reachable GROUP BY 1
