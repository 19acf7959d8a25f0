WITH flagged AS (
    SELECT *, platform IS DISTINCT FROM lag(platform) OVER (PARTITION BY user_id ORDER BY place) AS differs
    FROM session_events
), numbered AS (
    SELECT *, sum(differs::INT) OVER (PARTITION BY user_id ORDER BY place)::INT AS version FROM flagged
), versions AS (
    SELECT user_id, version, platform, min(event_timestamp) AS valid_from, count(*) AS events FROM numbered GROUP BY ALL
)
SELECT user_id, version, platform, valid_from, lead(valid_from) OVER (PARTITION BY user_id ORDER BY version)
           AS valid_to,
       valid_to IS NULL AS is_current, events
FROM versions
