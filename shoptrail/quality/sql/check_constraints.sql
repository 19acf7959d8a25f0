WITH checked AS (
    SELECT 'silver_events' AS table_name, count(*) AS checked_rows, MAP {
        'primary_key': count(*) - count(DISTINCT [event_id]),
        'not_null': count(*) - count(
            event_id || message_id || event_timestamp || event_timestamp_micros || user_id || event_name || platform),
        'repeated_message': count(*) - count(DISTINCT [message_id]),
        'event_name': count(*) FILTER (event_name NOT IN ('view_item_list', 'view_item', 'begin_checkout', 'purchase')),
        'platform': count(*) FILTER (platform NOT IN ('IOS', 'ANDROID'))
    } AS counts
    FROM silver_events
    UNION ALL
    SELECT 'silver_items', count(*), MAP {
        'primary_key': count(*) - count(DISTINCT [item_record_id]),
        'not_null': count(*) - count(item_record_id || event_id),
        'foreign_key': (SELECT count(*) FROM silver_items ANTI JOIN silver_events USING (event_id))
    }
    FROM silver_items
    UNION ALL
    SELECT 'dim_items', count(*), MAP {
        'primary_key': count(*) - count(DISTINCT [item_sk]),
        'not_null': count(*) - count(item_sk || item_id),
        'one_current_row':
            (SELECT count(*) FROM (SELECT 1 FROM dim_items GROUP BY item_id HAVING count(*) FILTER (is_current) <> 1))
    }
    FROM dim_items
    UNION ALL
    SELECT 'dim_users', count(*), MAP {
        'primary_key': count(*) - count(DISTINCT [user_sk]),
        'not_null': count(*) - count(user_sk || user_id),
        'one_current_row':
            (SELECT count(*) FROM (SELECT 1 FROM dim_users GROUP BY user_id HAVING count(*) FILTER (is_current) <> 1))
    }
    FROM dim_users
)
SELECT table_name, unnest(map_keys(counts)) AS check_name, checked_rows, unnest(map_values(counts)) AS violations
FROM checked
