SELECT opened.item_record_id AS view_record_id, shown.item_record_id AS impression_record_id, user_id, item_id,
       shown.item_list_name, shown.item_list_index AS position_in_list,
       epoch_us(opened.utc_time) - epoch_us(shown.utc_time) AS delay_micros
FROM event_items opened JOIN event_items shown USING (user_id, item_id)
WHERE opened.is_view = 1 AND shown.is_impression = 1 AND delay_micros BETWEEN 0 AND 1800000000
QUALIFY row_number() OVER (PARTITION BY view_record_id ORDER BY delay_micros, impression_record_id) = 1
