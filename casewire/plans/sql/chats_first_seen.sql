SELECT chat_id, poll_id, pos,
    row_number() OVER (ORDER BY polled_at, poll_id, pos) - 1 AS arrival_no,
    NOT EXISTS (FROM subscribers s WHERE s.chat_id = f.chat_id) AS is_new
FROM $distinct_first_seen f
