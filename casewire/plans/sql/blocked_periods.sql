WITH notices AS (
    SELECT DISTINCT chat_id, sent_at, update_id, member_status <> 'member' AS blocked
    FROM update_log
    WHERE kind = 'my_chat_member' AND chat_id IS NOT NULL AND sent_at IS NOT NULL
        AND member_status IN ('member', 'kicked', 'left')
), changes AS (
    FROM notices
    QUALIFY blocked
        IS DISTINCT FROM lag(blocked) OVER (PARTITION BY chat_id ORDER BY sent_at, update_id)
)
SELECT chat_id, row_number() OVER in_order AS period_no, blocked, sent_at AS valid_from,
    lead(sent_at) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY chat_id ORDER BY sent_at, update_id)
