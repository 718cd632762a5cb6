SELECT poll_id, polled_at, body FROM poll_responses
