SELECT * FROM $sync_subscribers
