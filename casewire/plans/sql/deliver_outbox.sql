SELECT DISTINCT * FROM $encode_query
