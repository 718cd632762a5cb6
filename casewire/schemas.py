"""Explicit schemas for the tables that the jobs read and write. Schemas are never inferred."""

COUNTS = ("confirmed", "deaths", "recovered", "active")

CASE_SNAPSHOTS = """
    report_date date, fips string, admin2 string, province_state string, country_region string,
    last_update string, lat double, long_ double,
    confirmed bigint, deaths bigint, recovered bigint, active bigint,
    combined_key string, incident_rate double, case_fatality_ratio double
"""
SNAPSHOT_LINES = "file_path string, line_no bigint, line_text string"
AREAS = """
    combined_key string, admin2 string, province_state string, country_region string,
    lat double, long_ double, population bigint
"""
COUNTRIES = "country_region string, current_name string, continent string"
POLL_RESPONSES = "poll_id bigint, polled_at timestamp_ntz, body string"
SUBSCRIBERS = "chat_id bigint"
UPDATE_LOG = """
    update_id bigint, kind string, chat_id bigint, chat_type string, sender_id bigint,
    language_code string, sent_at timestamp_ntz, text string, member_status string,
    migrate_to_chat_id bigint
"""
OUTBOX = "report_date date, chat_id bigint, text string"
SEND_ATTEMPTS = """
    attempt_id bigint, report_date date, chat_id bigint, sent_at timestamp_ntz,
    http_status int, latency_ms int, error_text string
"""

INGESTED_SNAPSHOTS = "file_path string," + CASE_SNAPSHOTS
CLEAN_SNAPSHOTS = """
    report_date date, combined_key string, updated_at timestamp_ntz,
    confirmed bigint, deaths bigint, recovered bigint, active bigint, copies bigint
"""
AREA_LATEST = """
    combined_key string, first_date date, report_date date,
    confirmed bigint, deaths bigint, recovered bigint, active bigint
"""
COUNTRY_GROWTH = "report_date date, country_region string, growth bigint"
CHAT_MESSAGES = """
    poll_id bigint, polled_at timestamp_ntz, pos bigint, chat_id bigint, update_id bigint,
    text string
"""
REPORTS = "report_date date, text string"
DIGESTS = """
    report_date date, chat_id bigint, country string, confirmed_add bigint, deaths_add bigint
"""
REJECTS = "source string, reason string, payload string, copies bigint"
FEED_FILES = "file string, bytes bigint"
