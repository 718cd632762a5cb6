"""Edge-case tests for plans, using small synthetic inputs and hand-calculated expected results."""

import json
import math
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pytest import approx

from casewire.plans import areas, audience, delivery, reports, snapshots, steps
from tests.golden import HEADER
from tests.support import rows, write_data_folder


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a plan on input tables and collects selected columns as sorted rows."""

    def run_plan(plan, columns, **tables):
        return rows(plan(spark, write_data_folder(tmp_path, tables)), *columns.split())

    return run_plan


def march_date(day):
    """Return a date where day 1 is Monday, 1 March 2021; out-of-range days roll into other months."""
    return date(2021, 2, 28) + timedelta(day)


def march_timestamp(day, hour=12, **timedelta_kwargs):
    return datetime(2021, 2, 28, hour) + timedelta(day, **timedelta_kwargs)


def make_snapshot(day, confirmed, key="a", country="A", **extra_fields):
    key_fields = {
        "report_date": march_date(day),
        "country_region": country,
        "combined_key": key,
    }
    return {**key_fields, "confirmed": confirmed, **extra_fields}


def make_snapshot_series(totals, key="a", country="A"):
    """Build daily snapshots for one area starting on 1 March, skipping days whose total is None."""
    daily_totals = enumerate(totals, start=1)
    return [
        make_snapshot(day, total, key, country)
        for day, total in daily_totals
        if total is not None
    ]


def make_message(update_id, chat_id, sent_at, text="hello", kind="message"):
    return dict(
        update_id=update_id, kind=kind, chat_id=chat_id, sent_at=sent_at, text=text
    )


def make_poll_response(poll_id, polled_at, *chat_ids):
    updates = [{"message": {"chat": {"id": chat_id}}} for chat_id in chat_ids]
    return poll_id, polled_at, json.dumps({"result": updates})


def make_landing_rows(day, *lines):
    return [
        (f"in/{march_date(day):%m-%d-%Y}.csv", *indexed_line)
        for indexed_line in enumerate([HEADER, *lines])
    ]


FEED = {
    "poll_responses": [
        make_poll_response(1, march_timestamp(6), 7, "404", 5),
        make_poll_response(2, march_timestamp(5), "junk", 404, -9, 404),
    ],
    "subscribers": [(5,), (5,), (None,), (6,)],
}


def test_selects_two_days_before_run_date(run):
    history = make_snapshot_series([10, 20, 30, 40, 50])
    actual = run(
        steps.select_report_days, "report_date confirmed", case_snapshots=history
    )
    assert actual == [(march_date(3), 30), (march_date(4), 40)]


def test_stored_null_id_does_not_exclude_new_subscribers(run):
    assert run(steps.new_subscribers, "chat_id", **FEED) == [(-9,), (7,), (404,)]


def test_recipients_preserve_stored_duplicates_and_deduplicate_new_ids(run):
    assert run(steps.all_recipients, "chat_id", **FEED) == list(
        zip([-9, 5, 5, 6, 7, 404])
    )


def test_first_seen_orders_by_time_then_poll_id_and_counts_skipped_entries(run):
    first_seen = run(steps.distinct_first_seen, "chat_id poll_id pos", **FEED)
    assert first_seen == [(-9, 2, 2), (5, 1, 2), (7, 1, 0), (404, 2, 1)]
    arrivals = run(audience.chats_first_seen, "arrival_no chat_id is_new", **FEED)
    assert arrivals == [(0, 404, True), (1, -9, True), (2, 7, True), (3, 5, False)]


def test_flatten_ids_counts_every_id_occurrence(run):
    updates = [
        dict(update_id=1, kind="message", chat_id=5, sender_id=5, migrate_to_chat_id=-8)
    ] * 2
    actual = run(
        audience.flatten_ids,
        "chat_id registry_cells log_cells",
        update_log=updates,
        **FEED,
    )
    assert actual == [(-8, 0, 2), (5, 2, 4), (6, 1, 0)]


def test_stale_period_requires_seven_consecutive_days(run):
    history = make_snapshot_series([1] * 6 + [0] * 7) + make_snapshot_series(
        [5] * 7 + [None] + [5] * 5, "b"
    )
    columns = "combined_key first_date last_date day_count confirmed ongoing"
    assert run(areas.stale_areas, columns, case_snapshots=history) == [
        ("a", march_date(7), march_date(13), 7, 0, True),
        ("b", march_date(1), march_date(7), 7, 5, False),
    ]


def test_forward_fills_gaps_only_between_non_null_counts(run):
    history = [
        make_snapshot(1, None),
        make_snapshot(2, 5),
        make_snapshot(2, 4),
        make_snapshot(5, 3),
        make_snapshot(6, None),
    ]
    actual = run(
        areas.fill_series_gaps, "report_date confirmed age_days", case_snapshots=history
    )
    assert actual == [
        (march_date(2), 5, 0),
        (march_date(3), 5, 1),
        (march_date(4), 5, 2),
        (march_date(5), 3, 0),
    ]


def test_downward_revision_caps_earlier_running_totals(run):
    columns = "report_date repaired new_cases"
    history = make_snapshot_series([5, 9, None, 7, 12])
    assert run(areas.repair_running_totals, columns, case_snapshots=history) == [
        (march_date(1), 5, None),
        (march_date(2), 7, 2),
        (march_date(4), 7, 0),
        (march_date(5), 12, 5),
    ]


def test_spike_requires_fifty_cases_and_more_than_five_times_seven_day_baseline(run):
    def make_growth_series(key, daily_growth, n_days, final_growth):
        return make_snapshot_series(
            [
                *range(0, daily_growth * n_days + 1, daily_growth),
                daily_growth * n_days + final_growth,
            ],
            key,
        )

    history = make_growth_series("five times", 10, 7, 50) + make_growth_series(
        "beyond", 10, 7, 51
    )
    history += make_growth_series("fifty", 1, 7, 50) + make_growth_series(
        "fewer", 1, 7, 49
    )
    history += make_growth_series("short", 1, 6, 500) + make_growth_series(
        "fall", 1, 1, -1
    )
    columns = "combined_key kind growth baseline"
    assert run(areas.growth_spikes, columns, case_snapshots=history) == [
        ("beyond", "spike", 51, 10),
        ("fall", "drop", -1, None),
        ("fifty", "spike", 50, 1),
    ]


def test_rolling_mean_spans_seven_calendar_days_and_skips_missing_days(run):
    assert run(
        areas.area_rolling_trend,
        "report_date days_counted mean_growth mean_per_100k",
        case_snapshots=make_snapshot_series(
            [0, 10, None, None, None, None, 20, 22, 18]
        ),
        areas=[{"combined_key": "a", "population": 50_000}],
    ) == [
        (march_date(2), 1, 10, approx(20)),
        (march_date(8), 2, 6, approx(12)),
        (march_date(9), 2, -1, approx(-2)),
    ]


def test_smoothing_skips_missing_days(run):
    history = make_snapshot_series([0, 10, 30, None, 100, 100])
    actual = run(
        areas.smooth_area_growth, "report_date smoothed trend", case_snapshots=history
    )
    assert [row[1:] for row in actual] == [
        (10, 0),
        approx((13, 0.3)),
        approx((9.31, -0.099)),
    ]


def test_top_areas_keeps_three_but_computes_share_over_all_areas(run):
    growth_by_area = {"d": 2, "c": 2, "b": 2, "Z": 2, "a": 12}
    history = [
        row
        for key, growth in growth_by_area.items()
        for row in make_snapshot_series([0, growth], key)
    ]
    columns = "country_region position combined_key share_percent"
    history += make_snapshot_series([4, 4], "e", "B")
    actual = run(areas.top_areas_per_country, columns, case_snapshots=history)
    assert actual == [
        ("A", 0, "a", 60),
        ("A", 1, "Z", 10),
        ("A", 2, "b", 10),
        ("B", 0, "e", None),
    ]


def test_growth_rate_requires_three_positive_totals_in_same_week(run):
    history = make_snapshot_series(
        [0, 2, 4, None, 16, None, None, 50, 60]
    ) + make_snapshot_series([7, 7, 7], "b")
    columns = "combined_key week_start points daily_rate doubling_days"
    assert run(areas.fit_growth_rates, columns, case_snapshots=history) == [
        ("a", march_date(1), 3, approx(math.log(2)), approx(1)),
        ("b", march_date(1), 3, approx(0), None),
    ]


def test_lag_correlation_requires_fourteen_pairs(run):
    # The only new case is on the fifth day, and the only death two days later.
    history = [
        make_snapshot(day, int(day >= 5), deaths=int(day >= 7)) for day in range(1, 18)
    ]
    actual = run(
        areas.death_lag_correlation,
        "lag_days pairs correlation",
        case_snapshots=history,
    )
    assert actual == [
        (0, 16, approx(-1 / 15)),
        (1, 15, approx(-1 / 14)),
        (2, 14, approx(1)),
    ]


def test_missing_day_blocks_two_runs(run):
    history = [
        *make_snapshot_series([1, 2, None, 4]),
        make_snapshot(2, None, country=None),
    ]
    columns = (
        "run_date current_file previous_file label current_rows previous_rows ready"
    )
    assert run(reports.run_calendar, columns, case_snapshots=history) == [
        (march_date(2), "03-01-2021.csv", "02-28-2021.csv", "01-03-2021", 1, 0, False),
        (march_date(3), "03-02-2021.csv", "03-01-2021.csv", "02-03-2021", 2, 1, True),
        (march_date(4), "03-03-2021.csv", "03-02-2021.csv", "03-03-2021", 0, 2, False),
        (march_date(5), "03-04-2021.csv", "03-03-2021.csv", "04-03-2021", 1, 0, False),
    ]


def test_country_aliases_are_counted_once_under_canonical_name(run):
    name_variants = [(1, 10, "Old"), (2, 7, " OLD "), (2, 8, "New"), (2, 1, " other")]
    assert run(
        reports.renamed_country_growth,
        "report_date country confirmed spellings growth",
        case_snapshots=[
            make_snapshot(day, total, country=name)
            for day, total, name in name_variants
        ],
        countries=[("Old", "New"), ("old", "Newer"), ("New", "New")],
    ) == [
        (march_date(1), "New", 10, 1, None),
        (march_date(2), " other", 1, 1, None),
        (march_date(2), "New", 15, 2, 5),
    ]


def test_incidence_leaderboard_breaks_ties_by_name_and_requires_population(run):
    growth_by_country = {"A": 30, "B": 1, "C": 2, "D": 99}
    populations = [
        ("A", 1000),
        ("A", 2000),
        ("A", -5),
        ("B", 100),
        ("C", 100),
        ("D", 0),
    ]
    assert run(
        reports.incidence_leaderboard,
        "position country_region population per_100k",
        case_snapshots=[
            row
            for country, growth in growth_by_country.items()
            for row in make_snapshot_series([0, growth], country, country)
        ],
        areas=[
            {"country_region": country, "population": population}
            for country, population in populations
        ],
    ) == [
        (0, "C", 100, approx(2000)),
        (1, "A", 3000, approx(1000)),
        (2, "B", 100, approx(1000)),
    ]


def test_leaderboard_tracks_previous_rank_outside_top_ten(run):
    history = [
        row
        for country in "ABCDEFGHIJ"
        for row in make_snapshot_series([0, 5, 10], country, country)
    ]
    history += make_snapshot_series([0, 1, 100], "K", "K")
    columns = "report_date position country_region previous_position streak_days"
    actual = run(reports.leaderboard_movement, columns, case_snapshots=history)
    assert actual[9:12] == [
        (march_date(2), 9, "J", None, 1),
        (march_date(3), 0, "K", 10, 1),
        (march_date(3), 1, "A", 0, 2),
    ]
    assert actual[19:] == [(march_date(3), 9, "I", 8, 2)]


def test_weekly_report_uses_last_reported_day_and_compares_only_consecutive_weeks(run):
    totals_by_day = {1: 1, 7: 10, 8: 14, 21: 24, 29: 50}
    history = [make_snapshot(day, total) for day, total in totals_by_day.items()]
    columns = "week_start days_reported closing_date confirmed_add growth_factor"
    assert run(reports.weekly_country_report, columns, case_snapshots=history) == [
        (march_date(1), 2, march_date(7), None, None),
        (march_date(8), 1, march_date(8), 4, None),
        (march_date(15), 1, march_date(21), 10, 2.5),
        (march_date(29), 1, march_date(29), None, None),
    ]


def test_each_grain_sums_to_world_total(run):
    history = [
        make_snapshot(1, 30, province_state="P", deaths=3),
        make_snapshot(1, 10, deaths=7),
    ]
    history += [make_snapshot(1, None, country="B"), make_snapshot(1, 99, country=None)]
    assert run(
        reports.geography_totals,
        "grain continent country_region province_state confirmed case_fatality_ratio",
        case_snapshots=history,
        countries=[("A", "A", "North")],
    ) == [
        ("continent", "North", "", "", 40, 25),
        ("continent", "Unknown", "", "", 0, None),
        ("country", "North", "A", "", 40, 25),
        ("country", "Unknown", "B", "", 0, None),
        ("province", "North", "A", "P", 30, 10),
        ("province", "North", "A", "Unknown", 10, 70),
        ("province", "Unknown", "B", "Unknown", 0, None),
        ("world", "", "", "", 40, 25),
    ]


def test_restatements_include_only_dates_both_stored_and_landed(run):
    def make_csv_line(key, confirmed):
        return f"A,{confirmed},,,,,,,,,,{key}"

    reissued_rows = make_landing_rows(
        1, make_csv_line("same", 1), make_csv_line("blank", ""), make_csv_line("new", 3)
    )
    assert run(
        snapshots.snapshot_restatements,
        "combined_key change_type stored_confirmed landed_confirmed",
        case_snapshots=[
            make_snapshot(1, 1, "same"),
            make_snapshot(1, 0, "blank"),
            *make_snapshot_series([4, 5], "gone"),
        ],
        snapshot_lines=reissued_rows + make_landing_rows(3, make_csv_line("later", 9)),
    ) == [
        ("blank", "changed", 0, None),
        ("gone", "removed", 4, None),
        ("new", "added", None, 3),
    ]


def test_reissued_snapshot_corrects_two_reports_and_late_snapshot_adds_two(run):
    actual = run(
        snapshots.report_corrections,
        "report_date old_text new_text",
        case_snapshots=make_snapshot_series([10, 20, 30, 40, None, 60]),
        snapshot_lines=make_landing_rows(2, "A,25")
        + make_landing_rows(4, "A,40")
        + make_landing_rows(5, "A,48"),
    )
    assert [
        (day, old_text and old_text.split()[-1], new_text.split()[-1])
        for day, old_text, new_text in actual
    ] == [
        (march_date(2), "A➨10", "A➨15"),
        (march_date(3), "A➨10", "A➨5"),
        (march_date(5), None, "A➨8"),
        (march_date(6), None, "A➨12"),
    ]


def test_quality_profile_counts_row_under_each_failed_check(run):
    history = [
        make_snapshot(1, 5, deaths=5, recovered=0, active=0),
        make_snapshot(1, 5, deaths=6, recovered=0, active=-1),
        make_snapshot(1, 5, "unlisted", deaths=1, recovered=1, active=4),
        make_snapshot(1, None, None, None, deaths=-1),
    ]
    columns = """row_count no_country missing_count negative_count deaths_over_confirmed
        active_mismatch unknown_area surplus_rows"""
    actual = run(
        snapshots.snapshot_quality_profile,
        columns,
        case_snapshots=history,
        areas=[("a",)],
    )
    assert actual == [(4, 1, 1, 2, 1, 1, 2, 1)]


def test_growth_splits_into_continuing_entered_departed_and_remainder(run):
    history = (
        make_snapshot_series([10, 13])
        + make_snapshot_series([7], "left")
        + make_snapshot_series([None, 20], "joined")
    )
    history += [make_snapshot(2, 12), make_snapshot(2, 100, None)]
    columns = "growth continuing entered departed remainder"
    actual = run(snapshots.growth_attribution, columns, case_snapshots=history)
    assert actual == [(128, 3, 20, 7, 112)]


def test_deduplication_keeps_latest_update_and_breaks_ties_by_highest_count(run):
    versions = [
        (9, "2021-03-01 21:04:59"),
        (1, "3/1/21 21:05"),
        (2, "2021-03-01T21:05:00"),
    ]
    history = [
        make_snapshot(1, confirmed, last_update=timestamp)
        for confirmed, timestamp in [*versions, (99, "2/30/21 0:00")]
    ]
    actual = run(
        snapshots.dedupe_snapshots,
        "updated_at confirmed copies",
        case_snapshots=history,
    )
    assert actual == [(datetime(2021, 3, 1, 21, 5), 2, 4)]


def test_chat_counts_as_new_on_date_of_earliest_message(run):
    midnight = march_timestamp(2, 0)
    updates = [make_message(9, 5, midnight - timedelta(seconds=1))] * 2
    updates += [
        make_message(1, 5, midnight),
        make_message(2, 7, midnight),
        make_message(3, 7, midnight),
    ]
    updates += [
        make_message(4, 8, midnight, kind="edited_message"),
        make_message(5, 8, None),
    ]
    columns = (
        "activity_date messages active_chats new_chats unregistered_chats total_chats"
    )
    actual = run(audience.audience_growth, columns, update_log=updates, **FEED)
    assert actual == [(march_date(1), 1, 1, 1, 0, 1), (march_date(2), 3, 2, 1, 1, 2)]


def test_cohort_weeks_start_on_monday(run):
    chat_activity = [(1, 7), (1, 8), (1, 9), (2, 1), (2, 22), (3, 8)]
    updates = [
        make_message(update_id, chat_id, march_timestamp(day))
        for update_id, (chat_id, day) in enumerate(chat_activity)
    ]
    columns = "cohort_week weeks_since active_chats cohort_size retention"
    assert run(audience.chat_retention_cohorts, columns, update_log=updates) == [
        (march_date(1), 0, 2, 2, 1),
        (march_date(1), 1, 1, 2, 0.5),
        (march_date(1), 3, 1, 2, 0.5),
        (march_date(8), 0, 1, 1, 1),
    ]


def test_parses_command_as_word_characters_after_leading_slash(run):
    texts = ["/TOP@x 5", "/top", "/top", "/top_10é", " /top", "/", "/é", None]
    updates = [
        make_message(update_id, update_id % 2, march_timestamp(1), text)
        for update_id, text in enumerate(texts)
    ] * 2
    actual = run(audience.bot_command_usage, "command uses chats", update_log=updates)
    assert actual == [("top", 3, 2), ("top_10", 1, 1)]


def test_digest_uses_latest_request_per_subscriber(run):
    requests = [
        (5, "/country B"),
        (5, "/country  A "),
        (5, "/Country B"),
        (6, "/country a"),
    ]
    requests.append((7, "/country A"))
    updates = [
        make_message(update_id, chat_id, None, text)
        for update_id, (chat_id, text) in enumerate(requests)
    ]
    assert run(
        delivery.country_digest_fan_out,
        "report_date chat_id country confirmed_add deaths_add",
        case_snapshots=make_snapshot_series([None, None, 10, 14]),
        update_log=updates,
        **FEED,
    ) == [(march_date(4), 5, "A", 4, 0), (march_date(4), 6, "a", None, None)]


def test_sends_are_rate_limited_to_thirty_per_second(run):
    outbox = [
        (march_date(day), chat_id, "hi")
        for day, n_chats in ((1, 30), (2, 31))
        for chat_id in range(n_chats)
    ] * 2
    assert Counter(
        run(delivery.schedule_sends, "report_date send_at", outbox=outbox)
    ) == {
        (march_date(1), datetime(2021, 3, 2, 5, 55, 0)): 30,
        (march_date(2), datetime(2021, 3, 3, 5, 55, 0)): 30,
        (march_date(2), datetime(2021, 3, 3, 5, 55, 1)): 1,
    }


def test_duplicate_log_row_is_not_counted_as_redelivery(run):
    chat_statuses = [(1, 500), (1, 200), (2, 200), (2, 200), (3, None), (9, 200)]
    attempts = [
        (attempt_id, march_date(1), chat_id, march_timestamp(2), status)
        for attempt_id, (chat_id, status) in enumerate(chat_statuses)
    ]
    assert run(
        delivery.delivery_reconciliation,
        "queued delivered delivered_again failed untried unqueued",
        outbox=[(march_date(1), chat_id, "hi") for chat_id in (1, 2, 3, 4, 4)],
        send_attempts=attempts * 2,
    ) == [(4, 2, 1, 1, 1, 1)]


def test_counts_replies_within_inclusive_24_hour_window_after_latest_delivery(run):
    attempts = [
        (1, march_date(1), 5, march_timestamp(2), 200),
        (2, march_date(1), 6, march_timestamp(2), 403),
    ]
    attempts += [(3, march_date(3), 5, march_timestamp(4), 200)]
    message_times = [
        march_timestamp(2, seconds=-1),
        march_timestamp(2),
        march_timestamp(3),
        march_timestamp(3, microseconds=1),
    ]
    assert run(
        delivery.report_replies,
        "report_date reached_chats replies replying_chats mean_delay_seconds",
        send_attempts=attempts,
        update_log=[
            make_message(9, 6, march_timestamp(2)),
            *(
                make_message(update_id, 5, sent_at)
                for update_id, sent_at in enumerate(message_times)
            ),
        ],
    ) == [(march_date(1), 1, 2, 1, 43_200), (march_date(3), 1, 0, 0, None)]
