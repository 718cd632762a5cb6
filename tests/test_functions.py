import csv
import io
import statistics
from datetime import date, datetime
from urllib.parse import urlencode

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, lit

from casewire.functions import dates, numbers, text
from tests.support import evaluate

few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)
tricky_text = st.text('a ,"➨#\r\n😀')


def assert_evaluates_to(spark, expression, cases, input_type="string"):
    assert dict(zip(cases, evaluate(spark, expression, cases, input_type))) == cases


def test_file_names_are_month_first_and_label_is_day_first(spark):
    cases = {
        date(2021, 3, 5): ["03-04-2021.csv", "03-03-2021.csv", "04-03-2021"],
        date(2021, 1, 2): ["01-01-2021.csv", "12-31-2020.csv", "01-01-2021"],
        date(2024, 3, 1): ["02-29-2024.csv", "02-28-2024.csv", "29-02-2024"],
    }
    assert_evaluates_to(
        spark,
        lambda day: array(*dates.report_date_columns(day).values()),
        cases,
        "date",
    )


def test_file_date_requires_valid_date_and_full_basename_match(spark):
    cases = {
        "a/b/03-04-2021.csv": date(2021, 3, 4),
        "02-29-2024.csv": date(2024, 2, 29),
    }
    invalid = [
        "02-29-2021.csv",
        "19-01-2021.csv",
        "3-4-2021.csv",
        "03-04-2021.csv.tmp",
        "2021-03-04",
    ]
    invalid += [
        "x03-04-2021.csv",
        "03-04-2021.csv/x",
        "03-04-2021.csv\n",
        "03-04-2021.CSV",
        None,
    ]
    assert_evaluates_to(spark, dates.file_date, cases | dict.fromkeys(invalid))


def test_last_update_formats(spark):
    cases = {
        "2021-03-04 21:05:09": datetime(2021, 3, 4, 21, 5, 9),
        "2021-03-04T21:05:09": datetime(2021, 3, 4, 21, 5, 9),
        "3/4/21 1:05": datetime(2021, 3, 4, 1, 5),
        "12/31/99 23:59": datetime(2099, 12, 31, 23, 59),
    }
    invalid = [
        "2021-03-04",
        "2021-03-04 21:05:60",
        "2021-03-04T21:05:09Z",
        "13/1/21 0:00",
        "",
        None,
    ]
    assert_evaluates_to(spark, dates.parse_last_update, cases | dict.fromkeys(invalid))


def test_parse_count_accepts_only_64_bit_integers(spark):
    cases = {"42": 42, "42.00": 42, "-0": 0, "007": 7, str(2**63 - 1) + ".0": 2**63 - 1}
    invalid = [str(2**63), "4.5", "4.", "1e3", "+4", " 4", "4\n", "٤", "NA", ""]
    assert_evaluates_to(spark, numbers.parse_count, cases | dict.fromkeys(invalid))


def test_parse_id_rejects_decimals(spark):
    assert_evaluates_to(
        spark, numbers.parse_id, {"-404": -404, "404.0": None, str(-(2**63)): -(2**63)}
    )


def test_array_median(spark):
    arrays = [[3, 1, 2], [4, 1, 2, 7], [2**62, 2**62], [-1]]
    medians = evaluate(spark, numbers.array_median, [*arrays, []], "array<bigint>")
    assert medians == [*map(statistics.median, arrays), None]


def test_bot_commands(spark):
    cases = {
        "/TOP@bot 5": "top",
        "/a_1-b": "a_1",
        " /top": None,
        "/": None,
        "/ñ": None,
        None: None,
    }
    assert_evaluates_to(spark, text.bot_command, cases)


@few_examples
@given(st.lists(tricky_text, min_size=20))
@example(["a➨b", 'a"b', "#x", " padded ", "a,b", ""])
def test_delimited_lines_match_csv_quoting_and_round_trip(spark, names):
    def format_csv_line(name):
        buffer = io.StringIO()
        csv.writer(buffer, delimiter="➨").writerow([name, -5])
        return buffer.getvalue().removesuffix("\r\n")

    lines = evaluate(
        spark, lambda name: text.format_delimited_line([name, lit(-5)]), names
    )
    assert lines == list(map(format_csv_line, names))
    assert evaluate(spark, text.delimited_records, ["\n".join(lines) + "\n"]) == [lines]


@few_examples
@given(st.lists(st.text(), min_size=20))
@example(["a b*~➨", "%7E", "+&=/"])
def test_encode_query_matches_urllib(spark, texts):
    encoded = evaluate(
        spark, lambda t: text.encode_query({"chat_id": lit(-7), "text": t}), texts
    )
    assert encoded == [urlencode({"chat_id": -7, "text": value}) for value in texts]
