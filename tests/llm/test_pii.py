"""Tests for reversible, format-preserving pseudonymization. All PII and keys are synthetic."""

import re
from contextlib import suppress
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address
from itertools import product

from pyspark.sql.functions import col, length, lit

from casewire.llm import plans
from casewire.llm.feistel import KEY_PATTERN, FeistelCipher
from casewire.llm.pii import pseudonymize, depseudonymize, pseudonymize_text
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    generate_prose,
    read_sample_rows,
)
from tests.support import (
    evaluate,
    make_df,
    sort_records,
    physical_plan,
    rows,
    session_settings,
)

KEY = "made-up key"


def passes_luhn(value):
    digits = [int(digit) for digit in reversed(re.findall(r"\d", value))]
    return sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits)) % 10 == 0


def passes_mod_97(value):
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


VALID_PII_CHECKS = {
    "4111111111111111": lambda value: value[:2] == "41" and passes_luhn(value),
    "3782-822463-10005": passes_luhn,
    "DE89 3704 0044 0532 0130 00": passes_mod_97,
    "GB82WEST12345698765432": lambda value: "WEST" in value and passes_mod_97(value),
    "078-05-1120": re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}").fullmatch,
    "203.0.113.27": IPv4Address,
    "1984-02-29": date.fromisoformat,
    "29.02.1984": lambda value: datetime.strptime(value, "%d.%m.%Y"),
    "02-29-1984": lambda value: datetime.strptime(value, "%m-%d-%Y"),
    "202 555 0143": bool,
    "+1 (202) 555-0143": lambda value: value.startswith("+1 "),
    "+44 20 7946 0958": lambda value: value.startswith("+44 "),
    "Ann.Lee+7@mail3.example.com": lambda value: value.endswith(".com"),
}
INVALID_PII = """
    4111111111111112 DE88370400440532013000 666-05-1120 078-00-1120 256.1.1.1 01.2.3.4 1.2.3.4.5
    1983-02-29 1850-01-01 13/13/2020 2.0 12345 ab4111111111111111cd 3.4111111111111111 a@b @home
"""


def pseudonymize_texts(spark, texts, key=KEY):
    return evaluate(
        spark, lambda text: pseudonymize_text(text, FeistelCipher(key)).text, texts
    )


def shape(value):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", value)))


def test_feistel_cipher_is_bijective_and_round_trips(spark):
    numerals = [list(digits) for digits in product(range(3), range(10), range(26))]
    radices = lit([3, 10, 26])

    def permute(cipher, values):
        return evaluate(
            spark, lambda v: cipher.permute(v, radices, "test"), values, "array<int>"
        )

    permuted = permute(FeistelCipher(KEY), numerals)
    assert (
        sorted(permuted) == numerals
        and sum(a == b for a, b in zip(permuted, numerals)) < 8
    )
    assert permute(FeistelCipher(KEY, inverse=True), permuted) == numerals


def test_replaces_only_valid_pii_and_preserves_format(spark):
    *pseudonyms, unchanged = pseudonymize_texts(spark, [*VALID_PII_CHECKS, INVALID_PII])
    assert unchanged == INVALID_PII
    with_other_key = pseudonymize_texts(spark, VALID_PII_CHECKS, "another made-up key")
    for (value, is_valid), new, other in zip(
        VALID_PII_CHECKS.items(), pseudonyms, with_other_key
    ):
        assert (
            len({value, new, other}) == 3
            and shape(new) == shape(value)
            and is_valid(new)
        )


def test_pseudonyms_are_consistent_across_formats(spark):
    texts = [
        "4111111111111111",
        "pay (4111 1111 1111 1111)!!",
        "202-555-0143",
        "+1 (202) 555 0143",
    ]
    texts += [
        "ann@example.org",
        "ANN@EXAMPLE.ORG",
        "1984-03-07",
        "March 7, 1984",
        "3/7/1984",
    ]
    actual = pseudonymize_texts(spark, texts)
    card, spaced_card, phone, intl_phone = (
        re.sub(r"\D", "", text) for text in actual[:4]
    )
    assert (
        card == spaced_card
        and "1" + phone == intl_phone
        and actual[4].upper() == actual[5]
    )
    date_formats = ("%Y-%m-%d", "%B %d, %Y", "%m/%d/%Y")
    assert len(set(map(datetime.strptime, actual[6:], date_formats))) == 1


def test_detects_pii_adjacent_to_words_or_numbers(spark):
    cases = [
        ("in 2020 {}", "4111 1111 1111 1111"),
        ("{} 2025", "2221 0000 0000 0009"),
        ("XY12 {}", "4111 1111 1111 1111"),
        ("123 456 {}", "4111 1111 1111 1111"),
        ("{} BANK", "BE68 5390 0754 7034"),
        ("{} 50 euros", "ES91 2100 0418 4502 0005 1332"),
        ("{} NOW", "MU17 BOMM 0101 1010 3030 0200 000M UR"),
    ]
    values = [value for _, value in cases]
    actual = pseudonymize_texts(
        spark, values + [template.format(value) for template, value in cases]
    )
    for (template, value), standalone, embedded in zip(
        cases, actual, actual[len(cases) :]
    ):
        assert standalone != value and embedded == template.format(standalone)


def test_date_pseudonyms_match_across_formats_and_round_trip(spark):
    def parse_date(text):
        for fmt in (
            "%Y-%m-%d",
            "%m/%d/%Y",
            "%m-%d-%Y",
            "%d %B %Y",
            "%B %d, %Y",
            *date_formats,
        ):
            with suppress(ValueError):
                return datetime.strptime(text, fmt).date()
        raise AssertionError(f"{text} is no date")

    date_formats = ("%Y-%m-%d", "%d/%m/%Y", "%d-%m-%Y", "%d %b %Y", "%b %d, %Y")
    days = [date(1984, month, day) for month in range(1, 13) for day in range(13, 29)]
    texts = [
        (n, "; ".join(map(day.strftime, date_formats))) for n, day in enumerate(days)
    ]
    result = pseudonymize(make_corpus(spark, texts), KEY)
    for n, pseudonymized, restored in rows(
        result, "doc_id", "text", depseudonymize(col("text"), KEY)
    ):
        [pseudonym] = set(map(parse_date, pseudonymized.split("; ")))
        assert pseudonym != days[n] and set(map(parse_date, restored.split("; "))) == {
            days[n]
        }


def test_date_pseudonymization_is_a_permutation(spark):
    days = [str(date(1900, 1, 1) + timedelta(n)) for n in range(73_049)]
    texts = [" ".join(days[offset::8]) for offset in range(8)]
    assert sorted(" ".join(pseudonymize_texts(spark, texts)).split()) == days


def test_adjacent_pii_values_are_replaced_and_round_trip(spark):
    text = f"{generate_prose(1, 50_000)} {' '.join(VALID_PII_CHECKS)}, 2020-05-17T10:00 {INVALID_PII}"
    docs = make_df(
        spark, "text string, n_chars bigint", [(text, len(text)), ("4 May 2001", 10)]
    )
    result = pseudonymize(docs, KEY, count_as="n")
    length_matches = col("n_chars") == length("text")
    actual = rows(result, "n", length_matches, depseudonymize(col("text"), KEY), "text")
    assert [row[:3] for row in actual] == [
        (1, True, "4 May 2001"),
        (len(VALID_PII_CHECKS) + 1, True, text),
    ]
    assert not any(
        value in actual[1][3].removesuffix(INVALID_PII) for value in VALID_PII_CHECKS
    )


def test_rows_without_pii_are_unchanged(spark):
    docs = make_corpus(spark, EDGE_CASE_ROWS, clashing=True)
    assert rows(pseudonymize(docs, KEY)) == rows(docs)
    assert rows(pseudonymize(make_corpus(spark, []), KEY)) == []


def test_pseudonymizes_sample_without_python_udfs_or_shuffle(spark, sample_dir):
    settings = {
        "spark.sql.redaction.string.regex": KEY_PATTERN,
        plans.PSEUDONYM_KEY_CONF: KEY,
    }
    with session_settings(spark, settings):
        result = plans.pseudonymized_documents(spark, sample_dir)
        assert not re.search(
            f"Python|Arrow|Exchange|{KEY_PATTERN}", physical_plan(result)
        )
    before = sort_records(read_sample_rows(sample_dir))
    after = rows(result, "doc_id", depseudonymize(col("text"), KEY), "text")
    assert [row[:2] for row in after] == before
    pii_pattern = re.compile(r"\S+@\S+|\+1 \(\d+\) \d+-\d+|(?:\d+\.){3}\d+")
    pii_matches = [
        (value, new) for _, old, new in after for value in pii_pattern.findall(old)
    ]
    assert len(pii_matches) > 50 and not any(value in new for value, new in pii_matches)
