"""Format-preserving pseudonymization of PII using built-in Spark expressions.

Each candidate that passes validation is mapped to a valid value of the same format by a permutation
under a secret key. Equal values therefore get equal pseudonyms across documents and runs regardless
of punctuation, distinct values never collide, and anyone with the key can reverse the mapping. No
lookup table is stored and no shuffle is needed.

| Type | Validation | Preserved |
| --- | --- | --- |
| `email` | syntax | top-level domain, punctuation, case, and non-ASCII letters |
| `iban` | country-specific length, mod 97 | country and letters; check digits are recomputed |
| `card` | Luhn | two-digit network prefix; the check digit is recomputed |
| `ssn` | assigned ranges | the ranges |
| `ipv4` | octets up to 255 | number of digits in each octet |
| `date` | a valid date from 1900 to 2099 | date format |
| `phone` | North American or international format | country code |

A date such as 03/07/1984 or 03-07-1984 is parsed month first, unless its first number is above 12.
Its pseudonym is formatted so that the same rule parses it correctly.

Pseudonymization is not anonymization: value frequencies are preserved, and a format with few values
can be brute-forced by anyone who can have chosen texts processed under the same key.
"""

from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_max,
    array_min,
    array_repeat,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    dayofmonth,
    floor,
    format_string,
    lit,
    pmod,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    try_to_timestamp,
    when,
    zip_with,
)

from casewire.llm.corpus import let, get_temp_column_name
from casewire.llm.feistel import FeistelCipher

_MONTH_PATTERN = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_SHORT_MONTH_PATTERN = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
_DAY_ABOVE_12_PATTERN = r"(?:1[3-9]|[23]\d)"
# Date formats and their regex patterns. The first match takes precedence.
_DATE_FORMAT_PATTERNS = {
    "yyyy-MM-dd": r"\d{4}-\d\d-\d\d",
    "yyyy/MM/dd": r"\d{4}/\d\d/\d\d",
    "dd.MM.yyyy": r"\d\d\.\d\d\.\d{4}",
    "d.M.yyyy": r"\d\d?\.\d\d?\.\d{4}",
    "dd/MM/yyyy": rf"{_DAY_ABOVE_12_PATTERN}/\d\d/\d{{4}}",
    "d/M/yyyy": rf"{_DAY_ABOVE_12_PATTERN}/\d/\d{{4}}",
    "MM/dd/yyyy": r"\d\d/\d\d/\d{4}",
    "M/d/yyyy": r"\d\d?/\d\d?/\d{4}",
    "dd-MM-yyyy": rf"{_DAY_ABOVE_12_PATTERN}-\d\d-\d{{4}}",
    "MM-dd-yyyy": r"\d\d-\d\d-\d{4}",
    "d MMMM yyyy": rf"\d\d? {_MONTH_PATTERN} \d{{4}}",
    "MMMM d, yyyy": rf"{_MONTH_PATTERN} \d\d?, \d{{4}}",
    "d MMM yyyy": rf"\d\d? {_SHORT_MONTH_PATTERN} \d{{4}}",
    "MMM d, yyyy": rf"{_SHORT_MONTH_PATTERN} \d\d?, \d{{4}}",
}
# Countries that issue IBANs, keyed by IBAN length (ISO 13616).
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
# 1900 to 2099 spans 73,049 = 17 * 4,297 days, so a date is a two-digit mixed-radix number.
_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)
_DAY_RADICES = (17, 4297)
# The minimum value and the number of values for one-, two- and three-digit octets.
_OCTET_FIRSTS = (0, 10, 100)
_OCTET_COUNTS = (10, 90, 156)


class PiiType(NamedTuple):
    """A regex for PII candidates and a function returning their pseudonym, or null if invalid."""

    name: str
    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]


def _pseudonymize_email(value: Column, cipher: FeistelCipher) -> Column:
    alnum_before_tld = r"[A-Za-z0-9](?=.*\.)"

    def get_ascii_base(char: Column) -> Column:
        return (
            when(char <= "9", ord("0")).when(char <= "Z", ord("A")).otherwise(ord("a"))
        )

    def permute_chars(chars: Column) -> Column:
        digits = transform(chars, lambda char: F.ascii(char) - get_ascii_base(char))
        radices = transform(chars, lambda char: when(char <= "9", 10).otherwise(26))
        permuted = cipher.permute(digits, radices, "email")
        return zip_with(
            chars, permuted, lambda char, digit: F.char(get_ascii_base(char) + digit)
        )

    return _replace_matches(
        value,
        alnum_before_tld,
        let(_extract_matches(value, alnum_before_tld), permute_chars),
    )


def _pseudonymize_iban(value: Column, cipher: FeistelCipher) -> Column:
    def compute_mod97(account: Column, prefix: Column) -> Column:
        chars = _extract_matches(concat(account, prefix), "[A-Z0-9]")
        numbers = transform(chars, lambda char: conv(char, 36, 10).cast("int"))
        return aggregate(
            numbers,
            lit(0),
            lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97,
        )

    def build_iban(account: Column) -> Column:
        check_digits = 98 - compute_mod97(account, concat(country, lit("00")))
        return format_string("%s%02d%s", country, check_digits, account)

    country = substring(value, 1, 2)
    old_account = substr(value, lit(5))
    new_digits = _permute_digits(_extract_digits(old_account), 0, cipher, "iban")
    is_valid = compute_mod97(old_account, substring(value, 1, 4)) == 1
    return when(
        is_valid, let(_replace_matches(old_account, r"\d", new_digits), build_iban)
    )


def _pseudonymize_card(value: Column, cipher: FeistelCipher) -> Column:
    def append_check_digit(payload: Column) -> Column:
        weighted_digits = transform(
            reverse(payload), lambda digit, index: digit * (2 - index % 2)
        )
        digit_sums = transform(
            weighted_digits, lambda n: when(n > 9, n - 9).otherwise(n)
        )
        total = aggregate(digit_sums, lit(0), lambda acc, n: acc + n)
        return array_append(payload, pmod(-total, lit(10)))

    def permute_card_number(digits: Column) -> Column:
        payload = F.slice(digits, 1, size(digits) - 1)
        pseudonym = let(_permute_digits(payload, 2, cipher, "card"), append_check_digit)
        return when(
            append_check_digit(payload) == digits,
            _replace_matches(value, r"\d", pseudonym),
        )

    return let(_extract_digits(value), permute_card_number)


def _pseudonymize_ssn(value: Column, cipher: FeistelCipher) -> Column:
    def format_ssn(digits: Column) -> Column:
        new_area = digits[0] + when(digits[0] < 665, 1).otherwise(2)
        return format_string("%03d-%02d-%04d", new_area, digits[1] + 1, digits[2] + 1)

    area, group, serial = (split(value, "-")[index].cast("int") for index in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    digits = array(area - when(area < 666, 1).otherwise(2), group - 1, serial - 1)
    return when(
        is_valid, let(cipher.permute(digits, lit([898, 99, 9999]), "ssn"), format_ssn)
    )


def _pseudonymize_ipv4(value: Column, cipher: FeistelCipher) -> Column:
    def permute_octets(octets: Column) -> Column:
        def lookup_by_length(table: tuple[int, ...]) -> Column:
            return transform(
                octets, lambda octet: lit(list(table))[F.length(octet) - 1]
            )

        range_starts = lookup_by_length(_OCTET_FIRSTS)
        numbers = octets.cast("array<int>")
        offsets = zip_with(numbers, range_starts, lambda number, start: number - start)
        permuted = cipher.permute(offsets, lookup_by_length(_OCTET_COUNTS), "ipv4")
        pseudonym = zip_with(
            permuted, range_starts, lambda offset, start: offset + start
        )
        is_valid = (array_max(numbers) <= 255) & (array_min(offsets) >= 0)
        return when(is_valid, concat_ws(".", pseudonym.cast("array<string>")))

    return let(split(value, r"\."), permute_octets)


def _pseudonymize_date(value: Column, cipher: FeistelCipher) -> Column:
    def permute_date(date_format: Column) -> Column:
        parsed_date = try_to_timestamp(value, date_format).cast("date")
        radix = _DAY_RADICES[1]
        day_offset = datediff(parsed_date, lit(_FIRST_DAY))
        digits = array(floor(day_offset / radix), day_offset % radix)
        permuted = cipher.permute(digits, lit(list(_DAY_RADICES)), "date")
        new_date = date_add(
            lit(_FIRST_DAY), let(permuted, lambda p: p[0] * radix + p[1])
        )
        formatted = let(
            new_date, lambda date_value: _format_date(date_value, date_format)
        )
        return when(parsed_date.between(_FIRST_DAY, _LAST_DAY), formatted)

    format_matches = (
        when(value.rlike(f"^{pattern}$"), date_format)
        for date_format, pattern in _DATE_FORMAT_PATTERNS.items()
    )
    return let(coalesce(*format_matches), permute_date)


def _format_date(date_value: Column, date_format: Column) -> Column:
    """Format a date with `date_format`, putting the month first if it would be parsed that way."""
    month_first_format = regexp_replace(date_format, "^(d+)([/-])(M+)", "$3$2$1")
    output_format = when(dayofmonth(date_value) > 12, date_format).otherwise(
        month_first_format
    )
    return call_function("date_format", date_value, output_format)


def _pseudonymize_phone(value: Column, cipher: FeistelCipher) -> Column:
    # Country codes have at most three digits.
    prefix_length = (
        when(value.startswith("+1"), 1).when(value.startswith("+"), 3).otherwise(0)
    )
    return _replace_matches(
        value,
        r"\d",
        _permute_digits(_extract_digits(value), prefix_length, cipher, "phone"),
    )


def _build_number_pattern(*patterns: str) -> str:
    """Build a regex matching any of `patterns`, except within a longer word or dotted number."""
    return rf"(?<![A-Za-z0-9])(?<!\d\.)(?:{'|'.join(patterns)})(?:(?![A-Za-z0-9]|\.\d)|(?=T\d\d:))"


def _build_iban_pattern() -> str:
    """Build an IBAN regex using each country's exact length, to avoid matching into the next word."""
    patterns = (
        rf"(?:{'|'.join(countries.split())})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
    )
    return rf"(?=[A-Z]{{2}}\d\d)(?:{'|'.join(patterns)})"


# Card numbers in groups of four never start below 22, so skip such a group (e.g. a year) if four
# more follow it.
_GROUPED_CARD_PATTERN = r"(?!(?:[01]\d|2[01])\d\d(?:[ -]\d{4}){4})\d{4}(?:[ -]\d{4}){3}"

PII_TYPES = (
    PiiType(
        "email",
        r"(?<![\p{L}\w.%+-])[\p{L}\w.%+-]{1,256}+@(?:[\p{L}\d-]{1,63}\.){1,8}\p{L}{2,24}",
        _pseudonymize_email,
    ),
    PiiType("iban", _build_number_pattern(_build_iban_pattern()), _pseudonymize_iban),
    PiiType(
        "card",
        _build_number_pattern(
            r"\d{13,19}", _GROUPED_CARD_PATTERN, r"\d{4}[ -]\d{6}[ -]\d{4,5}"
        ),
        _pseudonymize_card,
    ),
    PiiType("ssn", _build_number_pattern(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn),
    PiiType(
        "ipv4", _build_number_pattern(r"\d{1,3}(?:\.\d{1,3}){3}"), _pseudonymize_ipv4
    ),
    PiiType(
        "date",
        _build_number_pattern(*_DATE_FORMAT_PATTERNS.values()),
        _pseudonymize_date,
    ),
    PiiType(
        "phone",
        _build_number_pattern(
            r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}",
            r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}(?:[.-]\d{4}| \d{4}(?! \d{4}))",
            r"\+[2-9](?:[ .()-]{0,2}\d){7,14}",
        ),
        _pseudonymize_phone,
    ),
)


def pseudonymize_text(
    text: Column, cipher: FeistelCipher, pii_types: Sequence[PiiType] = PII_TYPES
) -> Column:
    """Return a struct of the pseudonymized `text` and the replacement count, `n_pseudonyms`.

    Null text stays null, with a count of 0. The text is scanned left to right; if several candidates
    start at the same position, the first type in `pii_types` takes precedence.
    """
    combined_pattern = "|".join(pii_type.pattern for pii_type in pii_types)

    def pseudonymize_candidate(value: Column) -> Column:
        result = lit(None)
        for pii_type in reversed(pii_types):
            matches_type = value.rlike(f"^(?:{pii_type.pattern})$")
            result = when(matches_type, pii_type.pseudonym(value, cipher)).otherwise(
                result
            )
        return result

    def replace_candidates(candidates: Column) -> Column:
        def build_result(pseudonyms: Column) -> Column:
            n_pseudonyms = size(array_compact(pseudonyms))
            replacements = zip_with(
                pseudonyms, candidates, lambda new, old: coalesce(new, old)
            )
            new_text = when(
                n_pseudonyms > 0, _replace_matches(text, combined_pattern, replacements)
            ).otherwise(text)
            return struct(new_text.alias("text"), n_pseudonyms.alias("n_pseudonyms"))

        return let(transform(candidates, pseudonymize_candidate), build_result)

    # Every PII type contains a digit or "@", so prefilter on those: it is far cheaper than the full regex.
    empty_array = array().cast("array<string>")
    return let(
        when(text.rlike("[0-9@]"), _extract_matches(text, combined_pattern)).otherwise(
            empty_array
        ),
        replace_candidates,
    )


def pseudonymize(docs: DataFrame, key: str, count_as: str | None = None) -> DataFrame:
    """Pseudonymize the PII in `text` and update `n_chars` if that column exists.

    Invalid candidates, all other characters, and null or empty texts are left unchanged.
    `count_as` names an optional output column for the number of replacements.
    """
    temp_col = get_temp_column_name(docs, "rewritten")
    result = col(temp_col)
    updates = {
        "text": result.text,
        **({count_as: result.n_pseudonyms} if count_as else {}),
    }
    if "n_chars" in docs.columns:
        length_delta = coalesce(F.length(result.text) - F.length("text"), lit(0))
        updates["n_chars"] = col("n_chars") + length_delta
    pseudonymized_df = docs.withColumn(
        temp_col, pseudonymize_text(col("text"), FeistelCipher(key))
    )
    return pseudonymized_df.withColumns(updates).drop(temp_col)


def depseudonymize(text: Column, key: str) -> Column:
    """Reverse `pseudonymize`. Every value is restored, though dates may be formatted differently.

    Leading zeros, month abbreviation and day-first ordering may not be preserved.
    """
    return pseudonymize_text(text, FeistelCipher(key, inverse=True)).text


def _permute_digits(
    digits: Column, prefix_length: Column | int, cipher: FeistelCipher, domain: str
) -> Column:
    """Permute an array of digits, leaving the first `prefix_length` unchanged."""

    def permute_suffix(all_digits: Column) -> Column:
        suffix = F.slice(all_digits, prefix_length + 1, size(all_digits))
        permuted = cipher.permute(suffix, array_repeat(lit(10), size(suffix)), domain)
        return concat(F.slice(all_digits, 1, prefix_length), permuted)

    return let(digits, permute_suffix)


def _extract_matches(value: Column, pattern: str) -> Column:
    return regexp_extract_all(value, lit(pattern), 0)


def _extract_digits(value: Column) -> Column:
    return _extract_matches(value, r"\d").cast("array<int>")


def _replace_matches(value: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of `pattern` with the corresponding element of `replacements`."""
    segments = split(value, pattern)
    replacement_strings = replacements.cast("array<string>")
    return concat_ws(
        "",
        zip_with(
            segments,
            replacement_strings,
            lambda segment, new: concat_ws("", segment, new),
        ),
    )
