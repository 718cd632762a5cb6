"""Report formatting, request encoding and bot command parsing."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    format_string,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    url_encode,
    when,
)

# Daily message format. Keep the spaces around the title: they are visible to subscribers.
REPORT_TITLE = "TOP_{k} countries for the incidence of the COVID-19"
REPORT_TEMPLATE = " %s \n\nReport for: %s\n\n%s"
REPORT_COLUMNS = ("Country", "Growth")
SEPARATOR = "➨"


def format_delimited_line(fields: Sequence[Column], sep: str = SEPARATOR) -> Column:
    """Join fields, quoting only those that contain the separator, a quote or a line break."""

    def format_field(field: Column) -> Column:
        text = coalesce(field.cast("string"), lit(""))
        quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        return when(text.contains(sep) | text.rlike(r'["\r\n]'), quoted).otherwise(text)

    return concat_ws(sep, *map(format_field, fields))


def delimited_records(text: Column) -> Column:
    """Split newline-terminated text into records, preserving newlines inside quotes."""
    return regexp_extract_all(text, lit(r'((?:"[^"]*+"|[^"\n]++|")*+)\n'))


def format_report_message(title: Column, label: Column, body: Column) -> Column:
    """Format the report message sent to subscribers."""
    return format_string(REPORT_TEMPLATE, title, label, body)


def form_encode(value: Column) -> Column:
    """Form-encode UTF-8 text, leaving only RFC 3986 unreserved characters unescaped."""
    encoded = url_encode(value.cast("string"))
    return replace(replace(encoded, lit("*"), lit("%2A")), lit("%7E"), lit("~"))


def encode_query(params: Mapping[str, Column]) -> Column:
    """Build a `name=value&name=value` query string in the given order, omitting null parameters."""
    pairs = (
        concat(form_encode(lit(name)), lit("="), form_encode(value))
        for name, value in params.items()
    )
    return concat_ws("&", *pairs)


def bot_command(text: Column) -> Column:
    """Extract a message's leading command in lowercase, e.g. `top` from `/TOP@bot 5`."""
    return nullif(lower(regexp_extract(text, r"\A/(\w+)", 1)), lit(""))
