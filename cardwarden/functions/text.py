"""Splitting, strict parsing and formatting of text in source feeds. Parsers return null for malformed input."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_AMOUNT_PATTERN = r"\A-?[0-9]{1,16}([,.][0-9]{1,2})?\z"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_SPREADSHEET_EPOCH = date(1899, 12, 30)


def parse_amount(text: Column) -> Column:
    """Parse an amount with a decimal comma or point directly to decimal, avoiding floating-point rounding."""
    return F.when(
        text.rlike(_AMOUNT_PATTERN),
        F.replace(text, F.lit(","), F.lit(".")).try_cast("decimal(18,2)"),
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format."""
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_date_token(token: Column) -> Column:
    """Parse the ``DDMMYYYY`` date token from a file name."""
    return parse_date(
        F.concat_ws("-", token.substr(5, 4), token.substr(3, 2), token.substr(1, 2))
    )


def parse_serial_date(number: Column) -> Column:
    """Parse an Excel serial date, dropping the time of day."""
    days = number.try_cast("double")
    in_range = (days >= (date.min - _SPREADSHEET_EPOCH).days) & (
        days < (date.max - _SPREADSHEET_EPOCH).days + 1
    )
    return F.when(
        in_range,
        F.date_add(F.lit(_SPREADSHEET_EPOCH.isoformat()), F.floor(days).cast("int")),
    )


def split_fields(line: Column, separator: str) -> Column:
    """Split a delimited record into fields, keeping quotes. Unlike ``from_csv``, this preserves the field count."""
    sep_pattern = re.escape(separator)
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(separator)),
        F.lit(f"({_QUOTED_FIELD_PATTERN}|[^{sep_pattern}]*+){sep_pattern}"),
    )
    return F.when(line.contains('"'), fields).otherwise(F.split(line, sep_pattern, -1))


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes. Fields that are not fully quoted are left unchanged."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        field.startswith('"') & field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unquoted
    ).otherwise(field)


def quote_field(value: Column, separator: str) -> Column:
    """Quote and escape a value only if it contains the separator or a quote."""
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(value.contains(separator) | value.contains('"'), quoted).otherwise(
        value
    )


def format_full_name(last_name: str, first_name: str, patronymic: str) -> Column:
    """Concatenate last name, first name and patronymic. Nulls become empty strings, so both spaces are always kept."""
    return F.concat_ws(
        " ",
        *(F.coalesce(part, F.lit("")) for part in (last_name, first_name, patronymic)),
    )
