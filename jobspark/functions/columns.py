"""Column expressions shared by the operators.

All of these are built-in Spark expressions, evaluated in the JVM; the one
exception is ``unescape_html``, an Arrow-batched pandas UDF, because Spark has
no HTML entity decoder.
"""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Unicode-aware, case-insensitive regex prefix for Java's engine.
CI = "(?iU)"


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing white space, Unicode white space included."""
    return F.regexp_replace(col_or(c), r"(?U)^\s+|\s+$", "")


def has_text(c: str | Column) -> Column:
    """True when the value is non-null and holds a non-white-space character."""
    c = col_or(c)
    return c.isNotNull() & c.rlike(r"(?U)\S")


def non_empty(c: str | Column) -> Column:
    """True when the value is non-null and not the empty string."""
    c = col_or(c)
    return c.isNotNull() & (F.length(c) > 0)


def or_else(c: str | Column, other: Column) -> Column:
    """``c`` unless it is null or empty, else ``other``."""
    c = col_or(c)
    return F.when(non_empty(c), c).otherwise(other)


def vget(v: str | Column, path: str, dtype: str = "string") -> Column:
    return F.try_variant_get(col_or(v), path, dtype)


def vtype(v: str | Column, path: str) -> Column:
    """JSON type name of the value at ``path`` (null when absent)."""
    return F.schema_of_variant(F.try_variant_get(col_or(v), path, "variant"))


def vtruthy(v: str | Column, path: str, when_absent: bool) -> Column:
    """Truthiness of a JSON value: false, null, 0, '' and empty containers are false."""
    node = F.try_variant_get(col_or(v), path, "variant")
    t = F.schema_of_variant(node)
    return (
        F.when(node.isNull(), F.lit(when_absent))
        .when(F.is_variant_null(node), F.lit(False))
        .when(t == "BOOLEAN", F.try_variant_get(node, "$", "boolean"))
        .when(t == "STRING", F.length(F.try_variant_get(node, "$", "string")) > 0)
        .when(t.startswith("ARRAY"), F.coalesce(F.size(F.try_variant_get(node, "$", "array<variant>")) > 0, F.lit(False)))
        .when(t.startswith("OBJECT"), t != "OBJECT<>")
        .otherwise(F.coalesce(F.try_variant_get(node, "$", "double") != 0, F.lit(False)))
    )


def is_json_true(v: str | Column, path: str) -> Column:
    """True only for the JSON boolean ``true`` (not the text "true")."""
    return (vtype(v, path) == "BOOLEAN") & F.coalesce(vget(v, path, "boolean"), F.lit(False))


# ISO 8601 date or week date, alone or with a time, fraction and offset. Each of date and
# time is written with all of its separators or with none.
_ISO = (
    r"^(\d{4})(-?)(?:(\d{2})\2(\d{2})|W(\d{2})(?:\2([1-7]))?)"
    r"(?:[T ](\d{2})(?:(:?)(\d{2})(?:\8(\d{2})(?:[.,]\d+)?)?)?"
    r"(?:Z|[+-]\d{2}(?::?\d{2}(?::?\d{2}(?:[.,]\d+)?)?)?)?)?$"
)


def iso_to_ntz(c: str | Column) -> Column:
    """Read ISO 8601 text as a zoneless timestamp cut to whole seconds.

    The wall time is kept and any offset dropped; a bare year, an impossible
    date, empty text or anything else gives null.
    """
    c = col_or(c)

    def part(i: int, default: str) -> Column:
        return or_else(F.regexp_extract(c, _ISO, i), F.lit(default))

    year, week = part(1, "0000"), F.regexp_extract(c, _ISO, 5)
    # The first week of a year is the one with January 4th.
    fourth = F.concat(year, F.lit("-01-04")).try_cast("date")
    day = F.date_add(fourth, 7 * week.try_cast("int") - 8 + part(6, "1").cast("int") - F.weekday(fourth))
    of_week = F.when(F.extract(F.lit("YEAROFWEEK"), day) == year.cast("int"), day.cast("string"))
    date = F.when(week == "", F.concat_ws("-", year, part(3, "01"), part(4, "01"))).otherwise(of_week)
    text = F.concat(date, F.lit(" "), F.concat_ws(":", part(7, "00"), part(9, "00"), part(10, "00")))
    return F.when(c.rlike(_ISO), text.try_cast("timestamp_ntz"))


def epoch_ms_to_ntz(c: str | Column) -> Column:
    """A positive whole number of milliseconds since 1970 (UTC) as a zoneless timestamp."""
    c = col_or(c)
    digits = F.when(c.rlike(r"^\d{1,15}$"), c.cast("bigint"))
    secs = F.when(digits > 0, F.floor(digits / 1000))
    return F.when(
        secs.isNotNull(),
        F.timestamp_add("SECOND", secs, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")),
    )


def title_case(c: str | Column) -> Column:
    """Capitalise each run of letters and lower-case the rest of it."""
    runs = F.regexp_extract_all(col_or(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    return F.array_join(
        F.transform(
            runs,
            lambda r: F.when(
                r.rlike(r"^\p{L}"),
                F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
            ).otherwise(r),
        ),
        "",
    )


@F.pandas_udf(StringType())
def unescape_html(s: pd.Series) -> pd.Series:
    """Decode HTML character references once, as browsers do."""
    return s.map(lambda v: html.unescape(v) if isinstance(v, str) and "&" in v else v)


def html_to_text(c: str | Column) -> Column:
    """Plain text from an HTML body.

    Entities are decoded once, line breaks and list items become new lines,
    paragraphs end in a blank line, every tag is removed and runs of blank
    lines collapse. Tag matching is case-sensitive, as the feeds require.
    """
    c = F.coalesce(col_or(c), F.lit(""))
    decoded = F.when(c.contains("&"), unescape_html(c)).otherwise(c)
    t = F.regexp_replace(decoded, r"<br\s*/?>", "\n")
    t = F.regexp_replace(t, r"<li>", "\n- ")
    t = F.regexp_replace(t, r"</p>", "\n\n")
    t = F.regexp_replace(t, r"<[^>]+>", "")
    t = F.regexp_replace(t, r"\n{3,}", "\n\n")
    return strip(t)


def employment_from(text: Column, full_part_only: bool = False) -> Column:
    """Employment type from vendor wording by ordered substring tests."""
    t = F.lower(F.coalesce(text, F.lit("")))
    out = F.when(t.contains("full"), "full_time").when(t.contains("part"), "part_time")
    if not full_part_only:
        out = out.when(t.contains("contract") | t.contains("freelance"), "contract").when(
            t.contains("intern"), "intern"
        )
    return out.otherwise("unknown")


def workplace_from(text: Column) -> Column:
    """Remote type from a vendor workplace word by exact, lower-cased match."""
    t = F.lower(F.coalesce(text, F.lit("")))
    return (
        F.when(t == "remote", "remote")
        .when(t == "hybrid", "hybrid")
        .when(t.isin("onsite", "on-site"), "onsite")
        .otherwise("unknown")
    )


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_or(ts)) / 86400).cast("int"))


_QUANTIFIERS = "?*{"
_GROUPS = re.compile(r"\\.|\[\^?\]?(?:\\.|[^\]\\])*\]|[()|]")
_META = set("()[]|.^$+?*{}")


def required_literal(pattern: str) -> str:
    """A lower-case literal that every match of ``pattern`` must contain ('' if none is found).

    Reads the pattern's leading run of plain characters (after a word
    boundary), stopping at the first group, class or quantified character, so
    ``contains`` on it is a safe, cheap test before the regular expression.
    A pattern with alternatives outside all groups has none.
    """
    p, depth = pattern, 0
    for mark in _GROUPS.findall(p):
        depth += (mark == "(") - (mark == ")")
        if mark == "|" and not depth:
            return ""
    if p.startswith(r"\b"):
        p = p[2:]
    out, i = [], 0
    while i < len(p):
        ch = p[i]
        if ch == "\\" and i + 1 < len(p):
            nxt = p[i + 1]
            if nxt.isalnum():
                break
            lit, step = nxt, 2
        elif ch in _META:
            if ch in "+":
                lit, step = None, 0
            break
        else:
            lit, step = ch, 1
        if i + step < len(p) and p[i + step] in _QUANTIFIERS:
            break
        out.append(lit)
        i += step
    return "".join(out).lower()


def guarded_rlike(text: Column, pattern: str, prefix: str = CI) -> Column:
    """``rlike`` that first checks the pattern's required literal with ``contains``."""
    lit = required_literal(pattern)
    test = text.rlike(prefix + pattern)
    return (text.contains(lit) & test) if lit else test
