"""Expressions that read one vendor response.

A response body is JSON text. The expressions below decide, without leaving
the JVM and without any session setting:

* whether the body is exactly one JSON object,
* which of the vendor's signal keys it carries (error, rate limit, quota),
* the entries of its daily series, with a date repeated in one body kept once
  (its last entry), and
* whether every entry is a valid bar.

Each body is tokenised at most four times: once for its top-level keys, once
to prove nothing follows the object, once by strict rules, and once to decode either
the message or the series, whichever its status needs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.schemas import MAX_SYMBOL_LENGTH, PRICE

# Top-level keys of a vendor response, matched exactly.
SERIES_KEY = "Time Series (Daily)"
ERROR_KEY = "Error Message"
NOTE_KEY = "Note"
INFORMATION_KEY = "Information"

# Fields of one daily entry, in vendor order.
OPEN_KEY, HIGH_KEY, LOW_KEY, CLOSE_KEY, VOLUME_KEY = (
    "1. open",
    "2. high",
    "3. low",
    "4. close",
    "5. volume",
)

# Statuses, in the order the checks apply: the first that holds wins.
MALFORMED, ERROR, RATE_LIMIT, API_LIMIT, EMPTY, OK = (
    "malformed",
    "error",
    "rate_limit",
    "api_limit",
    "empty",
    "ok",
)
SIGNAL_STATUSES = (ERROR, RATE_LIMIT, API_LIMIT)

# Quarantine reasons beyond the failing statuses.
SYMBOL_TOO_LONG = "symbol_too_long"
BAD_ENTRY = "bad_entry"

# White space JSON allows around a value: space, tab, line feed, carriage return.
JSON_SPACE = " \t\n\r"

# A plain decimal numeral (optional sign, digits, optional fraction) and an
# optionally signed integer numeral.
DECIMAL_NUMERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
INTEGER_NUMERAL = r"^[+-]?[0-9]+\z"

ENTRY_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType()) for k in (OPEN_KEY, HIGH_KEY, LOW_KEY, CLOSE_KEY, VOLUME_KEY)]
)
# Decoding the series as a map of typed structs makes any non-object series or
# entry decode to null, so "is an object" needs no separate test.
SERIES_SCHEMA = T.StructType([T.StructField(SERIES_KEY, T.MapType(T.StringType(), ENTRY_SCHEMA))])
MESSAGE_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType()) for k in (ERROR_KEY, NOTE_KEY, INFORMATION_KEY)]
)


#: Spark's reader forgives some text that isn't JSON. These options refuse it, and put refused text into ``refused``.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowUnquotedControlChars": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "refused",
}
#: The first day a Python date can hold.
FIRST_DATE = "0001-01-01"


def top_level_keys(body: Column) -> Column:
    """Keys of the outermost object in document order; null unless an object."""
    return F.json_object_keys(body)


def is_single_object(body: Column, keys: Column) -> Column:
    """True when the body is one JSON object with nothing but space after it.

    ``json_object_keys`` stops at the closing brace, so the body is also parsed
    as the first element of an array whose second element is its own hash. Text
    that ends the array early, or adds elements, puts something else there. Text that only
    a forgiving reader takes, such as single quotes or raw line breaks inside a string, is refused.
    """
    mark = F.xxhash64(body).cast("string")
    paired = F.concat(F.lit("["), body, F.lit(',"'), mark, F.lit('"]'))
    return (
        keys.isNotNull()
        & F.rtrim(body, F.lit(JSON_SPACE)).endswith("}")
        & F.coalesce(F.get_json_object(paired, "$[1]") == mark, F.lit(False))
        & (F.json_array_length(paired) == 2)
        & F.from_json(body, "refused string", STRICT_JSON)["refused"].isNull()
    )


def status(single: Column, keys: Column) -> Column:
    """Outcome of one response, by the first check that holds."""
    return (
        F.when(~single, F.lit(MALFORMED))
        .when(F.array_contains(keys, ERROR_KEY), F.lit(ERROR))
        .when(F.array_contains(keys, NOTE_KEY), F.lit(RATE_LIMIT))
        .when(F.array_contains(keys, INFORMATION_KEY), F.lit(API_LIMIT))
        .when(~F.array_contains(keys, SERIES_KEY), F.lit(EMPTY))
        .otherwise(F.lit(OK))
    )


def message(body: Column, status_col: Column) -> Column:
    """The deciding key's value as text, for the three vendor signals only."""
    decoded = F.from_json(body, MESSAGE_SCHEMA)
    return (
        F.when(status_col == ERROR, decoded[ERROR_KEY])
        .when(status_col == RATE_LIMIT, decoded[NOTE_KEY])
        .when(status_col == API_LIMIT, decoded[INFORMATION_KEY])
    )


def series_entries(body: Column) -> Column:
    """Entries of the daily series as ``array<struct<key, value>>``, in document order.

    Null when the series is not an object of objects. A date that occurs twice
    appears twice here; :func:`last_entry_per_date` keeps the later one.
    """
    return F.map_entries(F.from_json(body, SERIES_SCHEMA)[SERIES_KEY])


def sort_entries(entries: Column) -> Column:
    """Entries tagged with their position and sorted by (key, position)."""
    tagged = F.transform(
        entries, lambda e, i: F.struct(e["key"].alias("key"), i.alias("pos"), e["value"].alias("value"))
    )
    return F.array_sort(tagged)


def last_of_each_key(ordered: Column) -> Column:
    """From entries sorted by (key, position), keeps the last entry of each key.

    Each entry is paired with its successor; it survives when the successor has
    another key. This is O(n) after the O(n log n) sort, so a full-history
    response costs little more than a compact one per entry. ``ordered``
    should be a column reference, so the sort runs once per row.
    """
    nxt = F.slice(ordered, 2, F.greatest(F.size(ordered) - 1, F.lit(0)))
    kept = F.zip_with(
        ordered,
        nxt,
        lambda a, b: F.when(b.isNull() | (b["key"] != a["key"]), F.struct(a["key"].alias("key"), a["value"].alias("value"))),
    )
    return F.filter(kept, lambda e: e.isNotNull())


def unique_entries(entries: Column) -> Column:
    """The entries with a repeated date kept once, as its last entry.

    Most bodies repeat no date, so the sort only runs for those that do.
    ``entries`` should be a column reference.
    """
    repeated = F.size(F.array_distinct(entries["key"])) < F.size(entries)
    return F.when(repeated, last_of_each_key(sort_entries(entries))).otherwise(entries)


def typed_entries(entries: Column) -> Column:
    """Each entry with its date, prices and volume cast, plus a numeral-format flag.

    Prices are cast straight from the text to ``decimal(12,4)``, which rounds
    half away from zero and yields null when the rounded value does not fit.
    """

    def one(e: Column) -> Column:
        v = e["value"]
        plain = (
            v[OPEN_KEY].rlike(DECIMAL_NUMERAL)
            & v[HIGH_KEY].rlike(DECIMAL_NUMERAL)
            & v[LOW_KEY].rlike(DECIMAL_NUMERAL)
            & v[CLOSE_KEY].rlike(DECIMAL_NUMERAL)
            & v[VOLUME_KEY].rlike(INTEGER_NUMERAL)
        )
        return F.struct(
            e["key"].alias("key"),
            e["key"].try_cast(T.DateType()).alias("date"),
            plain.alias("plain"),
            v[OPEN_KEY].try_cast(PRICE).alias("open"),
            v[HIGH_KEY].try_cast(PRICE).alias("high"),
            v[LOW_KEY].try_cast(PRICE).alias("low"),
            v[CLOSE_KEY].try_cast(PRICE).alias("close"),
            v[VOLUME_KEY].try_cast(T.LongType()).alias("volume"),
        )

    return F.transform(entries, one)


def entry_is_valid(t: Column) -> Column:
    """A typed entry is a bar: a real yyyy-MM-dd date and five fitting numerals.

    The date round trip rejects any other spelling (``2024-1-2``, padding, a time
    part) and impossible days such as February 30th, which fail the cast. Years start at 1.
    """
    return F.coalesce(
        t["plain"]
        & (t["date"] >= F.lit(FIRST_DATE).cast("date"))
        & (t["date"].cast(T.StringType()) == t["key"])
        & t["open"].isNotNull()
        & t["high"].isNotNull()
        & t["low"].isNotNull()
        & t["close"].isNotNull()
        & t["volume"].isNotNull(),
        F.lit(False),
    )


def rejection_reason(status_col: Column, symbol: Column, typed: Column) -> Column:
    """Why a response yields no bars, or null when it is not rejected.

    Failing statuses are their own reason. An ``empty`` response, and an ``ok``
    one whose series is an empty object, simply carry no bars.
    """
    return (
        F.when(status_col.isin(MALFORMED, *SIGNAL_STATUSES), status_col)
        .when(status_col != OK, F.lit(None))
        .when(typed.isNotNull() & (F.size(typed) == 0), F.lit(None))
        .when(F.length(symbol) > MAX_SYMBOL_LENGTH, F.lit(SYMBOL_TOO_LONG))
        .when(typed.isNull(), F.lit(BAD_ENTRY))
        .when(~F.forall(typed, entry_is_valid), F.lit(BAD_ENTRY))
    )
