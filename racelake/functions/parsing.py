"""Column expressions that turn the feed's free text into typed values.

Every function takes and returns ``Column``s, so Spark evaluates them inside whole-stage
codegen on the executors; no row ever enters Python. Results do not depend on the session's
ANSI setting: text is checked with a pattern before it is cast, and arithmetic uses the
``try_`` forms, so malformed input gives NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_PLAUSIBLE_SPEED_KMH = 21.0  # faster results are data-entry errors

# What each unit of the race text says: the kind of race, and kilometres per unit of its value.
# In a 'distance' race the result is a time; in a 'length' race it is the kilometres covered.
RACE_UNITS = {"km": ("distance", 1.0), "mi": ("distance", 1.60934), "h": ("length", None)}
# The word that the result of each kind of race must hold.
RESULT_WORDS = {"distance": "h", "length": "km"}

# Plain decimal number: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Day and month of one or two digits and a four-digit year, nothing around them.
_DMY_TEXT = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$"


def _by_unit(unit: Column, choose, otherwise: Column) -> Column:
    """``choose(kind, factor)`` of the unit's entry in RACE_UNITS."""
    chain = F
    for name, entry in RACE_UNITS.items():
        chain = chain.when(unit == name, choose(*entry))
    return chain.otherwise(otherwise)


def race_unit(text: Column) -> Column:
    """The letters at the end of a race's distance text in lower case, '' without any."""
    letters = F.regexp_extract(text, r"[A-Za-z]*\z", 0)
    return F.translate(letters, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def race_kind(unit: Column) -> Column:
    """'distance' or 'length' by a race's unit; 'invalid' for unknown units and NULL."""
    return _by_unit(unit, lambda kind, _: F.lit(kind), F.lit("invalid"))


def race_value(text: Column) -> Column:
    """The number at the start of a race's distance text; NULL for malformed ones ('1.2.3')."""
    return F.regexp_extract(text, r"\A[.0-9]*", 0).try_cast("double")


def race_distance(text: Column) -> Column:
    """Struct (value, unit, kind) read from a race's distance text, such as ``50km`` or ``24h``."""
    return F.struct(race_value(text).alias("value"), race_unit(text).alias("unit"), race_kind(race_unit(text)).alias("kind"))


def race_result(text: Column, kind: Column) -> Column:
    """Struct (seconds, km, fits) read from a result such as ``8:30:49 h`` or ``240.6 km``.

    Only the measure that the kind of race calls for is set. Clock parts are whole numbers without
    range checks; what follows the seconds must be set off by a space. Kilometres are the first number
    in the text. ``fits`` tells whether the expected unit stands in the text as a word of its own: NULL
    for a NULL text, false for races of invalid kind.
    """
    # One pattern checks the clock, since casts that fail are slow; then its parts are cut out without patterns.
    is_clock = text.rlike(r"\A\s*[+-]?\d+\s*:\s*[+-]?\d+\s*:[^\S ]*[+-]?\d+[^\S ]*(?:[ :]|\z)")
    parts = [F.substring_index(F.substring_index(text, ":", part), ":", -1) for part in (1, 2, 3)]
    hours, minutes, seconds = (part.try_cast("int").cast("bigint") for part in (*parts[:2], F.substring_index(parts[2], " ", 1)))
    fits = F
    for name, word in RESULT_WORDS.items():
        fits = fits.when(kind == name, text.rlike(rf"\b{word}\b"))
    return F.struct(F.when((kind == "distance") & is_clock, (hours * 3600 + minutes * 60 + seconds).try_cast("int")).alias("seconds"),
                    F.when(kind == "length", F.regexp_substr(text, F.lit("[.0-9]+")).try_cast("double")).alias("km"),
                    fits.otherwise(False).alias("fits"))


def race_speed(unit: Column, value: Column, seconds: Column, km: Column) -> Column:
    """Struct (km, hours, kmh): what was covered in which time, from the race and its result.

    The race gives one of the two, the result the other. No speed without a positive time.
    """
    known = F.lit(None).cast("double")
    covered = _by_unit(unit, lambda kind, factor: value * factor if factor else km, known)
    hours = _by_unit(unit, lambda kind, _: seconds / 3600.0 if kind == "distance" else value, known)
    return F.struct(covered.alias("km"), hours.alias("hours"), F.when(hours > 0, covered / hours).alias("kmh"))


def is_plausible_speed(kmh: Column, cap: float = MAX_PLAUSIBLE_SPEED_KMH) -> Column:
    """Above zero and no more than ``cap``, before rounding; NULL for no speed."""
    return (kmh > 0) & (kmh <= cap)


def parse_event_start_date(event_dates: Column) -> Column:
    """Text before the first '-' read as d.M.yyyy when it is exactly such a date that exists.

    Shortened ranges ('05.-06.09.2020'), two-digit years, impossible days and surrounding
    blanks give NULL; the date is never guessed.
    """
    head = F.substring_index(event_dates, "-", 1)
    return F.when(head.rlike(_DMY_TEXT), F.try_to_date(head, "d.M.yyyy"))


def cast_birth_year(year: Column) -> Column:
    """Birth year as an integer, truncated toward zero; NaN and out-of-range give NULL."""
    return year.try_cast("int")


def age_at_event(year_of_event: Column, birth_year: Column) -> Column:
    """Whole years between the event's year column and the birth year; NULL if either is."""
    return F.try_subtract(year_of_event, birth_year)


def raw_age(year_of_event: Column, birth_year: Column) -> Column:
    """Age on raw rows as a double, not truncated (fractional when the birth year is)."""
    return year_of_event.cast("double") - birth_year.cast("double")


def parse_decimal(text: Column) -> Column:
    """A plain decimal number ('8.5', '-3', '.5') as a double; anything else gives NULL."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def calendar_attributes(date: Column) -> dict[str, Column]:
    """Year, month, day of month, full English weekday name and quarter of a date."""
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "weekday": F.date_format(date, "EEEE"),
        "quarter": F.quarter(date),
    }
