"""Column expressions that decode two-line element sets.

Fields are sliced by 1-based column positions of the fixed-width format.
Every conversion is a ``try_cast`` so malformed text gives null instead of
failing the job; validity is then judged from those nulls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed-width layout of line 1: field -> (first column, width), 1-based.
LINE1_FIELDS = {
    "sat_no": (3, 5),
    "classification": (8, 1),
    "launch_year": (10, 2),
    "launch_no": (12, 3),
    "launch_piece": (15, 3),
    "epoch_year": (19, 2),
    "epoch_day": (21, 12),
    "ndot": (34, 10),
    "nddot": (45, 8),
    "bstar": (54, 8),
    "ephemeris_type": (63, 1),
    "element_no": (65, 4),
    "checksum": (69, 1),
}

# Fixed-width layout of line 2: field -> (first column, width), 1-based.
LINE2_FIELDS = {
    "sat_no": (3, 5),
    "inclination_deg": (9, 8),
    "raan_deg": (18, 8),
    "eccentricity": (27, 7),
    "arg_perigee_deg": (35, 8),
    "mean_anomaly_deg": (44, 8),
    "mean_motion_rev_day": (53, 11),
    "rev_no": (64, 5),
    "checksum": (69, 1),
}

LINE_LENGTH = 69
MICROS_PER_DAY = 86_400_000_000


def rstrip_ws(line: Column) -> Column:
    """Remove trailing white space, carriage returns included."""
    return F.regexp_replace(line, r"\s+$", "")


def raw_field(line: Column, pos: int, width: int) -> Column:
    """The untrimmed slice of ``width`` characters starting at 1-based ``pos``."""
    return F.substring(line, pos, width)


def field(line: Column, pos: int, width: int) -> Column:
    """The slice, trimmed; null when blank."""
    s = F.trim(F.substring(line, pos, width))
    return F.when(s != "", s)


def int_field(line: Column, pos: int, width: int) -> Column:
    """An integer field: optional sign and digits only, else null."""
    s = field(line, pos, width)
    return F.when(s.rlike(r"^[+-]?\d+$"), s.try_cast("int"))


def digits_field(line: Column, pos: int, width: int) -> Column:
    """An unsigned integer field of digits only (catalog numbers), else null."""
    s = field(line, pos, width)
    return F.when(s.rlike(r"^\d+$"), s.try_cast("int"))


def double_field(line: Column, pos: int, width: int) -> Column:
    """A decimal field such as ``-.00002182`` or ``51.6416``, else null."""
    s = field(line, pos, width)
    return F.when(s.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), s.try_cast("double"))


def implied_point_field(line: Column, pos: int, width: int) -> Column:
    """Digits with an implied leading decimal point, e.g. eccentricity ``0006703`` = 0.0006703."""
    s = field(line, pos, width)
    return F.when(s.rlike(r"^\d+$"), F.concat(F.lit("0."), s).try_cast("double"))


def exponent_field(line: Column, pos: int, width: int) -> Column:
    """Assumed-decimal exponent notation: ``-11606-4`` means -0.11606e-4."""
    s = field(line, pos, width)
    pattern = r"^([+-]?)\.?(\d+)([+-]\d)$"
    mantissa = F.concat(F.regexp_extract(s, pattern, 1), F.lit("0."), F.regexp_extract(s, pattern, 2))
    exponent = F.regexp_extract(s, pattern, 3)
    return F.when(
        s.rlike(pattern),
        mantissa.try_cast("double") * F.pow(F.lit(10.0), exponent.try_cast("double")),
    )


def checksum_body(line: Column) -> Column:
    """Columns 1-68 of a line with minus signs replaced by ones, the input of the checksum."""
    return F.translate(F.substring(line, 1, 68), "-", "1")


def digit_sum_mod10(body: Column) -> Column:
    """Sum of the digits of ``body`` modulo 10, as sum(d * occurrences of d).

    Plain string replacement keeps this inside whole-stage generated code;
    pass ``body`` as a column computed in an earlier projection so it is
    built once per row.
    """
    n = F.length(body)
    total = F.lit(0)
    for d in range(1, 10):
        total = total + F.lit(d) * (n - F.length(F.replace(body, F.lit(str(d)), F.lit(""))))
    return total % 10


def checksum_holds(body: Column, last: Column) -> Column:
    """True when ``last`` (column 69) is the digit sum of ``body`` modulo 10."""
    return F.coalesce(F.when(last.rlike(r"^\d$"), last.cast("int") == digit_sum_mod10(body)), F.lit(False))


def checksum_matches(line: Column) -> Column:
    """True when column 69 holds the line's checksum digit."""
    return checksum_holds(checksum_body(line), F.substring(line, 69, 1))


def full_year(two_digit: Column) -> Column:
    """Two-digit epoch year: 57-99 are 19xx, the rest 20xx."""
    return F.when(two_digit >= 57, two_digit + 1900).otherwise(two_digit + 2000)


def epoch_timestamp(line1: Column) -> Column:
    """Epoch instant from columns 19-32, exact to the microsecond.

    Day 1.0 is 1 January 00:00 UTC.  The day fraction is converted with
    decimal arithmetic, so one unit of an eight-digit fraction is exactly
    864 microseconds.
    """
    year = int_field(line1, 19, 2)
    day_text = field(line1, 21, 12)
    ok = day_text.rlike(r"^\d{1,3}(\.\d*)?$") & year.isNotNull()
    whole = F.split(day_text, r"\.").getItem(0).try_cast("long")
    frac_text = F.coalesce(F.get(F.split(day_text, r"\."), 1), F.lit(""))
    frac = F.concat(F.lit("0."), frac_text, F.lit("0")).try_cast("decimal(38,18)")
    frac_micros = F.round(frac * F.lit(MICROS_PER_DAY).cast("decimal(38,0)"), 0).cast("long")
    year_start = F.unix_micros(F.make_timestamp(full_year(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")))
    micros = year_start + (whole - 1) * F.lit(MICROS_PER_DAY) + frac_micros
    return F.when(ok & (whole >= 1), F.timestamp_micros(micros))


def epoch_from_parts(year: Column, day_text: Column) -> Column:
    """Epoch instant from a two-digit year and day-of-year text ``DDD.dddddddd``, exact to the microsecond."""
    whole = F.split(day_text, r"\.").getItem(0).try_cast("long")
    frac_text = F.coalesce(F.get(F.split(day_text, r"\."), 1), F.lit(""))
    frac = F.concat(F.lit("0."), frac_text, F.lit("0")).try_cast("decimal(38,18)")
    frac_micros = F.round(frac * F.lit(MICROS_PER_DAY).cast("decimal(38,0)"), 0).cast("long")
    year_start = F.unix_micros(F.make_timestamp(full_year(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")))
    micros = year_start + (whole - 1) * F.lit(MICROS_PER_DAY) + frac_micros
    return F.when(year.isNotNull() & day_text.isNotNull() & (whole >= 1), F.timestamp_micros(micros))


def name_from_line0(line0: Column) -> Column:
    """Object name: the name line without its first character, white space (CR included) trimmed."""
    return F.regexp_replace(F.substr(line0, F.lit(2)), r"^\s+|\s+$", "")
