"""Search keys, request validation and time-zone independent date parts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_CODE_LENGTH = 10
MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def iso_date(col) -> Column:
    """A date as 'yyyy-MM-dd' text."""
    return F.date_format(col, "yyyy-MM-dd")


def search_id(origin="origin", destination="destination", departure_date="departure_date",
              run_date="run_date") -> Column:
    """Lower-case MD5 hex of origin || destination || ISO departure date || ISO run date.

    The four parts are joined without a separator, so keys stay compatible with the ids
    already stored. A NULL part gives a NULL id.
    """
    return F.md5(F.concat(F.col(origin) if isinstance(origin, str) else origin,
                          F.col(destination) if isinstance(destination, str) else destination,
                          iso_date(departure_date), iso_date(run_date)))


def valid_code(col) -> Column:
    """An airport code that fits the raw table: not NULL and at most 10 characters."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (F.length(c) <= MAX_CODE_LENGTH)


def valid_route(origin="origin", destination="destination") -> Column:
    return valid_code(origin) & valid_code(destination)


def _floor_div(micros: Column, unit: int) -> Column:
    return F.call_function("div", micros - F.pmod(micros, F.lit(unit)), F.lit(unit))


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone is."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(_floor_div(micros, MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts) -> Column:
    """The timestamp truncated to its UTC hour."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def days_between(later, earlier) -> Column:
    return F.datediff(F.col(later) if isinstance(later, str) else later,
                      F.col(earlier) if isinstance(earlier, str) else earlier)
