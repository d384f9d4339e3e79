"""Season and age expressions. A season is identified by the year in which it ends."""

from pyspark.sql import Column
from pyspark.sql.functions import add_months, dayofmonth, month, year

from touchline.functions.parsing import first_match

# Matches a label such as 24/25 or 24-25 and captures the season's two-digit end year.
SEASON_LABEL_PATTERN = r"[0-9]{2}[/-]([0-9]{2})"
SEASON_CENTURY = 2000


def season_of_label(label: Column | str) -> Column:
    """Parse the season from the first ``NN/NN`` or ``NN-NN`` in a label, or return null.

    The century is fixed and the pattern is unanchored, so ``98/99`` parses as 2099 and
    ``2023/2024`` as 2020.
    """
    return first_match(label, SEASON_LABEL_PATTERN, 1).cast("int") + SEASON_CENTURY


def season_of_day(day: Column | str, last_month: int = 1) -> Column:
    """Return the season containing ``day``, for seasons that end in ``last_month``.

    The default follows the transfer calendar, where a season ends with the January window.
    """
    return year(add_months(day, 12 - last_month))


def transfer_cutoff_date(season: int) -> str:
    """Return the last transfer date included in ``season``, as an ISO date string."""
    return f"{season:04d}-01-31"


def age_in_years(birth_date: Column | str, day: Column | str) -> Column:
    """Return the age in completed years on ``day``.

    In non-leap years, a 29 February birthday is treated as 1 March.
    """

    def to_month_day(date_col: Column | str) -> Column:
        return month(date_col) * 100 + dayofmonth(date_col)

    before_birthday = (to_month_day(day) < to_month_day(birth_date)).cast("int")
    return year(day) - year(birth_date) - before_birthday
