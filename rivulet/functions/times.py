"""Tweet creation time parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Tweet date shape: weekday month day hh:mm:ss offset year, single spaces, nothing else.
CREATED_AT_SHAPE = (
    r"^([A-Za-z]{3}) ([A-Za-z]{3}) ([0-9]{1,2}) "
    r"([0-9]{2}:[0-9]{2}:[0-9]{2}) ([+-][0-9]{4}) ([0-9]{4})\z"
)

#: English three-letter month abbreviations, January first.
MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]

#: English three-letter weekday abbreviations in ``dayofweek`` order (Sunday is 1).
WEEKDAYS = ["SUN", "MON", "TUE", "WED", "THU", "FRI", "SAT"]


def parse_created_at(created_at: Column) -> Column:
    """Parse ``Wed Sep 03 14:22:05 +0000 2025`` into an instant, null when off-format.

    Month and weekday names match in any letter case, the day may have one or two
    digits and the offset is applied. The weekday must be that of the date as
    written. Impossible dates, other shapes and surrounding text give null; nothing
    raises, whatever the session's ANSI or parser settings.
    """

    def part(i: int) -> Column:
        return F.regexp_extract(created_at, CREATED_AT_SHAPE, i)

    shaped = created_at.rlike(CREATED_AT_SHAPE)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.upper(part(2)))
    weekday = F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), F.upper(part(1)))
    day_text = F.format_string("%s-%02d-%02d", part(6), month.cast("int"), part(3).cast("int"))
    written_date = F.try_to_date(day_text, "yyyy-MM-dd")
    instant = F.try_to_timestamp(
        F.concat_ws(" ", day_text, part(4), part(5)), F.lit("yyyy-MM-dd HH:mm:ss Z")
    )
    ok = shaped & (month > 0) & (weekday == F.dayofweek(written_date))
    return F.when(ok, instant)
