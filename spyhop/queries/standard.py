"""Date constants shared by the built-in queries."""

from datetime import date

from spyhop.periods import DateRange, RollingCalendar

TRAINING_SIGNUPS = DateRange(date(2016, 10, 1), date(2017, 9, 30))
SCORING_SIGNUPS = DateRange(date(2018, 4, 1), date(2018, 4, 30))
ROLLING_CALENDAR = RollingCalendar(date(2016, 1, 1), date(2018, 4, 1))
RUN_DATE = date(2018, 6, 1)
