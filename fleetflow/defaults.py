"""Default dates and report zone for queries."""

from datetime import date, datetime

from fleetflow.functions.clock import PeriodRange, TimeWindow

HISTORY_WINDOW = TimeWindow(datetime(2017, 1, 1), datetime(2019, 6, 30))
PLAN_DAY = date(2019, 7, 1)
PLAN_PERIODS = PeriodRange.of_day(PLAN_DAY)
REPORT_ZONE = 161
