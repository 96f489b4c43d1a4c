"""Default dates and seasons for the predefined queries."""

from datetime import date

RUN_DATE = date(2019, 8, 15)
FIRST_SEASON = 2015
FIRST_TESTED_SEASON = 2016
LAST_SEASON = 2019
