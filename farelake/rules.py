"""Business rule defaults and key columns shared across jobs."""

from datetime import date, datetime

# Exclusive bounds for a plausible fare, in dollars.
FARE_FLOOR = 50
FARE_CEILING = 18000

# A departure is in a blackout if its fare is strictly above the mean times this factor.
BLACKOUT_FACTOR = 1.2

# Zones in these categories are planned until their fare count exceeds the capacity.
PLANNED_CATEGORIES = (1, 2)
ZONE_CAPACITY = 1000

# Maximum days a search steps back through, and the number of consecutive failures that ends it.
SWEEP_DAYS = 350
FAILURE_LIMIT = 3

# Cabins and the currency in which all fares are read.
ECONOMY_ID = 1
BUSINESS_ID = 2
BUSINESS = "Business"
CURRENCY = "USD"

# Default airlines and dates for jobs. No result depends on the current time.
PLANNED_AIRLINE_ID = 148
REPORTED_AIRLINE_ID = 150
OUTBOUND_DATE = date(2024, 11, 6)
RETURN_DATE = date(2024, 11, 23)
REPORT_DAY = date(2024, 2, 14)
RUN_START = datetime(2024, 2, 14)
REFRESH_SINCE = date(2024, 1, 1)

# A route is a directed airport pair, a market is a route and cabin, and a series is a market for
# one airline. The loader stores one fare per fare key, regardless of airline.
ROUTE_KEY = ["dept_arpt_id", "arrv_arpt_id"]
MARKET_KEY = [*ROUTE_KEY, "cabin_id"]
SERIES_KEY = ["airline_id", *MARKET_KEY]
DEPARTURE_KEY = [*SERIES_KEY, "dept_datetime"]
FARE_KEY = ["dept_datetime", *MARKET_KEY]
