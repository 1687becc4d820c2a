"""Trip and weather analytics on Spark.

Taxi trip files and daily weather series are loaded into partitioned
tables; hourly trip counts, route fares, request answering, the trip
month store and the daily trip-weather table are all expressed as
DataFrame plans so that Catalyst and AQE choose the physical strategy.
"""

from tripweather.schemas import MEASURES

__all__ = ["MEASURES"]
