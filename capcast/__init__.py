"""capcast: demand forecasting and capacity planning on Spark.

Raw usage feeds are landed (bronze), cleaned (silver) and joined into a
model-ready table (gold); per-series forecasters are backtested in parallel
across clusters and regions, compared, and published as daily and monthly
forecasts and capacity plans. Every step is a DataFrame-to-DataFrame function.
"""

__version__ = "0.1.0"
