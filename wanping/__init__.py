"""wanping: housing-market analytics on Spark.

Cleans and merges broker listings and registered sales, places properties by
district polygon and nearest metro station, computes monthly price trends and
rankings, trains quantile price models, and scores whole tables of valuation
and budget requests. Every job is a DataFrame-in, DataFrame-out Spark plan.
"""

__all__ = ["constants", "session", "catalog"]
