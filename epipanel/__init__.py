"""Case-surveillance analytics on Spark.

Cleans raw case-report feeds, assigns reports to Sunday-start epidemiological
weeks, builds zero-filled jurisdiction-by-week panels, merges aliased
jurisdictions, compares periods, turns loosely structured JSON documents into
typed metrics and weekly curves, and checks and exports the results. Every
operator is a function from DataFrames to a DataFrame built from Spark's own
expressions, so Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"
