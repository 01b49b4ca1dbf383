"""Critical-care cohort analytics on Spark.

Builds an extracorporeal-support research cohort from observational-health event
tables, turns long event data into one wide row per supported visit, and prepares,
fits, evaluates and explains outcome models with Spark DataFrames and Spark ML.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "evaluate",
           "prep", "modeling", "explain", "streaming", "jobs"]
