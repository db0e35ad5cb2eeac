"""civicflow: a Spark-native loader for a layered (Bronze / Gold) civil-registry and
social-insurance warehouse.

Every operator is a DataFrame-in, DataFrame-out function built from Spark SQL
expressions, so Catalyst plans, prunes and pushes down the whole job.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
