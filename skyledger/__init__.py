"""skyledger: hourly, location-keyed forecast analytics on Spark.

The library reads a landed weather-forecast feed (a manifest of payloads and
the JSON records inside them), municipal values from CSV files, the stored
forecast history and the run events of the jobs that load them.  Every
operator is a ``DataFrame -> DataFrame`` transformation built from Spark's
own relational operators, so Catalyst plans, prunes and pushes down the
whole job.  ``skyledger.plans`` composes the operators into the jobs a data
team runs; ``skyledger.streaming`` holds their Structured Streaming forms.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
