"""salesmart: a retail sales warehouse on Spark.

Raw extracts become typed bronze tables merged by key, silver tables joined, aggregated and
ranked, and a gold star schema checked by key and relationship tests; change records keep
replicas of the bronze tables current through Structured Streaming.
"""
