"""featurekit: prepare machine-learning features from raw retail feeds with Spark.

The package reads raw tables, cleans and reshapes their columns, aggregates them
per entity, publishes catalog tables, keeps primary-keyed feature tables current
through upserts, profiles datasets, validates feature payloads, and scores and
evaluates models in batch. Every transform takes and returns a lazy DataFrame;
only sinks, feature-table writes and jobs trigger work.
"""

__version__ = "0.1.0"
