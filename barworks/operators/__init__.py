"""DataFrame -> DataFrame operators: marts, quality, features, evaluation, ingest."""
