"""Feature building for the Spark ML jobs."""
