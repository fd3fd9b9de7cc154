"""Output sinks: a warehouse of Spark tables or a SQL database."""
