"""The batch jobs that load, maintain and report on the warehouse."""
