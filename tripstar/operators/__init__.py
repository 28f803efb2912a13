"""DataFrame-to-DataFrame operators of the warehouse: calendar, dimensions,
fact loading, quality checks and reports. None of them performs I/O."""
