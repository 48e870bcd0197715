"""DataFrame -> DataFrame rules. None of them collects data or reads the clock."""
