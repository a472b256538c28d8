"""Table operators: DataFrame -> DataFrame transforms for the listening and report jobs."""
