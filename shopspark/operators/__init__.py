"""Shop operators: functions from table DataFrames to result DataFrames."""
