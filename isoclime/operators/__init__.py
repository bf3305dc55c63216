"""Core operators: functions that transform DataFrames or fit small models to them."""
