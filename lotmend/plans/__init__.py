"""Business logic: functions that transform input DataFrames into result DataFrames.

Plans never publish output or send messages, so evaluating one is a dry run of its job. Some
trigger Spark jobs when called, to sample hot keys or to checkpoint a reused result.
"""
