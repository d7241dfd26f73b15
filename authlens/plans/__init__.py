"""Batch jobs: each function takes a session and the folder of login tables and returns a
DataFrame (lazy; nothing is collected to the driver)."""
