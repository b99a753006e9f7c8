"""Whole jobs wired from the tables of one folder.

Each job takes a session and the folder holding its input tables
(``<folder>/<table>.parquet``) and returns its result as a DataFrame.
Jobs whose product is a written table or folder write it under a new
folder in the session's working folder and return what they wrote.
"""
