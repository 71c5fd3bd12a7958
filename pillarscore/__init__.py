"""Weighted compliance scorecards on Spark.

Check results landed from many spreadsheets are filtered on normalised text,
summarised into passed, failed and percentage measures per team and check,
weighted through a configurable hierarchy of requirements, indicators and
pillars, and rolled up into scores per team. Unidentified team owners are
repaired from a code lookup, and the checks present in the data can be listed
with suggested starting weights.
"""

__version__ = "0.1.0"
