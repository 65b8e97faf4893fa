"""marquee: clean, check, store and summarise title-catalogue feeds with Spark.

The package is a set of plain DataFrame and Column functions.  Column names,
thresholds and limits are arguments; ``marquee.schema`` holds the catalogue
presets (required columns, null tokens, accepted types, year range).
"""

__version__ = "0.1.0"
