"""Restaurant-success analytics on Spark.

Loads business records, reviews and postal-area census and housing data, scores
and labels each business, rolls the results up by postal code and county,
screens features by correlation, and trains and evaluates linear models, all
as DataFrame and Spark ML jobs.
"""

__version__ = "0.1.0"
