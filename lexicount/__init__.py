"""Text statistics and record ordering on Spark.

Read line-oriented text and tab-separated key/value records, normalize and
tokenize text, count words and bigrams, report totals and top-k results, and
sample, range-split, bucket, shuffle and globally sort records into sharded
output. Every operator is a DataFrame-to-DataFrame function built from Spark's
own expressions, so Catalyst plans it and the executors run it.
"""

__version__ = "0.1.0"
