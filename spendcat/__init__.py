"""spendcat: categorize government contract spending with Spark DataFrames.

The library reads a raw transaction archive, keeps the in-scope awards and
IDC vehicles, attaches a contract inventory and a three-level category
taxonomy, applies an ordered set of reclassification and exclusion rules in
one pass, and produces categorized tables plus audit and spending reports.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
own expressions, so Catalyst can push filters into the scan, prune columns
and keep the work inside whole-stage code generation.
"""

__version__ = "0.1.0"
