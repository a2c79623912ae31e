"""furlong: race-result analytics on Spark.

Ingest and clean yearly result files and stored result pages, derive each
runner's form from its earlier starts, train and explain top-three finish
classifiers with MLlib, and evaluate scores per row and per race, all as
DataFrame operators that Catalyst plans and Spark distributes.
"""

__version__ = "0.1.0"
