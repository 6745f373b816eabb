"""sessionlens: find unusual visitor sessions in web-server access logs with Spark.

The library turns access-log lines into typed requests, groups each client's
requests into sessions, computes six behavioural features per session, labels
sessions whose features are box-plot outliers, balances and splits the labelled
table reproducibly, and trains and evaluates classifiers with MLlib. Every step
is a DataFrame-to-DataFrame function, so a job is one lazy Spark plan.
"""

__version__ = "0.1.0"
