"""Statistical and machine learning models of failures, fitted on Spark."""
