"""Statistical and machine learning models of conversion, churn and usage."""
