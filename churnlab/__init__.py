"""Customer-retention analytics and imbalanced churn classification on Spark."""
