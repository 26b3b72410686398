"""Machine learning models: behavioural clustering and churn prediction."""
