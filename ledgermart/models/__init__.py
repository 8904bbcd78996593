"""Models trained on transactions: segmentation, failures, churn, volume and anomalies."""
