"""Machine learning jobs on historical data: risk, causes, delay propagation, segmentation, workload and anomalies."""
