"""Machine learning on the practice's data: risk scoring, forecasting, segmentation and anomaly detection."""
