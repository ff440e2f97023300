"""Portfolio models: prediction, segmentation, anomaly detection and tariff calibration."""
