"""Machine learning jobs: classification, recommendation, forecasting and segmentation."""
