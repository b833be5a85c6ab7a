"""Customer recency, frequency and monetary value (RFM) metrics and RFM-based segmentation."""
