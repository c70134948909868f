"""Revenue analytics: RFM segmentation and the drivers of changes in spend."""
